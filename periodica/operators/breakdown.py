"""Payments broken down by region, kind of reporter and channel, and what drives averages."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions.rounding import safe_ratio
from periodica.operators.analytics import DEFAULT, UNITS_PER_TICKET, Channels
from periodica.operators.regional import NATIONAL_TOTAL

DIMENSIONS = {"region": "all_regions", "kind": "all_kinds", "channel": "all_channels"}


def payment_cube(long: DataFrame, metric_catalog: DataFrame, reporters: DataFrame,
                 exclude: tuple[str, ...] = (NATIONAL_TOTAL,)) -> DataFrame:
    """Yearly value, volume and average payment for every combination of the dimensions.

    There is a row for each way to total over region, kind and channel. The ``all_`` flags tell
    totals from groups whose region or kind is unknown, since either has NULL there.

    L is summed per reporter and channel first, so all groupings read a few rows a reporter and
    year. A reporter has one region and one kind but several channels; counting only its first
    channel where channels are totalled counts it once without a distinct aggregate.
    """
    measures = metric_catalog.select("metric", "channel", "measure", "unit_factor")
    places = reporters.select("entity_code", F.lower(F.trim("region")).alias("region"), "kind")

    def total(measure: str) -> F.Column:
        return F.sum(F.when(F.col("measure") == measure, F.col("value") * F.col("unit_factor")))

    yearly = (long.where(~F.col("entity_code").isin(*exclude)).join(measures, "metric")
              .groupBy("entity_code", F.year("period").alias("yr"), "channel")
              .agg(total("value").alias("_baht"), total("volume").alias("_payments")))
    first = F.row_number().over(Window.partitionBy("entity_code", "yr").orderBy("channel")) == 1
    rows = yearly.withColumn("_first", first).join(places, "entity_code", "left")

    names = list(DIMENSIONS)
    sets = [["yr", *kept] for size in range(len(names) + 1) for kept in combinations(names, size)]
    grouped = rows.groupingSets(sets, "yr", *names).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in DIMENSIONS.items()],
        F.sum("_baht").alias("total_baht"), F.sum("_payments").alias("n_payments"),
        F.count(F.lit(1)).alias("_rows"), F.count_if("_first").alias("_entities"))
    return grouped.select(
        "yr", *DIMENSIONS.values(), *names, "total_baht", "n_payments",
        safe_ratio(F.col("total_baht"), F.col("n_payments")).alias("avg_baht"),
        F.when(F.col("all_channels"), F.col("_entities")).otherwise(F.col("_rows")).alias("n_entities"))


def ticket_drivers(years: DataFrame, ch: Channels = DEFAULT, scale: float = UNITS_PER_TICKET,
                   exclude: tuple[str, ...] = (NATIONAL_TOTAL,)) -> DataFrame:
    """Why the average payment of each channel changed from one year to the next.

    ``years`` holds complete years per entity. The change of the overall average is the sum of
    three effects: ``own_change``, entities' own averages; ``shift``, volume moving between
    entities with high and low averages; ``join_leave``, entities that report in one of the two
    years only. Entities without volume or value take no part in a year.
    """
    sides = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(ch.volume(c)).alias("volume"),
                               F.col(ch.value(c)).alias("value")) for c in ch.both])
    taking_part = (years.where(~F.col("entity_code").isin(*exclude))
                   .select("entity_code", "yr", F.inline(sides)).where("volume > 0 AND value IS NOT NULL"))
    totals = taking_part.groupBy("channel", "yr").agg(
        F.sum("volume").alias("_volume"), (scale * F.sum("value") / F.sum("volume")).alias("average"))
    shares = taking_part.join(totals, ["channel", "yr"]).select(
        "channel", "yr", "entity_code", (scale * F.col("value") / F.col("volume")).alias("p"),
        (F.col("volume") / F.col("_volume")).alias("s"))

    # Each row counts as this year's side and as the side before next year's.
    side = F.struct("p", "s")
    now = F.struct("yr", side.alias("now"), F.lit(None).cast("struct<p:double,s:double>").alias("before"))
    before = F.struct((F.col("yr") + 1).alias("yr"), F.lit(None).cast("struct<p:double,s:double>").alias("now"),
                      side.alias("before"))
    pairs = (shares.select("channel", "entity_code", F.inline(F.array(now, before)))
             .groupBy("channel", "yr", "entity_code")
             .agg(F.max("now").alias("now"), F.max("before").alias("before")))
    averages = totals.select("channel", "yr", F.col("average").alias("avg_now")).join(
        totals.select("channel", (F.col("yr") + 1).alias("yr"), F.col("average").alias("avg_before")), ["channel", "yr"])
    middle = (F.col("avg_before") + F.col("avg_now")) / 2
    p0, s0, p1, s1 = (F.col(name) for name in ("before.p", "before.s", "now.p", "now.s"))
    joins, leaves = p0.isNull(), p1.isNull()
    effects = {"own_change": (p1 - p0) * (s0 + s1) / 2, "shift": ((p0 + p1) / 2 - middle) * (s1 - s0),
               "join_leave": F.when(joins, s1 * (p1 - middle)).when(leaves, -s0 * (p0 - middle))}
    return (pairs.join(averages, ["channel", "yr"]).groupBy("channel", "yr", "avg_before", "avg_now")
            .agg(*[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()]))
