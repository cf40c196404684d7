"""Roll-ups of reporters into regions and kinds of reporter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions.rounding import growth_pct, safe_ratio
from periodica.operators.analytics import DEFAULT, Channels

NATIONAL_TOTAL = "natl"


def reporter_regions(reporters: DataFrame) -> DataFrame:
    """``entity_code -> region``: the reporter's region trimmed and lower-cased."""
    return reporters.select("entity_code", F.lower(F.trim(F.col("region"))).alias("region"))


def _with_region(df: DataFrame, reporters: DataFrame, exclude=(NATIONAL_TOTAL,)) -> DataFrame:
    """Attach each entity's region (NULL when unknown), leaving out national totals."""
    return (df.where(~F.col("entity_code").isin(*exclude))
            .join(reporter_regions(reporters), "entity_code", "left"))


def regional_rollup(long: DataFrame, reporters: DataFrame) -> DataFrame:
    """Per region, metric and month: the sum over the region's reporters and how many.

    L holds one row per entity, metric and month, so counting rows counts entities.
    """
    return (_with_region(long, reporters)
            .groupBy("region", "metric", "period")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_entities")))


def regional_growth(rollup: DataFrame, ch: Channels = DEFAULT) -> DataFrame:
    """Yearly channel volume growth of each region's summed reporters."""
    yearly = rollup.groupBy("region", F.year("period").alias("yr")).agg(*[
        F.sum(F.when(F.col("metric") == ch.volume(c), F.col("total"))).alias(f"{c}_vol")
        for c in ch.both])
    w = Window.partitionBy("region").orderBy("yr")
    cols = ["region", "yr"]
    for c in ch.both:
        vol = F.col(f"{c}_vol")
        cols += [vol, growth_pct(vol, F.lag(vol).over(w)).alias(f"{c}_yoy_pct")]
    return yearly.select(*cols)


def crossover_by_region(flags: DataFrame, reporters: DataFrame,
                        ch: Channels = DEFAULT) -> DataFrame:
    """Per region and month, reporters with both values and how many have the challenger ahead."""
    ahead = F.col(f"{ch.challenger}_ahead")
    counted = (_with_region(flags, reporters)
               .groupBy("region", "period")
               .agg(F.count(F.lit(1)).alias("n_both"), F.count_if(ahead).alias("n_ahead")))
    return counted.withColumn("share_ahead", safe_ratio(F.col("n_ahead"), F.col("n_both")))


def channel_mix_share(mix: DataFrame) -> DataFrame:
    """Each channel's fraction of its kind's yearly value, from :func:`channel_mix_by_kind`.

    NULL where the kind's total is 0. Reporters of unknown kind have shares of their own.
    """
    whole = F.sum("total_value").over(Window.partitionBy("kind", "yr"))
    return mix.select("kind", "channel", "yr", safe_ratio(F.col("total_value"), whole).alias("share"))


def channel_mix_by_kind(long: DataFrame, metric_catalog: DataFrame,
                        reporters: DataFrame) -> DataFrame:
    """Yearly value per channel for each kind of reporter (NULL kind when unknown)."""
    value_metrics = (metric_catalog.where(F.col("measure") == "value")
                     .select("metric", "channel"))
    kinds = reporters.select("entity_code", "kind")
    return (long.join(value_metrics, "metric")
            .join(kinds, "entity_code", "left")
            .groupBy("kind", "channel", F.year("period").alias("yr"))
            .agg(F.sum("value").alias("total_value"),
                 F.count_distinct("entity_code").alias("n_entities")))
