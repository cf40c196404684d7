"""Published values over time: when each was current, and how much revisions changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions.rounding import safe_ratio
from periodica.operators.analytics import DEFAULT, Channels
from periodica.operators.records import dedup

MONTH_KEYS = ("entity_code", "metric", "period")


def value_history(valid: DataFrame) -> DataFrame:
    """Every published value of a month with the days on which it was current.

    ``valid`` holds valid records with their reply's ``fetched_at``. Of each fetch day the
    first record in file and position order counts. Days with the same value as the day
    before make one row; ``known_to`` is the day the next value came, NULL while current.
    """
    by_day = Window.partitionBy(*MONTH_KEYS).orderBy("fetched_at")
    before = F.lag("value").over(by_day)
    changes = (dedup(valid, keys=(*MONTH_KEYS, "fetched_at"))
               .withColumn("_new", before.isNull() | (before != F.col("value")))
               .where("_new"))
    return changes.select(*MONTH_KEYS, "value", F.col("fetched_at").alias("known_from"),
                          F.lead("fetched_at").over(by_day).alias("known_to"))


def revision_size(history: DataFrame) -> DataFrame:
    """Per metric and fetch month, the number of revisions and their mean and largest size.

    A size is the distance from the month's first published value as a fraction of it, NULL
    where that value is 0. Sizes that are NULL count as revisions but not towards the mean.
    """
    by_day = Window.partitionBy(*MONTH_KEYS).orderBy("known_from")
    first = F.first("value").over(by_day)
    revisions = (history.select("metric", F.trunc("known_from", "month").alias("fetch_month"),
                                F.row_number().over(by_day).alias("_version"),
                                safe_ratio(F.abs(F.col("value") - first), F.abs(first)).alias("_size"))
                 .where("_version > 1"))
    return revisions.groupBy("metric", "fetch_month").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.avg("_size").alias("mean_size"),
        F.max("_size").alias("max_size"))


def calendar_ends(history: DataFrame) -> DataFrame:
    """The last ``day`` of every month from the first to the latest ``known_from``."""
    first, last = F.trunc(F.min("known_from"), "month"), F.trunc(F.max("known_from"), "month")
    months = history.agg(F.sequence(first, last, F.expr("interval 1 month")).alias("_months"))
    return months.select(F.explode(F.transform("_months", F.last_day)).alias("day"))


def known_on(history: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of ``history`` that are known on each ``day``, with that day.

    A row is known from ``known_from`` until the day before ``known_to``, or for good where that
    is NULL. Rows meet the days of the calendar months they span, so the join has equal keys
    and compares a row with days of its own months alone. A repeated day counts once.
    """
    days = days.where("day IS NOT NULL").select("day", F.trunc("day", "month").alias("_month")).distinct()
    last = days.agg(F.max("day")).first()[0]
    until = F.least(F.date_sub("known_to", 1), F.lit(last))
    spanned = (history.withColumn("_until", until).where("known_from <= _until")
               .withColumn("_month", F.explode(F.sequence(
                   F.trunc("known_from", "month"), F.trunc("_until", "month"), F.expr("interval 1 month")))))
    return (spanned.join(days, "_month").where("day BETWEEN known_from AND _until")
            .select("day", *history.columns))


def monthly_states(history: DataFrame, ch: Channels = DEFAULT) -> DataFrame:
    """What was known of each entity's months, as stretches of days without a change.

    ``n_values`` counts the month's known values over all metrics, and ``ahead`` tells whether
    the challenger's value led, NULL while either value was missing.
    """
    sides = {name: ch.value(name) for name in ch.both}
    month = Window.partitionBy("entity_code", "period").orderBy("known_from")
    first = F.min("known_from").over(Window.partitionBy(*MONTH_KEYS))
    # All of an entity's steps stay in one partition: its months are few, however often revised.
    changes = (history.repartition("entity_code").withColumn("_new", F.col("known_from") == first)
               .groupBy("entity_code", "period", "known_from")
               .agg(F.count_if("_new").alias("_new"),
                    *[F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
                      for name, metric in sides.items()]))
    latest = {name: F.last(name, ignorenulls=True).over(month) for name in sides}
    return changes.select(
        "entity_code", "period", "known_from", F.lead("known_from").over(month).alias("known_to"),
        F.sum("_new").over(month).alias("n_values"), (latest[ch.challenger] > latest[ch.incumbent]).alias("ahead"))


def findings_as_known(history: DataFrame, days: DataFrame, ch: Channels = DEFAULT) -> DataFrame:
    """Every entity's crossover as the values known on each study day tell it.

    One row per ``study_day`` and entity with a known value. ``crossover_month`` is the earliest
    month in which the challenger's value is strictly above the incumbent's, NULL without one,
    and ``n_lead_months`` counts such months. Months lacking either value are skipped.
    """
    lead = F.when(F.col("ahead"), F.col("period"))
    return (known_on(monthly_states(history, ch), days)
            .groupBy(F.col("day").alias("study_day"), "entity_code")
            .agg(F.sum("n_values").alias("n_values"), F.max("period").alias("last_month"),
                 F.min(lead).alias("crossover_month"), F.count(lead).alias("n_lead_months")))
