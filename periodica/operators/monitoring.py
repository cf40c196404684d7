"""Health checks on the archive and the clean run: fetch outcomes, duplicates, truncation,
key drift, unit mismatches, revisions, freshness, missing series and gaps.

All are aggregations over narrow columns (the reply bodies are never shuffled) or
higher-order functions on each reply's located record array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.sources.landing import outcome, succeeded

REPLY_CAP = 120
EDGE_SPACE = r"(?U)^\s+|\s+$"


def fetch_failures(raw: DataFrame) -> DataFrame:
    """Replies per fetch day, dataset and outcome; exact repeated rows counted once."""
    return (raw.select("fetched_at", "dataset", outcome().alias("outcome"), "snapshot_id")
            .groupBy("fetched_at", "dataset", "outcome")
            .agg(F.count_distinct("snapshot_id").alias("n")))


def retry_profile(raw: DataFrame) -> DataFrame:
    """Replies per dataset, attempts made and success; exact repeated rows counted once."""
    ok = (F.col("status") == 200) & F.col("error").isNull()
    return (raw.select("dataset", "attempts", F.coalesce(ok, F.lit(False)).alias("succeeded"),
                       "snapshot_id")
            .groupBy("dataset", "attempts", "succeeded")
            .agg(F.count_distinct("snapshot_id").alias("n")))


def duplicate_landings(raw: DataFrame) -> DataFrame:
    """Archive file names landed more than once, with the landing the archive keeps.

    ``kept_id`` follows the archive rule (latest landing among successful rows, ties to
    the larger snapshot id) and is NULL when no row of the file name succeeded.
    """
    winner = F.max(F.when(succeeded(raw), F.struct("landed_at", "snapshot_id")))
    return (raw.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("snapshot_id").alias("n_ids"),
                 winner.alias("_kept"))
            .where(F.col("n_rows") > 1)
            .select("source", "n_rows", "n_ids", F.col("_kept.snapshot_id").alias("kept_id")))


def _month_index(day: F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def truncated_replies(located: DataFrame, cap: int = REPLY_CAP) -> DataFrame:
    """Replies holding exactly ``cap`` records for a requested range longer than ``cap`` months."""
    start = F.col("params")["start_period"].try_cast("date")
    end = F.col("params")["end_period"].try_cast("date")
    months = (_month_index(end) - _month_index(start) + 1).cast("int")
    return (located.select("source", "series_code", "n_records", months.alias("requested_months"))
            .where((F.col("n_records") == cap) & (F.col("requested_months") > cap)))


def key_drift(located: DataFrame, keys: DataFrame) -> DataFrame:
    """Replies in which some record lacks its series' detected period or value key."""
    both = keys.where(F.col("period_key").isNotNull() & F.col("value_key").isNotNull())
    def rec_keys(r):
        return F.coalesce(r["k"], F.array().cast("array<string>"))

    lacks = F.exists("records", lambda r: ~F.array_contains(rec_keys(r), F.col("period_key"))
                     | ~F.array_contains(rec_keys(r), F.col("value_key")))
    return (located.where(F.col("n_records") > 0)
            .select("source", "series_code", "n_records", "records")
            .join(both, "series_code")
            .where(lacks)
            .select("source", "series_code", "period_key", "value_key", "n_records"))


def unit_mismatch(located: DataFrame, metric_catalog: DataFrame) -> DataFrame:
    """Series whose replies state a unit other than their metric's catalogue unit."""
    def norm(c):
        return F.lower(F.regexp_replace(c, EDGE_SPACE, ""))

    cat = metric_catalog.select("metric", F.col("unit").alias("catalogue_unit"))
    return (located.where(F.col("reply_unit").isNotNull())
            .select("series_code", "metric", "source", "reply_unit")
            .join(cat, "metric", "left")
            .where(F.coalesce(norm(F.col("reply_unit")) != norm(F.col("catalogue_unit")),
                              F.lit(True)))
            .groupBy("series_code", "reply_unit", "metric", "catalogue_unit")
            .agg(F.count_distinct("source").alias("n_sources"))
            .select("series_code", "reply_unit", "metric", "catalogue_unit", "n_sources"))


def revision_log(valid: DataFrame) -> DataFrame:
    """Entity-metric-months whose valid records disagree: first and last value and counts.

    Revised months are found first with a plain min/max of the value (a hash aggregate
    that reduces before the shuffle); the distinct counts and first/last choice then run
    on those months only.
    """
    keys = ["entity_code", "metric", "period"]
    revised = (valid.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
               .where(F.col("_lo") != F.col("_hi")).select(*keys))
    rec = F.struct("source", "pos", "value")
    return (valid.join(revised, keys, "left_semi").groupBy(*keys)
            .agg(F.min(rec).alias("_first"), F.max(rec).alias("_last"),
                 F.count_distinct("value").alias("n_values"),
                 F.count_distinct("source").alias("n_sources"))
            .where(F.col("n_values") >= 2)
            .select("entity_code", "metric", "period",
                    F.col("_first.value").alias("first_value"),
                    F.col("_last.value").alias("last_value"), "n_values", "n_sources"))


def snapshot_freshness(located: DataFrame, kept: DataFrame) -> DataFrame:
    """Per scanned series: last successful fetch day, files, and the latest month in L."""
    fetched = located.groupBy("series_code").agg(
        F.max("fetched_at").alias("last_fetched"),
        F.count_distinct("source").alias("n_sources"))
    reached = kept.groupBy("series_code").agg(F.max("period").alias("last_period"))
    return fetched.join(reached, "series_code", "left").select(
        "series_code", "last_fetched", "n_sources", "last_period")


def missing_series(registry: DataFrame, located: DataFrame, kept: DataFrame) -> DataFrame:
    """Registered series with no row in L, with how many archive files they have."""
    files = located.groupBy("series_code").agg(F.count_distinct("source").alias("_n"))
    in_long = kept.select("series_code").distinct()
    return (registry.select("series_code", "entity_code", "metric")
            .join(in_long, "series_code", "left_anti")
            .join(files, "series_code", "left")
            .select("series_code", "entity_code", "metric",
                    F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("n_sources")))


def series_gaps(long: DataFrame) -> DataFrame:
    """Months missing strictly inside each series' span in L (reported, never filled)."""
    w = Window.partitionBy("entity_code", "metric").orderBy("period")
    nxt = F.lead("period").over(w)
    steps = long.select("entity_code", "metric", "period", nxt.alias("_next"))
    gap = steps.where(F.months_between("_next", "period") > 1)
    months = F.sequence(F.add_months("period", 1), F.add_months("_next", -1),
                        F.expr("INTERVAL 1 MONTH"))
    return gap.select("entity_code", "metric", F.explode(months).alias("missing_month"))


def approx_distinct_series_daily(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per fetch day, an estimate of the distinct series fetched successfully (HyperLogLog++)."""
    ok = ((F.col("path") == "/observations/") & (F.col("status") == 200)
          & F.col("error").isNull())
    return (raw.where(ok).groupBy("fetched_at")
            .agg(F.approx_count_distinct(F.col("params")["series_code"], rsd).alias("n_series")))
