"""Per-series audit of a clean run: every record is kept, rejected or a duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["series_code", "files", "empty_files", "records", "rejected", "duplicates",
                 "kept", "period_key", "value_key", "ok"]


def load_audit(registry: DataFrame, located: DataFrame, keys: DataFrame,
               parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per registry series with file, record, reject, duplicate and kept counts.

    ``records = rejected + duplicates + kept`` holds by construction: a record is
    rejected when its period or value did not parse, kept when it is the series' row in
    L, and a duplicate otherwise. ``ok`` is true when the series has files, none of them
    is empty and both keys were detected.
    """
    # The archive holds one reply per file name, so counting rows counts files.
    files = located.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("n_records").isNull() | (F.col("n_records") == 0)).alias("empty_files"))
    counts = parsed.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("period").isNull() | F.col("value").isNull()).alias("rejected"))
    kept_rows = kept.groupBy("series_code").agg(F.count(F.lit(1)).alias("kept"))
    zero = F.lit(0).cast("long")
    audit = (registry.select("series_code")
             .join(files, "series_code", "left")
             .join(counts, "series_code", "left")
             .join(kept_rows, "series_code", "left")
             .join(keys, "series_code", "left"))
    filled = {c: F.coalesce(F.col(c), zero) for c in
              ("files", "empty_files", "records", "rejected", "kept")}
    audit = audit.select("series_code", *[v.alias(k) for k, v in filled.items()],
                         "period_key", "value_key")
    return audit.select(
        "series_code", "files", "empty_files", "records", "rejected",
        (F.col("records") - F.col("rejected") - F.col("kept")).alias("duplicates"),
        "kept", "period_key", "value_key",
        ((F.col("files") > 0) & (F.col("empty_files") == 0)
         & F.col("period_key").isNotNull() & F.col("value_key").isNotNull()).alias("ok"))
