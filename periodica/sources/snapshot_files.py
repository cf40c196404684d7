"""Reading archived replies kept as JSON envelope files.

Each file is one reply, named ``<request_name>_<YYYY-MM-DD>.json`` and holding
``{"fetched_at": ..., "params": {...}, "data": <the reply>}`` (possibly indented over many
lines). The files are read whole, in parallel, and shaped like the archive table, so
the clean job runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_NAME = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def _path_of(params: F.Column) -> F.Column:
    return (F.when(params.getItem("series_code").isNotNull(), F.lit("/observations/"))
            .when(params.getItem("keyword").isNotNull(), F.lit("/search-series/"))
            .otherwise(F.lit("/categorylist/category_list/")))


def read_snapshot_files(spark: SparkSession, folder: str, pattern: str = "*.json",
                        registry: DataFrame | None = None) -> DataFrame:
    """Envelope files under ``folder`` as archive rows (the ``raw_snapshots`` columns).

    ``body`` is the envelope's ``data`` member; ``landed_at`` is the file's modification
    time; ``dataset`` is the series' metric when a ``registry`` is given, else NULL for
    observation replies.
    """
    files = (spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
             .select("value", F.col("_metadata.file_name").alias("source"),
                     F.col("_metadata.file_modification_time").alias("_modified")))
    params = F.from_json(F.get_json_object("value", "$.params"), "map<string,string>")
    rows = files.select(
        F.xxhash64("source", "_modified").alias("snapshot_id"), "source",
        F.regexp_extract("source", FILE_NAME, 1).alias("request_name"),
        params.alias("params"),
        F.coalesce(F.get_json_object("value", "$.fetched_at").try_cast("date"),
                   F.regexp_extract("source", FILE_NAME, 2).try_cast("date")).alias("fetched_at"),
        F.col("_modified").cast("timestamp_ntz").alias("landed_at"),
        F.get_json_object("value", "$.data").alias("body"))
    rows = rows.withColumn("path", _path_of(F.col("params")))
    dataset = (F.when(F.col("path") == "/search-series/", F.lit("search"))
               .when(F.col("path") == "/categorylist/category_list/", F.lit("catalogue")))
    if registry is not None:
        metrics = registry.select(F.col("series_code").alias("_code"), "metric")
        rows = rows.join(metrics, F.col("params").getItem("series_code") == F.col("_code"), "left")
        dataset = dataset.otherwise(F.col("metric"))
    ok = F.col("body").isNotNull()
    return rows.select(
        "snapshot_id", "source", "request_name", dataset.alias("dataset"), "path", "params",
        "fetched_at", "landed_at",
        F.when(ok, F.lit(200)).cast("int").alias("status"), F.lit(1).alias("attempts"), "body",
        F.when(~ok, F.lit("no data member in the archived file")).alias("error"))
