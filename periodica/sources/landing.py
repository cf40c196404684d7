"""Landing of fetched replies into the archive, and the archive as the clean job sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.operators.sieve import sieve
from periodica.session import cut_lineage

ARCHIVE_COLUMNS = ["snapshot_id", "source", "request_name", "dataset", "path", "params",
                   "fetched_at", "landed_at", "body"]


def succeeded(raw: DataFrame) -> F.Column:
    """A reply worth archiving: HTTP 200, no error, and a body."""
    return (F.col("status") == 200) & F.col("error").isNull() & F.col("body").isNotNull()


def outcome(status: str = "status", error: str = "error") -> F.Column:
    """Classify a fetch result: ok, non_json, no_reply or http_<status>."""
    s, e = F.col(status), F.col(error)
    return (F.when((s == 200) & e.isNull(), F.lit("ok"))
            .when(s == 200, F.lit("non_json"))
            .when(s.isNull(), F.lit("no_reply"))
            .otherwise(F.concat(F.lit("http_"), s.cast("string"))))


def latest_per_source(df: DataFrame) -> DataFrame:
    """One row per archive file name: the latest landing, ties to the larger snapshot id.

    Exact repeated rows (same snapshot id) collapse into one. ``row_number() == 1`` is
    planned with a partial window-group limit before the shuffle, so a file name that is
    landed thousands of times (a polled request) is reduced on the map side.
    """
    w = Window.partitionBy("source").orderBy(F.col("landed_at").desc(),
                                             F.col("snapshot_id").desc())
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def one_per_source(replies: DataFrame) -> DataFrame:
    """The latest landing of each file name, as :func:`latest_per_source`, without moving the rest.

    File names landed more than once are found from the names alone. Only their replies are
    shuffled, and all others pass through where they were read. ``replies`` is read three
    times, so it should be a stored table.
    """
    repeated = replies.groupBy("source").count().where("count > 1").select("source")
    return sieve(replies, repeated, "source", "left_anti").unionByName(
        latest_per_source(sieve(replies, repeated, "source")))


def raw_landing(raw: DataFrame, path: str | None = None) -> DataFrame:
    """The archive: successful replies only, one per file name, a same-day rerun winning.

    ``path`` keeps one endpoint only; a file name fixes its request and so its path, so
    filtering before the per-file choice is exact and keeps other replies off the shuffle.
    """
    if path is not None:
        raw = raw.where(F.col("path") == path)
    return one_per_source(raw.where(succeeded(raw)).select(*ARCHIVE_COLUMNS))


def land_raw(responses: DataFrame, table_name: str) -> None:
    """Merge fetched replies into the partitioned archive table.

    The archive is partitioned by ``fetched_at`` and ``dataset``. Of each file name the
    latest landing stays, and every other reply landed earlier is kept, so a resumed run or
    a rerun with failures loses nothing. Only the partitions that get new replies are
    rewritten (dynamic partition overwrite). Failed fetches are kept out of the archive.
    Replies are written where they were read, apart from those of repeated file names;
    ``responses`` should be a stored table.
    """
    spark = responses.sparkSession
    archived = responses.where(succeeded(responses)).select(*ARCHIVE_COLUMNS)
    if not spark.catalog.tableExists(table_name):
        (one_per_source(archived).write.format("parquet").partitionBy("fetched_at", "dataset").saveAsTable(table_name))
        return
    # Replies are read twice below, so they are written once first.
    archived = cut_lineage(archived)
    spark.catalog.refreshTable(table_name)
    earlier = spark.table(table_name).join(
        archived.select("fetched_at", "dataset").distinct(), ["fetched_at", "dataset"], "left_semi")
    merged = one_per_source(earlier.select(*ARCHIVE_COLUMNS).unionByName(archived))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        columns = spark.table(table_name).columns
        merged.select(*columns).write.insertInto(table_name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
