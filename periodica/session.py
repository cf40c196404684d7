"""Session settings and lineage cuts shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; callers building their own session may pass these.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Replies are tens of kilobytes each; keep Arrow batches to a bounded size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "periodica", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    A written table survives the loss of executors (unlike a cache or a local
    checkpoint), is columnar and compressed, and later reads prune it to the columns they
    use. Each call writes a new folder, so nothing earlier is overwritten. When the
    session names no checkpoint folder the frame is persisted instead, which still
    recomputes from lineage if an executor is lost.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df.persist()
    target = f"{folder.rstrip('/')}/periodica-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def wall_clock(value) -> "Column":
    """A TIMESTAMP_NTZ literal for a naive ``datetime``, independent of the session time zone.

    ``F.lit(datetime)`` makes a zone-aware TIMESTAMP, which compares with the archive's
    wall-clock landing times shifted by the session's offset; going through text avoids it.
    """
    from pyspark.sql import functions as F
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
