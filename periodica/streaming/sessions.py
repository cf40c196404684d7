"""Stretches of landings on the stream: bursts of fetches, and silences between replies.

Both are session windows. A row that is read late joins the stretch it belongs to, or links
two into one, so the result does not depend on the order in which rows are read, and none is
dropped. The state holds one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periodica.session import cut_lineage, wall_clock
from periodica.sources.landing import outcome, succeeded
from periodica.sources.scan import raw_scan
from periodica.streaming.landing import distinct_landings

BURST_GAP = "6 hours"
SILENCE = "31 days"
CLOCK_SHARDS = 64       # the latest landing is followed in so many groups, as every row counts for it


def fetch_bursts(stream: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Per request, its landings in stretches in which none follows the last by more than ``gap``.

    A landing on its own is a stretch of one. Exact repeated rows count once.
    """
    return (distinct_landings(stream)
            .groupBy("request_name", F.session_window("landed_at", gap).alias("_stretch"))
            .agg(F.min("landed_at").alias("burst_start"), F.max("landed_at").alias("burst_end"),
                 F.count(F.lit(1)).alias("n_replies"), F.count_if(outcome() != "ok").alias("n_failed"))
            .drop("_stretch"))


def reply_stretches(stream: DataFrame, registry: DataFrame, silence: str = SILENCE) -> DataFrame:
    """Per registered series, ``first`` and ``last`` reply of the stretches between silences.

    Rows without ``series_code`` tell how far the landings of any kind have come.
    """
    replies = (raw_scan(stream.where(succeeded(stream)), registry, extra=("landed_at",))
               .select("series_code", F.lit(0).alias("shard"), "landed_at"))
    landings = stream.select(F.lit(None).cast("string").alias("series_code"),
                             F.pmod(F.hash("snapshot_id"), F.lit(CLOCK_SHARDS)).alias("shard"), "landed_at")
    return (replies.unionByName(landings)
            .groupBy("series_code", "shard", F.session_window("landed_at", silence).alias("_stretch"))
            .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
            .drop("_stretch", "shard"))


def silences(stretches: DataFrame, silence: str = SILENCE) -> DataFrame:
    """Each silence of a series: since when, when it became one, and the reply that ended it.

    ``stretches`` comes from :func:`reply_stretches`. A silence without a next reply counts only
    if it had become one by the latest landing.
    """
    now = stretches.where("series_code IS NULL").agg(F.max("last")).first()[0]
    after = F.lead("first").over(Window.partitionBy("series_code").orderBy("first"))
    found = stretches.where("series_code IS NOT NULL").select(
        "series_code", F.col("last").alias("silent_since"),
        (F.col("last") + F.expr(f"interval {silence}")).alias("alert_at"), after.alias("ended_at"))
    if now is None:
        return found.limit(0)
    return found.where(F.col("ended_at").isNotNull() | (F.col("alert_at") < wall_clock(now)))


def watch_silences(stream: DataFrame, registry: DataFrame, table: str, checkpoint: str,
                   silence: str = SILENCE) -> StreamingQuery:
    """Keep all silences current in ``table``, and log each once in ``<table>_alerts``.

    An alert is logged with the first micro-batch that shows its silence, so while the series is
    still silent if landings are read as they come. A repeated or restarted micro-batch finds
    its alerts in the log and adds none. A late reply can end a silence or show that there was
    none; ``table`` then follows, and the log keeps what was raised.
    """
    log = f"{table}_alerts"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = cut_lineage(silences(cut_lineage(batch), silence))
        current.write.mode("overwrite").format("parquet").saveAsTable(table)
        alerts = current.select("series_code", "silent_since", "alert_at")
        if spark.catalog.tableExists(log):
            spark.catalog.refreshTable(log)
            alerts = alerts.join(spark.table(log), ["series_code", "silent_since"], "left_anti")
        cut_lineage(alerts).write.mode("append").format("parquet").saveAsTable(log)

    return (reply_stretches(stream, registry, silence).writeStream.outputMode("complete").foreachBatch(update)
            .option("checkpointLocation", checkpoint).start())
