"""Structured Streaming over the landing archive.

The archive is read as a file stream of Parquet landings. Monitoring counts are
streaming aggregations in complete mode, so no row is ever dropped for lateness; exact
repeated landings (same snapshot id) count once, however late a copy arrives: the state
holds the id of every landing, so long-running monitors should keep it on disk
(``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider). The long
table is kept current by merging each micro-batch into a :class:`LongTableStore`, which is
idempotent, so a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from periodica.plans.incremental import LongTableStore
from periodica.sources.landing import outcome


def read_landings(spark: SparkSession, folder: str, schema: T.StructType,
                  bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The landing archive folder as a stream, a bounded amount of data per micro-batch.

    Every micro-batch has a fixed cost, so their number follows the amount of data that waits,
    not the number of files it landed in.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
            .parquet(folder))


def distinct_landings(stream: DataFrame) -> DataFrame:
    """Drop exact repeated landings (same snapshot id), whenever they arrive."""
    return stream.dropDuplicates(["snapshot_id"])


def landing_hour(landed: F.Column) -> F.Column:
    """The start of the landing's hour on the wall clock, whatever the session time zone."""
    return F.make_timestamp_ntz(F.year(landed), F.month(landed), F.dayofmonth(landed),
                                F.hour(landed), F.lit(0), F.lit(0))


def landing_monitor(stream: DataFrame) -> DataFrame:
    """Landings per hour of landing time and fetch outcome (one-hour tumbling windows)."""
    return (distinct_landings(stream)
            .groupBy(landing_hour(F.col("landed_at")).alias("window_start"),
                     outcome().alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n")))


def fetch_lag(stream: DataFrame) -> DataFrame:
    """Per fetch day: landings, how many landed after the day, and the largest delay in days."""
    lag = F.datediff(F.to_date(F.col("landed_at")), F.col("fetched_at"))
    return (distinct_landings(stream)
            .groupBy("fetched_at")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(lag > 0).alias("n_late"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def publish_complete(aggregate: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation, replacing ``table`` with the full result each batch."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").saveAsTable(table)

    return (aggregate.writeStream.outputMode("complete").foreachBatch(replace)
            .option("checkpointLocation", checkpoint).start())


def keep_long_current(stream: DataFrame, store: LongTableStore,
                      checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of landings into the long-table store."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    return (stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).start())
