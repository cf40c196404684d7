"""Clean runs over replies from elsewhere than the landed table: JSON files and fresh fetches."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.operators.records import pivot_wide
from periodica.plans.clean_job import CleanStages, clean_stages, publish
from periodica.plans.ingest_job import fetch_and_land, ingest
from periodica.plans.workspace import table_name
from periodica.session import cut_lineage
from periodica.sources.fetch import Transport, ensure_ready
from periodica.sources.requests import open_months, open_windows
from periodica.sources.scan import OBSERVATIONS_PATH
from periodica.sources.snapshot_files import read_snapshot_files
from periodica.sources.tables import LONG_TABLE, WIDE_TABLE, SourceTables, write_table


@dataclass(frozen=True)
class GivenReplies(SourceTables):
    """The reference tables of a folder, with the given replies in place of its archive."""

    replies: DataFrame | None = None

    @property
    def raw_snapshots(self) -> DataFrame:
        return self.replies

    @cached_property
    def version(self) -> str:
        """Never that of another run, so no stage of one is reused."""
        return uuid.uuid4().hex


def clean_files(tables: SourceTables, replies: str) -> DataFrame:
    """The whole clean job over the folder ``replies`` of archived JSON files; returns L.

    Files are matched to series by name alone; others are ignored. The audit (with rejected
    records, files without records and series without files), L and W are written.
    """
    # The many small files are read once; the clean job reads its archive several times.
    files = cut_lineage(read_snapshot_files(tables.spark, replies)
                        .withColumn("path", F.lit(OBSERVATIONS_PATH)))
    given = GivenReplies(tables.spark, tables.folder, files)
    return publish(clean_stages(given), tables.spark)[0]


def refresh(tables: SourceTables, transport: Transport, run_day: dt.date | str,
            archive_table: str, **options) -> DataFrame:
    """One day's whole run: plan, fetch and archive every reply, then clean the archive.

    Returns L, which is written together with the audit and W. ``options`` go to
    :func:`periodica.plans.ingest_job.ingest`. A repeated run gives the same rows.
    """
    spark = tables.spark
    ingest(tables, transport, run_day, archive_table, **options)
    return publish(archived_stages(tables, archive_table), spark)[0]


def archived_stages(tables: SourceTables, archive_table: str) -> CleanStages:
    """The stages of a clean run over an archive table."""
    spark = tables.spark
    spark.catalog.refreshTable(archive_table)
    archive = spark.table(archive_table).withColumns(
        {"status": F.lit(200), "error": F.lit(None).cast("string")})
    return clean_stages(GivenReplies(spark, tables.folder, archive))


def answered_months(stages: CleanStages) -> DataFrame:
    """``series_code, first, last``: the months that archived replies have answered.

    A reply answers the months from the start of its request to its latest valid record, so
    months that were cut off at the reply cap stay open. Every month with a value is answered,
    whatever was asked.
    """
    reached = stages.valid.groupBy("series_code", "source").agg(F.max("period").alias("last"))
    first = F.trunc(F.col("params")["start_period"].try_cast("date"), "month")
    asked = (stages.located.select("series_code", "source", first.alias("first")).where("first IS NOT NULL")
             .join(reached, ["series_code", "source"]).select("series_code", "first", "last"))
    with_value = stages.deduped.select("series_code", F.col("period").alias("first"), F.col("period").alias("last"))
    return (asked.unionByName(with_value).groupBy("series_code", "first").agg(F.max("last").alias("last"))
            .where("first <= last"))


def catch_up(tables: SourceTables, transport: Transport, run_day: dt.date | str,
             archive_table: str, **options) -> DataFrame:
    """Bring an archive up to date by requesting only the months that no reply has answered.

    Returns L with ``is_new``. Stored values stay as they are, and months that had none are added
    where the service now has one. The replies are archived, and L and W are written. A repeated
    run adds nothing. ``options`` go to :func:`periodica.plans.ingest_job.fetch_and_land`.
    """
    ensure_ready(transport)
    spark = tables.spark
    stages = archived_stages(tables, archive_table)
    stored = cut_lineage(stages.long)
    missing = cut_lineage(open_months(tables.series_registry, answered_months(stages), run_day))
    rows = fetch_and_land(tables, open_windows(tables.series_registry, missing), transport, run_day, archive_table, **options)
    fetched = clean_stages(GivenReplies(spark, tables.folder, rows)).deduped
    added = (fetched.join(missing, ["series_code", "period"], "left_semi").select(*stored.columns)
             .join(stored, ["entity_code", "metric", "period"], "left_anti"))
    long = cut_lineage(stored.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True))))
    write_table(long.drop("is_new"), table_name(spark, LONG_TABLE))
    write_table(pivot_wide(long, stages.metrics), table_name(spark, WIDE_TABLE))
    return long
