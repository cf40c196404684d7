"""The clean job: archived replies -> long table L, audit, wide table W.

Stages (all lazy, one shuffle per keyed step):

1. ``raw_landing``   successful replies, one per archive file name;
2. ``raw_scan``      observation replies attached to their registered series;
3. ``locate``        the record search, once per reply (the only Python stage), then a
                     reliable checkpoint so later stages and reruns never repeat it;
4. ``detect_keys``   per series, from its first record;
5. ``project``/``parse``  raw period/value text per record, then typed values;
6. ``dedup``         first valid record per entity, metric and month -> L;
7. ``pivot``         L -> W with one column per catalogued metric.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.functions.json_records import locate_replies
from periodica.operators import records as R
from periodica.operators.audit import load_audit
from periodica.session import cut_lineage
from periodica.plans.workspace import table_name
from periodica.sources.landing import land_raw, raw_landing
from periodica.sources.scan import OBSERVATIONS_PATH, raw_scan
from periodica.sources.tables import (LONG_TABLE, WIDE_TABLE, SourceTables, catalogue_metrics,
                                      read_table, write_table)

_MATERIALISED: dict[tuple, DataFrame] = {}


def materialised(tables: SourceTables, stage: str, build) -> DataFrame:
    """``build()`` checkpointed once per session, state of the archive folder and stage name.

    The record search and the cleaned tables are reused by every later query of the
    session, as the analysis jobs read the stored tables rather than the archive.
    """
    key = (tables.spark.sparkContext.applicationId, tables.folder, tables.version, stage)
    found = _MATERIALISED.get(key)
    if found is None:
        found = cut_lineage(build())
        _MATERIALISED[key] = found
    return found


def forget_materialised() -> None:
    """Drop the session's materialised stages (the next query recomputes them)."""
    _MATERIALISED.clear()


def located_replies(tables: SourceTables) -> DataFrame:
    """Scanned replies with their located records, materialised once per session and folder."""
    def build():
        scanned = raw_scan(raw_landing(tables.raw_snapshots, OBSERVATIONS_PATH),
                           tables.series_registry, extra=("params",))
        return locate_replies(scanned)
    return materialised(tables, "located", build)


@dataclass
class CleanStages:
    """Lazily built stages of one clean run over one archive folder."""

    tables: SourceTables
    keep: str = "first"

    @cached_property
    def archive(self) -> DataFrame:
        return raw_landing(self.tables.raw_snapshots)

    @cached_property
    def scanned(self) -> DataFrame:
        return raw_scan(raw_landing(self.tables.raw_snapshots, OBSERVATIONS_PATH),
                        self.tables.series_registry)

    @cached_property
    def located(self) -> DataFrame:
        return located_replies(self.tables)

    @cached_property
    def keys(self) -> DataFrame:
        # One row per series; materialised so later queries do not reread every record
        # array just for its first element.
        return materialised(self.tables, "keys", lambda: R.detect_keys(self.located))

    @cached_property
    def projected(self) -> DataFrame:
        return R.project_metric(self.located, self.keys)

    @cached_property
    def parsed(self) -> DataFrame:
        return R.parse_records(self.projected)

    @cached_property
    def rejected(self) -> DataFrame:
        return R.reject_invalid(self.parsed)

    @cached_property
    def valid(self) -> DataFrame:
        return R.valid_records(self.parsed)

    @cached_property
    def deduped(self) -> DataFrame:
        return materialised(self.tables, f"kept_{self.keep}",
                            lambda: R.dedup(self.valid, keep=self.keep))

    @cached_property
    def long(self) -> DataFrame:
        return self.deduped.select(*R.LONG_COLUMNS)

    @cached_property
    def metrics(self) -> list[str]:
        return catalogue_metrics(self.tables.metric_catalog)

    @cached_property
    def wide(self) -> DataFrame:
        return materialised(self.tables, f"wide_{self.keep}",
                            lambda: R.pivot_wide(self.long, self.metrics))

    @cached_property
    def audit(self) -> DataFrame:
        return load_audit(self.tables.series_registry, self.located, self.keys,
                          self.parsed, self.deduped)


def clean_stages(tables: SourceTables, keep: str = "first") -> CleanStages:
    return CleanStages(tables, keep)


# ---------------------------------------------------------------- job entry points
# Each takes a session and the folder holding the archive tables and returns a DataFrame.

AUDIT_TABLE = "load_audit"
ARCHIVE_TABLE = "raw_archive"


def _stages(spark: SparkSession, data_dir: str, keep: str = "first") -> CleanStages:
    return clean_stages(SourceTables(spark, data_dir), keep)


def archive_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the successful replies into the archive table, partitioned by fetch day and
    dataset, and return the archive as the clean job sees it (one reply per file name)."""
    stages = _stages(spark, data_dir)
    land_raw(stages.tables.raw_snapshots, table_name(spark, ARCHIVE_TABLE))
    return stages.archive


def scan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived observation replies attached to their registered series."""
    return _stages(spark, data_dir).scanned


def locate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records the record search finds in each scanned reply (NULL: none)."""
    return _stages(spark, data_dir).located.select("source", "snapshot_id", "n_records")


def flatten_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per located record with its keys in document order."""
    return R.flatten_records(_stages(spark, data_dir).located).select("source", "pos", "keys")


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the period and value keys chosen from its first record."""
    return _stages(spark, data_dir).keys


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's period and value text under its series' keys."""
    return _stages(spark, data_dir).projected.select(
        "entity_code", "metric", "source", "pos", "period_raw", "value_raw")


def parsed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw period text and the month it names."""
    return _stages(spark, data_dir).parsed.select("source", "pos", "period_raw", "period")


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw value text and the number it holds."""
    return _stages(spark, data_dir).parsed.select("source", "pos", "value_raw", "value")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dropped because their period or value did not parse, with the reason."""
    return _stages(spark, data_dir).rejected


def first_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest valid record per entity, metric and month, with its source and position."""
    return _stages(spark, data_dir).deduped.select(*R.LONG_COLUMNS, "source", "pos")


def latest_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid value per entity, metric and month (publisher revisions accepted)."""
    return _stages(spark, data_dir, keep="last").long


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long rows of all metrics, full-row repeats kept once (L has none already)."""
    return _stages(spark, data_dir).long


def series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered series: files, records, rejected, duplicates, kept and usability.

    The audit table is written as well.
    """
    audit = cut_lineage(_stages(spark, data_dir).audit)
    write_table(audit, table_name(spark, AUDIT_TABLE))
    return audit


def publish(stages: CleanStages, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Write the audit, then L and W (each replaced in full); return both.

    What is returned does not read the stored tables, so it outlives their next rewrite.
    """
    write_table(stages.audit, table_name(spark, AUDIT_TABLE))
    write_table(stages.long, table_name(spark, LONG_TABLE))
    write_table(stages.wide, table_name(spark, WIDE_TABLE))
    return stages.long, stages.wide


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean job's core: write the audit and L, and return L."""
    stages = _stages(spark, data_dir)
    write_table(stages.audit, table_name(spark, AUDIT_TABLE))
    write_table(stages.long, table_name(spark, LONG_TABLE))
    return stages.long


def payments_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot L into W, write W and return it."""
    stages = _stages(spark, data_dir)
    write_table(stages.wide, table_name(spark, WIDE_TABLE))
    return stages.wide


def clean_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole clean job: land, scan, clean, pivot, publish; returns W's coverage per entity."""
    stages = _stages(spark, data_dir)
    land_raw(stages.tables.raw_snapshots, table_name(spark, ARCHIVE_TABLE))
    _, wide = publish(stages, spark)
    return R.coverage(wide)


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write L and W, replacing earlier contents, and report the rows written."""
    long, wide = publish(_stages(spark, data_dir), spark)
    return (long.select(F.lit(LONG_TABLE).alias("table_name"))
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
            .unionByName(wide.select(F.lit(WIDE_TABLE).alias("table_name"))
                         .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored W read back in entity and month order."""
    publish(_stages(spark, data_dir), spark)
    return read_table(spark, table_name(spark, WIDE_TABLE), keys=["entity_code"])


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the archive tables (registered as views by name), stating what the
# clean job's queries return; the tests compare the Spark plans with it.

ARCHIVE_TO_LONG_SQL = (Path(__file__).with_name("archive_to_long.sql")).read_text()


def after_clean_chain(tail: str) -> str:
    """Reference SQL: the archive-to-L-and-W chain followed by ``tail``."""
    return ARCHIVE_TO_LONG_SQL + tail


ARCHIVE_SQL = after_clean_chain("""
SELECT snapshot_id, source, request_name, dataset, path, params, fetched_at, landed_at, body
FROM archive
""")

SCANNED_REPLIES_SQL = after_clean_chain("""
SELECT source, snapshot_id, series_code, entity_code, metric, fetched_at, body FROM scan
""")

RECORD_COUNTS_SQL = after_clean_chain("""
SELECT source, snapshot_id, n_records FROM located
""")

RECORD_KEYS_SQL = after_clean_chain("""
SELECT source, pos,
       CASE WHEN json_type(rec) = 'OBJECT' THEN json_keys(rec) ELSE []::VARCHAR[] END AS keys
FROM records
""")

SERIES_KEYS_SQL = after_clean_chain("""
SELECT series_code, period_key, value_key FROM series_keys
""")

PROJECTED_FIELDS_SQL = after_clean_chain("""
SELECT entity_code, metric, source, pos, period_raw, value_raw FROM projected
""")

PARSED_PERIODS_SQL = after_clean_chain("""
SELECT source, pos, period_raw, period FROM parsed
""")

PARSED_NUMBERS_SQL = after_clean_chain("""
SELECT source, pos, value_raw, value FROM parsed
""")

REJECTED_RECORDS_SQL = after_clean_chain("""
SELECT entity_code, metric, source, pos, period_raw, value_raw,
       CASE WHEN period IS NULL AND value IS NULL THEN 'both'
            WHEN period IS NULL THEN 'period' ELSE 'value' END AS reason
FROM parsed WHERE period IS NULL OR value IS NULL
""")

FIRST_VALID_SQL = after_clean_chain("""
SELECT entity_code, metric, period, value, source, pos FROM kept
""")

LATEST_VALID_SQL = after_clean_chain("""
SELECT entity_code, metric, period, value FROM valid
QUALIFY row_number() OVER (PARTITION BY entity_code, metric, period
                           ORDER BY source DESC, pos DESC) = 1
""")

LONG_TABLE_SQL = after_clean_chain("""
SELECT entity_code, metric, period, value FROM long
""")

WIDE_TABLE_SQL = after_clean_chain("""
SELECT * FROM wide
""")

WIDE_IN_ORDER_SQL = after_clean_chain("""
SELECT * FROM wide ORDER BY entity_code, period
""")

COVERAGE_SQL = after_clean_chain("""
SELECT entity_code, min(period) AS first_month, max(period) AS last_month,
       count(*) AS n_months
FROM wide GROUP BY entity_code
""")

TABLE_COUNTS_SQL = after_clean_chain("""
SELECT 'observations_long' AS table_name, count(*) AS n_rows FROM long
UNION ALL
SELECT 'payments', count(*) FROM wide
""")

SERIES_AUDIT_SQL = after_clean_chain("""
, files AS (
    SELECT series_code, count(DISTINCT source) AS files,
           count(DISTINCT CASE WHEN n_records IS NULL THEN source END) AS empty_files
    FROM located GROUP BY series_code
), counts AS (
    SELECT series_code, count(*) AS records,
           count(*) FILTER (WHERE period IS NULL OR value IS NULL) AS rejected
    FROM parsed GROUP BY series_code
), kept_rows AS (
    SELECT series_code, count(*) AS kept FROM kept GROUP BY series_code
)
SELECT r.series_code,
       coalesce(f.files, 0) AS files, coalesce(f.empty_files, 0) AS empty_files,
       coalesce(c.records, 0) AS records, coalesce(c.rejected, 0) AS rejected,
       coalesce(c.records, 0) - coalesce(c.rejected, 0) - coalesce(k.kept, 0) AS duplicates,
       coalesce(k.kept, 0) AS kept, s.period_key, s.value_key,
       coalesce(f.files, 0) > 0 AND coalesce(f.empty_files, 0) = 0
           AND s.period_key IS NOT NULL AND s.value_key IS NOT NULL AS ok
FROM series_registry r
LEFT JOIN files f USING (series_code)
LEFT JOIN counts c USING (series_code)
LEFT JOIN kept_rows k USING (series_code)
LEFT JOIN series_keys s USING (series_code)
""")
