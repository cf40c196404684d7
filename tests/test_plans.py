"""Physical plan properties that matter at scale."""

from __future__ import annotations

import pytest

from periodica.plans import analysis_job as analysis
from periodica.plans import clean_job as clean
from periodica.plans import monitor_job as monitor
from periodica.operators.records import dedup
from periodica.operators.sieve import sieve
from periodica.sources.landing import raw_landing
from periodica.sources.tables import SourceTables
from tests.frames import data_dir

KEYED = [analysis.yoy_growth, analysis.avg_ticket, analysis.rebased_index,
         analysis.first_lead_months, analysis.crossover_series, analysis.permanent_lead_month,
         analysis.regional_growth, clean.first_valid, clean.series_audit, monitor.revision_log,
         monitor.series_gaps, monitor.duplicate_landings]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", KEYED, ids=lambda q: q.__name__)
def test_keyed_paths_have_no_single_partition_or_cartesian_step(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_python_runs_only_in_the_record_search(spark):
    # Downstream of the checkpointed record search every stage is JVM-side.
    text = plan_text(analysis.yoy_growth(spark, data_dir("sf0.001")))
    for python_stage in ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython"):
        assert python_stage not in text


def test_first_valid_reduces_before_the_shuffle(spark):
    stages = clean.clean_stages(SourceTables(spark, data_dir("sf0.001")))
    text = plan_text(dedup(stages.valid))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_archive_scan_prunes_columns(spark):
    df = monitor.fetch_failures(spark, data_dir("sf0.001"))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in line]
    assert scan and all("body" not in line for line in scan)


def test_latest_landing_reduces_before_the_shuffle(spark):
    # A file name landed many times (a request polled all day) is cut to one row per
    # map partition before its rows move.
    archive = raw_landing(SourceTables(spark, data_dir("sf0.001")).raw_snapshots)
    text = plan_text(archive)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_registry_join_is_broadcast_when_small(spark):
    scanned = clean.scan_replies(spark, data_dir("sf0.001"))
    text = plan_text(scanned)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_replies_landed_once_are_not_shuffled(spark):
    """The branch of file names landed once has neither a window nor a shuffled join."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        archive = raw_landing(SourceTables(spark, data_dir("sf0.001")).raw_snapshots)
        lines = archive._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    union = next(k for k, line in enumerate(lines) if line.lstrip(" +-:").startswith("Union"))
    depth = lines[union].index("Union")
    once = [line for line in lines[union + 1:] if line[depth:depth + 1] == ":"]
    assert any("BroadcastHashJoin" in line for line in once)
    assert not any("Window" in line or "SortMergeJoin" in line for line in once)


def test_sieve_splits_by_keys(spark):
    rows = spark.range(-20_000, 20_000).union(spark.sql("SELECT CAST(NULL AS long)"))
    wanted = spark.range(-300, 300).union(spark.sql("SELECT CAST(NULL AS long)"))
    passed = {row["id"] for row in sieve(rows, wanted, "id").collect()}
    others = {row["id"] for row in sieve(rows, wanted, "id", "left_anti").collect()}
    assert {None, *range(-300, 300)} <= passed and len(passed) < 611
    assert not passed & others and len(passed) + len(others) == 40_001
    assert sieve(rows, wanted.limit(0), "id").count() == 0
