"""Analyses, roll-ups, archive checks and stored tables on small rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt
import re
import uuid

import pytest
from pyspark.sql import functions as F

from periodica.operators import analytics as A
from periodica.operators import monitoring as M
from periodica.operators import records as R
from periodica.operators import regional as G
from periodica.plans.workspace import table_name
from periodica.sources.landing import one_per_source
from periodica.sources.scan import orphan_snapshots
from periodica.sources.tables import read_table, write_table
from tests.archive_builder import CATALOG, RAW_SCHEMA, landing, registry_row

WIDE = "entity_code string, period date, cheque_volume double, cheque_value double, mobile_volume double, mobile_value double"
LONG = "entity_code string, metric string, period date, value double"
JAN, FEB, MAR = (dt.date(2020, k, 1) for k in (1, 2, 3))


def rows_of(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def year(entity, number, *values, months=12):
    return [(entity, dt.date(number, k, 1), *values) for k in range(1, months + 1)]


# ---------------------------------------------------------------- one entity


def test_complete_years_count_rows_whatever_their_nulls(spark):
    wide = spark.createDataFrame(year("a", 2020, 1.0, None, None, None) + year("a", 2021, 2.0, 1.0, 0.0, 1.0, months=11)
                                 + year("a", 2022, 3.0, 1.0, 0.0, 1.0), WIDE)
    annual = A.annual_rollup(wide, ["cheque_volume", "cheque_value"])
    assert rows_of(A.complete_years(annual)) == [("a", 2020, 12, 12.0, None), ("a", 2022, 12, 36.0, 12.0)]
    volumes = A.annual_rollup(wide, ["cheque_volume", "mobile_volume"])
    assert rows_of(A.growth_complete_years(volumes)) == [("a", 2020, 12.0, None, None, None), ("a", 2022, 36.0, 200.0, 0.0, None)]


def test_base_month_is_the_first_with_both_volumes(spark):
    wide = spark.createDataFrame([("a", JAN, 5.0, 1.0, None, 1.0), ("a", MAR, 7.0, None, 9.0, None), ("a", FEB, 0.0, None, 2.0, None),
                                  ("b", JAN, None, 1.0, 1.0, 1.0)], WIDE)
    common = A.common_periods(wide, ["cheque_volume", "mobile_volume"])
    assert rows_of(A.base_period(common, ["cheque_volume", "mobile_volume"])) == [("a", FEB, 0.0, 2.0)]
    index = A.rebased_index(common, ["cheque_volume", "mobile_volume"], ["c", "m"])
    assert rows_of(index) == [("a", FEB, None, 100.0), ("a", MAR, None, 450.0)]    # a base of 0 has no index


def test_share_ratio_and_earliest_crossovers(spark):
    wide = spark.createDataFrame([("a", JAN, 1.0, 3.0, 1.0, 1.0), ("a", FEB, 1.0, 0.0, 1.0, 0.0), ("a", MAR, 1.0, None, 1.0, 1.0)], WIDE)
    assert rows_of(A.challenger_share(wide)) == [("a", JAN, 0.25), ("a", FEB, None)]
    years = spark.createDataFrame(year("a", 2020, 1.0, 3.0, 2.0, 1.0) + year("b", 2020, 1.0, 3.0, 2.0, 0.0)
                                  + year("c", 2020, 1.0, 3.0, 2.0, 1.0, months=11), WIDE)
    assert rows_of(A.ticket_ratio(A.ticket_trend(years))) == [("a", 2020, 6.0), ("b", 2020, None)]
    points = spark.createDataFrame([("c", JAN), ("b", FEB), ("a", FEB), ("natl", JAN), ("d", MAR)], "entity_code string, crossover_month date")
    assert rows_of(A.earliest_crossovers(points, n=3)) == [(1, "c", JAN), (2, "a", FEB), (3, "b", FEB)]


def test_decline_rate_of_an_exact_trend(spark):
    halves = [("a", "cheque_volume", dt.date(2015 + k // 12, k % 12 + 1, 1), 2.0**(-k / 12)) for k in range(24) if k != 5]
    few = [("b", "cheque_volume", dt.date(2015, k, 1), 1.0) for k in range(1, 12)] + [("b", "cheque_volume", dt.date(2016, 1, 1), 0.0)]
    found = A.decline_rate_fit(spark.createDataFrame(halves + few, LONG)).collect()
    assert [(r.entity_code, r.n_months) for r in found] == [("a", 23)]
    assert found[0].annual_change_pct == pytest.approx(-50)


def test_coverage_and_stacked_frames(spark):
    wide = spark.createDataFrame([("a", MAR, None, None, None, None), ("a", JAN, 1.0, None, None, None), ("b", FEB, 1.0, None, None, None)], WIDE)
    assert rows_of(R.coverage(wide)) == [("a", JAN, MAR, 2), ("b", FEB, FEB, 1)]
    one = spark.createDataFrame([("a", "m", JAN, 1.0), ("a", "m", JAN, 1.0), ("a", "m", FEB, 1.0)], LONG)
    two = spark.createDataFrame([("a", "m", JAN, 2.0), ("a", "m", FEB, 1.0)], LONG).withColumn("other", F.lit(1))
    assert rows_of(R.union_series([one, two])) == [("a", "m", JAN, 1.0), ("a", "m", JAN, 2.0), ("a", "m", FEB, 1.0)]


# ---------------------------------------------------------------- regions and kinds


@pytest.fixture(scope="module")
def reporters(spark):
    return spark.createDataFrame([("a", " North", "bank"), ("b", "NORTH ", "bank"), ("c", None, "other")],
                                 "entity_code string, region string, kind string")


def test_regions_are_summed_whatever_their_spelling(spark, reporters):
    long = spark.createDataFrame(
        [("a", "cheque_volume", JAN, 1.0), ("b", "cheque_volume", JAN, 2.0), ("b", "cheque_volume", dt.date(2021, 1, 1), 6.0),
         ("c", "cheque_volume", JAN, 4.0), ("unknown", "mobile_volume", JAN, 8.0), ("natl", "cheque_volume", JAN, 99.0)], LONG)
    rollup = G.regional_rollup(long, reporters)
    assert rows_of(rollup) == [("north", "cheque_volume", JAN, 3.0, 2), ("north", "cheque_volume", dt.date(2021, 1, 1), 6.0, 1),
                               (None, "cheque_volume", JAN, 4.0, 1), (None, "mobile_volume", JAN, 8.0, 1)]
    assert rows_of(G.regional_growth(rollup)) == [("north", 2020, 3.0, None, None, None), ("north", 2021, 6.0, 100.0, None, None),
                                                  (None, 2020, 4.0, None, 8.0, None)]


def test_reporters_ahead_by_region(spark, reporters):
    flags = spark.createDataFrame([("a", JAN, 1.0, 2.0, True), ("b", JAN, 2.0, 2.0, False), ("c", JAN, 1.0, 2.0, True),
                                   ("natl", JAN, 1.0, 2.0, True)],
                                  "entity_code string, period date, cheque_value double, mobile_value double, mobile_ahead boolean")
    assert rows_of(G.crossover_by_region(flags, reporters)) == [("north", JAN, 2, 1, 0.5), (None, JAN, 1, 1, 1.0)]


def test_channel_mix_and_its_shares(spark, reporters):
    catalog = spark.createDataFrame(CATALOG, "metric string, channel string, measure string, unit string, unit_factor double, role string")
    long = spark.createDataFrame(
        [("a", "cheque_value", JAN, 1.0), ("a", "cheque_value", FEB, 1.0), ("b", "mobile_value", JAN, 6.0), ("b", "mobile_volume", JAN, 50.0),
         ("c", "card_value", JAN, 0.0)], LONG)
    mix = G.channel_mix_by_kind(long, catalog, reporters)
    assert rows_of(mix) == [("bank", "cheque", 2020, 2.0, 1), ("bank", "mobile", 2020, 6.0, 1), ("other", "card", 2020, 0.0, 1)]
    assert rows_of(G.channel_mix_share(mix)) == [("bank", "cheque", 2020, 0.25), ("bank", "mobile", 2020, 0.75), ("other", "card", 2020, None)]


# ---------------------------------------------------------------- archive


def test_orphans_match_no_prefix(spark):
    names = ["obs_a", "obs_a_p12", "obs_a_px", "obs_ab", "obs_b_p1"]
    archive = spark.createDataFrame([landing(k, name, "2026-06-01", "{}") for k, name in enumerate(names)], RAW_SCHEMA)
    registry = spark.createDataFrame([registry_row("s.a", "obs_a", "a", "m"), registry_row("s.b", "obs_b_p1", "b", "m")],
                                     "series_code string, prefix string, entity_code string, metric string, "
                                     "requested_from string, requested_to string, window_months int, added_at timestamp_ntz")
    assert rows_of(orphan_snapshots(archive, registry), "request_name") == [("obs_a_px",), ("obs_ab",)]


def test_series_health(spark):
    located = spark.createDataFrame(
        [("s1", "f1", JAN, "cheque_value", "Billion Baht\n"), ("s1", "f2", MAR, "cheque_value", "million baht"),
         ("s1", "f3", FEB, "cheque_value", "million baht"), ("s2", "f4", JAN, "unlisted", "baht"), ("s2", "f5", JAN, "cheque_value", None)],
        "series_code string, source string, fetched_at date, metric string, reply_unit string")
    kept = spark.createDataFrame([("s1", FEB), ("s1", JAN)], "series_code string, period date")
    catalog = spark.createDataFrame(CATALOG, "metric string, channel string, measure string, unit string, unit_factor double, role string")
    assert rows_of(M.snapshot_freshness(located, kept)) == [("s1", MAR, 3, FEB), ("s2", JAN, 2, None)]
    assert rows_of(M.unit_mismatch(located, catalog)) == [("s1", "million baht", "cheque_value", "billion baht", 2),
                                                          ("s2", "baht", "unlisted", None, 1)]
    registry = spark.createDataFrame([("s1", "a", "m"), ("s2", "b", "m"), ("s3", "c", "m")], "series_code string, entity_code string, metric string")
    assert rows_of(M.missing_series(registry, located, kept)) == [("s2", "b", "m", 2), ("s3", "c", "m", 0)]


def test_replies_of_names_landed_once_stay_where_they_are(spark, tmp_path):
    rows = [landing(1, "obs_a", "2026-06-01", "old"), landing(2, "obs_a", "2026-06-01", "new", landed=dt.datetime(2026, 6, 2)),
            landing(3, "obs_b", "2026-06-01", "only")]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(str(tmp_path / "raw"))
    replies = one_per_source(spark.read.parquet(str(tmp_path / "raw")))
    assert rows_of(replies, "body") == [("new",), ("only",)]
    plan = replies._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = [columns for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan) if "body" in columns]
    assert len(moved) == 1      # that of the repeated names


def test_a_stored_table_is_replaced_and_read_in_order(spark):
    name = table_name(spark, f"stored_{uuid.uuid4().hex[:8]}")
    write_table(spark.createDataFrame([("x", JAN, 1.0)], "entity_code string, period date, v double"), name)
    write_table(spark.createDataFrame([("b", JAN, None), ("a", MAR, 0.0), ("a", FEB, -1.0)], "entity_code string, period date, v double"), name)
    spark.catalog.refreshTable(name)
    assert [tuple(r) for r in read_table(spark, name, ["entity_code"]).collect()] == [("a", FEB, -1.0), ("a", MAR, 0.0), ("b", JAN, None)]
