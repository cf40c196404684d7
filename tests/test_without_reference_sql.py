"""Queries without reference SQL, checked against brute-force versions or round trips."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from periodica.plans import analysis_job as analysis
from periodica.plans import monitor_job as monitor
from tests.frames import data_dir, normalise

SCALE = "sf0.01"


def archive_rows(folder):
    """The archive rule in plain Python: successful replies, latest landing per file name."""
    table = pq.read_table(f"{folder}/raw_snapshots.parquet").to_pylist()
    best = {}
    for r in table:
        if r["status"] == 200 and r["error"] is None and r["body"] is not None:
            key = (r["landed_at"], r["snapshot_id"])
            if r["source"] not in best or key > best[r["source"]][0]:
                best[r["source"]] = (key, r)
    return [r for _, r in best.values()]


def test_approx_distinct_series_within_bounds(spark):
    folder = data_dir(SCALE)
    exact = defaultdict(set)
    for r in pq.read_table(f"{folder}/raw_snapshots.parquet").to_pylist():
        if r["path"] == "/observations/" and r["status"] == 200 and r["error"] is None:
            exact[r["fetched_at"]].add(dict(r["params"]).get("series_code"))
    got = {r["fetched_at"]: r["n_series"]
           for r in monitor.approx_distinct_series_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, codes in exact.items():
        n = len({c for c in codes if c is not None})
        assert abs(got[day] - n) <= 0.15 * n


def test_approx_quantiles_rank_error(spark):
    folder = data_dir(SCALE)
    tickets = analysis.avg_ticket(spark, folder).where(
        F.col("mobile_avg_baht").isNotNull() & (F.col("entity_code") != "natl"))
    by_year = defaultdict(list)
    for r in tickets.collect():
        by_year[r["yr"]].append(r["mobile_avg_baht"])
    for r in analysis.approx_ticket_quantiles(spark, folder).collect():
        values = sorted(by_year[r["yr"]])
        n = len(values)
        assert r["n_entities"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, v in enumerate(values) if v == got]
            target = q * (n - 1)
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)


def test_search_hits_match_a_plain_parse(spark):
    folder = data_dir(SCALE)
    expected = []
    for r in archive_rows(folder):
        if r["dataset"] == "search":
            hits = (json.loads(r["body"]).get("result") or {}).get("series") or []
            for h in hits:
                expected.append((r["source"], h.get("series_code"), h.get("series_name_eng")))
    got = [(r["source"], r["series_code"], r["series_name_eng"])
           for r in monitor.search_hits(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_catalogue_changes_match_a_plain_parse(spark):
    folder = data_dir(SCALE)
    per_day = defaultdict(set)
    for r in archive_rows(folder):
        if r["dataset"] == "catalogue":
            for c in json.loads(r["body"])["result"]["category_list"]:
                per_day[r["fetched_at"]].add(c["category_code"])
    days = sorted(per_day)
    expected = set()
    for i, day in enumerate(days):
        before = per_day[days[i - 1]] if i else set()
        for code in per_day[day]:
            expected.add((day, code, "kept" if code in before else "added"))
        for code in before - per_day[day]:
            expected.add((day, code, "dropped"))
    got = {(r["fetched_at"], r["category_code"], r["change"])
           for r in monitor.catalogue_categories(spark, folder).collect()}
    assert got == expected


def test_analysis_run_is_the_four_analyses(spark):
    folder = data_dir(SCALE)
    run = analysis.analysis_run(spark, folder)
    growth = analysis.yoy_growth(spark, folder)
    part = run.where("analysis = 'growth'").select("entity_code", "yr", "cheque", "mobile")
    assert normalise(part.collect()) == normalise(
        growth.select("entity_code", "yr", "cheque_yoy_pct", "mobile_yoy_pct").collect())
    leads = run.where("analysis = 'lead'").select("entity_code", "period", "cheque", "mobile")
    assert normalise(leads.collect()) == normalise(
        analysis.first_lead_months(spark, folder).collect())
    assert run.where("analysis = 'index'").count() == \
        analysis.rebased_index(spark, folder).count()
    assert run.where("analysis = 'ticket'").count() == analysis.avg_ticket(spark, folder).count()


def test_charts_run_is_the_two_chart_datasets(spark):
    folder = data_dir(SCALE)
    run = analysis.charts_run(spark, folder)
    series = run.where("chart = 'crossover'").select(
        "entity_code", "period", "cheque", "mobile", "is_crossover")
    assert normalise(series.collect()) == normalise(
        analysis.crossover_series(spark, folder).collect())
    trend = run.where("chart = 'ticket'").select("entity_code", "yr", "cheque", "mobile")
    assert normalise(trend.collect()) == normalise(analysis.ticket_trend(spark, folder).collect())
