"""Archive-health operators on small made-up archives with odd rows."""

from __future__ import annotations

import datetime as dt
import json

from periodica.functions.json_records import locate_replies
from periodica.operators import monitoring as M
from periodica.operators.records import detect_keys
from tests.archive_builder import RAW_SCHEMA, landing, reply


def rec(i):
    year, month = 2014 + i // 12, i % 12 + 1
    return {"period_start": f"{year}-{month:02d}", "value": str(i)}


def test_outcomes_and_repeats(spark):
    # Made-up fetch results: a copy landed twice, a non-JSON reply, no reply, an HTTP error.
    rows = [landing(1, "obs_a", "2026-07-01", reply([rec(0)])),
            landing(1, "obs_a", "2026-07-01", reply([rec(0)])),
            landing(2, "obs_b", "2026-07-01", None, status=200, error="non-JSON reply"),
            landing(3, "obs_b", "2026-07-01", None, status=None, error="timeout after 30 s"),
            landing(4, "obs_c", "2026-07-01", None, status=503, error="HTTP 503")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {(r["outcome"], r["n"]) for r in M.fetch_failures(raw).collect()}
    assert got == {("ok", 1), ("non_json", 1), ("no_reply", 1), ("http_503", 1)}
    dups = {r["source"]: r for r in M.duplicate_landings(raw).collect()}
    assert (dups["obs_a_2026-07-01.json"]["n_rows"], dups["obs_a_2026-07-01.json"]["n_ids"],
            dups["obs_a_2026-07-01.json"]["kept_id"]) == (2, 1, 1)
    assert dups["obs_b_2026-07-01.json"]["kept_id"] is None
    retries = {(r["succeeded"], r["n"]) for r in M.retry_profile(raw).collect()}
    assert retries == {(True, 1), (False, 3)}


def test_truncation_needs_a_full_reply_and_a_longer_range(spark):
    full = reply([rec(i) for i in range(120)])
    long_range = {"series_code": "s", "start_period": "2014-01-01", "end_period": "2026-12-31"}
    exact_range = {"series_code": "s", "start_period": "2014-01-01", "end_period": "2023-12-31"}
    rows = [("a.json", "s", json.dumps(long_range), full),
            ("b.json", "s", json.dumps(exact_range), full),
            ("c.json", "s", json.dumps(long_range), reply([rec(0)]))]
    df = spark.createDataFrame(rows, "source string, series_code string, p string, body string")
    df = df.selectExpr("source", "series_code", "from_json(p, 'map<string,string>') AS params",
                       "body")
    got = [(r["source"], r["n_records"], r["requested_months"])
           for r in M.truncated_replies(locate_replies(df)).collect()]
    assert got == [("a.json", 120, 156)]


def test_key_drift_flags_replies_with_other_field_names(spark):
    same = reply([{"period_start": "2020-01", "value": "1"}])
    other = json.dumps({"data": {"rows": [{"Period": "2020-02", "ObsValue": 2}]}})
    rows = [("s_2026-07-01.json", "s", same), ("s_2026-07-02.json", "s", other)]
    located = locate_replies(spark.createDataFrame(
        rows, "source string, series_code string, body string"))
    drift = M.key_drift(located, detect_keys(located)).collect()
    assert [(r["source"], r["period_key"], r["value_key"], r["n_records"]) for r in drift] == \
        [("s_2026-07-02.json", "period_start", "value", 1)]


def test_gaps_lie_strictly_inside_the_span(spark):
    rows = [("e", "m", dt.date(2020, 1, 1), 1.0), ("e", "m", dt.date(2020, 4, 1), 2.0),
            ("e", "m", dt.date(2020, 5, 1), 3.0), ("e", "n", dt.date(2020, 1, 1), 1.0)]
    long = spark.createDataFrame(rows, "entity_code string, metric string, period date, "
                                       "value double")
    gaps = sorted(r["missing_month"] for r in M.series_gaps(long).collect())
    assert gaps == [dt.date(2020, 2, 1), dt.date(2020, 3, 1)]


def test_revisions_report_first_and_last_values(spark):
    rows = [("e", "m", dt.date(2020, 1, 1), 1.0, "a_2026-07-01.json", 0),
            ("e", "m", dt.date(2020, 1, 1), 2.0, "a_2026-07-02.json", 0),
            ("e", "m", dt.date(2020, 1, 1), 1.0, "a_2026-07-03.json", 0),
            ("e", "m", dt.date(2020, 2, 1), 5.0, "a_2026-07-01.json", 1),
            ("e", "m", dt.date(2020, 2, 1), 5.0, "a_2026-07-02.json", 1)]
    valid = spark.createDataFrame(rows, "entity_code string, metric string, period date, "
                                        "value double, source string, pos int")
    got = [(r["period"], r["first_value"], r["last_value"], r["n_values"], r["n_sources"])
           for r in M.revision_log(valid).collect()]
    assert got == [(dt.date(2020, 1, 1), 1.0, 1.0, 2, 3)]
