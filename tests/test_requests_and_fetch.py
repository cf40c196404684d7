"""Request planning, the retry policy with an injected transport, and landing."""

from __future__ import annotations

import datetime as dt
import sys
import uuid

import pandas as pd
from pyspark import cloudpickle

from periodica.sources.fetch import REQUESTS_AT_ONCE, TransportError, _fetch_partitions, fetch_json, fetch_one
from periodica.sources.landing import land_raw
from periodica.sources.requests import pending_requests, request_plan

# The made-up transports below run inside Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_windows_of_at_most_the_cap(spark):
    registry = spark.createDataFrame(
        [("s1", "obs_a", "2014-01-01", "2026-06-30", None),
         ("s2", "obs_b", "2024-01-01", None, 12)],
        "series_code string, prefix string, requested_from string, requested_to string, "
        "window_months int")
    terms = spark.createDataFrame([("search_00", " Mobile Banking ")],
                                  "request_name string, keyword string")
    plan = {r["request_name"]: r for r in request_plan(registry, terms, "2025-03-15").collect()}
    assert (plan["obs_a_p1"]["start_period"], plan["obs_a_p1"]["end_period"]) == \
        ("2014-01-01", "2023-12-31")
    assert (plan["obs_a_p2"]["start_period"], plan["obs_a_p2"]["end_period"]) == \
        ("2024-01-01", "2026-06-30")
    assert (plan["obs_b_p1"]["end_period"], plan["obs_b_p2"]["end_period"]) == \
        ("2024-12-31", "2025-03-15")
    assert plan["search_00"]["keyword"] == " Mobile Banking "
    assert plan["series_catalog"]["path"] == "/categorylist/category_list/"


def test_zero_padded_window_numbers(spark):
    registry = spark.createDataFrame([("s", "obs_c", "2014-01-01", "2024-12-31", 12)],
                                     "series_code string, prefix string, requested_from string, "
                                     "requested_to string, window_months int")
    terms = spark.createDataFrame([], "request_name string, keyword string")
    names = sorted(r["request_name"] for r in request_plan(registry, terms, "2025-01-01")
                   .where("path = '/observations/'").collect())
    assert names[0] == "obs_c_p01" and names[-1] == "obs_c_p11" and len(names) == 11


class Scripted:
    """A transport that plays back a script of outcomes (made-up replies)."""

    def __init__(self, *outcomes):
        self.outcomes = list(outcomes)

    def __call__(self, request, timeout):
        outcome = self.outcomes.pop(0)
        if outcome is TransportError:
            raise TransportError("timed out")
        return outcome


def test_retries_until_json():
    status, attempts, body, error = fetch_one(
        {"path": "/observations/", "params": {}},
        Scripted(TransportError, (503, "busy"), (200, '{"ok": 1}')), sleep=lambda s: None)
    assert (status, attempts, body, error) == (200, 3, '{"ok": 1}', None)


def test_gives_up_after_three_http_errors():
    status, attempts, body, error = fetch_one(
        {"path": "/x/", "params": {}}, Scripted(*[(401, "denied")] * 3), sleep=lambda s: None)
    assert (status, attempts, body) == (401, 3, None) and "after 3 attempts" in error


def test_html_reply_fails_at_once_with_excerpt():
    html = "<html>" + "x" * 2000 + "</html>"
    status, attempts, body, error = fetch_one(
        {"path": "/observations/", "params": {"series_code": "s"}},
        Scripted((200, html)), sleep=lambda s: None)
    assert (status, attempts, body) == (200, 1, None)
    assert "series_code=s" in error and error.endswith("x" * 10) and len(error) < 700


def test_fetch_on_executors_and_land_twice(spark):
    plan = spark.createDataFrame(
        [("search_01", "/search-series/", None, "ชำระผ่านมือถือ", None, None, None)],
        "request_name string, path string, series_code string, keyword string, "
        "start_period string, end_period string, sort_by string")
    fetched = fetch_json(plan, _echo, parallelism=2, sleep=_no_wait)
    row = fetched.first()
    assert row["status"] == 200 and row["params"]["keyword"] == "ชำระผ่านมือถือ"
    table = f"landing_{uuid.uuid4().hex[:8]}"
    base = dict(snapshot_id=1, source="search_01_2026-07-01.json", request_name="search_01",
                dataset="search", path="/search-series/", params={"keyword": "ชำระผ่านมือถือ"},
                fetched_at=dt.date(2026, 7, 1), landed_at=dt.datetime(2026, 7, 1, 6),
                status=200, attempts=1, body="{}", error=None)
    schema = ("snapshot_id bigint, source string, request_name string, dataset string, "
              "path string, params map<string,string>, fetched_at date, "
              "landed_at timestamp_ntz, status int, attempts int, body string, error string")
    first = spark.createDataFrame([tuple(base.values())], schema)
    land_raw(first, table)
    land_raw(first, table)  # same-day rerun replaces its partition
    later = dict(base, snapshot_id=2, source="search_01_2026-07-02.json",
                 fetched_at=dt.date(2026, 7, 2))
    land_raw(spark.createDataFrame([tuple(later.values())], schema), table)
    stored = spark.table(table).collect()
    assert sorted(r["snapshot_id"] for r in stored) == [1, 2]
    assert all(r["params"]["keyword"] == "ชำระผ่านมือถือ" for r in stored)


def test_pending_requests_ignore_failures_and_other_days(spark):
    plan = spark.createDataFrame([("a", "/x/"), ("b", "/x/"), ("c", "/x/")],
                                 "request_name string, path string")
    for c in ("series_code", "keyword", "start_period", "end_period", "sort_by"):
        plan = plan.withColumn(c, plan["path"].substr(0, 0).cast("string"))
    raw = spark.createDataFrame(
        [("a", dt.date(2026, 7, 1), 200, None, "{}"), ("b", dt.date(2026, 7, 1), 503, "x", None),
         ("c", dt.date(2026, 6, 30), 200, None, "{}")],
        "request_name string, fetched_at date, status int, error string, body string")
    left = sorted(r["request_name"] for r in pending_requests(plan, raw, "2026-07-01").collect())
    assert left == ["b", "c"]


def _echo(request, timeout):
    return 200, '{"echo": true}'


def _no_wait(seconds):
    return None


def test_replies_are_passed_on_in_pieces():
    asked = pd.DataFrame({"path": [f"/{n}" for n in range(2 * REQUESTS_AT_ONCE + 1)]})
    frames = list(_fetch_partitions(iter([asked]), lambda request, timeout: (200, f'"{request["path"]}"'), 1, 1.0, None))
    assert [len(frame) for frame in frames] == [REQUESTS_AT_ONCE, REQUESTS_AT_ONCE, 1]
    assert [body for frame in frames for body in frame["body"]] == [f'"{path}"' for path in asked["path"]]
