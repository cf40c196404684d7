"""The record search over replies of unknown shape, and key detection from the first record."""

from __future__ import annotations

import json

import pyarrow as pa

from periodica.functions.json_records import (TEXT_AT_ONCE, _locate_batches, find_record_list, locate_at_path,
                                              locate_body, locate_replies)
from periodica.operators.records import detect_keys

R = {"period_start": "2020-01", "value": "1"}
R2 = {"period_start": "2020-02", "value": "2"}


def search(doc):
    return find_record_list(json.loads(json.dumps(doc)))


def test_observations_under_series():
    doc = {"result": {"series": [{"last_update_date": "x", "observations": [R]}]}}
    assert search(doc) == [R]


def test_first_non_empty_series_wins():
    assert search({"series": [{"observations": [R]}, {"observations": [R2]}]}) == [R]
    assert search({"series": [{"observations": []}, {"observations": [R2]}]}) == [R2]


def test_list_with_period_key_is_taken():
    rows = [{"Period": "2020-01", "ObsValue": 1}]
    assert search({"rows": rows}) == rows


def test_list_test_runs_before_descent():
    doc = {"series": [{"start_period": "2020-01", "observations": [R]}]}
    assert search(doc) == doc["series"]


def test_empty_observations_closes_the_object():
    assert search({"observations": [], "rows": [R]}) is None


def test_only_first_element_decides_a_list():
    assert search({"rows": [{"note": "x"}, R]}) is None


def test_numbers_keep_their_text_and_bad_json_is_not_found():
    n, records, unit = locate_body('{"data":{"rows":[{"Period":"2020-01","ObsValue":1.50}]}}')
    assert n == 1 and records[0]["v"] == ["2020-01", "1.50"]
    assert locate_body("<html>oops</html>") == (None, None, None)


def test_reply_unit_from_object_holding_observations():
    body = json.dumps({"result": {"series": [{"unit_eng": "billion baht",
                                              "observations": [R]}]}})
    assert locate_body(body)[2] == "billion baht"


def test_detect_keys_in_document_order(spark):
    replies = [
        ("a_2026-01-02.json", "s1", json.dumps({"rows": [{"period_start": "2020-01",
                                                          "period_end": "2020-02",
                                                          "value": 1}]})),
        ("a_2026-01-01.json", "s2", json.dumps({"rows": [{"Period": "2020-01",
                                                          "ObsValue": 1}]})),
        ("b_2026-01-01.json", "s2", json.dumps({"rows": [{"period": "x", "val": 1}]})),
        ("c_2026-01-01.json", "s3", json.dumps({"series": [{"start_period": "2020-01",
                                                            "observations": [R]}]})),
    ]
    df = spark.createDataFrame(replies, "source string, series_code string, body string")
    keys = {r["series_code"]: (r["period_key"], r["value_key"])
            for r in detect_keys(locate_replies(df)).collect()}
    assert keys == {"s1": ("period_start", "value"), "s2": ("Period", "ObsValue"),
                    "s3": ("start_period", None)}


def test_known_path_matches_the_search(spark):
    # Made-up replies of the common layout, plus an empty list and a non-JSON body.
    def body(records):
        return json.dumps({"result": {"series": [{"unit_eng": "billion baht",
                                                  "observations": records}]}})
    replies = [("a.json", "s", body([R, R2, {"period_start": "2020-03", "value": None}])),
               ("b.json", "s", body([])),
               ("c.json", "s", "<html>unavailable</html>")]
    df = spark.createDataFrame(replies, "source string, series_code string, body string")
    searched = {r["source"]: r for r in locate_replies(df).collect()}
    direct = {r["source"]: r for r in locate_at_path(
        df, "$.result.series[0].observations", "$.result.series[0].unit_eng").collect()}
    for source in searched:
        a, b = searched[source], direct[source]
        assert a["n_records"] == b["n_records"]
        assert [tuple(map(tuple, (r["k"], r["v"]))) for r in (a["records"] or [])] == \
            [tuple(map(tuple, (r["k"], r["v"]))) for r in (b["records"] or [])]
    assert direct["a.json"]["reply_unit"] == "billion baht"


def test_a_large_batch_is_searched_in_pieces():
    reply = json.dumps({"observations": [R], "note": "x" * (TEXT_AT_ONCE // 4)})
    bodies = [reply, None, reply, reply, reply, "x" * (2 * TEXT_AT_ONCE), reply, "{}"]
    batch = pa.RecordBatch.from_pydict({"n": list(range(8)), "body": bodies})
    pieces = list(_locate_batches(iter([batch, batch.slice(0, 0)]), ["n"], "body"))
    assert [piece["n"].to_pylist() for piece in pieces] == [[0, 1, 2, 3], [4], [5], [6, 7], []]
    assert [n for piece in pieces for n in piece["n_records"].to_pylist()] == [1, None, 1, 1, 1, None, 1, None]
