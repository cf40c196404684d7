"""Envelope files read into the archive shape and cleaned like the archive table."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from periodica.functions.json_records import locate_replies
from periodica.operators import records as R
from periodica.sources.landing import raw_landing
from periodica.sources.scan import raw_scan
from periodica.sources.snapshot_files import read_snapshot_files


def write_envelope(folder, name, day, params, data):
    # Made-up archived reply, indented over many lines with Thai text kept as is.
    with open(os.path.join(folder, f"{name}_{day}.json"), "w", encoding="utf-8") as out:
        json.dump({"fetched_at": day, "params": params, "data": data}, out,
                  ensure_ascii=False, indent=2)


def test_envelopes_become_archive_rows_and_clean(spark):
    folder = tempfile.mkdtemp(prefix="envelopes-")
    obs = {"result": {"series": [{"last_update_date": "2026-06-30", "observations": [
        {"period_start": "2020-01", "value": "1,234.50"},
        {"period_start": "2020-02", "value": ""}]}]}}
    later = {"result": {"series": [{"observations": [
        {"period_start": "2020-01", "value": "9"}, {"period_start": "2020-02", "value": "7"}]}]}}
    write_envelope(folder, "obs_cheque_value_e_p1", "2026-07-01",
                   {"series_code": "S1", "start_period": "2020-01-01"}, obs)
    write_envelope(folder, "obs_cheque_value_e_p1", "2026-07-02",
                   {"series_code": "S1", "start_period": "2020-01-01"}, later)
    write_envelope(folder, "search_promptpay", "2026-07-01", {"keyword": "พร้อมเพย์"},
                   {"result": {"series": []}})
    registry = spark.createDataFrame(
        [("S1", "obs_cheque_value_e", "e", "cheque_value")],
        "series_code string, prefix string, entity_code string, metric string")
    raw = read_snapshot_files(spark, folder, registry=registry)
    rows = {r["source"]: r for r in raw.collect()}
    assert len(rows) == 3
    search = rows["search_promptpay_2026-07-01.json"]
    assert search["params"]["keyword"] == "พร้อมเพย์" and search["dataset"] == "search"
    first = rows["obs_cheque_value_e_p1_2026-07-01.json"]
    assert (first["request_name"], first["fetched_at"], first["dataset"], first["path"]) == \
        ("obs_cheque_value_e_p1", dt.date(2026, 7, 1), "cheque_value", "/observations/")

    located = locate_replies(raw_scan(raw_landing(raw), registry))
    keys = R.detect_keys(located)
    long = R.dedup(R.valid_records(R.parse_records(R.project_metric(located, keys))))
    got = {(r["period"], r["value"]) for r in long.select("period", "value").collect()}
    assert got == {(dt.date(2020, 1, 1), 1234.5), (dt.date(2020, 2, 1), 7.0)}
    assert raw.where(F.col("status") != 200).count() == 0
