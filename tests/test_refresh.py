"""Clean runs from JSON files and whole refresh runs on small made-up series."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from periodica.plans.ingest_job import page_series
from periodica.plans.refresh_job import catch_up, clean_files, refresh
from periodica.plans.workspace import table_name
from periodica.sources.fetch import http_transport
from periodica.sources.tables import SourceTables
from periodica.sources.landing import land_raw
from tests.archive_builder import RAW_SCHEMA, landing, registry_row, reply, write_archive

REGISTRY = [registry_row("s.a", "obs_cheque_value_a", "a", "cheque_value"),
            registry_row("s.b", "obs_cheque_value_b", "b", "cheque_value")]


def test_files_are_cleaned_by_name_and_others_ignored(spark, tmp_path):
    tables = SourceTables(spark, write_archive(spark, str(tmp_path / "tables"), [], REGISTRY))
    replies = tmp_path / "replies"
    replies.mkdir()
    old = json.loads(reply([{"period_start": "2020-01", "value": "1,000"}]))
    new = json.loads(reply([{"period_start": "2020-01", "value": "9"}, {"period_start": "2020-02", "value": "2"}]))
    for name, data in {"obs_cheque_value_a_2026-06-02": new, "obs_cheque_value_a_2026-06-01": old,
                       "obs_cheque_value_b_2026-06-01": "<html>ไม่พบ</html>",
                       "obs_unknown_2026-06-01": new}.items():
        envelope = {"fetched_at": name[-10:], "params": {}, "data": data}
        (replies / f"{name}.json").write_text(json.dumps(envelope, ensure_ascii=False, indent=2), "utf-8")
    found = sorted(tuple(row) for row in clean_files(tables, str(replies)).collect())
    assert found == [("a", "cheque_value", dt.date(2020, 1, 1), 1000.0),
                     ("a", "cheque_value", dt.date(2020, 2, 1), 2.0)]
    audit = {row.series_code: row for row in spark.table(table_name(spark, "load_audit")).collect()}
    assert audit["s.b"].empty_files == 1 and not audit["s.b"].ok


def monthly_service(request: dict, timeout: float) -> tuple[int, str]:
    """Publishes one value for each month asked for; knows no other requests."""
    if request["path"] != "/observations/":
        return 200, "{}"
    first, last = (int(request[c][:4]) * 12 + int(request[c][5:7]) - 1 for c in ("start_period", "end_period"))
    return 200, json.dumps({"observations": [
        {"period_start": f"{m // 12}-{m % 12 + 1:02d}", "value": str(m)} for m in range(first, last + 1)]})


def test_refresh_loses_no_month_over_windows_and_repeats_alike(spark, tmp_path):
    tables = SourceTables(spark, write_archive(spark, str(tmp_path / "tables"), [], REGISTRY))
    archive = table_name(spark, f"refresh_{uuid.uuid4().hex[:8]}")
    runs = [sorted(tuple(row) for row in refresh(tables, monthly_service, "2026-06-10", archive).collect())
            for _ in range(2)]
    assert runs[0] == runs[1]
    months = 12 * 12 + 6  # 2014-01 to 2026-06, more than one window holds
    assert len(runs[0]) == 2 * months
    assert {value - period.year * 12 - period.month + 1 for _, _, period, value in runs[0]} == {0}


def test_no_request_without_a_key(monkeypatch):
    monkeypatch.delenv("PERIODICA_API_KEY", raising=False)
    with pytest.raises(ValueError, match="PERIODICA_API_KEY"):
        http_transport("http://service.invalid")({"path": "/observations/"}, 1.0)


def test_a_run_without_a_key_stops_before_its_first_request(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("PERIODICA_API_KEY", raising=False)
    tables = SourceTables(spark, write_archive(spark, str(tmp_path / "tables"), [], REGISTRY))
    archive = table_name(spark, f"refresh_{uuid.uuid4().hex[:8]}")
    transport = http_transport("http://service.invalid")
    for run in (lambda: refresh(tables, transport, "2026-06-10", archive),
                lambda: page_series(tables, transport, "2026-06-10", archive)):
        with pytest.raises(ValueError, match="PERIODICA_API_KEY"):
            run()
    assert not spark.catalog.tableExists(archive)


def test_paged_windows_are_archived(spark, tmp_path):
    tables = SourceTables(spark, write_archive(spark, str(tmp_path / "tables"), [], REGISTRY))
    archive = table_name(spark, f"paged_{uuid.uuid4().hex[:8]}")

    def second_window_fails(request: dict, timeout: float) -> tuple[int, str]:
        failed = request["series_code"] == "s.b" and request["start_period"] == "2024-01-01"
        return (500, "") if failed else monthly_service(request, timeout)

    rows = page_series(tables, second_window_fails, "2026-06-10", archive, sleep=lambda seconds: None).collect()
    landed = {(r.source, r.body) for r in spark.table(archive).collect()}
    assert len(rows) == 4 and landed == {(r.source, r.body) for r in rows if r.error is None} and len(landed) == 3


def test_catching_up_requests_only_open_months(spark, tmp_path):
    registry = [(*REGISTRY[0][:5], "2025-03-31", 5, REGISTRY[0][7]), (*REGISTRY[1][:4], "2026-05-01", *REGISTRY[1][5:])]
    tables = SourceTables(spark, write_archive(spark, str(tmp_path / "tables"), [], registry))
    archive, asked = table_name(spark, f"late_{uuid.uuid4().hex[:8]}"), tmp_path / "asked"
    asked.mkdir()

    def recorded(request: dict, timeout: float) -> tuple[int, str]:
        (asked / request["request_name"]).write_text(f"{request['start_period']} {request['end_period']}")
        return monthly_service(request, timeout)

    def params(start):
        return {"series_code": "s.a", **({"start_period": start} if start else {})}

    old = [landing(1, "obs_cheque_value_a_p1", "2026-05-01", params=params("2014-01-01"), body=reply(
               [{"period_start": f"{2014 + k // 12}-{k % 12 + 1:02d}", "value": "1"} for k in range(120) if k != 50])),
           landing(2, "obs_cheque_value_a_p2", "2026-05-01", params=params("2024-11-01"), body=reply(
               [{"period_start": "2024-11", "value": "2"}, {"period_start": "2025-01", "value": "-"}])),
           landing(3, "obs_cheque_value_a_p3", "2026-05-01", params=params(None), body=reply(
               [{"period_start": "2024-02", "value": "3"}]))]      # without a start it answers this month alone
    land_raw(spark.createDataFrame(old, RAW_SCHEMA), archive)

    first = {(r.entity_code, r.period): (r.value, r.is_new) for r in catch_up(tables, recorded, "2026-06-10", archive).collect()}
    assert {file.name: file.read_text() for file in asked.iterdir()} == {
        "obs_cheque_value_a_p202401": "2024-01-01 2024-01-31", "obs_cheque_value_a_p202403": "2024-03-01 2024-07-31",
        "obs_cheque_value_a_p202408": "2024-08-01 2024-10-31",
        "obs_cheque_value_a_p202412": "2024-12-01 2025-03-31", "obs_cheque_value_b_p202605": "2026-05-01 2026-06-30"}
    assert len(first) == 119 + 15 + 2 and sum(new for _, new in first.values()) == 13 + 2
    assert first["a", dt.date(2024, 2, 1)] == (3.0, False) and first["a", dt.date(2024, 3, 1)] == (2024 * 12 + 2, True)
    assert ("a", dt.date(2018, 3, 1)) not in first      # answered without a value, so not asked again
    again = catch_up(tables, recorded, "2026-06-10", archive).collect()
    assert {(r.entity_code, r.period): r.value for r in again} == {key: value for key, (value, _) in first.items()}
    assert not any(r.is_new for r in again)
