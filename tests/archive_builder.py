"""Small archive folders built by the tests (all codes, names and values made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

RAW_SCHEMA = ("snapshot_id bigint, source string, request_name string, dataset string, "
              "path string, params map<string,string>, fetched_at date, "
              "landed_at timestamp_ntz, status int, attempts int, body string, error string")

CATALOG = [
    ("cheque_volume", "cheque", "volume", "thousand transactions", 1e3, "incumbent"),
    ("cheque_value", "cheque", "value", "billion baht", 1e9, "incumbent"),
    ("mobile_volume", "mobile", "volume", "thousand transactions", 1e3, "challenger"),
    ("mobile_value", "mobile", "value", "billion baht", 1e9, "challenger"),
    ("card_volume", "card", "volume", "thousand transactions", 1e3, "other"),
    ("card_value", "card", "value", "billion baht", 1e9, "other"),
]


def reply(records, unit="billion baht") -> str:
    """An observation reply in the common shape."""
    return json.dumps({"result": {"series": [{"series_code": "x", "unit_eng": unit,
                                              "observations": records}]}})


def write_archive(spark: SparkSession, folder: str, raw_rows: list[tuple],
                  registry_rows: list[tuple], reporters_rows: list[tuple] | None = None) -> str:
    """Write the five archive tables into ``folder`` and return it."""
    spark.createDataFrame(raw_rows, RAW_SCHEMA).write.parquet(
        os.path.join(folder, "raw_snapshots.parquet"))
    spark.createDataFrame(
        registry_rows,
        "series_code string, prefix string, entity_code string, metric string, "
        "requested_from string, requested_to string, window_months int, "
        "added_at timestamp_ntz").write.parquet(os.path.join(folder, "series_registry.parquet"))
    spark.createDataFrame(
        reporters_rows or [], "entity_code string, name_th string, name_en string, "
        "region string, kind string, closed_on date, remarks string").write.parquet(
        os.path.join(folder, "reporters.parquet"))
    spark.createDataFrame(CATALOG, "metric string, channel string, measure string, "
                          "unit string, unit_factor double, role string").write.parquet(
        os.path.join(folder, "metric_catalog.parquet"))
    spark.createDataFrame([], "term_id bigint, request_name string, keyword string, "
                          "added_at timestamp_ntz").write.parquet(
        os.path.join(folder, "search_terms.parquet"))
    return folder


def landing(snapshot_id: int, request_name: str, day: str, body: str | None,
            status: int | None = 200, error: str | None = None, dataset: str = "cheque_value",
            landed: dt.datetime | None = None, params: dict | None = None) -> tuple:
    fetched = dt.date.fromisoformat(day)
    landed = landed or dt.datetime.combine(fetched, dt.time(6, 0))
    return (snapshot_id, f"{request_name}_{day}.json", request_name, dataset, "/observations/",
            params or {"series_code": "x"}, fetched, landed, status, 1, body, error)


def registry_row(code: str, prefix: str, entity: str, metric: str) -> tuple:
    return (code, prefix, entity, metric, "2014-01-01", None, None,
            dt.datetime(2025, 1, 1))
