"""Bursts and silences from a stream of made-up landings that come in any order."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from periodica.plans.workspace import table_name
from periodica.session import checkpoint_dir
from periodica.streaming.landing import publish_complete, read_landings
from periodica.streaming.sessions import fetch_bursts, watch_silences
from tests.archive_builder import RAW_SCHEMA, landing, registry_row

START = dt.datetime(2026, 1, 1)


def at(days: float = 0, hours: float = 0, micros: int = 0) -> dt.datetime:
    return START + dt.timedelta(days=days, hours=hours, microseconds=micros)


@pytest.fixture
def stream(spark, tmp_path):
    """Lands batches of rows as files of their own, and reads what has landed as a stream."""
    schema = spark.createDataFrame([], RAW_SCHEMA).schema

    def read(*batches):
        for rows in batches:
            made = [landing(n, name, "2026-01-01", "{}" if status == 200 else None, status, landed=landed)
                    for n, name, landed, status in rows]
            spark.createDataFrame(made, RAW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"batch{uuid.uuid4().hex}"))
        return read_landings(spark, str(tmp_path / "batch*"), schema)

    return read


def finish(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def new_checkpoint(spark) -> str:
    return os.path.join(checkpoint_dir(spark), uuid.uuid4().hex)


def test_late_rows_join_and_link_bursts(spark, stream):
    target = table_name(spark, f"bursts_{uuid.uuid4().hex[:8]}")
    rows = stream([(1, "a", at(), 200), (2, "a", at(hours=12), 500), (5, "b", at(), 200)],
                  [(1, "a", at(), 200), (4, "b", at(hours=6, micros=1), 200)],
                  [(3, "a", at(hours=6), None)])      # six hours from both neighbours, so it links them
    finish(publish_complete(fetch_bursts(rows), target, new_checkpoint(spark)))
    assert sorted(tuple(r) for r in spark.table(target).collect()) == [
        ("a", at(), at(hours=12), 3, 2), ("b", at(), at(), 1, 0),
        ("b", at(hours=6, micros=1), at(hours=6, micros=1), 1, 0)]


def test_one_alert_per_silence_also_after_a_restart(spark, stream):
    registry = spark.createDataFrame(
        [registry_row(code, code, code, "m") for code in ("a", "b", "c", "never")],
        "series_code string, prefix string, entity_code string, metric string, requested_from string, "
        "requested_to string, window_months int, added_at timestamp_ntz")
    target, checkpoint = table_name(spark, f"silences_{uuid.uuid4().hex[:8]}"), new_checkpoint(spark)

    def run(*batches):
        finish(watch_silences(stream(*batches), registry, target, checkpoint))
        for name in (target, f"{target}_alerts"):
            spark.catalog.refreshTable(name)
        return (sorted(tuple(r) for r in spark.table(target).collect()),
                sorted((r.series_code, r.silent_since) for r in spark.table(f"{target}_alerts").collect()))

    # "a" falls silent; "b" is 31 days old at the latest landing, a failed one, and so not yet silent.
    found, alerts = run([(1, "a_p1", at(), 200), (2, "b", at(1), 200), (3, "a", at(20), 500), (4, "c", at(32), None)])
    assert found == [("a", at(), at(31), None)] and alerts == [("a", at())]
    assert run() == (found, alerts)
    # It returns, and "b" turns out to have had a reply that is read late.
    found, alerts = run([(5, "a", at(40), 200), (6, "a", at(40), 200)], [(7, "b", at(30), 200)], [(1, "a_p1", at(), 200)])
    assert found == [("a", at(), at(31), at(40))] and ("a", at()) in alerts and alerts.count(("a", at())) == 1


def test_many_small_landings_are_read_together(spark, stream):
    read = []
    landings = stream(*[[(n, "a", at(n), 200)] for n in range(4)])
    finish(landings.writeStream.foreachBatch(lambda batch, k: read.append(batch.count()))
           .option("checkpointLocation", new_checkpoint(spark)).start())
    assert read == [4]
