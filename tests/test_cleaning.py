"""Rejection, first-valid selection, audit counts and the archive rule, on a made-up archive."""

from __future__ import annotations

import datetime as dt
import tempfile

from periodica.plans.clean_job import clean_stages
from periodica.sources.tables import SourceTables
from tests.archive_builder import landing, registry_row, reply, write_archive


def rec(period, value):
    return {"period_start": period, "value": value}


def build(spark):
    # Made-up replies of one series with overlapping windows and a revision.
    raw = [
        landing(1, "obs_m_e_p1", "2026-07-01",
                reply([rec("2019-11", "10"), rec("2019-12", "-"), rec("2019-11", "99")])),
        landing(2, "obs_m_e_p1", "2026-08-01", reply([rec("2019-11", "11"), rec("2019-12", "20")])),
        landing(3, "obs_m_e_p2", "2026-07-01", reply([rec("2020-01", "1,030"), rec("bad", "5")])),
        # a failed fetch and a non-JSON reply are never archived
        landing(4, "obs_m_e_p2", "2026-07-02", None, status=503, error="HTTP 503"),
        landing(5, "obs_m_e_p2", "2026-07-03", None, status=200, error="non-JSON reply"),
        # an exact repeated landing of file 2
        landing(2, "obs_m_e_p1", "2026-08-01", reply([rec("2019-11", "11"), rec("2019-12", "20")])),
        # an orphan: no registered series
        landing(6, "obs_other_p1", "2026-07-01", reply([rec("2019-11", "1")])),
    ]
    folder = write_archive(spark, tempfile.mkdtemp(prefix="archive-"), raw,
                           [registry_row("s.m", "obs_m_e", "e", "cheque_value"),
                            registry_row("s.none", "obs_none_e", "e", "mobile_value")])
    return SourceTables(spark, folder)


def test_rows_and_audit(spark):
    stages = clean_stages(build(spark))
    long = {(r["period"], r["value"]) for r in stages.long.collect()}
    assert long == {(dt.date(2019, 11, 1), 10.0), (dt.date(2019, 12, 1), 20.0),
                    (dt.date(2020, 1, 1), 1030.0)}
    audit = {r["series_code"]: r.asDict() for r in stages.audit.collect()}
    m = audit["s.m"]
    assert (m["files"], m["records"], m["rejected"], m["duplicates"], m["kept"]) == (3, 7, 2, 2, 3)
    assert m["records"] == m["rejected"] + m["duplicates"] + m["kept"] and m["ok"]
    none = audit["s.none"]
    assert (none["files"], none["records"], none["kept"], none["ok"]) == (0, 0, 0, False)


def test_keep_last_accepts_revisions(spark):
    stages = clean_stages(build(spark), keep="last")
    values = {r["period"]: r["value"] for r in stages.long.collect()}
    assert values[dt.date(2019, 11, 1)] == 11.0


def test_rejections_carry_reasons(spark):
    reasons = {(r["period_raw"], r["reason"]) for r in clean_stages(build(spark)).rejected.collect()}
    assert reasons == {("2019-12", "value"), ("bad", "period")}


def test_wide_has_every_catalogued_metric(spark):
    wide = clean_stages(build(spark)).wide
    assert wide.columns == ["entity_code", "period", "cheque_volume", "cheque_value",
                            "mobile_volume", "mobile_value", "card_volume", "card_value"]
    assert wide.where("mobile_value IS NOT NULL").count() == 0


def test_result_independent_of_partitioning(spark):
    tables = build(spark)
    base = sorted(clean_stages(tables).long.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        again = sorted(clean_stages(tables).long.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
