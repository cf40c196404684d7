"""Analytics on a hand-made wide table with known answers (values made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from periodica.operators import analytics as A

CH = A.Channels("incumbent", "challenger")
METRICS = ["incumbent_volume", "incumbent_value", "challenger_volume", "challenger_value"]
SCHEMA = ("entity_code string, period date, incumbent_volume double, incumbent_value double, "
          "challenger_volume double, challenger_value double")
INCUMBENT = {2018: (100, 50), 2019: (90, 48), 2020: (72, 42), 2021: (70, 42)}


def golden_rows(entity="e"):
    rows = []
    for year in (2018, 2019, 2020, 2021):
        for month in range(1, 13 if year < 2021 else 4):
            vol, val = INCUMBENT[year]
            i = (year - 2019) * 12 + month - 1
            cvol, cval = (None, None) if year == 2018 else (1000.0 + 500 * i, 8.0 + 2 * i)
            rows.append((entity, dt.date(year, month, 1), float(vol), float(val), cvol, cval))
    return rows


@pytest.fixture(scope="module")
def wide(spark):
    return spark.createDataFrame(golden_rows(), SCHEMA)


def test_yearly_growth(wide):
    got = {r["yr"]: r.asDict() for r in A.yoy_growth(A.annual_rollup(wide, METRICS), CH).collect()}
    assert [got[y]["months_in_year"] for y in (2018, 2019, 2020, 2021)] == [12, 12, 12, 3]
    assert [got[y]["incumbent_vol"] for y in (2018, 2019, 2020, 2021)] == [1200, 1080, 864, 210]
    assert [got[y]["incumbent_yoy_pct"] for y in (2018, 2019, 2020, 2021)] == \
        [None, -10.0, -20.0, -75.69]
    assert [got[y]["challenger_vol"] for y in (2018, 2019, 2020, 2021)] == \
        [None, 45000, 117000, 40500]
    assert [got[y]["challenger_yoy_pct"] for y in (2018, 2019, 2020, 2021)] == \
        [None, None, 160.0, -65.38]


def test_average_ticket(wide):
    got = {r["yr"]: r for r in A.avg_ticket(wide, CH).collect()}
    assert [got[y]["incumbent_avg_baht"] for y in (2018, 2019, 2020, 2021)] == \
        [500000, 533333, 583333, 600000]
    assert [got[y]["challenger_avg_baht"] for y in (2018, 2019, 2020, 2021)] == \
        [None, 5067, 4410, 4296]


def test_rebased_index_and_leads(wide):
    vols = ["incumbent_volume", "challenger_volume"]
    idx = A.rebased_index(A.common_periods(wide, vols), vols, ["i", "c"]).orderBy("period").collect()
    assert len(idx) == 27
    assert (idx[0]["period"], idx[0]["i"], idx[0]["c"]) == (dt.date(2019, 1, 1), 100.0, 100.0)
    assert (idx[-1]["period"], idx[-1]["i"], idx[-1]["c"]) == (dt.date(2021, 3, 1), 77.8, 1400.0)
    flags = A.lead_flag(wide, CH)
    leads = [(r["crossover_month"], r["incumbent_value"], r["challenger_value"])
             for r in A.first_lead_months(flags, 3, CH).orderBy("crossover_month").collect()]
    assert leads == [(dt.date(2020, 7, 1), 42, 44), (dt.date(2020, 8, 1), 42, 46),
                     (dt.date(2020, 9, 1), 42, 48)]
    assert A.crossover_point(flags, CH).first()["crossover_month"] == dt.date(2020, 7, 1)
    marked = A.crossover_series(wide, CH).where("is_crossover").collect()
    assert [r["period"] for r in marked] == [dt.date(2020, 7, 1)]
    since = A.permanent_lead_month(flags, CH).first()
    assert (since["since_month"], since["months_ahead"]) == (dt.date(2020, 7, 1), 9)


def test_ticket_trend_complete_years_only(wide):
    years = sorted(r["yr"] for r in A.ticket_trend(wide, CH).collect())
    assert years == [2018, 2019, 2020]


def test_growth_spans_a_missing_year_and_guards_zero(spark):
    rows = [r for r in golden_rows() if r[1].year != 2019]
    rows = [r if r[1].year != 2018 else (*r[:4], 0.0, 0.0) for r in rows]
    wide = spark.createDataFrame(rows, SCHEMA)
    got = {r["yr"]: r for r in A.yoy_growth(A.annual_rollup(wide, METRICS), CH).collect()}
    assert got[2020]["incumbent_yoy_pct"] == -28.0
    assert got[2020]["challenger_yoy_pct"] is None


def test_leads_need_no_sign_change_and_ties_do_not_lead(spark):
    values = [(10.0, 11.0), (10.0, 9.0), (10.0, 12.0), (10.0, 13.0), (10.0, 10.0)]
    rows = [("e", dt.date(2020, m + 1, 1), 1.0, inc, 1.0, chal)
            for m, (inc, chal) in enumerate(values)]
    flags = A.lead_flag(spark.createDataFrame(rows, SCHEMA), CH)
    months = [r["crossover_month"].month for r in
              A.first_lead_months(flags, 3, CH).orderBy("crossover_month").collect()]
    assert months == [1, 3, 4]
    assert A.permanent_lead_month(flags, CH).count() == 0


def test_never_ahead_gives_no_rows(spark):
    rows = [("e", dt.date(2020, m, 1), 1.0, 10.0, 1.0, 5.0) for m in range(1, 4)]
    wide = spark.createDataFrame(rows, SCHEMA)
    assert A.crossover_point(A.lead_flag(wide, CH), CH).count() == 0
    assert A.crossover_series(wide, CH).where("is_crossover").count() == 0


def test_keyed_equals_unkeyed_per_entity(spark):
    wide = spark.createDataFrame(golden_rows("a") + golden_rows("b"), SCHEMA)
    both = A.yoy_growth(A.annual_rollup(wide, METRICS), CH)
    a = sorted(tuple(r)[1:] for r in both.where("entity_code = 'a'").collect())
    b = sorted(tuple(r)[1:] for r in both.where("entity_code = 'b'").collect())
    assert a == b and len(a) == 4
