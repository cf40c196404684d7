"""Value history, revision sizes and findings on small hand-worked rows (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from periodica.operators.findings import findings_report
from periodica.operators.history import calendar_ends, findings_as_known, known_on, revision_size, value_history

JAN = dt.date(2020, 1, 1)


def day(number: int, month: int = 6) -> dt.date:
    return dt.date(2026, month, number)


def history(spark, rows):
    """History of one month from ``(fetched_at, source, pos, value)`` rows."""
    valid = spark.createDataFrame(
        [("a", "m", JAN, value, source, pos, fetched) for fetched, source, pos, value in rows],
        "entity_code string, metric string, period date, value double, source string, pos int, "
        "fetched_at date")
    return value_history(valid)


def test_equal_values_make_one_run_and_a_returning_value_a_new_one(spark):
    rows = history(spark, [(day(1), "f1", 0, 5.0), (day(2), "f2", 0, 5.0), (day(3), "f3", 0, 6.0),
                           (day(9), "f9", 0, 5.0)])
    found = sorted((r.value, r.known_from, r.known_to) for r in rows.collect())
    assert found == [(5.0, day(1), day(3)), (5.0, day(9), None), (6.0, day(3), day(9))]


def test_first_record_of_a_day_counts(spark):
    rows = history(spark, [(day(1), "f_p2", 0, 7.0), (day(1), "f_p1", 3, 4.0), (day(1), "f_p1", 1, 3.0)])
    assert [(r.value, r.known_to) for r in rows.collect()] == [(3.0, None)]


def test_revisions_are_measured_from_the_first_value(spark):
    rows = history(spark, [(day(1), "f1", 0, -4.0), (day(2), "f2", 0, -5.0), (day(3), "f3", 0, -4.0),
                           (day(1, 7), "f4", 0, 4.0)])
    found = sorted(tuple(r) for r in revision_size(rows).collect())
    assert found == [("m", day(1), 2, 0.125, 0.25), ("m", day(1, 7), 1, 2.0, 2.0)]


def test_revisions_of_zero_count_without_a_size(spark):
    rows = history(spark, [(day(1), "f1", 0, 0.0), (day(2), "f2", 0, 5.0)])
    assert [tuple(r) for r in revision_size(rows).collect()] == [("m", day(1), 1, None, None)]


def wide(spark, rows):
    return spark.createDataFrame(rows, "entity_code string, period date, cheque_volume double, "
                                 "cheque_value double, mobile_volume double, mobile_value double")


def year(entity: str, number: int, *values, months: int = 12) -> list[tuple]:
    return [(entity, dt.date(number, month, 1), *values) for month in range(1, months + 1)]


def test_findings_of_a_reporter_that_crossed_for_good(spark):
    rows = (year("a", 2020, 10.0, 2.0, 5.0, 1.0) + year("a", 2021, 5.0, 2.0, 5.0, 3.0)
            + year("a", 2022, 1.0, 1.0, 9.0, 9.0, months=3))
    found = findings_report(wide(spark, rows)).first().asDict()
    assert (found["first_year"], found["last_year"]) == (2020, 2021)
    assert (found["cheque_vol_first"], found["cheque_vol_last"]) == (120.0, 60.0)
    assert found["cheque_change_pct"] == pytest.approx(-50)
    assert found["crossover_month"] == dt.date(2021, 1, 1) and found["never_behind_again"] is True
    assert found["cheque_avg_first"] == pytest.approx(200_000)
    assert found["cheque_avg_last"] == pytest.approx(400_000)
    assert found["mobile_avg_last"] == pytest.approx(600_000)


def test_a_later_tie_ends_the_lead_and_missing_months_do_not(spark):
    tie = [("tie", JAN, 1.0, 1.0, 1.0, 2.0), ("tie", dt.date(2020, 2, 1), 1.0, 2.0, 1.0, 2.0)]
    gap = [("gap", JAN, 1.0, 1.0, 1.0, 2.0), ("gap", dt.date(2020, 2, 1), 1.0, None, 1.0, 2.0)]
    never = [("never", JAN, None, 3.0, None, 2.0)]
    found = {r.entity_code: r for r in findings_report(wide(spark, tie + gap + never)).collect()}
    assert found["tie"].never_behind_again is False
    assert found["gap"].never_behind_again is True
    assert found["never"].crossover_month is None and found["never"].never_behind_again is None
    assert found["never"].first_year is None and found["never"].cheque_avg_first is None


def test_no_change_from_a_first_volume_of_zero(spark):
    rows = year("a", 2020, 0.0, 2.0, 5.0, 1.0) + year("a", 2021, 5.0, 2.0, 5.0, 1.0)
    found = findings_report(wide(spark, rows)).first()
    assert found.cheque_change_pct is None and found.cheque_vol_last == 60.0
    assert found.cheque_avg_first == found.cheque_avg_last == pytest.approx(400_000)


def test_known_values_equal_a_filter_for_each_day(spark):
    rows = [("a", "mobile_value", JAN, 1.0, day(1), day(9)), ("a", "mobile_value", JAN, 2.0, day(9), day(2, 8)),
            ("a", "mobile_value", JAN, 3.0, day(2, 8), None), ("b", "card_value", JAN, 4.0, day(30), None)]
    past = spark.createDataFrame(rows, "entity_code string, metric string, period date, value double, "
                                 "known_from date, known_to date")
    days = [day(1), day(8), day(9), day(30), day(30), day(31, 7), day(2, 8), day(5, 5), dt.date(2027, 1, 31)]
    got = known_on(past, spark.createDataFrame([(d,) for d in [*days, None]], "day date")).collect()
    expected = {(d, *row) for d in days for row in rows if row[4] <= d and (row[5] is None or row[5] > d)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert known_on(past, spark.createDataFrame([], "day date")).collect() == []


def test_a_revision_takes_a_crossover_back(spark):
    feb = dt.date(2020, 2, 1)
    past = spark.createDataFrame(
        [("a", "cheque_value", JAN, 5.0, day(1), None), ("a", "mobile_value", JAN, 6.0, day(1), day(3, 7)),
         ("a", "mobile_value", JAN, 5.0, day(3, 7), None), ("a", "cheque_value", feb, 1.0, day(2, 7), None),
         ("a", "mobile_value", feb, 2.0, day(1, 8), None), ("a", "card_value", JAN, 1.0, day(2, 7), None),
         ("b", "mobile_value", JAN, 1.0, day(1, 8), None)],
        "entity_code string, metric string, period date, value double, known_from date, known_to date")
    got = sorted(tuple(r) for r in findings_as_known(past, calendar_ends(past)).collect())
    assert got == [(day(30), "a", 2, JAN, JAN, 1), (day(31, 7), "a", 4, feb, None, 0),
                   (day(31, 8), "a", 5, feb, feb, 1), (day(31, 8), "b", 1, JAN, None, 0)]
