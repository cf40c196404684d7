"""Payment cube and drivers of averages on small hand-worked rows (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from periodica.operators.breakdown import payment_cube, ticket_drivers
from tests.archive_builder import CATALOG

JAN = dt.date(2020, 1, 1)


@pytest.fixture
def cube(spark):
    long = spark.createDataFrame(
        [("a", "cheque_value", JAN, 2.0), ("a", "cheque_volume", JAN, 4.0), ("a", "mobile_value", JAN, 1.0),
         ("b", "cheque_value", JAN, 3.0), ("b", "cheque_volume", JAN, 0.0), ("c", "card_value", JAN, 5.0),
         ("natl", "cheque_value", JAN, 99.0), ("a", "unlisted", JAN, 7.0)],
        "entity_code string, metric string, period date, value double")
    catalog = spark.createDataFrame(CATALOG, "metric string, channel string, measure string, unit string, "
                                    "unit_factor double, role string")
    reporters = spark.createDataFrame([("a", " North ", "bank"), ("b", None, "bank")],
                                      "entity_code string, region string, kind string")
    rows = payment_cube(long, catalog, reporters).collect()
    return {(r.all_regions, r.region, r.all_kinds, r.kind, r.all_channels, r.channel): r for r in rows}


def test_totals_and_unknown_regions_stay_apart(cube):
    everything = cube[True, None, True, None, True, None]
    assert (everything.total_baht, everything.n_payments, everything.n_entities) == (11e9, 4e3, 3)
    unknown = cube[False, None, True, None, True, None]     # b has no region, c no reporter row
    assert (unknown.total_baht, unknown.n_payments, unknown.avg_baht, unknown.n_entities) == (8e9, 0.0, None, 2)


def test_a_reporter_with_two_channels_counts_once(cube):
    north = cube[False, "north", False, "bank", True, None]
    assert (north.total_baht, north.n_entities, north.avg_baht) == (3e9, 1, 750_000.0)
    assert cube[True, None, True, None, False, "mobile"].n_payments is None
    # By none of the dimensions, one, two and all three; combinations that are absent have no row.
    assert len(cube) == 1 + (2 + 2 + 3) + (3 + 4 + 3) + 4


def years(spark, rows):
    return spark.createDataFrame(rows, "entity_code string, yr int, cheque_volume double, cheque_value double, "
                                 "mobile_volume double, mobile_value double")


def test_effects_add_up_to_the_change(spark):
    found = ticket_drivers(years(spark, [
        ("a", 2020, 10.0, 1.0, 5.0, 1.0), ("b", 2020, 30.0, 9.0, None, 1.0), ("gone", 2020, 10.0, 5.0, 0.0, 1.0),
        ("a", 2021, 20.0, 3.0, 5.0, 2.0), ("b", 2021, 20.0, 5.0, None, None), ("new", 2021, 10.0, 1.0, 5.0, None),
        ("natl", 2021, 1e9, 1.0, 1e9, 1.0), ("a", 2023, 1.0, 1.0, 1.0, 1.0)])).collect()
    by_channel = {r.channel: r for r in found}
    assert len(found) == 2 and {r.yr for r in found} == {2021}     # 2022 is missing, so 2023 has no year before
    cheque, mobile = by_channel["cheque"], by_channel["mobile"]
    assert (cheque.avg_before, cheque.avg_now) == (pytest.approx(300_000), pytest.approx(180_000))
    # a: 100,000 -> 150,000 with shares .2 and .4; b: 300,000 -> 250,000 with .6 and .4; middle 240,000
    assert cheque.own_change == pytest.approx(50_000 * 0.3 - 50_000 * 0.5)
    assert cheque.shift == pytest.approx((125_000 - 240_000) * 0.2 - (275_000 - 240_000) * 0.2)
    assert cheque.join_leave == pytest.approx(0.2 * (100_000 - 240_000) - 0.2 * (500_000 - 240_000))
    assert cheque.own_change + cheque.shift + cheque.join_leave == pytest.approx(cheque.avg_now - cheque.avg_before)
    assert (mobile.own_change, mobile.shift, mobile.join_leave) == (pytest.approx(200_000), 0.0, 0.0)
