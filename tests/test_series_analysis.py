"""Seasonal parts, phases, peers and estimates of made-up series, against exhaustive versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from periodica.operators import peers
from periodica.operators.peers import Courses, least_costs, similar_adopters, warping_costs
from periodica.operators.phases import best_cuts, trend_phases
from periodica.operators.seasonality import month_estimates, seasonal_adjustment

LONG = "entity_code string, metric string, period date, value double"
SEASON = [0.05 * math.sin(k) for k in range(12)]
SEASON = [s - sum(SEASON) / 12 for s in SEASON]


def month(k: int) -> dt.date:
    return dt.date(2015 + k // 12, k % 12 + 1, 1)


def long_table(spark, series: dict[str, dict[int, float]], metric: str = "mobile_volume"):
    return spark.createDataFrame([(name, metric, month(k), float(v)) for name, values in series.items()
                                  for k, v in values.items()], LONG)


# ---------------------------------------------------------------- seasonal adjustment


def test_trend_and_season_are_recovered(spark):
    exact = {k: math.exp(1 + 0.01 * k + SEASON[k % 12]) for k in range(5, 60) if k not in (9, 30, 31)}
    rows = seasonal_adjustment(long_table(spark, {"a": exact, "double": {k: 2 * v for k, v in exact.items()}})).collect()
    assert len(rows) == 2 * len(exact)
    for r in rows:
        k, factor = (r.period.year - 2015) * 12 + r.period.month - 1, 2 if r.entity_code == "double" else 1
        assert r.value == factor * exact[k]
        assert r.trend == pytest.approx(factor * math.exp(1 + 0.01 * k), rel=1e-8)
        assert r.seasonal_factor == pytest.approx(math.exp(SEASON[k % 12]), rel=1e-8)
        assert r.adjusted == pytest.approx(r.value / r.seasonal_factor)


def test_parts_have_the_least_total(spark):
    noise = random.Random(4)
    values = {k: math.exp(noise.gauss(0, 0.3)) for k in range(40) if k % 7}
    rows = {r.period: r for r in seasonal_adjustment(long_table(spark, {"a": values})).collect()}
    known = sorted(values)
    # The same minimum by its optimality conditions, with the sum of the factors held at 0.
    n = 40
    fit = np.zeros((len(known), n + 12))
    for row, k in enumerate(known):
        fit[row, [k - 1, n + k % 12]] = 1
    bends = np.zeros((n - 3, n + 12))
    for k in range(n - 3):
        bends[k, k:k + 3] = 1, -2, 1
    total = np.r_[np.zeros(n), np.ones(12)]
    system = np.block([[fit.T @ fit + 14400 * bends.T @ bends, total[:, None]], [total[None], np.zeros((1, 1))]])
    system[n - 1, n - 1] += 1       # months run from 1 to 39, so one place is unused
    solved = np.linalg.solve(system, np.r_[fit.T @ np.log([values[k] for k in known]), 0])
    for k in known:
        assert rows[month(k)].trend == pytest.approx(math.exp(solved[k - 1]), rel=1e-6)
        assert rows[month(k)].seasonal_factor == pytest.approx(math.exp(solved[n + k % 12]), rel=1e-6)


def test_series_that_cannot_be_taken_apart_keep_their_rows(spark):
    no_march = {k: 1.0 + k for k in range(60) if k % 12 != 2}
    some_zero = {k: 0.0 if k == 5 else 3.0 for k in range(36)}
    rows = seasonal_adjustment(long_table(spark, {"short": {k: 2.0 for k in range(23)}, "gap": no_march,
                                                  "zero": some_zero})).collect()
    found = {name: [r for r in rows if r.entity_code == name] for name in ("short", "gap", "zero")}
    assert len(found["short"]) == 23 and all(r.trend is None and r.adjusted is None for r in found["short"])
    assert len(found["gap"]) == 55 and all(r.seasonal_factor is None for r in found["gap"])
    assert [r.value for r in found["zero"] if r.trend is None] == [0.0]


# ---------------------------------------------------------------- estimates


def test_estimates_of_hidden_months_lie_within_their_bounds(spark):
    noise, hidden, series = random.Random(8), {}, {}
    for name in range(12):
        full = {k: math.exp(2 + 0.02 * k + SEASON[k % 12] + noise.gauss(0, 0.05)) for k in range(84)}
        gone = noise.sample(range(1, 83), 12)
        hidden |= {(f"e{name}", month(k)): full.pop(k) for k in gone}
        series[f"e{name}"] = full
    rows = month_estimates(long_table(spark, series)).collect()
    assert len(rows) == 12 * 84
    assert {(r.entity_code, r.period) for r in rows if r.value is None} == set(hidden)
    inside = [r.lower <= hidden[r.entity_code, r.period] <= r.upper for r in rows if r.value is None]
    known = [r.lower <= r.value <= r.upper for r in rows if r.value is not None]
    assert 0.8 <= np.mean(inside) <= 0.98 and 0.85 <= np.mean(known) <= 0.95


def test_a_known_value_does_not_move_its_own_estimate(spark):
    series = {k: 5.0 + k % 3 for k in range(48)}
    moved = month_estimates(long_table(spark, {"a": series, "b": series | {20: 5000.0}}))
    at = {r.entity_code: r for r in moved.where(f"period = '{month(20)}'").collect()}
    assert at["b"].estimate < 20 and at["b"].upper < 5000


def test_short_series_have_months_but_no_estimates(spark):
    rows = month_estimates(long_table(spark, {"a": {0: 1.0, 3: -2.0}})).collect()
    assert sorted((r.period, r.value, r.estimate, r.upper) for r in rows if r.value is not None) == [
        (month(0), 1.0, None, None), (month(3), -2.0, None, None)]
    assert len(rows) == 4


# ---------------------------------------------------------------- phases


def every_division(t: np.ndarray, y: np.ndarray) -> list[int]:
    """The best division by trying all of them."""
    n, found = len(t), []
    penalty = 3 * math.log(n) * (np.diff(y)**2).mean() / 2
    for count in range(n // 12):
        for cuts in combinations(range(12, n - 11), count):
            edges = [0, *cuts, n]
            if min(b - a for a, b in zip(edges, edges[1:])) >= 12:
                cost = sum(np.square(y[a:b] - np.polyval(np.polyfit(t[a:b], y[a:b], 1), t[a:b])).sum()
                           for a, b in zip(edges, edges[1:]))
                found.append((cost + penalty * count, count, edges))
    least = min(found)[0]
    return min((count, edges) for cost, count, edges in found if cost <= least + 1e-9)[1]


@pytest.mark.parametrize("seed", range(8))
def test_phases_equal_a_full_search(seed):
    noise = np.random.default_rng(seed)
    n = int(noise.integers(24, 46))
    t = np.sort(noise.choice(60, n, replace=False)).astype(float)
    y = np.where(t < 25, 0.05 * t, 1.25 - 0.04 * (t - 25)) + noise.normal(0, 0.02 * (1 + seed), n)
    assert best_cuts(t, y) == every_division(t, y)


def test_phases_of_a_plunge(spark):
    values = {k: 100 * 1.01**min(k, 30) * 0.95**max(k - 30, 0) for k in range(60)}
    rows = trend_phases(long_table(spark, {"a": values, "short": {k: 1.0 for k in range(11)}, "flat": {
        k: 0.0 if k == 3 else 7.0 for k in range(40)}})).orderBy("entity_code", "phase").collect()
    assert [(r.entity_code, r.phase, r.from_month, r.n_months) for r in rows] == [
        ("a", 1, month(0), 30), ("a", 2, month(30), 30), ("flat", 1, month(0), 39)]
    assert rows[0].annual_change_pct == pytest.approx(100 * (1.01**12 - 1))
    assert rows[1].annual_change_pct == pytest.approx(100 * (0.95**12 - 1))
    assert rows[2].annual_change_pct == pytest.approx(0, abs=1e-9)


# ---------------------------------------------------------------- peers


def plain_warping(a, b) -> float:
    reached = {(-1, -1): 0.0}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            reached[i, j] = abs(x - y) + min(reached.get(step, math.inf) for step in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return reached[len(a) - 1, len(b) - 1]


def test_peers_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 7)          # several blocks
    noise, series = random.Random(2), {}
    for name in range(24):
        value, start = noise.uniform(1, 900), noise.randrange(30)
        rate = noise.choice([0.02, 0.05, 0.1])
        series[f"e{name:02d}"] = {k: (value := value * math.exp(noise.gauss(rate, 0.05)))
                                  for k in range(start, start + noise.randrange(22, 60)) if k % 11}
    series["twin"] = {k + 5: 3 * v for k, v in series["e03"].items()}   # later and larger, yet the same course
    series["natl"] = series["e01"]
    curves = {name: [math.log(v / next(iter(s.values()))) for v in s.values()] for name, s in series.items()
              if len(s) >= 24 and name != "natl"}
    expected = {}
    for name, course in curves.items():
        ranked = sorted((round(plain_warping(course, other) / (len(course) + len(other)), 9), peer)
                        for peer, other in curves.items() if peer != name)
        expected |= {(name, rank): found for rank, found in enumerate(ranked[:5], 1)}
    got = {(r.entity_code, r.rank): (round(r.distance, 9), r.peer_code)
           for r in similar_adopters(long_table(spark, series)).collect()}
    assert got == expected


def test_bounds_never_exceed_the_distance():
    noise = np.random.default_rng(3)
    curves = [np.cumsum(noise.normal(0.05, 0.1, noise.integers(2, 40))) for _ in range(30)]
    for course in curves:
        assert (least_costs(course, curves) <= warping_costs(course, curves) + 1e-9).all()


def test_reporters_beyond_each_others_limits_are_not_warped(monkeypatch):
    noise, warped = np.random.default_rng(4), []
    courses = [np.cumsum(noise.normal(rate, 0.02, 40)) for rate in [0.02] * 30 + [0.3] * 30]
    block = pd.DataFrame({"entity_code": [f"e{k:02d}" for k in range(60)], "course": courses, "block": 0})
    limited = peers.peer_limits(block, 5).assign(cell=[{"a": 0, "b": 0}] * 60)
    costs = Courses.costs
    monkeypatch.setattr(Courses, "costs", lambda self, a, b, rough=False: (warped.extend(zip(a, b)), costs(self, a, b, rough))[1])
    found = peers.compare(limited, 5)
    assert len(found) == 300 and all((a < 30) == (b < 30) for a, b in warped)


def test_single_precision_never_loses_a_pair():
    noise = np.random.default_rng(5)
    table = Courses([1000 + np.cumsum(noise.normal(0.05, 0.1, noise.integers(24, 90))) for _ in range(40)])
    a, b = np.triu_indices(40, 1)
    exact = table.costs(a, b)
    kept, costs = table.near(a, b, exact)           # every pair is exactly at its limit
    assert len(kept) == len(a) and (costs == exact).all()
