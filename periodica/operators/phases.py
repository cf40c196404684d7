"""Phases of steady growth or decline in monthly series.

A phase is a stretch in which the logarithm of the values follows a straight line. The
division into phases that is best over all divisions is found by dynamic programming: the
least cost of the rest of a series from any month on, for one phase more each time. More
phases are tried only while their penalty alone does not exceed the best total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.operators.forecast import month_number

SHORTEST = 12           # values a phase must have
PENALTY = 3.0           # for each phase after the first, times ln(n) and the noise
TIE = 1e-9              # costs this close count as equal


def line_costs(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``[i, j]``: squared residuals of the least-squares line through values ``i`` to ``j - 1``.

    Stretches that are too short to be a phase cost infinitely much.
    """
    n = len(t)
    t, y = t - t.mean(), y - y.mean()

    def sums(x: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0.0], np.cumsum(x)])
        return running[None, :] - running[:, None]

    count = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    long_enough = count >= SHORTEST
    size = np.where(long_enough, count, 1)
    st, sy = sums(t), sums(y)
    tt, ty, yy = sums(t * t) - st * st / size, sums(t * y) - st * sy / size, sums(y * y) - sy * sy / size
    residual = yy - ty * ty / np.where(long_enough, tt, 1)
    return np.where(long_enough, np.maximum(residual, 0), np.inf)


def best_cuts(t: np.ndarray, y: np.ndarray) -> list[int]:
    """Where the phases of the cheapest division begin, and the end of the series.

    Among equally cheap divisions the one with the fewest phases counts, then the earliest cuts.
    """
    n = len(t)
    costs = line_costs(t, y)
    penalty = PENALTY * np.log(n) * (np.diff(y)**2).mean() / 2
    rest = [costs[:, n]]                # rest[k][i]: least cost from i on in k + 1 phases
    least = rest[0][0]
    while (len(rest) + 1) * SHORTEST <= n and penalty * len(rest) <= least + TIE:
        rest.append((costs[:, :n] + rest[-1][None, :n]).min(axis=1) + penalty)
        least = min(least, rest[-1][0])
    left = least + TIE
    phases = next(k for k, cost in enumerate(rest) if cost[0] <= left)
    cuts = [0]
    for k in range(phases, 0, -1):
        total = costs[cuts[-1], :n] + penalty + rest[k - 1][:n]
        cut = int(np.flatnonzero(total <= max(left, total.min()))[0])
        left -= costs[cuts[-1], cut] + penalty
        cuts.append(cut)
    return [*cuts, n]


def phases_of(series: pd.DataFrame) -> pd.DataFrame:
    """One row per phase of a series, whose months are numbered in ``t``."""
    series = series.sort_values("t")
    t, y = series["t"].to_numpy(np.float64), np.log(series["value"].to_numpy(np.float64))
    cuts = best_cuts(t, y) if len(t) >= SHORTEST else [0]
    rows = []
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        x = t[start:end] - t[start:end].mean()
        slope = (x * y[start:end]).sum() / (x * x).sum()
        rows.append((series["entity_code"].iloc[0], series["metric"].iloc[0], k + 1, series["period"].iloc[start],
                     series["period"].iloc[end - 1], end - start, 100 * np.expm1(12 * slope)))
    return pd.DataFrame(rows, columns=["entity_code", "metric", "phase", "from_month", "to_month", "n_months",
                                       "annual_change_pct"])


def trend_phases(long: DataFrame) -> DataFrame:
    """When each series of L changed its pace, and its yearly change in percent in every phase.

    Only positive values count, and missing months are not filled. A phase has at least 12
    values; series with fewer have no rows.
    """
    positive = long.where("value > 0").select("entity_code", "metric", "period", "value",
                                              month_number(F.col("period")).alias("t"))
    return positive.groupBy("entity_code", "metric").applyInPandas(
        phases_of, "entity_code string, metric string, phase int, from_month date, to_month date, "
        "n_months long, annual_change_pct double")
