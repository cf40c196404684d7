"""Trend and seasonal pattern of monthly series, and estimates for their missing months.

The logarithm of a series is a smooth trend plus a pattern of the twelve months of the year
that adds up to 0. Both are found together by penalised least squares, where the penalty on
the trend's bends sets its smoothness. The solution is linear in the values, so its matrix
depends only on which months are present, and series with the same months share it.

A series is one group of a few hundred months. Everything across series is Spark's work.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEYS = ("entity_code", "metric")
BEND_PENALTY = 14_400.0         # usual weight for the trend of monthly figures
LEAST_VALUES = 24               # values a series must have to be taken apart
PENALTIES = (0.05, 0.5, 5.0, 50.0, 500.0)   # tried for estimates, from loose to smooth
COVERAGE = 0.9                  # share of values that lie within their bounds


class Fit(NamedTuple):
    """The solution for one pattern of present months, each part linear in the present values."""

    trend: np.ndarray       # (months, values)
    factors: np.ndarray     # (12, values)
    leverage: np.ndarray    # variance of each month's fitted value, relative to that of a value


@lru_cache(maxsize=64)
def solve(present: bytes, first_month: int, penalty: float, seasonal: bool = True) -> Fit:
    """Trend and seasonal factors for series with values in the months marked in ``present``.

    ``present`` has a byte for each month from the first to the last, 1 where it has a value.
    """
    known = np.flatnonzero(np.frombuffer(present, np.uint8))
    span = len(present)
    # The twelfth factor is minus the sum of the others, so that all add up to 0.
    factors = np.vstack([np.eye(11), -np.ones(11)]) if seasonal else np.zeros((12, 0))
    months = np.hstack([np.eye(span), factors[(np.arange(span) + first_month) % 12]])
    bends = np.zeros((max(span - 2, 0), months.shape[1]))
    for k in range(len(bends)):
        bends[k, k:k + 3] = (1, -2, 1)
    q, r = np.linalg.qr(np.vstack([months[known], np.sqrt(penalty) * bends]))
    solved = np.linalg.solve(r, q[:len(known)].T)
    leverage = (np.linalg.solve(r.T, months.T)**2).sum(axis=0)
    return Fit(solved[:span], factors @ solved[span:], leverage)


def _months(periods: pd.Series) -> np.ndarray:
    """Months since year 0."""
    return np.array([day.year * 12 + day.month - 1 for day in periods], np.int64)


def take_apart(series: pd.DataFrame) -> pd.DataFrame:
    """The rows of one series with ``trend``, ``seasonal_factor`` and ``adjusted``."""
    values, months = series["value"].to_numpy(np.float64), _months(series["period"])
    positive = values > 0
    parts = np.full((3, len(values)), np.nan)
    if positive.sum() >= LEAST_VALUES and len(np.unique(months[positive] % 12)) == 12:
        at = months[positive] - months[positive].min()
        present = np.zeros(at.max() + 1, np.uint8)
        present[at] = 1
        start = int(months[positive].min())
        logs = np.zeros(len(present))
        logs[at] = np.log(values[positive])
        fit = solve(present.tobytes(), start % 12, BEND_PENALTY)
        season = np.exp((fit.factors @ logs[present > 0])[months[positive] % 12])
        parts[:, positive] = np.exp((fit.trend @ logs[present > 0])[at]), season, values[positive] / season
    return series.assign(trend=parts[0], seasonal_factor=parts[1], adjusted=parts[2])


def _no_nan(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in columns})


def seasonal_adjustment(long: DataFrame) -> DataFrame:
    """Each row of L with the trend, the month's seasonal factor and the value without it.

    These are NULL where the value is not positive, and throughout a series with fewer than 24
    positive values or none for some month of the year. Missing months get no row.
    """
    found = long.select(*SERIES_KEYS, "period", "value").groupBy(*SERIES_KEYS).applyInPandas(
        take_apart, "entity_code string, metric string, period date, value double, trend double, "
        "seasonal_factor double, adjusted double")
    return _no_nan(found, "trend", "seasonal_factor", "adjusted")


def left_out(fit: Fit, first_month: int, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What each month is expected to be, judged from the values of all other months."""
    fitted = fit.trend @ values + (fit.factors @ values)[(np.arange(len(fit.trend)) + first_month) % 12]
    fitted[known] = values - (values - fitted[known]) / (1 - fit.leverage[known])
    return fitted


def estimate(series: pd.DataFrame) -> pd.DataFrame:
    """One row per month of a series from its first to its last, with estimate and bounds."""
    series = series.sort_values("period")
    months, values = _months(series["period"]), series["value"].to_numpy(np.float64)
    at, start = months - months[0], int(months[0])
    full = np.full(at[-1] + 1, np.nan)
    full[at] = values
    parts = np.full((3, len(full)), np.nan)
    if len(values) >= LEAST_VALUES:
        logs = bool((values > 0).all())
        measured, present = np.log(values) if logs else values, (~np.isnan(full)).astype(np.uint8).tobytes()
        best = None
        for seasonal in (False, True):
            for penalty in PENALTIES:
                fit = solve(present, start % 12, penalty, seasonal)
                if fit.leverage[at].max() > 1 - 1e-6:
                    continue    # a month of the year that has a single value cannot be judged without it
                expected = left_out(fit, start % 12, at, measured)
                error = np.abs(expected[at] - measured)
                if best is None or error.mean() < best[0]:
                    best = error.mean(), expected, error, fit.leverage
        _, expected, error, leverage = best
        # A month without its value is less certain the more its fit would lean on that value.
        spread = np.sqrt(1 + leverage)
        spread[at] = 1 / np.sqrt(1 - leverage[at])
        reach = np.quantile(error / spread[at], COVERAGE) * spread
        parts[:] = expected, expected - reach, expected + reach
        parts = np.exp(parts) if logs else parts
    periods = [dt.date(month // 12, month % 12 + 1, 1) for month in range(start, start + len(full))]
    return pd.DataFrame({"entity_code": series["entity_code"].iloc[0], "metric": series["metric"].iloc[0],
                         "period": periods, "value": full, "estimate": parts[0], "lower": parts[1], "upper": parts[2]})


def month_estimates(long: DataFrame) -> DataFrame:
    """Every month from the first to the last of each series, with an estimate and 90 % bounds.

    A known month is estimated from the others, so that known months show how far the bounds
    can be trusted. Its own value only counts for the smoothness and the width of the bounds,
    which are learned from the whole series. Series with fewer than 24 values have no estimates.
    """
    found = long.select(*SERIES_KEYS, "period", "value").groupBy(*SERIES_KEYS).applyInPandas(
        estimate, "entity_code string, metric string, period date, value double, estimate double, "
        "lower double, upper double")
    return _no_nan(found, "value", "estimate", "lower", "upper")
