"""Crossover forecast: exact on clean exponential trends, and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from periodica.operators import analytics as A
from periodica.operators import forecast as FC
from periodica.plans import analysis_job as analysis
from tests.frames import data_dir

SCHEMA = ("entity_code string, period date, cheque_volume double, cheque_value double, "
          "mobile_volume double, mobile_value double")


def month(i: int) -> dt.date:
    return dt.date(2014 + i // 12, i % 12 + 1, 1)


def test_meeting_month_of_exact_trends(spark):
    # Made-up series: cheque value 100 falling 1% a month, mobile 10 growing 3% a month.
    rows = [("e", month(i), 1.0, 100 * 0.99 ** i, 1.0, 10 * 1.03 ** i) for i in range(24)]
    got = FC.crossover_forecast(spark.createDataFrame(rows, SCHEMA)).first()
    t_star = math.log(10) / (math.log(1.03) - math.log(0.99))
    assert got["forecast_month"] == month(math.ceil(t_star))
    assert got["status"] == "forecast"
    assert abs(got["cheque_trend_pct"] - 100 * (0.99 ** 12 - 1)) < 1e-9


def test_entities_already_ahead_are_left_out(spark):
    rows = [("e", month(i), 1.0, 10.0, 1.0, 20.0) for i in range(24)]
    assert FC.crossover_forecast(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_no_forecast_when_not_converging(spark):
    rows = [("e", month(i), 1.0, 100 * 1.02 ** i, 1.0, 10 * 1.01 ** i) for i in range(24)]
    got = FC.crossover_forecast(spark.createDataFrame(rows, SCHEMA)).first()
    assert got["forecast_month"] is None and got["status"] == "not_converging"


def test_held_out_accuracy_a_year_ahead(spark):
    back = analysis.crossover_backtest(spark, data_dir("sf0.01"))
    stats = back.agg(F.count(F.lit(1)).alias("n"), F.count("forecast_month").alias("n_fc"),
                     F.percentile(F.abs("error_months"), 0.5).alias("median")).first()
    assert stats["n"] > 0 and stats["n_fc"] == stats["n"]
    assert stats["median"] <= 3


def test_backtest_uses_only_months_before_the_cutoff(spark):
    rows = [("e", month(i), 1.0, 100 * 0.99 ** i, 1.0, 10 * 1.03 ** i) for i in range(120)]
    wide = spark.createDataFrame(rows, SCHEMA)
    points = A.crossover_point(A.lead_flag(wide))
    got = FC.crossover_backtest(wide, points, 12).first()
    assert got["error_months"] == 0
