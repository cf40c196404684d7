"""Forecasting when the challenger channel overtakes the incumbent, per reporter.

Each channel's monthly value is fitted with a log-linear trend, ``ln(value) = a + b t``
with ``t`` the month number, by least squares per entity (``regr_slope`` and
``regr_intercept`` aggregates, so the fit is a partial-then-final aggregation and never
gathers an entity's months in one place). The two trends meet at
``t* = (a_inc - a_chal) / (b_chal - b_inc)`` when the challenger grows faster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.operators.analytics import DEFAULT, KEYS, Channels

ORIGIN = "2014-01-01"
CALENDAR_MONTHS = 12 * 1900     # months either way of the origin that forecasts may name


def month_number(period: Column, origin: str = ORIGIN) -> Column:
    """Whole months from ``origin`` to ``period`` (both first days of months)."""
    return F.months_between(period, F.to_date(F.lit(origin))).cast("double")


def month_at(t: Column, origin: str = ORIGIN) -> Column:
    """The first day of month number ``t`` (fractional months round up)."""
    return F.add_months(F.to_date(F.lit(origin)), F.ceil(t).cast("int"))


def channel_trends(wide: DataFrame, ch: Channels = DEFAULT, keys=KEYS,
                   origin: str = ORIGIN) -> DataFrame:
    """Per entity, both channels' log-linear value trends over months where both are positive."""
    inc, chal = ch.value(ch.incumbent), ch.value(ch.challenger)
    pts = wide.where((F.col(inc) > 0) & (F.col(chal) > 0)).select(
        *keys, "period", month_number(F.col("period"), origin).alias("t"),
        F.ln(inc).alias("y_inc"), F.ln(chal).alias("y_chal"))
    return pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_months"), F.max("period").alias("last_month"),
        F.regr_slope("y_inc", "t").alias("b_inc"), F.regr_intercept("y_inc", "t").alias("a_inc"),
        F.regr_slope("y_chal", "t").alias("b_chal"),
        F.regr_intercept("y_chal", "t").alias("a_chal"))


def meeting_month(trends: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Add ``forecast_month`` where the challenger's trend overtakes the incumbent's.

    Nearly parallel trends meet so far away that the calendar has no such month; it is NULL
    then, as for trends that never meet.
    """
    converging = F.col("b_chal") > F.col("b_inc")
    t_star = (F.col("a_inc") - F.col("a_chal")) / (F.col("b_chal") - F.col("b_inc"))
    return trends.withColumn("forecast_month",
                             F.when(converging & (F.abs(t_star) <= CALENDAR_MONTHS), month_at(t_star, origin)))


def crossover_forecast(wide: DataFrame, ch: Channels = DEFAULT, keys=KEYS,
                       min_months: int = 12, origin: str = ORIGIN) -> DataFrame:
    """For entities whose challenger has never led: the forecast crossover month.

    ``status`` is ``forecast`` (trends meet after the last month seen), ``due`` (the trends
    already met but no month with both values showed a lead), ``not_converging`` (the
    challenger grows no faster than the incumbent) or ``beyond_calendar`` (the trends are so
    nearly parallel that no month can be named). ``forecast_month`` is NULL for the last two.
    Trends are annual percent changes, ``100 * (exp(12 b) - 1)``.
    """
    inc, chal = ch.value(ch.incumbent), ch.value(ch.challenger)
    ever_ahead = (wide.where(F.col(chal) > F.col(inc)).select(*keys).distinct())
    trends = channel_trends(wide, ch, keys, origin).where(F.col("n_months") >= min_months)
    fc = meeting_month(trends.join(ever_ahead, list(keys), "left_anti"), origin)
    status = (F.when(F.col("forecast_month").isNull() & (F.col("b_chal") > F.col("b_inc")), F.lit("beyond_calendar"))
              .when(F.col("forecast_month").isNull(), F.lit("not_converging"))
              .when(F.col("forecast_month") <= F.col("last_month"), F.lit("due"))
              .otherwise(F.lit("forecast")))
    return fc.select(
        *keys, "n_months", "last_month",
        (F.lit(100.0) * (F.exp(F.lit(12.0) * F.col("b_inc")) - 1)).alias(f"{ch.incumbent}_trend_pct"),
        (F.lit(100.0) * (F.exp(F.lit(12.0) * F.col("b_chal")) - 1)).alias(f"{ch.challenger}_trend_pct"),
        "forecast_month",
        F.when(F.col("forecast_month").isNotNull(),
               F.months_between("forecast_month", "last_month").cast("int"))
        .alias("months_after_last"),
        status.alias("status"))


def crossover_backtest(wide: DataFrame, points: DataFrame, lead_months: int = 12,
                       ch: Channels = DEFAULT, keys=KEYS, min_months: int = 12,
                       origin: str = ORIGIN) -> DataFrame:
    """Held-out accuracy: for entities that did cross, forecast from the months ending
    ``lead_months`` before the actual crossover and compare with it (``error_months``)."""
    cut = points.select(*keys, "crossover_month",
                        F.add_months("crossover_month", -lead_months).alias("_cutoff"))
    history = wide.join(cut, list(keys)).where(F.col("period") < F.col("_cutoff"))
    trends = channel_trends(history.drop("crossover_month", "_cutoff"), ch, keys, origin)
    fc = meeting_month(trends.where(F.col("n_months") >= min_months), origin)
    return (fc.join(cut, list(keys))
            .select(*keys, "crossover_month", "forecast_month",
                    F.months_between("forecast_month", "crossover_month").cast("int")
                    .alias("error_months")))
