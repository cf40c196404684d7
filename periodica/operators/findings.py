"""The headline findings of every reporter in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions.rounding import safe_ratio
from periodica.operators.analytics import DEFAULT, KEYS, Channels, ticket_trend


def findings_report(wide: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """How far the incumbent fell, when the challenger overtook it, and average payments.

    First and last years are complete ones (twelve months) in which the figure is present, so
    they may differ between figures. What cannot be determined is NULL. Nothing is rounded.
    """
    inc, chal = ch.incumbent, ch.challenger
    volume = ch.volume(inc)
    years = (wide.groupBy(*keys, F.year("period").alias("yr"))
             .agg(F.count(F.lit(1)).alias("_months"), F.sum(volume).alias("_volume"))
             .where("_months = 12 AND _volume IS NOT NULL")
             .groupBy(*keys).agg(
                 F.min("yr").alias("first_year"), F.max("yr").alias("last_year"),
                 F.min_by("_volume", "yr").alias(f"{inc}_vol_first"),
                 F.max_by("_volume", "yr").alias(f"{inc}_vol_last")))

    def at_edges(channel: str) -> list[F.Column]:
        average = F.col(f"{channel}_avg")
        year = F.when(average.isNotNull(), F.col("yr"))
        return [F.min_by(average, year).alias(f"{channel}_avg_first"),
                F.max_by(average, year).alias(f"{channel}_avg_last")]

    tickets = ticket_trend(wide, ch, keys=keys).groupBy(*keys).agg(*at_edges(inc), *at_edges(chal))
    ahead = F.col(ch.value(chal)) > F.col(ch.value(inc))  # NULL where either is missing
    leads = wide.groupBy(*keys).agg(F.min(F.when(ahead, F.col("period"))).alias("crossover_month"),
                                    F.max(F.when(~ahead, F.col("period"))).alias("_last_behind"))
    change = 100 * (safe_ratio(F.col(f"{inc}_vol_last"), F.col(f"{inc}_vol_first")) - 1)
    stays = F.col("_last_behind").isNull() | (F.col("_last_behind") < F.col("crossover_month"))
    return leads.join(years, [*keys], "left").join(tickets, [*keys], "left").select(
        *keys, "first_year", "last_year", f"{inc}_vol_first", f"{inc}_vol_last",
        change.alias(f"{inc}_change_pct"), "crossover_month",
        F.when(F.col("crossover_month").isNotNull(), stays).alias("never_behind_again"),
        *[f"{channel}_avg_{edge}" for channel in ch.both for edge in ("first", "last")])
