"""Channel-displacement analytics on the wide table W, for every entity at once.

Each operator takes W (``keys..., period, <metric> DOUBLE...``) or a result derived from
it, and a pair of channels: the *incumbent* (cheque by default) and the *challenger*
(mobile by default). Windows are partitioned by the entity keys, so they never run in
a single partition, and each entity holds at most a few hundred months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions.rounding import growth_pct, round_half_away, safe_ratio

KEYS = ("entity_code",)
UNITS_PER_TICKET = 1_000_000.0  # billions of baht over thousands of transactions -> baht


@dataclass(frozen=True)
class Channels:
    incumbent: str = "cheque"
    challenger: str = "mobile"

    def volume(self, channel: str) -> str:
        return f"{channel}_volume"

    def value(self, channel: str) -> str:
        return f"{channel}_value"

    @property
    def both(self) -> tuple[str, str]:
        return self.incumbent, self.challenger


DEFAULT = Channels()


def _by(keys, *order) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


# ---------------------------------------------------------------- yearly roll-ups


def annual_rollup(wide: DataFrame, metrics: list[str], keys=KEYS) -> DataFrame:
    """Per entity and calendar year: the year's wide rows and each metric's sum.

    ``months_in_year`` counts wide rows whatever their NULLs; a metric whose values are
    all NULL in the year sums to NULL.
    """
    return (wide.groupBy(*keys, F.year("period").alias("yr"))
            .agg(F.count(F.lit(1)).alias("months_in_year"),
                 *[F.sum(m).cast("double").alias(m) for m in metrics]))


def yoy_growth(annual: DataFrame, ch: Channels = DEFAULT, keys=KEYS,
               with_months: bool = True) -> DataFrame:
    """Yearly volumes with percent growth on the entity's previous year present.

    Growth compares rows, so a missing year is spanned; NULL on the first row, a NULL
    side or a zero previous value. Rounded to 2 decimals, halves away from zero.
    """
    w = _by(keys, "yr")
    cols = [*keys, "yr"] + (["months_in_year"] if with_months else [])
    for c in ch.both:
        vol = F.col(ch.volume(c))
        cols += [vol.alias(f"{c}_vol"), growth_pct(vol, F.lag(vol).over(w)).alias(f"{c}_yoy_pct")]
    return annual.select(*cols)


def complete_years(annual: DataFrame, periods: int = 12) -> DataFrame:
    """Entity-years with exactly ``periods`` wide rows (a metric may still be NULL in some)."""
    return annual.where(F.col("months_in_year") == periods)


def growth_complete_years(annual: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """Growth among complete years only: the previous row is the nearest complete year."""
    return yoy_growth(complete_years(annual), ch, keys, with_months=False)


def _ticket(value_sum: F.Column, volume_sum: F.Column, scale: float) -> F.Column:
    return safe_ratio(F.lit(scale) * value_sum, volume_sum)


def avg_ticket(wide: DataFrame, ch: Channels = DEFAULT, scale: float = UNITS_PER_TICKET,
               digits: int | None = 0, keys=KEYS, periods: int | None = None,
               suffix: str = "_avg_baht") -> DataFrame:
    """Average value per transaction per entity and year, as a ratio of yearly sums.

    Each sum skips its own NULLs, so the two may cover different months. NULL when the
    volume sum is 0 or NULL or the value sum is NULL. ``periods`` keeps only years with
    that many wide rows; ``digits=None`` leaves the ratio unrounded.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in ch.both:
        aggs += [F.sum(ch.value(c)).alias(f"_{c}_val"), F.sum(ch.volume(c)).alias(f"_{c}_vol")]
    yearly = wide.groupBy(*keys, F.year("period").alias("yr")).agg(*aggs)
    if periods is not None:
        yearly = yearly.where(F.col("_rows") == periods)
    cols = [*keys, "yr"]
    for c in ch.both:
        ratio = _ticket(F.col(f"_{c}_val"), F.col(f"_{c}_vol"), scale)
        cols.append((round_half_away(ratio, digits) if digits is not None else ratio)
                    .alias(f"{c}{suffix}"))
    return yearly.select(*cols)


def ticket_trend(wide: DataFrame, ch: Channels = DEFAULT, scale: float = UNITS_PER_TICKET,
                 keys=KEYS, periods: int = 12) -> DataFrame:
    """Unrounded average ticket per channel, complete years only (chart data)."""
    return avg_ticket(wide, ch, scale, digits=None, keys=keys, periods=periods, suffix="_avg")


def ticket_ratio(trend: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """How many times the incumbent's average ticket is the challenger's."""
    return trend.select(*keys, "yr", safe_ratio(F.col(f"{ch.incumbent}_avg"),
                                                F.col(f"{ch.challenger}_avg")).alias("ratio"))


# ---------------------------------------------------------------- monthly comparisons


def common_periods(wide: DataFrame, cols: list[str], keys=KEYS) -> DataFrame:
    """Months where every column in ``cols`` is present (zero counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return wide.where(cond).select(*keys, "period", *cols)


def base_period(common: DataFrame, cols: list[str], keys=KEYS,
                names: list[str] | None = None) -> DataFrame:
    """Per entity, the earliest common month and its values (the index base)."""
    names = names or [f"base_{c}" for c in cols]
    first = (common.groupBy(*keys)
             .agg(F.min_by(F.struct("period", *cols), F.col("period")).alias("_b")))
    return first.select(*keys, F.col("_b.period").alias("base_period"),
                        *[F.col(f"_b.{c}").alias(n) for c, n in zip(cols, names)])


def rebased_index(common: DataFrame, cols: list[str], out: list[str], base: float = 100.0,
                  digits: int = 1, keys=KEYS) -> DataFrame:
    """Each common month's values as an index of the entity's first common month.

    All columns share the one base month; the base value comes from the first row of an
    ordered window on the entity, so no join is needed. NULL when the base value is 0.
    """
    w = _by(keys, "period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return common.select(*keys, "period", *[
        round_half_away(safe_ratio(F.lit(base) * F.col(c), F.first(c).over(w)), digits).alias(o)
        for c, o in zip(cols, out)])


def lead_flag(wide: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """Months with both values; ``<challenger>_ahead`` when the challenger is strictly above."""
    inc, chal = ch.value(ch.incumbent), ch.value(ch.challenger)
    both = common_periods(wide, [inc, chal], keys)
    return both.withColumn(f"{ch.challenger}_ahead", F.col(chal) > F.col(inc))


def first_lead_months(flags: DataFrame, n: int = 3, ch: Channels = DEFAULT,
                      keys=KEYS) -> DataFrame:
    """Per entity, the ``n`` earliest months with the challenger ahead, consecutive or not."""
    ahead = flags.where(F.col(f"{ch.challenger}_ahead"))
    ranked = ahead.withColumn("_rank", F.row_number().over(_by(keys, "period")))
    return (ranked.where(F.col("_rank") <= n)
            .select(*keys, F.col("period").alias("crossover_month"),
                    ch.value(ch.incumbent), ch.value(ch.challenger)))


def crossover_point(flags: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """Per entity, the first month the challenger leads; entities never ahead get no row."""
    ahead = flags.where(F.col(f"{ch.challenger}_ahead"))
    inc, chal = ch.value(ch.incumbent), ch.value(ch.challenger)
    first = ahead.groupBy(*keys).agg(
        F.min_by(F.struct("period", inc, chal), F.col("period")).alias("_c"))
    return first.select(*keys, F.col("_c.period").alias("crossover_month"),
                        F.col(f"_c.{inc}").alias(inc), F.col(f"_c.{chal}").alias(chal))


def crossover_series(wide: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """Both monthly value series, NULL months kept, with the crossover month marked."""
    inc, chal = ch.value(ch.incumbent), ch.value(ch.challenger)
    ahead_month = F.when(F.col(inc).isNotNull() & F.col(chal).isNotNull()
                         & (F.col(chal) > F.col(inc)), F.col("period"))
    first_ahead = F.min(ahead_month).over(Window.partitionBy(*keys))
    return wide.select(*keys, "period", inc, chal,
                       F.coalesce(F.col("period") == first_ahead, F.lit(False))
                       .alias("is_crossover"))


def permanent_lead_month(flags: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """Per entity, the month from which the challenger has stayed ahead in every later
    month with both values; entities whose latest such month is not a lead get no row."""
    ahead = F.col(f"{ch.challenger}_ahead")
    last_behind = F.max(F.when(~ahead, F.col("period"))).over(Window.partitionBy(*keys))
    tail = (flags.withColumn("_last_behind", last_behind)
            .where(F.col("_last_behind").isNull() | (F.col("period") > F.col("_last_behind"))))
    return tail.groupBy(*keys).agg(F.min("period").alias("since_month"),
                                   F.count(F.lit(1)).alias("months_ahead"))


def challenger_share(wide: DataFrame, ch: Channels = DEFAULT, keys=KEYS) -> DataFrame:
    """Challenger's share of the combined value of both channels, per month with both."""
    inc, chal = ch.value(ch.incumbent), ch.value(ch.challenger)
    both = common_periods(wide, [inc, chal], keys)
    return both.select(*keys, "period",
                       safe_ratio(F.col(chal), F.col(chal) + F.col(inc))
                       .alias(f"{ch.challenger}_share"))


def earliest_crossovers(points: DataFrame, n: int = 10, exclude: tuple[str, ...] = ("natl",),
                        key: str = "entity_code") -> DataFrame:
    """The ``n`` entities whose challenger first led earliest, ties by entity ascending.

    A top-k: each partition keeps its best ``n`` before the merge, so nothing large moves.
    """
    top = (points.where(~F.col(key).isin(*exclude))
           .orderBy(F.col("crossover_month").asc(), F.col(key).asc()).limit(n))
    w = Window.orderBy(F.col("crossover_month").asc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "crossover_month")


# ---------------------------------------------------------------- trends


def decline_rate_fit(long: DataFrame, metric: str = "cheque_volume", min_months: int = 12,
                     origin: str = "2014-01-01", keys=KEYS) -> DataFrame:
    """Per entity, the fitted yearly rate of change of a metric from a log-linear trend.

    ``b`` is the least-squares slope of ``ln(value)`` on the month number (months since
    ``origin``); the yearly change is ``100 * (exp(12 b) - 1)``. Non-positive values are
    left out; entities with fewer than ``min_months`` points get no row.
    """
    pts = long.where((F.col("metric") == metric) & (F.col("value") > 0))
    month_no = (F.months_between(F.col("period"), F.to_date(F.lit(origin)))).cast("double")
    fit = (pts.select(*keys, month_no.alias("t"), F.ln("value").alias("y"))
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_months"), F.regr_slope("y", "t").alias("_b")))
    return (fit.where(F.col("n_months") >= min_months)
            .select(*keys, "n_months",
                    (F.lit(100.0) * (F.exp(F.lit(12.0) * F.col("_b")) - F.lit(1.0)))
                    .alias("annual_change_pct")))


def approx_ticket_quantiles(tickets: DataFrame, column: str = "mobile_avg_baht",
                            exclude: tuple[str, ...] = ("natl",), accuracy: int = 10000,
                            key: str = "entity_code") -> DataFrame:
    """Per year, approximate median and 90th percentile of an average-ticket column.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them, with a
    rank error of at most ``n / accuracy``.
    """
    rows = tickets.where(F.col(column).isNotNull() & ~F.col(key).isin(*exclude))
    q = F.percentile_approx(column, [0.5, 0.9], accuracy)
    return (rows.groupBy("yr").agg(F.count(F.lit(1)).alias("n_entities"), q.alias("_q"))
            .select("yr", "n_entities", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))
