"""The analysis and chart jobs: read W (or L) and answer the displacement questions.

Entry points take a session and the archive folder; W and L are derived from the
archive by the clean job's stages (the record search runs once per session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.operators import analytics as A
from periodica.operators import breakdown, findings, peers, phases, seasonality
from periodica.operators import forecast as FC
from periodica.operators import regional as G
from periodica.plans.clean_job import CleanStages, after_clean_chain, clean_run, clean_stages
from periodica.plans.workspace import table_name
from periodica.session import cut_lineage
from periodica.sources.tables import WIDE_TABLE, SourceTables, write_table

CH = A.DEFAULT
VOLUMES = [CH.volume(CH.incumbent), CH.volume(CH.challenger)]


def _stages(spark: SparkSession, data_dir: str) -> CleanStages:
    return clean_stages(SourceTables(spark, data_dir))


def _wide(spark, data_dir) -> DataFrame:
    return _stages(spark, data_dir).wide


def _annual(spark, data_dir) -> DataFrame:
    stages = _stages(spark, data_dir)
    return A.annual_rollup(stages.wide, stages.metrics)


def _flags(spark, data_dir) -> DataFrame:
    return A.lead_flag(_wide(spark, data_dir), CH)


def annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric summed per entity and year, with the year's count of wide rows."""
    return _annual(spark, data_dir)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cheque and mobile volumes with growth on the previous year present."""
    return A.yoy_growth(_annual(spark, data_dir), CH)


def avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average baht per transaction per channel, entity and year (ratio of sums)."""
    return A.avg_ticket(_wide(spark, data_dir), CH)


def complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-years with twelve wide rows."""
    return A.complete_years(_annual(spark, data_dir))


def growth_complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume growth among complete years only."""
    return A.growth_complete_years(_annual(spark, data_dir), CH)


def common_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which both channel volumes are present."""
    return A.common_periods(_wide(spark, data_dir), VOLUMES)


def base_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the first month with both volumes, and those volumes."""
    common = A.common_periods(_wide(spark, data_dir), VOLUMES)
    return A.base_period(common, VOLUMES,
                         names=[f"base_{CH.incumbent}", f"base_{CH.challenger}"])


def rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both volumes rebased to 100 at the entity's first common month."""
    common = A.common_periods(_wide(spark, data_dir), VOLUMES)
    return A.rebased_index(common, VOLUMES, [f"{CH.incumbent}_idx", f"{CH.challenger}_idx"])


def lead_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with both values, flagged where mobile value is strictly above cheque."""
    return _flags(spark, data_dir)


def first_lead_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the first three months with mobile value ahead."""
    return A.first_lead_months(_flags(spark, data_dir), 3, CH)


def crossover_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the first month with mobile value ahead."""
    return A.crossover_point(_flags(spark, data_dir), CH)


def crossover_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both monthly value series with the crossover month marked (chart data)."""
    return A.crossover_series(_wide(spark, data_dir), CH)


def ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded average ticket per channel for complete years (chart data)."""
    return A.ticket_trend(_wide(spark, data_dir), CH)


def ticket_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times the average cheque is the average mobile payment."""
    return A.ticket_ratio(A.ticket_trend(_wide(spark, data_dir), CH), CH)


def permanent_lead_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the month since which mobile value has stayed ahead."""
    return A.permanent_lead_month(_flags(spark, data_dir), CH)


def challenger_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile's monthly share of the combined cheque and mobile value."""
    return A.challenger_share(_wide(spark, data_dir), CH)


def earliest_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reporters whose mobile value overtook cheque value earliest."""
    return A.earliest_crossovers(A.crossover_point(_flags(spark, data_dir), CH))


def decline_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the fitted yearly change of cheque volume (log-linear trend)."""
    return A.decline_rate_fit(_stages(spark, data_dir).long, CH.volume(CH.incumbent))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the mobile average ticket per year."""
    return A.approx_ticket_quantiles(A.avg_ticket(_wide(spark, data_dir), CH),
                                     f"{CH.challenger}_avg_baht")


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of every metric per region."""
    tables = SourceTables(spark, data_dir)
    return G.regional_rollup(_stages(spark, data_dir).long, tables.reporters)


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cheque and mobile volume growth per region."""
    return G.regional_growth(regional_rollup(spark, data_dir), CH)


def crossover_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month, how many reporters have mobile value ahead."""
    tables = SourceTables(spark, data_dir)
    return G.crossover_by_region(_flags(spark, data_dir), tables.reporters, CH)


def channel_mix_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly value per channel for each kind of reporter."""
    tables = SourceTables(spark, data_dir)
    return G.channel_mix_by_kind(_stages(spark, data_dir).long, tables.metric_catalog,
                                 tables.reporters)


def channel_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of the yearly value of a kind of reporter."""
    return G.channel_mix_share(channel_mix_by_kind(spark, data_dir))


def yearly_report(wide: DataFrame) -> DataFrame:
    """Per entity and year of ``wide``: months seen, volumes, growth and average payments."""
    growth = A.yoy_growth(A.annual_rollup(wide, VOLUMES), CH)
    return growth.join(A.avg_ticket(wide, CH), ["entity_code", "yr"], "left")


def stored_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive, then analyse the stored wide table alone.

    Returns the yearly report. The rebased index and the first months in the lead are
    written to the tables ``rebased_index`` and ``first_lead_months``.
    """
    clean_run(spark, data_dir)
    spark.catalog.refreshTable(table_name(spark, WIDE_TABLE))
    wide = spark.table(table_name(spark, WIDE_TABLE))
    index = A.rebased_index(A.common_periods(wide, VOLUMES), VOLUMES,
                            [f"{CH.incumbent}_idx", f"{CH.challenger}_idx"])
    write_table(index, table_name(spark, "rebased_index"))
    write_table(A.first_lead_months(A.lead_flag(wide, CH), 3, CH), table_name(spark, "first_lead_months"))
    return cut_lineage(yearly_report(wide))


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporter: the fall of cheques, mobile's lead and the change of average payments."""
    return findings.findings_report(_wide(spark, data_dir), CH)


def payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly payments by region, kind of reporter and channel, with all subtotals."""
    tables = SourceTables(spark, data_dir)
    return breakdown.payment_cube(_stages(spark, data_dir).long, tables.metric_catalog, tables.reporters)


def ticket_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why average payments changed: own averages, shifting volume, reporters joining or leaving."""
    return breakdown.ticket_drivers(complete_years(spark, data_dir), CH)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """L with each series' trend, seasonal factors and seasonally adjusted values."""
    return seasonality.seasonal_adjustment(_stages(spark, data_dir).long)


def month_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of each series with an estimate from the other months and its bounds."""
    return seasonality.month_estimates(_stages(spark, data_dir).long)


def trend_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each series changed its pace, and its yearly change in every phase."""
    return phases.trend_phases(_stages(spark, data_dir).long)


def similar_adopters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reporter, the five whose mobile volume took the most similar course."""
    return peers.similar_adopters(_stages(spark, data_dir).long, CH.volume(CH.challenger))


def crossover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For reporters whose mobile value never led: the month the trends say it will."""
    return FC.crossover_forecast(_wide(spark, data_dir), CH)


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the forecast on reporters that did cross."""
    wide = _wide(spark, data_dir)
    return FC.crossover_backtest(wide, A.crossover_point(A.lead_flag(wide, CH), CH), 12, CH)


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis job's four results as one tagged table.

    Each row carries ``analysis`` (growth, ticket, index, lead), the entity, a year or
    month, and the analysis' two figures per channel as ``cheque`` and ``mobile``. Growth
    rows also have the year's volumes and ``months_in_year``, which marks partial years.
    """
    wide = _wide(spark, data_dir)
    annual = A.annual_rollup(wide, _stages(spark, data_dir).metrics)
    inc, chal = CH.incumbent, CH.challenger
    growth = A.yoy_growth(annual, CH).select(
        F.lit("growth").alias("analysis"), "entity_code", "yr", F.lit(None).cast("date")
        .alias("period"), F.col(f"{inc}_yoy_pct").alias(inc), F.col(f"{chal}_yoy_pct").alias(chal),
        f"{inc}_vol", f"{chal}_vol", "months_in_year")
    ticket = A.avg_ticket(wide, CH).select(
        F.lit("ticket").alias("analysis"), "entity_code", "yr", F.lit(None).cast("date")
        .alias("period"), F.col(f"{inc}_avg_baht").alias(inc),
        F.col(f"{chal}_avg_baht").alias(chal))
    common = A.common_periods(wide, VOLUMES)
    index = A.rebased_index(common, VOLUMES, [inc, chal]).select(
        F.lit("index").alias("analysis"), "entity_code", F.year("period").alias("yr"), "period",
        inc, chal)
    lead = A.first_lead_months(A.lead_flag(wide, CH), 3, CH).select(
        F.lit("lead").alias("analysis"), "entity_code",
        F.year("crossover_month").alias("yr"), F.col("crossover_month").alias("period"),
        F.col(CH.value(inc)).alias(inc), F.col(CH.value(chal)).alias(chal))
    rest = ticket.unionByName(index).unionByName(lead)
    return growth.unionByName(rest, allowMissingColumns=True)


def charts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart job's data as one tagged table: the crossover series and the
    complete-year ticket trend (``chart`` = crossover or ticket)."""
    wide = _wide(spark, data_dir)
    inc, chal = CH.incumbent, CH.challenger
    series = A.crossover_series(wide, CH).select(
        F.lit("crossover").alias("chart"), "entity_code", "period",
        F.year("period").alias("yr"), F.col(CH.value(inc)).alias(inc),
        F.col(CH.value(chal)).alias(chal), "is_crossover")
    trend = A.ticket_trend(wide, CH).select(
        F.lit("ticket").alias("chart"), "entity_code", F.lit(None).cast("date").alias("period"),
        "yr", F.col(f"{inc}_avg").alias(inc), F.col(f"{chal}_avg").alias(chal),
        F.lit(None).cast("boolean").alias("is_crossover"))
    return series.unionByName(trend)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each analysis returns, over the clean chain's W and L.

ANNUAL_SQL = """
, annual AS (
    SELECT entity_code, CAST(year(period) AS INTEGER) AS yr, count(*) AS months_in_year,
           sum(cheque_volume) AS cheque_volume, sum(cheque_value) AS cheque_value,
           sum(mobile_volume) AS mobile_volume, sum(mobile_value) AS mobile_value,
           sum(card_volume) AS card_volume, sum(card_value) AS card_value
    FROM wide GROUP BY entity_code, year(period)
)
"""

FLAGS_SQL = """
, flags AS (
    SELECT entity_code, period, cheque_value, mobile_value,
           mobile_value > cheque_value AS mobile_ahead
    FROM wide WHERE cheque_value IS NOT NULL AND mobile_value IS NOT NULL
)
"""

COMMON_SQL = """
, common AS (
    SELECT entity_code, period, cheque_volume, mobile_volume
    FROM wide WHERE cheque_volume IS NOT NULL AND mobile_volume IS NOT NULL
)
"""

POINTS_SQL = FLAGS_SQL + """
, points AS (
    SELECT entity_code, period AS crossover_month, cheque_value, mobile_value
    FROM flags WHERE mobile_ahead
    QUALIFY row_number() OVER (PARTITION BY entity_code ORDER BY period) = 1
)
"""

TICKETS_SQL = """
, tickets AS (
    SELECT entity_code, CAST(year(period) AS INTEGER) AS yr, count(*) AS n_rows,
           1000000 * sum(cheque_value) / nullif(sum(cheque_volume), 0) AS cheque_avg,
           1000000 * sum(mobile_value) / nullif(sum(mobile_volume), 0) AS mobile_avg
    FROM wide GROUP BY entity_code, year(period)
)
"""

REGIONAL_SQL = """
, regional AS (
    SELECT lower(trim(r.region)) AS region, l.metric, l.period, sum(l.value) AS total,
           count(DISTINCT l.entity_code) AS n_entities
    FROM long l LEFT JOIN reporters r USING (entity_code)
    WHERE l.entity_code <> 'natl'
    GROUP BY lower(trim(r.region)), l.metric, l.period
)
"""


def _growth(col: str, prev: str) -> str:
    return (f"round(100 * ({col} / nullif({prev}, 0) - 1), 2) + 0.0")


ANNUAL_ROLLUP_SQL = after_clean_chain(ANNUAL_SQL + "SELECT * FROM annual")

YEARLY_GROWTH_SQL = after_clean_chain(ANNUAL_SQL + f"""
SELECT entity_code, yr, months_in_year,
       cheque_volume AS cheque_vol,
       {_growth('cheque_volume', 'lag(cheque_volume) OVER w')} AS cheque_yoy_pct,
       mobile_volume AS mobile_vol,
       {_growth('mobile_volume', 'lag(mobile_volume) OVER w')} AS mobile_yoy_pct
FROM annual WINDOW w AS (PARTITION BY entity_code ORDER BY yr)
""")

AVERAGE_TICKET_SQL = after_clean_chain(TICKETS_SQL + """
SELECT entity_code, yr, round(cheque_avg, 0) + 0.0 AS cheque_avg_baht,
       round(mobile_avg, 0) + 0.0 AS mobile_avg_baht
FROM tickets
""")

COMPLETE_YEARS_SQL = after_clean_chain(ANNUAL_SQL + """
SELECT * FROM annual WHERE months_in_year = 12
""")

COMPLETE_YEAR_GROWTH_SQL = after_clean_chain(ANNUAL_SQL + f"""
SELECT entity_code, yr, cheque_volume AS cheque_vol,
       {_growth('cheque_volume', 'lag(cheque_volume) OVER w')} AS cheque_yoy_pct,
       mobile_volume AS mobile_vol,
       {_growth('mobile_volume', 'lag(mobile_volume) OVER w')} AS mobile_yoy_pct
FROM annual WHERE months_in_year = 12
WINDOW w AS (PARTITION BY entity_code ORDER BY yr)
""")

COMMON_MONTHS_SQL = after_clean_chain(COMMON_SQL + "SELECT * FROM common")

BASE_MONTH_SQL = after_clean_chain(COMMON_SQL + """
SELECT entity_code, period AS base_period, cheque_volume AS base_cheque,
       mobile_volume AS base_mobile
FROM common QUALIFY row_number() OVER (PARTITION BY entity_code ORDER BY period) = 1
""")

REBASED_INDEX_SQL = after_clean_chain(COMMON_SQL + """
, base AS (
    SELECT entity_code, cheque_volume AS base_cheque, mobile_volume AS base_mobile
    FROM common QUALIFY row_number() OVER (PARTITION BY entity_code ORDER BY period) = 1
)
SELECT c.entity_code, c.period,
       round(100 * c.cheque_volume / nullif(b.base_cheque, 0), 1) + 0.0 AS cheque_idx,
       round(100 * c.mobile_volume / nullif(b.base_mobile, 0), 1) + 0.0 AS mobile_idx
FROM common c JOIN base b USING (entity_code)
""")

LEAD_FLAGS_SQL = after_clean_chain(FLAGS_SQL + "SELECT * FROM flags")

FIRST_LEADS_SQL = after_clean_chain(FLAGS_SQL + """
SELECT entity_code, period AS crossover_month, cheque_value, mobile_value
FROM flags WHERE mobile_ahead
QUALIFY row_number() OVER (PARTITION BY entity_code ORDER BY period) <= 3
""")

CROSSOVER_POINT_SQL = after_clean_chain(POINTS_SQL + "SELECT * FROM points")

CROSSOVER_SERIES_SQL = after_clean_chain(POINTS_SQL + """
SELECT w.entity_code, w.period, w.cheque_value, w.mobile_value,
       coalesce(w.period = p.crossover_month, false) AS is_crossover
FROM wide w LEFT JOIN points p USING (entity_code)
""")

TICKET_TREND_SQL = after_clean_chain(TICKETS_SQL + """
SELECT entity_code, yr, cheque_avg, mobile_avg FROM tickets WHERE n_rows = 12
""")

TICKET_RATIO_SQL = after_clean_chain(TICKETS_SQL + """
SELECT entity_code, yr, cheque_avg / nullif(mobile_avg, 0) AS ratio
FROM tickets WHERE n_rows = 12
""")

PERMANENT_LEAD_SQL = after_clean_chain(FLAGS_SQL + """
, marked AS (
    SELECT *, max(CASE WHEN NOT mobile_ahead THEN period END)
                  OVER (PARTITION BY entity_code) AS last_behind
    FROM flags
)
SELECT entity_code, min(period) AS since_month, count(*) AS months_ahead
FROM marked WHERE last_behind IS NULL OR period > last_behind
GROUP BY entity_code
""")

MOBILE_SHARE_SQL = after_clean_chain("""
SELECT entity_code, period, mobile_value / nullif(cheque_value + mobile_value, 0) AS mobile_share
FROM wide WHERE cheque_value IS NOT NULL AND mobile_value IS NOT NULL
""")

EARLIEST_CROSSOVERS_SQL = after_clean_chain(POINTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY crossover_month, entity_code) AS INTEGER) AS rank,
       entity_code, crossover_month
FROM points WHERE entity_code <> 'natl'
ORDER BY crossover_month, entity_code LIMIT 10
""")

CHEQUE_DECLINE_FIT_SQL = after_clean_chain("""
, pts AS (
    SELECT entity_code,
           CAST((year(period) - 2014) * 12 + month(period) - 1 AS DOUBLE) AS t, ln(value) AS y
    FROM long WHERE metric = 'cheque_volume' AND value > 0
)
SELECT entity_code, count(*) AS n_months,
       100 * (exp(12 * regr_slope(y, t)) - 1) AS annual_change_pct
FROM pts GROUP BY entity_code HAVING count(*) >= 12
""")

REGIONAL_TOTALS_SQL = after_clean_chain(REGIONAL_SQL + "SELECT * FROM regional")

REGIONAL_GROWTH_SQL = after_clean_chain(REGIONAL_SQL + f"""
, yearly AS (
    SELECT region, CAST(year(period) AS INTEGER) AS yr,
           sum(CASE WHEN metric = 'cheque_volume' THEN total END) AS cheque_vol,
           sum(CASE WHEN metric = 'mobile_volume' THEN total END) AS mobile_vol
    FROM regional GROUP BY region, year(period)
)
SELECT region, yr, cheque_vol,
       {_growth('cheque_vol', 'lag(cheque_vol) OVER w')} AS cheque_yoy_pct,
       mobile_vol,
       {_growth('mobile_vol', 'lag(mobile_vol) OVER w')} AS mobile_yoy_pct
FROM yearly WINDOW w AS (PARTITION BY region ORDER BY yr)
""")

REGIONAL_CROSSOVERS_SQL = after_clean_chain(FLAGS_SQL + """
SELECT lower(trim(r.region)) AS region, f.period, count(*) AS n_both,
       count(*) FILTER (WHERE f.mobile_ahead) AS n_ahead,
       count(*) FILTER (WHERE f.mobile_ahead) / count(*) AS share_ahead
FROM flags f LEFT JOIN reporters r USING (entity_code)
WHERE f.entity_code <> 'natl'
GROUP BY lower(trim(r.region)), f.period
""")

CHANNEL_MIX_SQL = after_clean_chain("""
SELECT r.kind, c.channel, CAST(year(l.period) AS INTEGER) AS yr, sum(l.value) AS total_value,
       count(DISTINCT l.entity_code) AS n_entities
FROM long l JOIN metric_catalog c ON l.metric = c.metric AND c.measure = 'value'
LEFT JOIN reporters r USING (entity_code)
GROUP BY r.kind, c.channel, year(l.period)
""")

PAYMENT_CUBE_SQL = after_clean_chain("""
, facts AS (
    SELECT CAST(year(l.period) AS INTEGER) AS yr, lower(trim(r.region)) AS region, r.kind, c.channel,
           l.entity_code, c.measure, l.value * c.unit_factor AS amount
    FROM long l JOIN metric_catalog c USING (metric) LEFT JOIN reporters r USING (entity_code)
    WHERE l.entity_code <> 'natl'
), cubed AS (
    SELECT yr, grouping(region) = 1 AS all_regions, grouping(kind) = 1 AS all_kinds,
           grouping(channel) = 1 AS all_channels, region, kind, channel,
           sum(amount) FILTER (WHERE measure = 'value') AS total_baht,
           sum(amount) FILTER (WHERE measure = 'volume') AS n_payments,
           count(DISTINCT entity_code) AS n_entities
    FROM facts GROUP BY yr, CUBE (region, kind, channel)
)
SELECT yr, all_regions, all_kinds, all_channels, region, kind, channel, total_baht, n_payments,
       total_baht / nullif(n_payments, 0) AS avg_baht, n_entities
FROM cubed
""")

TICKET_DRIVERS_SQL = after_clean_chain(ANNUAL_SQL + """
, sides AS (
    SELECT entity_code, yr, 'cheque' AS channel, cheque_volume AS vol, cheque_value AS val
    FROM annual WHERE months_in_year = 12 AND entity_code <> 'natl'
    UNION ALL
    SELECT entity_code, yr, 'mobile', mobile_volume, mobile_value
    FROM annual WHERE months_in_year = 12 AND entity_code <> 'natl'
), parts AS (
    SELECT channel, yr, entity_code, 1000000 * val / vol AS p,
           vol / sum(vol) OVER (PARTITION BY channel, yr) AS s
    FROM sides WHERE vol > 0 AND val IS NOT NULL
), means AS (
    SELECT channel, yr, sum(s * p) AS a FROM parts GROUP BY channel, yr
), years AS (
    SELECT n.channel, n.yr, b.a AS avg_before, n.a AS avg_now, (b.a + n.a) / 2 AS m
    FROM means n JOIN means b ON b.channel = n.channel AND b.yr = n.yr - 1
)
SELECT channel, yr, avg_before, avg_now,
       (SELECT coalesce(sum((n.p - b.p) * (b.s + n.s) / 2), 0) FROM parts n JOIN parts b
          ON b.channel = n.channel AND b.yr = n.yr - 1 AND b.entity_code = n.entity_code
        WHERE n.channel = y.channel AND n.yr = y.yr) AS own_change,
       (SELECT coalesce(sum(((n.p + b.p) / 2 - y.m) * (n.s - b.s)), 0) FROM parts n JOIN parts b
          ON b.channel = n.channel AND b.yr = n.yr - 1 AND b.entity_code = n.entity_code
        WHERE n.channel = y.channel AND n.yr = y.yr) AS shift,
       (SELECT coalesce(sum(n.s * (n.p - y.m)), 0) FROM parts n
        WHERE n.channel = y.channel AND n.yr = y.yr AND NOT EXISTS (
            SELECT 1 FROM parts b WHERE b.channel = n.channel AND b.yr = n.yr - 1
                                    AND b.entity_code = n.entity_code))
       - (SELECT coalesce(sum(b.s * (b.p - y.m)), 0) FROM parts b
          WHERE b.channel = y.channel AND b.yr = y.yr - 1 AND NOT EXISTS (
              SELECT 1 FROM parts n WHERE n.channel = b.channel AND n.yr = b.yr + 1
                                      AND n.entity_code = b.entity_code)) AS join_leave
FROM years y
""")
