"""The ingest job: plan the run's requests, fetch them with retries, archive the replies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.functions.json_records import locate_replies
from periodica.session import cut_lineage
from periodica.sources.fetch import Transport, ensure_ready, fetch_json, to_archive_rows
from periodica.sources.landing import land_raw, succeeded
from periodica.sources.requests import PLAN_COLUMNS, REPLY_CAP, pending_requests
from periodica.sources.requests import request_plan as plan_requests
from periodica.sources.tables import SourceTables


def last_run_day(raw: DataFrame) -> dt.date:
    """The fetch day of the archive's latest ingest run (one aggregated row)."""
    return raw.agg(F.max("fetched_at").alias("d")).first()["d"]


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request of the archive's latest run day: catalogue, searches, windows."""
    tables = SourceTables(spark, data_dir)
    day = last_run_day(tables.raw_snapshots)
    return plan_requests(tables.series_registry, tables.search_terms, day)


def pending_for_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the latest run day that still lack a successful landed reply."""
    tables = SourceTables(spark, data_dir)
    day = last_run_day(tables.raw_snapshots)
    plan = plan_requests(tables.series_registry, tables.search_terms, day)
    return pending_requests(plan, tables.raw_snapshots, day)


def _same(plan: DataFrame) -> DataFrame:
    return plan


def ingest(tables: SourceTables, transport: Transport, run_day: dt.date | str,
           archive_table: str, parallelism: int = 8, resume_from: DataFrame | None = None,
           enrich: Callable[[DataFrame], DataFrame] = _same, **fetch_options) -> DataFrame:
    """Plan, fetch and land one run; returns the fetch results (as archive rows).

    With ``resume_from`` (the archive as landed so far) only the requests of the day
    without a successful reply are fetched. ``enrich`` may add columns to the planned
    requests that the transport reads. The results are materialised once so that each
    request is fetched exactly once, then landed. A transport without an API key stops the run
    before its first request.
    """
    ensure_ready(transport)
    plan = plan_requests(tables.series_registry, tables.search_terms, run_day)
    if resume_from is not None:
        plan = pending_requests(plan, resume_from, run_day)
    return fetch_and_land(tables, plan, transport, run_day, archive_table, parallelism, enrich, **fetch_options)


def fetch_and_land(tables: SourceTables, plan: DataFrame, transport: Transport, run_day: dt.date | str,
                   archive_table: str, parallelism: int = 8, enrich: Callable[[DataFrame], DataFrame] = _same,
                   **fetch_options) -> DataFrame:
    """Fetch each request of ``plan`` once and archive the replies; returns them as archive rows."""
    fetched = fetch_json(enrich(plan), transport, parallelism=parallelism, **fetch_options)
    rows = cut_lineage(to_archive_rows(fetched, tables.series_registry, run_day))
    land_raw(rows, archive_table)
    return rows


def page_series(tables: SourceTables, transport: Transport, run_day: dt.date | str,
                archive_table: str | None = None, cap: int = REPLY_CAP, parallelism: int = 8,
                enrich: Callable[[DataFrame], DataFrame] = _same,
                **fetch_options) -> DataFrame:
    """Fetch each series window after window until a reply is shorter than its window.

    A window holds as many months as the registry says a reply of the series may have
    (``window_months``, else ``cap``). Each round fetches the next window of every series
    still open, in parallel across series. A series closes when a successful reply is short
    or its range ends. A failed window does not close it: the next ones are fetched all the
    same, and the failed one is returned with its error, to be fetched again. Returns all
    fetched windows as archive rows, with the window number in ``request_name`` (``_p<n>``), and
    lands the successful ones in ``archive_table`` if that is given.
    """
    ensure_ready(transport)
    day = F.lit(str(run_day)).cast("date")
    reg = tables.series_registry
    start = F.trunc(F.col("requested_from").try_cast("date"), "month")
    stop = F.coalesce(F.col("requested_to").try_cast("date"), day)
    size = F.when(F.col("window_months") > 0, F.col("window_months")).otherwise(cap).cast("int")
    open_series = reg.select("prefix", "series_code", start.alias("_from"), stop.alias("_to"),
                             size.alias("_size")).where("_from <= _to")
    results = None
    round_no = 0
    while results is None or not open_series.isEmpty():
        round_no += 1
        window_start = F.add_months(F.col("_from"), F.col("_size") * (round_no - 1))
        window_end = F.least(F.last_day(F.add_months(window_start, F.col("_size") - 1)), F.col("_to"))
        plan = (open_series.select(
            F.concat(F.col("prefix"), F.lit(f"_p{round_no}")).alias("request_name"),
            F.lit("/observations/").alias("path"), "series_code",
            F.lit(None).cast("string").alias("keyword"),
            F.date_format(window_start, "yyyy-MM-dd").alias("start_period"),
            F.date_format(window_end, "yyyy-MM-dd").alias("end_period"),
            F.lit("asc").alias("sort_by"), "prefix", "_from", "_to", "_size"))
        fetched = cut_lineage(fetch_json(enrich(plan), transport, parallelism=parallelism,
                                         **fetch_options))
        counted = locate_replies(fetched.withColumn("_reply", F.col("body")), body_col="_reply")
        counted = counted.withColumn("_n", F.coalesce(F.col("n_records"), F.lit(0)))
        rows = to_archive_rows(counted.select(*PLAN_COLUMNS, "params", "status", "attempts",
                                              "body", "error"), reg, run_day)
        results = rows if results is None else results.unionByName(rows)
        goes_on = ~succeeded(counted) | (F.col("_n") >= F.col("_size"))
        more = F.add_months(F.col("_from"), F.col("_size") * round_no) <= F.col("_to")
        open_series = counted.where(goes_on & more).select("prefix", "series_code", "_from", "_to", "_size")
    if archive_table is not None:
        results = cut_lineage(results)
        land_raw(results, archive_table)
    return results


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the plan of the archive's latest run day, and what is still pending.

LAST_DAY_PLAN_SQL = """
WITH day AS (SELECT max(fetched_at) AS run_day FROM raw_snapshots),
reg AS (
    SELECT prefix, series_code,
           CAST(date_trunc('month', try_cast(requested_from AS DATE)) AS DATE) AS first_month,
           coalesce(try_cast(requested_to AS DATE), run_day) AS stop,
           coalesce(window_months, 120) AS size
    FROM series_registry, day
),
counted AS (
    SELECT *, (year(stop) * 12 + month(stop)) - (year(first_month) * 12 + month(first_month)) + 1
              AS months
    FROM reg
),
windows AS (
    SELECT *, CAST(ceil(months / size) AS BIGINT) AS n_windows,
           unnest(range(CAST(ceil(months / size) AS BIGINT))) AS i
    FROM counted WHERE months > 0
),
plan AS (
    SELECT 'series_catalog' AS request_name, '/categorylist/category_list/' AS path,
           NULL::VARCHAR AS series_code, NULL::VARCHAR AS keyword, NULL::VARCHAR AS start_period,
           NULL::VARCHAR AS end_period, NULL::VARCHAR AS sort_by
    UNION ALL
    SELECT request_name, '/search-series/', NULL, keyword, NULL, NULL, NULL FROM search_terms
    UNION ALL
    SELECT CASE WHEN n_windows >= 2
                THEN prefix || '_p' || lpad(CAST(i + 1 AS VARCHAR),
                                            CAST(length(CAST(n_windows AS VARCHAR)) AS INTEGER), '0')
                ELSE prefix END,
           '/observations/', series_code, NULL,
           strftime(first_month + to_months(CAST(i * size AS INTEGER)), '%Y-%m-%d'),
           strftime(least(last_day(first_month + to_months(CAST(i * size + size - 1 AS INTEGER))),
                          stop), '%Y-%m-%d'),
           'asc'
    FROM windows
)
"""

REQUEST_PLAN_SQL = LAST_DAY_PLAN_SQL + "SELECT * FROM plan"

PENDING_REQUESTS_SQL = LAST_DAY_PLAN_SQL + """
SELECT p.* FROM plan p
WHERE p.request_name NOT IN (
    SELECT r.request_name FROM raw_snapshots r, day
    WHERE r.fetched_at = day.run_day AND r.status = 200 AND r.error IS NULL
      AND r.body IS NOT NULL)
"""
