"""Monitoring job: health of the fetches, the archive and the clean run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodica.operators import catalogue as C
from periodica.operators import history as H
from periodica.operators import monitoring as M
from periodica.operators import records as R
from periodica.plans.clean_job import CleanStages, after_clean_chain, clean_stages
from periodica.session import cut_lineage
from periodica.sources.scan import orphan_snapshots as _orphans
from periodica.sources.landing import raw_landing
from periodica.sources.requests import CATALOGUE_PATH, SEARCH_PATH
from periodica.sources.tables import SourceTables


def _stages(spark: SparkSession, data_dir: str) -> CleanStages:
    return clean_stages(SourceTables(spark, data_dir))


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per fetch day, dataset and outcome."""
    return M.fetch_failures(SourceTables(spark, data_dir).raw_snapshots)


def retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per dataset, attempts needed and success."""
    return M.retry_profile(SourceTables(spark, data_dir).raw_snapshots)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive file names landed more than once."""
    return M.duplicate_landings(SourceTables(spark, data_dir).raw_snapshots)


def approx_distinct_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct series fetched successfully per fetch day."""
    return M.approx_distinct_series_daily(SourceTables(spark, data_dir).raw_snapshots)


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived observation replies that match no registered series."""
    stages = _stages(spark, data_dir)
    return _orphans(stages.archive, stages.tables.series_registry)


def truncated_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that may have been cut at the reply cap."""
    return M.truncated_replies(_stages(spark, data_dir).located)


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies whose records use other field names than their series' first record."""
    stages = _stages(spark, data_dir)
    return M.key_drift(stages.located, stages.keys)


def unit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose replies state a unit other than the catalogue's."""
    stages = _stages(spark, data_dir)
    return M.unit_mismatch(stages.located, stages.tables.metric_catalog)


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the publisher revised between snapshots."""
    return M.revision_log(_stages(spark, data_dir).valid)


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published value with the fetch days on which it was current."""
    stages = _stages(spark, data_dir)
    projected = R.project_metric(stages.located, stages.keys, extra=("fetched_at",))
    return H.value_history(R.valid_records(R.parse_records(projected)))


def findings_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporter's crossover as it stood at the end of each month with new values."""
    history = cut_lineage(value_history(spark, data_dir))
    return H.findings_as_known(history, H.calendar_ends(history))


def revision_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and fetch month, how far revisions moved from the first published value."""
    return H.revision_size(value_history(spark, data_dir))


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: last successful fetch, files, latest month reached."""
    stages = _stages(spark, data_dir)
    return M.snapshot_freshness(stages.located, stages.deduped)


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered series without any row in L."""
    stages = _stages(spark, data_dir)
    return M.missing_series(stages.tables.series_registry, stages.located, stages.deduped)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each series' span in L."""
    return M.series_gaps(_stages(spark, data_dir).long)


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series returned by each archived keyword search."""
    stages = _stages(spark, data_dir)
    return C.search_hits(raw_landing(stages.tables.raw_snapshots, SEARCH_PATH), stages.tables.search_terms)


def catalogue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue categories per fetch day, marked added, kept or dropped."""
    return C.catalogue_categories(raw_landing(_stages(spark, data_dir).tables.raw_snapshots, CATALOGUE_PATH))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each monitoring query returns.

OUTCOME_SQL = """CASE WHEN status = 200 AND error IS NULL THEN 'ok'
            WHEN status = 200 THEN 'non_json'
            WHEN status IS NULL THEN 'no_reply'
            ELSE 'http_' || CAST(status AS VARCHAR) END"""

FETCH_OUTCOMES_SQL = f"""
SELECT fetched_at, dataset, {OUTCOME_SQL} AS outcome, count(DISTINCT snapshot_id) AS n
FROM raw_snapshots GROUP BY ALL
"""

RETRY_COUNTS_SQL = """
SELECT dataset, attempts, coalesce(status = 200 AND error IS NULL, false) AS succeeded,
       count(DISTINCT snapshot_id) AS n
FROM raw_snapshots GROUP BY ALL
"""

REPEATED_FILES_SQL = after_clean_chain("""
, repeated AS (
    SELECT source, count(*) AS n_rows, count(DISTINCT snapshot_id) AS n_ids
    FROM raw_snapshots GROUP BY source HAVING count(*) > 1
)
SELECT r.source, r.n_rows, r.n_ids, a.snapshot_id AS kept_id
FROM repeated r LEFT JOIN archive a USING (source)
""")

ORPHAN_REPLIES_SQL = after_clean_chain("""
SELECT o.source, o.request_name, o.fetched_at
FROM obs o
LEFT JOIN series_registry x ON o.request_name = x.prefix
LEFT JOIN series_registry s ON o.stem = s.prefix AND o.stem <> o.request_name
WHERE x.series_code IS NULL AND s.series_code IS NULL
""")

CAPPED_REPLIES_SQL = after_clean_chain("""
, spans AS (
    SELECT source, series_code, n_records,
           CAST((year(try_cast(params['end_period'] AS DATE)) * 12
                 + month(try_cast(params['end_period'] AS DATE)))
                - (year(try_cast(params['start_period'] AS DATE)) * 12
                   + month(try_cast(params['start_period'] AS DATE))) + 1 AS INTEGER)
               AS requested_months
    FROM located
)
SELECT * FROM spans WHERE n_records = 120 AND requested_months > 120
""")

DRIFTED_REPLIES_SQL = after_clean_chain("""
SELECT l.source, l.series_code, k.period_key, k.value_key, l.n_records
FROM located l JOIN series_keys k USING (series_code)
WHERE k.period_key IS NOT NULL AND k.value_key IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM records r
      WHERE r.source = l.source
        AND NOT (json_type(r.rec) = 'OBJECT'
                 AND list_contains(json_keys(r.rec), k.period_key)
                 AND list_contains(json_keys(r.rec), k.value_key)))
""")

UNIT_DISAGREEMENTS_SQL = after_clean_chain("""
, unit_walk(source, trail, node, holds) AS (
    SELECT source, []::INTEGER[], CAST(body AS JSON),
           json_type(CAST(body AS JSON)) = 'OBJECT'
           AND list_contains(json_keys(CAST(body AS JSON)), 'unit_eng')
           AND list_contains(json_keys(CAST(body AS JSON)), 'observations')
    FROM scan WHERE json_valid(body)
    UNION ALL
    SELECT u.source, list_append(u.trail, c.i), c.child,
           json_type(c.child) = 'OBJECT'
           AND list_contains(json_keys(c.child), 'unit_eng')
           AND list_contains(json_keys(c.child), 'observations')
    FROM unit_walk u,
    LATERAL (
        SELECT k.i, json_extract(u.node, '$."' || replace(k.key, '"', '\\"') || '"') AS child
        FROM (SELECT unnest(json_keys(u.node)) AS key,
                     unnest(range(len(json_keys(u.node))::BIGINT)) AS i) k
        WHERE json_type(u.node) = 'OBJECT'
        UNION ALL
        SELECT e.i, json_extract(u.node, '$[' || e.i || ']')
        FROM (SELECT unnest(range(json_array_length(u.node)::BIGINT)) AS i) e
        WHERE json_type(u.node) = 'ARRAY'
    ) c
    WHERE NOT u.holds
), reply_units AS (
    SELECT source, json_extract_string(arg_min(node, trail), '$.unit_eng') AS reply_unit
    FROM unit_walk WHERE holds GROUP BY source
)
SELECT s.series_code, u.reply_unit, s.metric, c.unit AS catalogue_unit,
       count(DISTINCT s.source) AS n_sources
FROM scan s JOIN reply_units u USING (source)
LEFT JOIN metric_catalog c ON s.metric = c.metric
WHERE u.reply_unit IS NOT NULL
  AND coalesce(lower(regexp_replace(u.reply_unit, '^\\s+|\\s+$', '', 'g'))
               <> lower(regexp_replace(c.unit, '^\\s+|\\s+$', '', 'g')), true)
GROUP BY s.series_code, u.reply_unit, s.metric, c.unit
""")

REVISED_VALUES_SQL = after_clean_chain("""
SELECT entity_code, metric, period,
       arg_min(value, (source, pos)) AS first_value, arg_max(value, (source, pos)) AS last_value,
       count(DISTINCT value) AS n_values, count(DISTINCT source) AS n_sources
FROM valid GROUP BY entity_code, metric, period HAVING count(DISTINCT value) >= 2
""")

VALUE_PERIODS_SQL = """
, daily AS (
    SELECT v.entity_code, v.metric, v.period, l.fetched_at,
           arg_min(v.value, (v.source, v.pos)) AS value
    FROM valid v JOIN located l ON v.source = l.source
    GROUP BY v.entity_code, v.metric, v.period, l.fetched_at
), compared AS (
    SELECT *, lag(value) OVER (PARTITION BY entity_code, metric, period ORDER BY fetched_at) AS before
    FROM daily
), history AS (
    SELECT entity_code, metric, period, value, fetched_at AS known_from,
           lead(fetched_at) OVER (PARTITION BY entity_code, metric, period
                                  ORDER BY fetched_at) AS known_to
    FROM compared WHERE before IS DISTINCT FROM value
)
"""

VALUE_HISTORY_SQL = after_clean_chain(VALUE_PERIODS_SQL + "SELECT * FROM history")

FINDINGS_AS_KNOWN_SQL = after_clean_chain(VALUE_PERIODS_SQL + """
, study AS (
    SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(known_from)),
                                                date_trunc('month', max(known_from)),
                                                INTERVAL 1 MONTH)) AS DATE)) AS study_day
    FROM history
), known AS (
    SELECT s.study_day, h.* FROM study s JOIN history h
      ON h.known_from <= s.study_day AND (h.known_to IS NULL OR h.known_to > s.study_day)
), months AS (
    SELECT study_day, entity_code, period, count(*) AS n,
           max(value) FILTER (WHERE metric = 'mobile_value')
           > max(value) FILTER (WHERE metric = 'cheque_value') AS ahead
    FROM known GROUP BY study_day, entity_code, period
)
SELECT study_day, entity_code, CAST(sum(n) AS BIGINT) AS n_values, max(period) AS last_month,
       min(period) FILTER (WHERE ahead) AS crossover_month,
       count(*) FILTER (WHERE ahead) AS n_lead_months
FROM months GROUP BY study_day, entity_code
""")

REVISION_SIZES_SQL = after_clean_chain(VALUE_PERIODS_SQL + """
, firsts AS (
    SELECT entity_code, metric, period, min(known_from) AS known_from,
           arg_min(value, known_from) AS first_value
    FROM history GROUP BY entity_code, metric, period
)
SELECT h.metric, CAST(date_trunc('month', h.known_from) AS DATE) AS fetch_month,
       count(*) AS n_revisions,
       avg(abs(h.value - f.first_value) / nullif(abs(f.first_value), 0)) AS mean_size,
       max(abs(h.value - f.first_value) / nullif(abs(f.first_value), 0)) AS max_size
FROM history h JOIN firsts f
  ON h.entity_code = f.entity_code AND h.metric = f.metric AND h.period = f.period
WHERE h.known_from > f.known_from
GROUP BY ALL
""")

SERIES_FRESHNESS_SQL = after_clean_chain("""
SELECT l.series_code, max(l.fetched_at) AS last_fetched, count(DISTINCT l.source) AS n_sources,
       any_value(k.last_period) AS last_period
FROM located l
LEFT JOIN (SELECT series_code, max(period) AS last_period FROM kept GROUP BY series_code) k
  USING (series_code)
GROUP BY l.series_code
""")

SERIES_WITHOUT_ROWS_SQL = after_clean_chain("""
SELECT r.series_code, r.entity_code, r.metric,
       coalesce((SELECT count(DISTINCT l.source) FROM located l
                 WHERE l.series_code = r.series_code), 0) AS n_sources
FROM series_registry r
WHERE r.series_code NOT IN (SELECT series_code FROM kept)
""")

MISSING_MONTHS_SQL = after_clean_chain("""
, steps AS (
    SELECT entity_code, metric, period,
           lead(period) OVER (PARTITION BY entity_code, metric ORDER BY period) AS next_period
    FROM long
)
SELECT entity_code, metric,
       CAST(unnest(generate_series(period + INTERVAL 1 MONTH, next_period - INTERVAL 1 MONTH,
                                   INTERVAL 1 MONTH)) AS DATE) AS missing_month
FROM steps WHERE next_period > period + INTERVAL 1 MONTH
""")

HOURLY_LANDINGS_SQL = f"""
SELECT date_trunc('hour', landed_at) AS window_start, {OUTCOME_SQL} AS outcome,
       count(DISTINCT snapshot_id) AS n
FROM raw_snapshots GROUP BY ALL
"""

LANDING_LAG_SQL = """
WITH once AS (SELECT DISTINCT snapshot_id, fetched_at, CAST(landed_at AS DATE) AS landed_day
              FROM raw_snapshots)
SELECT fetched_at, count(*) AS n_rows,
       count(*) FILTER (WHERE landed_day > fetched_at) AS n_late,
       CAST(max(datediff('day', fetched_at, landed_day)) AS INTEGER) AS max_lag_days
FROM once GROUP BY fetched_at
"""
