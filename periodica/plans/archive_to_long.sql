-- Reference chain in DuckDB SQL, from the landed archive to the long table L and the wide
-- table W, written independently of the Spark plans to test them. The record search is a
-- recursive walk of each reply: objects with an "observations" list yield only that
-- list, lists whose first element has a key containing "period" are taken, and the
-- first taken node in document order (smallest trail) wins.
-- Stages: archive, scan, walk, found, located, records, series_keys, projected, parsed,
-- valid, kept, long, wide. Append further CTEs with a leading comma, then a SELECT.
WITH RECURSIVE
archive AS (
    SELECT * FROM raw_snapshots
    WHERE status = 200 AND error IS NULL AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY landed_at DESC, snapshot_id DESC) = 1
),
obs AS (
    SELECT a.*, regexp_replace(a.request_name, '_p[0-9]+$', '') AS stem
    FROM archive a WHERE a.path = '/observations/'
),
scan AS (
    SELECT o.source, o.snapshot_id, o.fetched_at, o.params, o.body,
           coalesce(x.series_code, s.series_code) AS series_code,
           coalesce(x.entity_code, s.entity_code) AS entity_code,
           coalesce(x.metric, s.metric) AS metric
    FROM obs o
    LEFT JOIN series_registry x ON o.request_name = x.prefix
    LEFT JOIN series_registry s ON o.stem = s.prefix AND o.stem <> o.request_name
    WHERE coalesce(x.series_code, s.series_code) IS NOT NULL
),
walk(source, trail, node, taken) AS (
    SELECT source, []::INTEGER[], CAST(try_cast(body AS JSON) AS JSON), false
    FROM scan WHERE json_valid(body)
    UNION ALL
    SELECT w.source, list_append(w.trail, c.i), c.child, c.taken
    FROM walk w,
    LATERAL (
        -- an object with a list under "observations": that list only
        SELECT 0 AS i, json_extract(w.node, '$.observations') AS child,
               json_array_length(json_extract(w.node, '$.observations')) > 0 AS taken
        WHERE json_type(w.node) = 'OBJECT'
          AND json_type(json_extract(w.node, '$.observations')) = 'ARRAY'
        UNION ALL
        -- any other object: its members in document order
        SELECT k.i, json_extract(w.node, '$."' || replace(k.key, '"', '\"') || '"'), false
        FROM (SELECT unnest(json_keys(w.node)) AS key,
                     unnest(range(len(json_keys(w.node))::BIGINT)) AS i) k
        WHERE json_type(w.node) = 'OBJECT'
          AND coalesce(json_type(json_extract(w.node, '$.observations')), '') <> 'ARRAY'
        UNION ALL
        -- a list whose first element has a key containing "period": the list itself
        SELECT -1, w.node, true
        WHERE json_type(w.node) = 'ARRAY' AND json_array_length(w.node) > 0
          AND json_type(json_extract(w.node, '$[0]')) = 'OBJECT'
          AND len(list_filter(json_keys(json_extract(w.node, '$[0]')),
                              lambda k: contains(lower(k), 'period'))) > 0
        UNION ALL
        -- any other list: its elements in order
        SELECT e.i, json_extract(w.node, '$[' || e.i || ']'), false
        FROM (SELECT unnest(range(json_array_length(w.node)::BIGINT)) AS i) e
        WHERE json_type(w.node) = 'ARRAY' AND json_array_length(w.node) > 0
          AND NOT (json_type(json_extract(w.node, '$[0]')) = 'OBJECT'
                   AND len(list_filter(json_keys(json_extract(w.node, '$[0]')),
                                       lambda k: contains(lower(k), 'period'))) > 0)
    ) c
    WHERE NOT w.taken
),
found AS (
    SELECT source, arg_min(node, trail) AS records
    FROM walk WHERE taken GROUP BY source
),
located AS (
    SELECT s.source, s.snapshot_id, s.series_code, s.entity_code, s.metric, s.fetched_at,
           s.params, f.records, CAST(json_array_length(f.records) AS INTEGER) AS n_records
    FROM scan s LEFT JOIN found f USING (source)
),
records AS (
    SELECT l.source, l.series_code, l.entity_code, l.metric, r.pos,
           json_extract(l.records, '$[' || r.pos || ']') AS rec
    FROM located l,
         LATERAL (SELECT unnest(range(l.n_records::BIGINT))::INTEGER AS pos) r
    WHERE l.n_records > 0
),
first_keys AS (
    SELECT series_code,
           CASE WHEN json_type(arg_min(rec, (source, pos))) = 'OBJECT'
                THEN json_keys(arg_min(rec, (source, pos))) ELSE []::VARCHAR[] END AS ks
    FROM records GROUP BY series_code
),
series_keys AS (
    SELECT series_code,
           list_filter(ks, lambda k: contains(lower(k), 'period'))[1] AS period_key,
           list_filter(ks, lambda k: contains(lower(k), 'value'))[1] AS value_key
    FROM first_keys
),
projected AS (
    SELECT r.entity_code, r.metric, r.series_code, r.source, r.pos,
           CASE WHEN json_type(r.rec) = 'OBJECT' AND list_contains(json_keys(r.rec), k.period_key)
                THEN json_extract_string(r.rec, '$."' || replace(k.period_key, '"', '\"') || '"') END
               AS period_raw,
           CASE WHEN json_type(r.rec) = 'OBJECT' AND list_contains(json_keys(r.rec), k.value_key)
                THEN json_extract_string(r.rec, '$."' || replace(k.value_key, '"', '\"') || '"') END
               AS value_raw
    FROM records r LEFT JOIN series_keys k USING (series_code)
),
cleaned AS (
    SELECT *, regexp_replace(replace(value_raw, ',', ''), '^\s+|\s+$', '', 'g') AS value_text
    FROM projected
),
parsed AS (
    SELECT entity_code, metric, series_code, source, pos, period_raw, value_raw,
           CASE WHEN regexp_full_match(period_raw, '[0-9]{4}-(0[1-9]|1[0-2])')
                     THEN CAST(period_raw || '-01' AS DATE)
                WHEN regexp_full_match(period_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN date_trunc('month', try_cast(period_raw AS DATE))::DATE
           END AS period,
           CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(value_text AS DOUBLE))
                THEN try_cast(value_text AS DOUBLE) END AS value
    FROM cleaned
),
valid AS (
    SELECT * FROM parsed WHERE period IS NOT NULL AND value IS NOT NULL
),
kept AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY entity_code, metric, period ORDER BY source, pos) = 1
),
long AS (
    SELECT entity_code, metric, period, value FROM kept
),
wide AS (
    SELECT entity_code, period,
           max(CASE WHEN metric = 'cheque_volume' THEN value END) AS cheque_volume,
           max(CASE WHEN metric = 'cheque_value' THEN value END) AS cheque_value,
           max(CASE WHEN metric = 'mobile_volume' THEN value END) AS mobile_volume,
           max(CASE WHEN metric = 'mobile_value' THEN value END) AS mobile_value,
           max(CASE WHEN metric = 'card_volume' THEN value END) AS card_volume,
           max(CASE WHEN metric = 'card_value' THEN value END) AS card_value
    FROM long GROUP BY entity_code, period
)
