"""DuckDB SQL for the data quality and ingest latency reports."""

from fleetwake.queries.shared_sql import (
    POSITION_COLUMNS,
    LATEST_INGEST_TS,
    deduplicate_pings_sql,
    distance_km_sql,
    seconds,
    validation_ctes,
)

_REPORTS_CTE = f"""{validation_ctes()},
reports AS (
    SELECT truck_id, {POSITION_COLUMNS}, _source_file, true AS in_silver FROM ping_history
    UNION ALL SELECT truck_id, {POSITION_COLUMNS}, _source_file, false FROM valid
)"""

LAYER_COUNTS = f"""
WITH {_REPORTS_CTE},
pings AS (SELECT DISTINCT truck_id, event_ts FROM reports),
trucks AS (SELECT truck_id FROM reports UNION SELECT truck_id FROM stored_positions)
SELECT (FROM bronze_pings SELECT count()) AS bronze, (FROM pings SELECT count()) AS silver,
       (FROM rejected SELECT count()) AS quarantined, (FROM trucks SELECT count()) AS gold
"""

DUPLICATE_KEY_AUDIT = f"""
WITH {_REPORTS_CTE}
SELECT truck_id, event_ts, count(*) FILTER (in_silver) AS silver_rows,
       count(*) FILTER (NOT in_silver) AS bronze_rows, count(DISTINCT _source_file) AS files
FROM reports GROUP BY truck_id, event_ts HAVING count(*) > 1
"""

CONFLICTING_DUPLICATES = f"""
WITH {_REPORTS_CTE},
conflicts AS (
    SELECT truck_id, event_ts, count(*) AS reports,
           count(DISTINCT (latitude + 0, longitude + 0)) AS positions,
           bool_or(in_silver) AS in_silver
    FROM reports GROUP BY truck_id, event_ts HAVING positions > 1
)
SELECT conflicts.*,
       max({distance_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")}) AS spread_km
FROM conflicts
JOIN reports AS a USING (truck_id, event_ts)
JOIN reports AS b USING (truck_id, event_ts)
GROUP BY ALL
"""

REJECT_REASON_REPORT = f"""
WITH {validation_ctes()},
days AS (SELECT *, count(*) OVER (PARTITION BY _ingested_at::DATE) AS day_rows FROM checked)
SELECT _ingested_at::DATE AS ingest_date, reason, count(*) AS rejected_rows,
       count(DISTINCT (truck_id, {POSITION_COLUMNS}, _source_file)) AS distinct_rejects,
       count(DISTINCT id) AS trucks, count(*) / max(day_rows) AS share
FROM days WHERE reason IS NOT NULL GROUP BY ALL
"""

FILE_RECONCILIATION = f"""
WITH {validation_ctes()},
fresh AS (SELECT * FROM {deduplicate_pings_sql()} ANTI JOIN ping_history USING (truck_id, event_ts)),
files AS (
    SELECT _source_file AS file, count(*) AS bronze_rows, count(reason) AS rejects,
           count(is_stored) FILTER (reason IS NULL) AS already_stored,
           count(DISTINCT (truck_id, {POSITION_COLUMNS})) FILTER (reason IS NOT NULL) AS quarantined
    FROM checked
    LEFT JOIN (SELECT truck_id AS id, event_ts AS ts, true AS is_stored FROM ping_history)
    USING (id, ts)
    GROUP BY file
)
SELECT file AS _source_file, bronze_rows, already_stored, inserted,
       bronze_rows - rejects - already_stored - inserted AS repeated_valid,
       quarantined, rejects - quarantined AS repeated_rejects
FROM (SELECT *, (SELECT count(*) FROM fresh WHERE _source_file = file) AS inserted FROM files)
"""

TRACKER_HEALTH = f"""
WITH {validation_ctes()},
faults AS (
    SELECT id, reason AS top_reason FROM checked WHERE reason IS NOT NULL GROUP BY id, reason
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY count(*) DESC, reason LIKE '%out of range', reason) = 1
)
SELECT id AS truck_id, count(*) AS row_count, count(reason) AS rejected_rows,
       row_count - rejected_rows - count(DISTINCT ts) FILTER (reason IS NULL) AS repeated_rows,
       rejected_rows / row_count AS reject_share, top_reason
FROM checked LEFT JOIN faults USING (id) WHERE id IS NOT NULL GROUP BY id, top_reason
"""

RESCUED_FIELD_CENSUS = """
WITH objects AS (
    SELECT *, row_number() OVER () AS row_id,
           CASE WHEN json_valid(_rescued_data) THEN
               CASE WHEN json_type(_rescued_data) = 'OBJECT' THEN _rescued_data END END AS object
    FROM bronze_pings
),
fields AS (
    SELECT truck_id, _ingested_at, field.key, field.type FROM objects, json_each(object) AS field
    QUALIFY row_number() OVER (PARTITION BY row_id, field.key ORDER BY field.id DESC) = 1
)
SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS row_count, count(DISTINCT nullif(trim(truck_id, ' '), '')) AS trucks,
       min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen
FROM fields GROUP BY ALL
"""

REDELIVERED_FILES = f"""
WITH files AS (
    SELECT source_file, min(landed_at) AS landed_at, list(line_text ORDER BY line_text) AS content
    FROM landing_lines GROUP BY source_file
)
SELECT source_file, first(source_file) OVER alike AS original_file, len(content) AS line_count,
       {seconds("first(landed_at) OVER alike", "landed_at")} AS delay_seconds
FROM files WINDOW alike AS (PARTITION BY content ORDER BY landed_at, source_file)
QUALIFY source_file <> original_file
"""

INGEST_LAG = f"""
WITH runs AS (
    SELECT _ingested_at, count(*) AS pings, count(DISTINCT truck_id) AS trucks,
           count(*) FILTER (delay < 0) AS ahead_pings, count(*) FILTER (delay > 1800) AS late_pings,
           list(delay ORDER BY delay) AS lags
    FROM (SELECT *, {seconds("event_ts", "_ingested_at")} AS delay FROM ping_history)
    GROUP BY _ingested_at
)
SELECT * EXCLUDE (lags), lags[1] AS min_lag, lags[(pings + 1) // 2] AS median_lag,
       lags[(95 * pings + 99) // 100] AS p95_lag, lags[pings] AS max_lag
FROM runs
"""

MISSED_RUNS = f"""
SELECT lag(_ingested_at) OVER (ORDER BY _ingested_at) AS last_run, _ingested_at AS next_run,
       floor({seconds("last_run", "next_run")} / 900 - 0.5)::BIGINT AS missed_runs,
       count(*) AS backlog_pings,
       count(*) FILTER (_ingested_at > event_ts + INTERVAL 30 MINUTE) AS late_pings
FROM ping_history GROUP BY _ingested_at QUALIFY missed_runs > 0
"""

FAST_TRACKER_CLOCKS = f"""
SELECT truck_id, pings, count(*) AS ahead_pings,
       max({seconds("_ingested_at", "event_ts")}) AS ahead_seconds,
       min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen,
       max(event_ts) FILTER (event_ts > {LATEST_INGEST_TS}) AS gold_stuck_until
FROM (SELECT *, count(*) OVER (PARTITION BY truck_id) AS pings FROM ping_history)
WHERE event_ts > _ingested_at GROUP BY truck_id, pings
"""

WATERMARK_LOSS_CURVE = """
WITH timely AS (
    SELECT *, max(event_ts) OVER (ORDER BY epoch_us(_ingested_at)
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM ping_history WHERE event_ts <= _ingested_at
),
judged AS (
    SELECT *, event_ts <= horizon - to_minutes(delay_minutes) AS dropped
    FROM (VALUES (1), (10), (60), (360), (1440)) AS delays(delay_minutes) LEFT JOIN timely ON true
)
SELECT delay_minutes, count(truck_id) AS pings, count(*) FILTER (dropped) AS dropped_pings,
       count(DISTINCT truck_id) FILTER (dropped) AS trucks_affected,
       dropped_pings / nullif(pings, 0) AS dropped_share
FROM judged GROUP BY delay_minutes
"""
