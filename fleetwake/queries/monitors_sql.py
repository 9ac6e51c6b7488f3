"""DuckDB reference queries that compute each monitor's final result in a single batch."""

from fleetwake.queries.shared_sql import (
    POSITION_COLUMNS,
    IN_YARD,
    LEGS_CTE,
    LATEST_INGEST_TS,
    validation_ctes,
)

# Deduplication may keep any duplicate's position, so select only the emitted keys and batch dates.
KEYS_WITHIN_WATERMARK = f"""
WITH {validation_ctes()},
timely AS (
    SELECT *, _ingested_at::DATE AS day,
           max(event_ts) OVER (ORDER BY _ingested_at::DATE
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM valid WHERE event_ts <= _ingested_at
)
SELECT truck_id, event_ts, min(day) AS batch_date FROM timely
WHERE newest IS NULL OR event_ts > date_trunc('millisecond', newest) - INTERVAL 10 MINUTE
GROUP BY ALL
"""

STREAM_REJECT_RATE = f"""
WITH {validation_ctes()},
windowed AS (
    SELECT reason, time_bucket(INTERVAL 15 MINUTE, _ingested_at)
                   - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM checked
)
SELECT window_start, count(*) AS row_count, count(reason) AS rejected_rows,
       rejected_rows / row_count AS reject_share, rejected_rows * 100 > row_count * 15 AS alert
FROM windowed GROUP BY window_start
"""

STREAM_LAG_ALERTS = """
WITH runs AS (
    SELECT _ingested_at AS run, count(*) AS size,
           count(*) FILTER (_ingested_at > event_ts + INTERVAL 30 MINUTE) AS late,
           late * 5 > size AS slow
    FROM ping_history GROUP BY run
),
numbered AS (
    SELECT *, count(*) FILTER (NOT slow) OVER (ORDER BY run) AS incident,
           lead(run) OVER (ORDER BY run) AS next_run
    FROM runs
)
SELECT min(run) AS first_run, max(run) AS last_run, count(*) AS runs, sum(size)::BIGINT AS pings,
       sum(late)::BIGINT AS late_pings, arg_max_null(next_run, run) AS cleared_at
FROM numbered WHERE slow GROUP BY incident
"""

STREAM_REGION_ACTIVITY = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, region, count(*) AS pings,
       count(DISTINCT truck_id) AS trucks,
       count(DISTINCT truck_id) FILTER ({IN_YARD}) AS yard_trucks
FROM ping_history LEFT JOIN truck_details USING (truck_id) GROUP BY ALL
"""

STREAM_GEOFENCE_EVENTS = f"""
WITH accepted AS (
    SELECT *, {IN_YARD} AS inside FROM ping_history
    QUALIFY _ingested_at = min(_ingested_at) OVER (PARTITION BY truck_id ORDER BY event_ts DESC)
)
SELECT truck_id, {POSITION_COLUMNS}, CASE WHEN inside THEN 'enter' ELSE 'exit' END AS event,
       lag(event_ts) OVER track AS previous_ts
FROM accepted WINDOW track AS (PARTITION BY truck_id ORDER BY event_ts)
QUALIFY inside <> lag(inside) OVER track
"""

STREAM_REPORTING_SESSIONS = f"""
WITH {LEGS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (duration > 1800) OVER (PARTITION BY truck_id ORDER BY step) AS shift
    FROM legs
)
SELECT truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS pings
FROM numbered GROUP BY truck_id, shift
"""

STREAM_SILENCE_ALERTS = f"""
SELECT truck_id, last_heard, last_heard + INTERVAL 2 HOUR AS due_at,
       lead(last_heard) OVER (PARTITION BY truck_id ORDER BY last_heard) AS resumed_at
FROM (SELECT DISTINCT truck_id, _ingested_at AS last_heard FROM ping_history)
QUALIFY coalesce(resumed_at, {LATEST_INGEST_TS}) > due_at
"""
