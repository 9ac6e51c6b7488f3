"""DuckDB reference SQL for the recovery drills, which must match the results of fault-free runs."""

from fleetwake.queries.shared_sql import (
    ATTRIBUTE_COLUMNS,
    POSITION_COLUMNS,
    LANDED_CTE,
    MERGED_TRUCKS,
    ON_LAST_DAY,
    deduplicate_pings_sql,
    newest,
    validation_ctes,
)

BRONZE_RESUME = f"""
WITH {LANDED_CTE}
SELECT _source_file AS source_file, run_no, count(*) AS row_count,
       count(*) - count(truck_id) AS null_id_rows
FROM landed GROUP BY ALL
"""

BRONZE_CHECKPOINT_LOSS = f"""
WITH {LANDED_CTE}, {validation_ctes("(SELECT *, run_no AS _ingested_at FROM landed)")}
SELECT truck_id, {POSITION_COLUMNS}, _source_file AS source_file, _ingested_at AS run_no FROM {deduplicate_pings_sql()}
"""

SILVER_CRASH_RECOVERY = f"""
WITH {validation_ctes()}, silver AS {deduplicate_pings_sql()}
SELECT _source_file,
       (SELECT count(*) FROM silver WHERE _source_file = files._source_file) AS silver_rows,
       (SELECT count(*) FROM rejected WHERE _source_file = files._source_file) AS quarantine_rows
FROM (SELECT DISTINCT _source_file FROM bronze_pings) AS files
"""

CHECKPOINT_LOSS_REPLAY = f"""
WITH {validation_ctes()},
per_truck AS (
    SELECT coalesce(id, '') AS truck_id,
           count(DISTINCT ts) FILTER (reason IS NULL) AS silver_rows,
           count(DISTINCT (checked.truck_id, {POSITION_COLUMNS}, _source_file))
               FILTER (reason IS NOT NULL) AS quarantine_rows,
           max(ts) FILTER (reason IS NULL) AS gold_event_ts
    FROM checked GROUP BY id
)
SELECT per_truck.*, CASE WHEN silver_rows > 0 THEN driver END AS gold_driver,
       0::BIGINT AS changed_rows
FROM per_truck LEFT JOIN truck_details USING (truck_id)
"""

GOLD_LATE_PINGS = f"""
WITH judged AS (
    SELECT truck_id, _ingested_at::DATE AS run_date, event_ts AS ping_ts,
           max(event_ts) OVER (runs RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ts_before,
           max(event_ts) OVER runs AS ts_after
    FROM ping_history WINDOW runs AS (PARTITION BY truck_id ORDER BY _ingested_at::DATE)
),
per_run AS (
    SELECT run_date, truck_id, ts_before, ts_after AS event_ts, count(*) AS pings,
           count(*) FILTER (ping_ts < ts_before) AS late_pings
    FROM judged GROUP BY ALL
)
SELECT run_date, truck_id, pings, late_pings,
       CASE WHEN ts_before IS NULL THEN 'inserted' WHEN event_ts > ts_before THEN 'updated'
            ELSE 'ignored' END AS action,
       {POSITION_COLUMNS}
FROM per_run JOIN ping_history USING (truck_id, event_ts)
"""

GOLD_ROSTER_REFRESH = f"""
SELECT truck_id, {POSITION_COLUMNS}, {ATTRIBUTE_COLUMNS}, after_refresh
FROM (SELECT *, {ON_LAST_DAY} AS after_refresh FROM {newest()})
LEFT JOIN (
    SELECT truck_id, {ATTRIBUTE_COLUMNS}, false AS after_refresh FROM truck_details
    UNION ALL SELECT *, true FROM {MERGED_TRUCKS}
) USING (truck_id, after_refresh)
"""
