"""DuckDB reference queries for the expected output of the job and its layers."""

from fleetwake.queries.shared_sql import (
    ATTRIBUTE_COLUMNS,
    POSITION_COLUMNS,
    IN_YARD,
    LANDED_CTE,
    MERGED_TRUCKS,
    deduplicate_pings_sql,
    newest,
    validation_ctes,
)


def _latest_positions_sql(pings: str, trucks: str) -> str:
    return f"""
SELECT truck_id, {POSITION_COLUMNS}, {ATTRIBUTE_COLUMNS}, {IN_YARD} AS in_geofence
FROM {newest(pings)} LEFT JOIN {trucks} USING (truck_id)"""


def _upsert_positions_sql(pings: str, trucks: str) -> str:
    return f"""
written AS (
    SELECT offered.*, CASE WHEN old.truck_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM ({_latest_positions_sql(pings, trucks)}) AS offered
    LEFT JOIN stored_positions AS old ON old.truck_id = offered.truck_id
    WHERE old.truck_id IS NULL OR offered.event_ts > old.event_ts
)
SELECT * FROM written
UNION ALL
SELECT truck_id, {POSITION_COLUMNS}, {ATTRIBUTE_COLUMNS}, {IN_YARD}, 'kept'
FROM stored_positions ANTI JOIN written USING (truck_id)"""


_LANDED_SINGLE_BATCH = "(SELECT *, 'infinity'::TIMESTAMPTZ AS _ingested_at FROM landed)"

TRUCK_DETAILS_UPSERT = f"""
WITH written AS (
    SELECT truck_id, {ATTRIBUTE_COLUMNS} FROM truck_roster
    EXCEPT
    SELECT truck_id, {ATTRIBUTE_COLUMNS} FROM truck_details
)
SELECT *,
       CASE WHEN truck_id IN (SELECT truck_id FROM truck_details)
            THEN 'updated' ELSE 'inserted' END AS action,
       NULL::TIMESTAMPTZ AS kept_updated_at
FROM written
UNION ALL
SELECT truck_id, {ATTRIBUTE_COLUMNS},
       CASE WHEN truck_id IN (SELECT truck_id FROM truck_roster)
            THEN 'unchanged' ELSE 'unlisted' END,
       _updated_at
FROM truck_details ANTI JOIN written USING (truck_id)
"""

STREAM_ROSTER_UPSERT = f"""
WITH winners AS (
    SELECT truck_id, {ATTRIBUTE_COLUMNS}, update_id, changed_at
    FROM roster_updates LEFT JOIN (SELECT truck_id, _updated_at FROM truck_details) USING (truck_id)
    WHERE truck_id IS NOT NULL AND changed_at > coalesce(_updated_at, '-infinity')
    QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT truck_id, {ATTRIBUTE_COLUMNS}, NULL, NULL FROM truck_details ANTI JOIN winners USING (truck_id)
"""

SILVER_MERGE = f"""
WITH {validation_ctes()}
SELECT truck_id, {POSITION_COLUMNS}, _source_file, _ingested_at, false AS inserted FROM ping_history
UNION ALL
SELECT *, true FROM {deduplicate_pings_sql()} ANTI JOIN ping_history USING (truck_id, event_ts)
"""

SILVER_MERGE_TIME_BOUNDED = f"""
WITH {validation_ctes()}
SELECT event_ts::DATE AS event_date, count(is_stored) AS stored_rows,
       count(is_offered) AS offered_keys, count(*) - count(is_stored) AS inserted_rows,
       count(*) AS final_rows
FROM (SELECT truck_id, event_ts, true AS is_stored FROM ping_history)
FULL JOIN (SELECT DISTINCT truck_id, event_ts, true AS is_offered FROM valid)
USING (truck_id, event_ts)
GROUP BY event_date
"""

SILVER_QUARANTINE = f"WITH {validation_ctes()} SELECT * FROM rejected"

GOLD_CURRENT_POSITION = f"WITH {_upsert_positions_sql('ping_history', 'truck_details')}"

LIVE_POSITION_VIEW = f"""
SELECT truck_id, {POSITION_COLUMNS}, {ATTRIBUTE_COLUMNS}, listed IS NOT NULL AS known,
       row({ATTRIBUTE_COLUMNS}) IS DISTINCT FROM as_stored AS stale
FROM (SELECT truck_id, {POSITION_COLUMNS}, row({ATTRIBUTE_COLUMNS}) AS as_stored FROM stored_positions)
LEFT JOIN (SELECT *, true AS listed FROM {MERGED_TRUCKS}) USING (truck_id)
"""

LANDING_TO_GOLD = f"""
WITH {LANDED_CTE}, {validation_ctes(_LANDED_SINGLE_BATCH)} {_latest_positions_sql(deduplicate_pings_sql(), "truck_roster")}
"""

INCREMENTAL_RUN = f"""
WITH {LANDED_CTE}, {validation_ctes(_LANDED_SINGLE_BATCH, "landed_")}, {validation_ctes()},
reports AS (
    SELECT truck_id, {POSITION_COLUMNS}, _source_file, '-infinity'::TIMESTAMPTZ AS _ingested_at FROM ping_history
    UNION ALL SELECT * FROM valid
    UNION ALL SELECT * FROM landed_valid
),
{_upsert_positions_sql(deduplicate_pings_sql("reports"), MERGED_TRUCKS)}
"""

SCHEDULED_RUNS = f"""
WITH {LANDED_CTE}, {validation_ctes(_LANDED_SINGLE_BATCH)}
SELECT runs.run_no,
       count(_source_file) AS bronze,
       count(DISTINCT (id, ts)) FILTER (id IS NOT NULL AND reason IS NULL) AS silver,
       count(DISTINCT (_source_file, truck_id, {POSITION_COLUMNS})) FILTER (reason IS NOT NULL) AS quarantined,
       count(DISTINCT id) FILTER (reason IS NULL) AS gold
FROM (VALUES (1), (2), (3)) AS runs(run_no) LEFT JOIN checked ON checked.run_no <= runs.run_no
GROUP BY runs.run_no
"""

JOB_VERIFICATION = f"""
WITH {validation_ctes()}
SELECT fault, before_run::BIGINT AS before_run, 0::BIGINT AS after_run
FROM (VALUES
    ('ping repeated in Silver', 0),
    ('ping missing from Silver',
     (SELECT count(*) FROM {deduplicate_pings_sql()} ANTI JOIN ping_history USING (truck_id, event_ts))),
    ('reject repeated in Quarantine', 0),
    ('reject missing from Quarantine', (SELECT count(*) FROM rejected)),
    ('truck repeated in Gold', 0),
    ('truck missing from Gold',
     (SELECT count(*) FROM {newest()} ANTI JOIN stored_positions USING (truck_id))),
    ('position behind Silver',
     (SELECT count(*) FROM {newest()} AS ping JOIN stored_positions AS old USING (truck_id)
      WHERE old.event_ts < ping.event_ts)),
    ('wrong yard flag', 0)
) AS faults(fault, before_run)
"""

CONTINUOUS_POSITIONS = f"WITH {validation_ctes()} {_latest_positions_sql(deduplicate_pings_sql(), 'truck_details')}"

# Expected output of `stream_progress_log`, excluding the `seconds` column.
COUNTS_PER_INGEST_DAY = f"""
WITH {validation_ctes()},
newest_per_day AS (
    SELECT _ingested_at::DATE AS day, max(event_ts) AS newest,
           max(max(event_ts)) OVER (PARTITION BY truck_id ORDER BY day
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
    FROM valid GROUP BY truck_id, day
),
events(day, kind) AS (
    SELECT _ingested_at::DATE, if(reason IS NULL, 'valid', 'rejected') FROM checked
    UNION ALL SELECT _ingested_at::DATE, 'quarantined' FROM rejected
    UNION ALL SELECT _ingested_at::DATE, 'inserted' FROM {deduplicate_pings_sql()}
    UNION ALL SELECT day, CASE WHEN known IS NULL THEN 'first' WHEN newest > known THEN 'newer' END
              FROM newest_per_day
)
SELECT day AS batch_date,
       count(*) FILTER (kind IN ('valid', 'rejected')) AS rows_read,
       count(*) FILTER (kind = 'rejected') AS rejected_rows,
       count(*) FILTER (kind = 'quarantined') AS quarantined_rows,
       count(*) FILTER (kind = 'inserted') AS inserted_rows,
       count(*) FILTER (kind = 'first') AS gold_inserted,
       count(*) FILTER (kind = 'newer') AS gold_updated
FROM events GROUP BY day
"""

# Candidate source rows: each ping returned by `capped_backlog_run` must match one of these.
VALID_LANDED_LINES = f"""
WITH {LANDED_CTE}, {validation_ctes(_LANDED_SINGLE_BATCH)}
SELECT truck_id, event_ts, _source_file, latitude, longitude FROM valid
"""
