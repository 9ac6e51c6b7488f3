"""DuckDB reference queries for the expected results of table setup, migrations and repairs."""

from fleetwake import schemas
from fleetwake.queries.shared_sql import (
    POSITION_COLUMNS,
    IN_YARD,
    LATEST_INGEST_TS,
    ON_LAST_DAY,
    deduplicate_pings_sql,
    newest,
    validation_ctes,
)

_NULL_QUARANTINE_COLUMNS = ", ".join(
    f"NULL AS {name}" for name in schemas.QUARANTINE.columns
)
_TABLE_SOURCES = [
    (schemas.BRONZE, "bronze_pings"),
    (schemas.SILVER, "ping_history"),
    (schemas.QUARANTINE, f"(SELECT {_NULL_QUARANTINE_COLUMNS} WHERE false)"),
    (schemas.TRUCKS, "truck_details"),
    (schemas.GOLD, "stored_positions"),
]

CREATE_TABLES = "UNION ALL".join(
    f"""
SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
       '{data_type.simpleString()}' AS data_type, {name in spec.required} AS required,
       count(*) AS row_count, count(*) - count({name}) AS null_count
FROM {source}
"""
    for spec, source in _TABLE_SOURCES
    for ordinal, (name, data_type) in enumerate(spec.columns.items(), 1)
)

GEOFENCE_FLAG_MIGRATION = f"SELECT *, {IN_YARD} AS in_geofence FROM stored_positions"

SPEED_COLUMN_MIGRATION = """
SELECT truck_id, event_ts, _rescued_data, _source_file,
       CASE WHEN isfinite(speed) THEN speed END AS speed_kmh
FROM (
    SELECT *, CASE WHEN json_valid(_rescued_data)
                   THEN try_cast(_rescued_data ->> '$.speed_kmh' AS DOUBLE) END AS speed
    FROM bronze_pings
)
"""

BAD_LOAD_ROLLBACK = f"""
WITH marked AS (SELECT *, {ON_LAST_DAY} AS bad FROM ping_history),
counts AS (
    SELECT truck_id, count(*) FILTER (bad) AS removed_pings,
           count(*) FILTER (NOT bad) AS remaining_pings,
           CASE WHEN remaining_pings = 0 THEN 'removed' WHEN arg_max(bad, event_ts) THEN 'restored'
                ELSE 'untouched' END AS action
    FROM marked GROUP BY truck_id
)
SELECT counts.*, {POSITION_COLUMNS}
FROM counts LEFT JOIN {newest("(SELECT * FROM marked WHERE NOT bad)")} USING (truck_id)
"""

GOLD_FROZEN_ROW_REPAIR = f"""
WITH judged AS (
    SELECT *, event_ts IS NULL OR event_ts > {LATEST_INGEST_TS} + INTERVAL 1 HOUR AS frozen FROM stored_positions
),
plausible AS (SELECT * FROM ping_history WHERE event_ts <= _ingested_at + INTERVAL 1 HOUR),
repaired AS (
    SELECT * FROM {newest("plausible")} WHERE truck_id IN (SELECT truck_id FROM judged WHERE frozen)
)
SELECT truck_id, {POSITION_COLUMNS}, {IN_YARD} AS in_geofence, 'repaired' AS action FROM repaired
UNION ALL
SELECT truck_id, {POSITION_COLUMNS}, {IN_YARD}, CASE WHEN frozen THEN 'unrepairable' ELSE 'sound' END
FROM judged ANTI JOIN repaired USING (truck_id)
"""

QUARANTINE_RECOVERY = f"""
WITH {validation_ctes()},
mended AS (
    SELECT truck_id, replace(latitude, ',', '.') AS latitude,
           replace(longitude, ',', '.') AS longitude,
           CASE WHEN regexp_full_match(event_ts, '[0-9]{{10}}')
                THEN epoch_ms(event_ts::BIGINT * 1000)::VARCHAR
                WHEN regexp_full_match(event_ts, '[0-9]{{13}}')
                THEN epoch_ms(event_ts::BIGINT)::VARCHAR
                ELSE event_ts END AS event_ts,
           _source_file, _ingested_at
    FROM checked WHERE reason IS NOT NULL
),
{validation_ctes("mended", "mended_")}
SELECT * FROM {deduplicate_pings_sql("mended_valid")}
ANTI JOIN ping_history USING (truck_id, event_ts)
ANTI JOIN valid USING (truck_id, event_ts)
"""

RULE_CHANGE_REBUILD = f"""
WITH {validation_ctes()},
timely AS (SELECT * FROM valid WHERE event_ts <= _ingested_at + INTERVAL 1 HOUR),
counts AS (
    SELECT id AS truck_id,
           count(DISTINCT ts) AS pings_before,
           count(DISTINCT ts) FILTER (NOT fast) AS pings_after,
           count(DISTINCT (raw.truck_id, {POSITION_COLUMNS}, _source_file)) FILTER (fast) AS new_rejects,
           max(ts) AS old_event_ts
    FROM (SELECT *, ts > _ingested_at + INTERVAL 1 HOUR AS fast FROM checked) AS raw
    WHERE reason IS NULL GROUP BY id
)
SELECT counts.*, {POSITION_COLUMNS} FROM counts LEFT JOIN {newest(deduplicate_pings_sql("timely"))} USING (truck_id)
"""

# Expected output of `live_table_maintenance`, excluding the file path columns.
PINGS_AFTER_CLUSTERING = f"""
WITH {validation_ctes()}
SELECT truck_id, {POSITION_COLUMNS}, false AS delivered FROM ping_history
UNION ALL
SELECT truck_id, {POSITION_COLUMNS}, true
FROM {deduplicate_pings_sql()} ANTI JOIN ping_history USING (truck_id, event_ts)
"""
