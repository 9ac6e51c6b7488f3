"""DuckDB SQL fragments shared by the cross-check queries.

The SQL requires a UTC session with each extract registered as a view of the same name. It targets
small datasets and favours easily verified logic over performance.
"""

from fleetwake.schemas import ATTRIBUTES

IN_YARD = "(latitude BETWEEN 41.80 AND 41.90 AND longitude BETWEEN -87.70 AND -87.60)"
IN_BOUNDING_BOX = (
    "(latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon)"
)
POSITION_COLUMNS = "latitude, longitude, event_ts"
ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTES)


def seconds(start: str, end: str) -> str:
    """Return SQL for the fractional seconds elapsed from `start` to `end`."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def distance_km_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Return SQL for the haversine distance between two points, in kilometres."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
        * pow(sin(radians({other_lon} - {lon}) / 2), 2)))))"""


def validation_ctes(source_table: str = "bronze_pings", prefix: str = "") -> str:
    """Return the `checked`, `valid` and `rejected` CTEs for a raw table, named with `prefix`."""
    return f"""
{prefix}checked AS (
    SELECT *,
           nullif(trim(truck_id, ' '), '') AS id,
           try_cast(latitude AS DOUBLE) AS lat,
           try_cast(longitude AS DOUBLE) AS lon,
           try_cast(event_ts AS TIMESTAMPTZ) AS ts,
           CASE WHEN id IS NULL THEN 'missing truck_id'
                WHEN ts IS NULL THEN 'missing or invalid event_ts'
                WHEN lat IS NULL THEN 'missing or invalid latitude'
                WHEN lon IS NULL THEN 'missing or invalid longitude'
                WHEN lat NOT BETWEEN -90 AND 90 THEN 'latitude out of range'
                WHEN lon NOT BETWEEN -180 AND 180 THEN 'longitude out of range' END AS reason
    FROM {source_table}
),
{prefix}valid AS (
    SELECT id AS truck_id, lat AS latitude, lon AS longitude, ts AS event_ts,
           _source_file, _ingested_at
    FROM {prefix}checked WHERE reason IS NULL
),
{prefix}rejected AS (
    SELECT truck_id, {POSITION_COLUMNS}, reason AS _reason, _source_file, min(_ingested_at) AS _ingested_at
    FROM {prefix}checked WHERE reason IS NOT NULL GROUP BY ALL
)"""


def deduplicate_pings_sql(source_table: str = "valid") -> str:
    """Return a subquery that keeps the first ingested record per truck and event time."""
    return f"""(
    SELECT * FROM {source_table}
    QUALIFY row_number() OVER (PARTITION BY truck_id, event_ts
                               ORDER BY _ingested_at, _source_file, latitude, longitude) = 1)"""


def newest(source_table: str = "ping_history") -> str:
    """Return a subquery that selects each truck's latest ping by event time."""
    return f"""(
    SELECT * FROM {source_table}
    QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1)"""


LATEST_INGEST_TS = "(SELECT max(_ingested_at) FROM ping_history)"
ON_LAST_DAY = f"(_ingested_at::DATE = {LATEST_INGEST_TS}::DATE)"

MERGED_TRUCKS = f"""(
    SELECT truck_id, {ATTRIBUTE_COLUMNS} FROM truck_roster
    UNION ALL
    SELECT truck_id, {ATTRIBUTE_COLUMNS} FROM truck_details ANTI JOIN truck_roster USING (truck_id))"""

# Parse non-blank lines from the landing files. `run_no` is 2 for the last day's files, else 1.
LANDED_CTE = """
landed AS (
    SELECT CASE WHEN json_valid(line_text) THEN
               CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END END AS object,
           object ->> '$.truck_id' AS truck_id,
           object ->> '$.latitude' AS latitude,
           object ->> '$.longitude' AS longitude,
           object ->> '$.event_ts' AS event_ts,
           source_file AS _source_file,
           CASE WHEN landed_at::DATE < (SELECT max(landed_at)::DATE FROM landing_lines)
                THEN 1 ELSE 2 END AS run_no
    FROM landing_lines WHERE trim(line_text, ' ' || chr(9)) <> ''
)"""

# Add each ping's sequence number within its track and metrics for the leg from the previous ping.
LEGS_CTE = f"""
ordered AS (
    SELECT *, row_number() OVER track AS step, lag(event_ts) OVER track AS from_ts,
           lag(latitude) OVER track AS from_lat, lag(longitude) OVER track AS from_lon,
           lead(event_ts) OVER track AS next_ts
    FROM ping_history WINDOW track AS (PARTITION BY truck_id ORDER BY event_ts)
),
legs AS (
    SELECT *,
           CASE WHEN step > 1
                THEN {distance_km_sql("from_lat", "from_lon", "latitude", "longitude")} END AS km,
           {seconds("from_ts", "event_ts")} AS duration,
           km / (duration / 3600) AS kmh,
           duration <= 1800 AND kmh <= 200 AS usable
    FROM ordered
)"""

VISITS_CTE = f"""{LEGS_CTE},
inside AS (
    SELECT *, step - row_number() OVER (PARTITION BY truck_id, geofence_id ORDER BY step) AS visit
    FROM ordered JOIN geofences ON {IN_BOUNDING_BOX}
),
visits AS (
    SELECT truck_id, geofence_id, kind, min(event_ts) AS entered_ts,
           max(event_ts) AS last_inside_ts, arg_max_null(next_ts, step) AS left_ts,
           count(*) AS pings, {seconds("entered_ts", "last_inside_ts")} AS dwell_seconds
    FROM inside GROUP BY truck_id, geofence_id, kind, visit
)"""
