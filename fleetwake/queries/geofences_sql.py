"""DuckDB reference SQL for the geofence and location reports."""

from fleetwake.queries.shared_sql import (
    POSITION_COLUMNS,
    IN_BOUNDING_BOX,
    LEGS_CTE,
    LATEST_INGEST_TS,
    VISITS_CTE,
    distance_km_sql,
    newest,
    seconds,
)

GEOFENCE_MEMBERSHIP = f"""
SELECT truck_id, {POSITION_COLUMNS}, geofence_id, fence_name, kind
FROM {newest()} LEFT JOIN geofences ON {IN_BOUNDING_BOX}
"""

_KM_TO_CENTRE = distance_km_sql(
    "(min_lat + max_lat) / 2", "(min_lon + max_lon) / 2", "latitude", "longitude"
)

NEAREST_TRUCKS = f"""
WITH available AS (SELECT * FROM {newest()} WHERE abs({seconds("event_ts", LATEST_INGEST_TS)}) <= 24 * 3600),
sites AS (
    SELECT * FROM geofences WHERE kind = 'site' AND min_lat <= max_lat AND min_lon <= max_lon
)
SELECT geofence_id,
       row_number() OVER (PARTITION BY geofence_id ORDER BY distance_km, truck_id)::INT AS place,
       truck_id, distance_km
FROM sites, LATERAL (
    SELECT truck_id, {_KM_TO_CENTRE} AS distance_km FROM available
    ORDER BY distance_km, truck_id LIMIT 3
)
"""

PING_DENSITY_GRID = """
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS lat_cell,
       floor(longitude * cells_per_degree)::INT AS lon_cell,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM ping_history) GROUP BY ALL
"""

COVERAGE_GAPS = f"""
WITH {LEGS_CTE},
driven AS (
    SELECT * FROM (SELECT *, CASE WHEN usable AND kmh >= 5 THEN kmh END AS pace FROM legs)
    WINDOW track AS (PARTITION BY truck_id ORDER BY step)
    QUALIFY kmh BETWEEN 5 AND 200 AND duration <= 270 * 60
        AND (duration <= 900 OR kmh >= (lag(pace) OVER track + lead(pace) OVER track) / 4)
)
SELECT floor(from_lat * 10)::INT AS lat_cell, floor(from_lon * 10)::INT AS lon_cell,
       count(*) AS legs, count(*) FILTER (duration > 900) AS dropouts,
       count(DISTINCT truck_id) FILTER (duration > 900) AS trucks,
       sum(duration) FILTER (duration > 900) AS lost_seconds, dropouts / count(*) AS dropout_share
FROM driven GROUP BY lat_cell, lon_cell HAVING dropouts > 0
"""

GEOFENCE_VISITS = f"WITH {VISITS_CTE} SELECT * EXCLUDE (kind) FROM visits"

GEOFENCE_PEAK_OCCUPANCY = f"""
WITH {VISITS_CTE},
changes AS (
    SELECT geofence_id, entered_ts AS instant, 1 AS change FROM visits
    UNION ALL SELECT geofence_id, left_ts, -1 FROM visits WHERE left_ts IS NOT NULL
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY geofence_id ORDER BY instant) AS trucks FROM changes
)
SELECT geofence_id, coalesce(max(trucks), 0)::BIGINT AS peak_trucks,
       first(instant ORDER BY trucks DESC, instant) AS peak_ts,
       coalesce(sum(change), 0)::BIGINT AS final_trucks
FROM geofences LEFT JOIN levels USING (geofence_id) GROUP BY geofence_id
"""

SITE_FLOWS = f"""
WITH placed AS (
    SELECT truck_id, event_ts, min(geofence_id) AS place
    FROM ping_history JOIN geofences ON {IN_BOUNDING_BOX} WHERE kind IN ('yard', 'site') GROUP BY ALL
),
steps AS (
    SELECT truck_id, lag(place) OVER track AS from_id, place AS to_id,
           {seconds("lag(event_ts) OVER track", "event_ts")} AS duration
    FROM placed WINDOW track AS (PARTITION BY truck_id ORDER BY event_ts)
)
SELECT from_id, to_id, count(*) AS moves, count(DISTINCT truck_id) AS trucks,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds
FROM steps WHERE from_id <> to_id GROUP BY from_id, to_id
"""

STOP_HOTSPOTS = f"""
WITH RECURSIVE {LEGS_CTE},
standing AS (
    SELECT truck_id, from_lat AS latitude, from_lon AS longitude,
           floor(from_lat * 1000)::INT AS y, floor(from_lon * 1000)::INT AS x
    FROM legs WHERE duration <= 1800 AND kmh < 5
),
dense AS (SELECT y, x FROM standing GROUP BY y, x HAVING count(*) >= 5),
reach AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT dense.y, dense.x, origin FROM reach
    JOIN dense ON dense.y BETWEEN reach.y - 1 AND reach.y + 1
              AND dense.x BETWEEN reach.x - 1 AND reach.x + 1
),
named AS (SELECT y, x, min(origin) AS hotspot FROM reach GROUP BY y, x),
covered AS (
    SELECT *, EXISTS (FROM geofences WHERE kind IN ('yard', 'site') AND {IN_BOUNDING_BOX}) AS is_covered
    FROM standing
)
SELECT hotspot[1] AS lat_cell, hotspot[2] AS lon_cell, count(DISTINCT (y, x)) AS cells,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks, avg(latitude) AS latitude,
       avg(longitude) AS longitude, count(*) FILTER (NOT is_covered) AS uncovered_pings
FROM covered JOIN named USING (y, x) GROUP BY hotspot
"""
