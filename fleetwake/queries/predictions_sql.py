"""DuckDB reference queries for the k-means yard centroids and each model's holdout set."""

from fleetwake.queries.shared_sql import IN_YARD, LEGS_CTE, LATEST_INGEST_TS, VISITS_CTE

_SQUARED_DISTANCE = "pow(latitude - y, 2) + pow(longitude - x, 2)"
_KMEANS_ITERATION_CTES = ",".join(f"""
centres_{iteration} AS MATERIALIZED (
    SELECT geofence_id, coalesce(avg(latitude), y) AS y, coalesce(avg(longitude), x) AS x,
           count(latitude) AS pings
    FROM centres_{iteration - 1} LEFT JOIN (
        SELECT *, (SELECT geofence_id FROM centres_{iteration - 1}
                   ORDER BY {_SQUARED_DISTANCE}, geofence_id LIMIT 1) AS geofence_id
        FROM points
    ) USING (geofence_id)
    GROUP BY geofence_id, centres_{iteration - 1}.y, centres_{iteration - 1}.x
)""" for iteration in range(1, 11))

YARD_RELOCATION = f"""
WITH centres_0 AS (
    SELECT geofence_id, (min_lat + max_lat) / 2 AS y, (min_lon + max_lon) / 2 AS x FROM geofences
    WHERE kind = 'yard' AND min_lat <= max_lat AND min_lon <= max_lon
),
points AS MATERIALIZED (
    SELECT latitude, longitude FROM ping_history
    WHERE EXISTS (FROM centres_0 WHERE sqrt({_SQUARED_DISTANCE}) <= 2)
),
{_KMEANS_ITERATION_CTES}
SELECT geofence_id, moved.y AS latitude, moved.x AS longitude, pings,
       sqrt(pow(moved.y - yard.y, 2) + pow(moved.x - yard.x, 2)) AS moved_degrees
FROM centres_10 AS moved JOIN centres_0 AS yard USING (geofence_id)
"""

HELD_OUT_POSITIONS = f"""
WITH {LEGS_CTE}, short AS (SELECT * FROM legs WHERE duration <= 900 AND kmh <= 200)
SELECT ping.truck_id, ping.event_ts, later.event_ts AS next_ts, later.latitude AS next_latitude,
       later.longitude AS next_longitude
FROM short AS ping JOIN short AS later
  ON later.truck_id = ping.truck_id AND later.step = ping.step + 1
WHERE ping.event_ts::DATE = {LATEST_INGEST_TS}::DATE
"""

HELD_OUT_ARRIVALS = f"""
WITH yard AS (SELECT truck_id AS id, event_ts AS ts FROM ping_history WHERE {IN_YARD})
SELECT truck_id, event_ts,
       EXISTS (FROM yard WHERE id = truck_id AND ts > event_ts
                           AND ts <= event_ts + INTERVAL 30 MINUTE) AS arrived
FROM ping_history
WHERE NOT {IN_YARD} AND latitude BETWEEN 41.3 AND 42.4 AND longitude BETWEEN -88.2 AND -87.1
  AND event_ts::DATE = {LATEST_INGEST_TS}::DATE
"""

HELD_OUT_STAYS = f"""
WITH {VISITS_CTE}
SELECT truck_id, geofence_id, entered_ts, dwell_seconds / 60 AS dwell_minutes FROM visits
WHERE kind = 'site' AND dwell_minutes BETWEEN 5 AND 240 AND entered_ts::DATE = {LATEST_INGEST_TS}::DATE
"""
