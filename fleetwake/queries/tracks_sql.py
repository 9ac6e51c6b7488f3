"""DuckDB SQL for the truck movement reports."""

from fleetwake.queries.shared_sql import POSITION_COLUMNS, LEGS_CTE, seconds

POSITION_SPIKES = f"""
WITH {LEGS_CTE}
SELECT truck_id, {POSITION_COLUMNS}, kmh AS in_kmh, lead(kmh) OVER track AS out_kmh
FROM legs WINDOW track AS (PARTITION BY truck_id ORDER BY step)
QUALIFY km > 1 AND in_kmh > 200 AND lead(km) OVER track > 1 AND out_kmh > 200
"""

FROZEN_TRACKERS = f"""
WITH {LEGS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (latitude <> from_lat OR longitude <> from_lon)
                  OVER (PARTITION BY truck_id ORDER BY step) AS spell
    FROM ordered
)
SELECT truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS pings,
       min(latitude) AS latitude, min(longitude) AS longitude
FROM numbered GROUP BY truck_id, spell
HAVING pings >= 5 AND end_ts >= start_ts + INTERVAL 30 MINUTE
"""

TRUCK_DAILY_USAGE = f"""
WITH {LEGS_CTE}
SELECT truck_id, event_ts::DATE AS event_date, count(*) AS pings,
       count(*) FILTER (NOT usable) AS skipped_legs,
       coalesce(sum(km) FILTER (usable), 0) AS distance_km,
       coalesce(sum(duration) FILTER (usable AND kmh >= 5), 0) AS moving_seconds,
       coalesce(sum(duration) FILTER (usable AND kmh < 5), 0) AS standing_seconds,
       max(kmh) FILTER (usable) AS top_kmh
FROM legs GROUP BY ALL
"""

DRIVER_DAILY_DISTANCE = f"""
WITH {LEGS_CTE},
credited AS (
    SELECT legs.truck_id, event_ts::DATE AS event_date, km,
           CASE WHEN update_id IS NULL THEN truck.driver ELSE edit.driver END AS driver
    FROM legs
    LEFT JOIN truck_details AS truck ON truck.truck_id = legs.truck_id
    LEFT JOIN roster_updates AS edit ON edit.truck_id = legs.truck_id AND changed_at <= event_ts
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY legs.truck_id, event_ts
                               ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT driver, event_date, count(*) AS legs, count(DISTINCT truck_id) AS trucks,
       sum(km) AS distance_km
FROM credited GROUP BY ALL
"""

TRIPS_AND_STOPS = f"""
WITH {LEGS_CTE},
numbered AS (
    SELECT *, CASE WHEN kmh >= 5 THEN 'trip' ELSE 'stop' END AS kind,
           step - row_number() OVER (PARTITION BY truck_id, kmh >= 5 ORDER BY step) AS segment
    FROM legs WHERE usable
)
SELECT truck_id, kind, min(from_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS legs,
       sum(km) AS distance_km, arg_max(latitude, step) AS end_latitude,
       arg_max(longitude, step) AS end_longitude
FROM numbered GROUP BY truck_id, kind, segment
"""

SPEEDING_EPISODES = f"""
WITH {LEGS_CTE},
numbered AS (
    SELECT *, step - row_number() OVER (PARTITION BY truck_id ORDER BY step) AS episode
    FROM legs WHERE usable AND kmh > 90
)
SELECT truck_id, min(from_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS legs,
       sum(km) AS distance_km, max(kmh) AS top_kmh
FROM numbered GROUP BY truck_id, episode HAVING distance_km > 1
"""

DRIVING_SPELLS = f"""
WITH {LEGS_CTE},
driven AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY truck_id ORDER BY step) AS halted_ts
    FROM legs WHERE usable AND kmh >= 5
),
numbered AS (
    SELECT *, count(*) FILTER (from_ts >= halted_ts + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY truck_id ORDER BY step) AS spell
    FROM driven
)
SELECT truck_id, min(from_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) FILTER (halted_ts IS DISTINCT FROM from_ts) AS trips,
       sum(duration) AS driving_seconds, sum(km) AS distance_km,
       driving_seconds > 4.5 * 3600 AS overdue
FROM numbered GROUP BY truck_id, spell
"""

RESAMPLED_TRACKS = f"""
WITH {LEGS_CTE},
ticks AS (
    SELECT *, unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, from_ts), event_ts, INTERVAL 5 MINUTE)) AS tick_ts
    FROM legs WHERE duration <= 1800
)
SELECT truck_id, event_ts AS tick_ts, latitude, longitude, true AS observed
FROM ping_history WHERE event_ts = time_bucket(INTERVAL 5 MINUTE, event_ts)
UNION ALL
SELECT truck_id, tick_ts,
       from_lat + (latitude - from_lat) * {seconds("from_ts", "tick_ts")} / duration,
       from_lon + (longitude - from_lon) * {seconds("from_ts", "tick_ts")} / duration, false
FROM ticks WHERE from_ts < tick_ts AND tick_ts < event_ts
"""
