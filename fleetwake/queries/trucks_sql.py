"""DuckDB SQL for the fleet and roster reports."""

from fleetwake.queries.shared_sql import (
    POSITION_COLUMNS,
    IN_YARD,
    LEGS_CTE,
    LATEST_INGEST_TS,
    newest,
    seconds,
)
from fleetwake.schemas import ATTRIBUTES

POSITION_REPORT = f"""
SELECT row_number() OVER (ORDER BY truck_id) AS row_no, truck_id, {POSITION_COLUMNS},
       {IN_YARD} AS in_geofence, make, model, driver, home_depot, region
FROM stored_positions ORDER BY row_no
"""

GOLD_DRIFT_AUDIT = f"""
SELECT truck_id, old.event_ts AS stored_ts, ping.event_ts AS newest_ts,
       CASE WHEN old.truck_id IS NULL THEN 'missing' WHEN ping.truck_id IS NULL THEN 'no pings'
            WHEN stored_ts IS NULL THEN 'no time' WHEN stored_ts < newest_ts THEN 'behind'
            WHEN stored_ts > newest_ts THEN 'ahead'
            WHEN old.latitude IS DISTINCT FROM ping.latitude
              OR old.longitude IS DISTINCT FROM ping.longitude THEN 'other position'
            ELSE 'ok' END AS finding,
       (SELECT count(*) FROM ping_history AS later
        WHERE later.truck_id = ping.truck_id
          AND later.event_ts > coalesce(old.event_ts, '-infinity')) AS newer_pings
FROM stored_positions AS old FULL JOIN {newest()} AS ping USING (truck_id)
"""

_NORMALIZED_ID = "nullif(upper(regexp_replace(truck_id, '[^A-Za-z0-9]', '', 'g')), '')"

UNKNOWN_TRUCKS = f"""
WITH unlisted AS (
    SELECT truck_id, count(*) AS pings, min(_ingested_at) AS first_heard,
           max(_ingested_at) AS last_heard, {_NORMALIZED_ID} AS plain
    FROM ping_history ANTI JOIN truck_details USING (truck_id) GROUP BY truck_id
)
SELECT * EXCLUDE (plain), truck_id IN (SELECT truck_id FROM truck_roster) AS in_roster,
       (SELECT min(truck_id) FROM truck_details WHERE {_NORMALIZED_ID} = plain) AS likely_id
FROM unlisted
"""

SILENT_TRUCKS = f"""
SELECT truck_id, home_depot, driver, max(_ingested_at) AS last_heard,
       {seconds("max(_ingested_at)", LATEST_INGEST_TS)} / 3600 AS silent_hours
FROM truck_details LEFT JOIN ping_history USING (truck_id)
GROUP BY truck_id, home_depot, driver
HAVING last_heard IS NULL OR last_heard < {LATEST_INGEST_TS} - INTERVAL 24 HOUR
"""

ROSTER_CHANGE_REPORT = "UNION ALL".join(f"""
SELECT truck_id, '{name}' AS attribute, old.{name}::VARCHAR AS old_value,
       listed.{name}::VARCHAR AS new_value, old.truck_id IS NULL AS new_truck
FROM truck_roster AS listed LEFT JOIN truck_details AS old USING (truck_id)
WHERE old.{name} IS DISTINCT FROM listed.{name}
""" for name in ATTRIBUTES)

DRIVER_ASSIGNMENT_HISTORY = """
WITH edits AS (
    SELECT * FROM roster_updates WHERE truck_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY truck_id, changed_at ORDER BY update_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY changed_at)
              - row_number() OVER (PARTITION BY truck_id, driver ORDER BY changed_at) AS stint
    FROM edits
)
SELECT truck_id, driver, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY truck_id ORDER BY min(changed_at)) AS valid_to,
       count(*) AS edits
FROM numbered GROUP BY truck_id, driver, stint
"""

DEPOT_FLEET_ROLLUP = f"""
SELECT CASE grouping(region, home_depot) WHEN 0 THEN 'depot' WHEN 1 THEN 'region'
            ELSE 'fleet' END AS level,
       region, home_depot, count(*) AS trucks, count(*) FILTER ({IN_YARD}) AS yard_trucks,
       coalesce(sum(trucks.capacity_lbs), 0)::BIGINT AS capacity_lbs,
       coalesce(sum(trucks.capacity_lbs) FILTER ({IN_YARD}), 0)::BIGINT AS yard_capacity_lbs,
       count(DISTINCT driver) AS drivers
FROM {newest()} LEFT JOIN truck_details AS trucks USING (truck_id)
GROUP BY ROLLUP (region, home_depot)
"""

POSITIONS_AS_OF = f"""
WITH {LEGS_CTE},
hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(_ingested_at) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
        max(_ingested_at), INTERVAL 1 HOUR)) AS as_of
    FROM ping_history
)
SELECT as_of, truck_id, {POSITION_COLUMNS}, {IN_YARD} AS in_geofence, _ingested_at <= as_of AS known_then
FROM hours JOIN ordered ON event_ts <= as_of AND as_of < coalesce(next_ts, 'infinity')
"""
