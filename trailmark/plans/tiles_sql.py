"""DuckDB SQL reference queries for the plans in ``tiles``."""

from trailmark.plans.common_sql import (
    ANCHOR_COLUMNS_SQL,
    FIXES_SQL,
    HAS_TILE_SQL,
    LOCATIONS_SQL,
    floor_div_sql,
    tile_x,
    tile_y,
)
from trailmark.plans.experiments_sql import ASSIGN_EXPERIMENTS
from trailmark.plans.fraud_sql import spoofing_verdicts_sql


def with_tile_coords_sql(points_sql: str) -> str:
    return f"SELECT *, {tile_x('longitude')} AS tile_x, {tile_y('latitude')} AS tile_y FROM ({points_sql})"


SAVED_USER_TILES = (
    "SELECT DISTINCT user_id, tile_x, tile_y FROM saved_tiles WHERE tile_z = 17"
)


def _first_visits_sql(fixes_sql: str) -> str:
    """Build SQL for first tile visits, each with the device's first visits in a trailing one-minute window."""
    return f"""
WITH firsts AS MATERIALIZED (
    FROM ({with_tile_coords_sql(fixes_sql)}) ANTI JOIN ({SAVED_USER_TILES}) USING (user_id, tile_x, tile_y)
    QUALIFY row_number() OVER (PARTITION BY user_id, tile_x, tile_y ORDER BY timestamp, fix_id) = 1
), minutes AS (
    SELECT visit.fix_id, count(*)::INTEGER AS tiles_per_minute,
        string_agg(seen.tile_x || '-' || seen.tile_y || '-17', ',' ORDER BY seen.timestamp, seen.fix_id) AS recent_tiles
    FROM firsts visit JOIN firsts seen USING (user_id, device_id)
    WHERE seen.timestamp > visit.timestamp - 60000 AND (seen.timestamp, seen.fix_id) <= (visit.timestamp, visit.fix_id)
    GROUP BY 1
)
FROM firsts JOIN minutes USING (fix_id)"""


def _connected_components_sql(
    tiles_sql: str, group_cols: str, adjacency_condition: str
) -> str:
    """Build SQL that labels each tile with the minimum tile in its connected component, using label propagation."""
    return f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {group_cols}, tile_x, tile_y) AS id FROM ({tiles_sql})
), touching AS MATERIALIZED (
    SELECT moved.id, cells.id AS other
    FROM (
        SELECT id, {group_cols}, tile_x::BIGINT + east AS tile_x, tile_y::BIGINT + south AS tile_y
        FROM (SELECT *, unnest([-1, 0, 1]) AS south FROM (SELECT *, unnest([-1, 0, 1]) AS east FROM cells))
        WHERE {adjacency_condition}
    ) moved JOIN cells USING ({group_cols}, tile_x, tile_y)
), labels(id, root) USING KEY (id) AS (
    SELECT id, id FROM cells
    UNION ALL
    SELECT touching.other, min(labels.root)
    FROM labels JOIN touching USING (id) JOIN recurring.labels known ON known.id = touching.other
    WHERE labels.root < known.root GROUP BY 1
)
SELECT cells.* EXCLUDE (id), roots.tile_x AS root_x, roots.tile_y AS root_y
FROM cells JOIN labels USING (id) JOIN cells roots ON roots.id = labels.root"""


_UNBLOCKED_FIXES = f"""
FROM ({FIXES_SQL}) WHERE NOT EXISTS (
    FROM blocked_regions WHERE latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lng AND max_lng)"""

_ADMITTED_FIXES = f"""
SELECT * REPLACE (coalesce(nullif(accuracy, 0), 50) AS accuracy) FROM ({_UNBLOCKED_FIXES})
WHERE user_id NOT IN (SELECT user_id FROM players WHERE upload_enabled = false)"""

_SCORED_FIXES = spoofing_verdicts_sql(_ADMITTED_FIXES)
DISCOVERED_TILES = _first_visits_sql(f"FROM ({_SCORED_FIXES}) WHERE risk_score <= 80")

EXCLUDE_BLOCKED_REGIONS = f"SELECT fix_id, user_id, device_id, timestamp, latitude, longitude FROM ({_UNBLOCKED_FIXES})"

ADMIT_FIXES = f"SELECT fix_id, user_id, device_id, timestamp, latitude, longitude, accuracy, speed FROM ({_ADMITTED_FIXES})"

REJECT_RISKY_PINGS = f"""
SELECT fix_id, user_id, timestamp, latitude, longitude, reason, risk_score FROM ({_SCORED_FIXES}) WHERE risk_score > 80"""

TILE_ANCHORS = f"""
SELECT tile_x, tile_y, tile_x || '-' || tile_y || '-17' AS tile_id, count(*) AS fixes, {ANCHOR_COLUMNS_SQL}
FROM ({with_tile_coords_sql(FIXES_SQL)}) GROUP BY tile_x, tile_y"""

CLASSIFY_TILE_VISITS = f"""
SELECT fix_id, user_id, timestamp, tile_x, tile_y,
    if(fix_id IN (SELECT fix_id FROM ({_first_visits_sql(FIXES_SQL)})), 'first_visit', 'tile_revisited') AS visit
FROM ({with_tile_coords_sql(FIXES_SQL)})"""

RAPID_EXPLORATION = f"""
SELECT fix_id, user_id, timestamp, latitude, longitude, tiles_per_minute, recent_tiles, 85::DOUBLE AS risk_score
FROM ({_first_visits_sql(FIXES_SQL)}) WHERE tiles_per_minute > 8"""

EXPLORE_TILES = f"""
SELECT user_id, tile_x, tile_y, fix_id, {floor_div_sql("timestamp", 1000)} AS date, {ANCHOR_COLUMNS_SQL},
    risk_score AS fraud_score, tiles_per_minute > 8 AS exploration_suspicious
FROM ({DISCOVERED_TILES})"""

INCREMENTAL_EXPLORE_TILES = EXPLORE_TILES

BUILD_EVENTS = f"""
WITH fixes AS MATERIALIZED (
    FROM ({with_tile_coords_sql(_SCORED_FIXES)}) LEFT JOIN (SELECT fix_id, tiles_per_minute FROM ({DISCOVERED_TILES})) USING (fix_id)
), built AS (
    SELECT fix_id, 'new_tile' AS subtype, 'location_exploration' AS event_type, tile_x, tile_y,
        coalesce(speed, 0) AS movement_speed
    FROM fixes WHERE tiles_per_minute IS NOT NULL
    UNION ALL BY NAME
    SELECT fix_id, 'tile_revisited' AS subtype, 'user_action' AS event_type, tile_x, tile_y
    FROM fixes WHERE tiles_per_minute IS NULL AND risk_score <= 80
    UNION ALL BY NAME
    SELECT fix_id, 'location_rejected' AS subtype, 'user_action' AS event_type, reason, risk_score
    FROM fixes WHERE risk_score > 80
    UNION ALL BY NAME
    SELECT fix_id, 'location_spoofing' AS subtype, 'suspicious_activity' AS event_type, reason,
        if(contains(failed_checks, 'impossible_speed'), 80, 60) AS risk_score
    FROM fixes WHERE failed_checks <> ''
    UNION ALL BY NAME
    SELECT fix_id, 'rapid_exploration' AS subtype, 'suspicious_activity' AS event_type,
        if(tiles_per_minute > 10, 90, 70) AS risk_score
    FROM fixes WHERE tiles_per_minute > 8
)
SELECT fix_id, subtype, event_type, user_id, session_id, platform, timestamp,
    built.tile_x, built.tile_y, movement_speed, built.reason, built.risk_score
FROM built JOIN fixes USING (fix_id)"""

_TILE_CLAIMS = f"FROM ({LOCATIONS_SQL}) WHERE user_id IS NOT NULL AND {HAS_TILE_SQL}"

MERGE_TILE_SNAPSHOTS = f"""
WITH reported AS (
    SELECT user_id, tile_x, tile_y, tile_z, min(timestamp) AS ms {_TILE_CLAIMS} AND timestamp IS NOT NULL GROUP BY ALL
), saved AS (
    SELECT user_id, tile_x, tile_y, tile_z, min(saved_ms) AS ms,
        first(center_point ORDER BY saved_ms, center_point.lat, center_point.lng)
            FILTER (center_point.lat IS NOT NULL AND center_point.lng IS NOT NULL) AS centre
    FROM saved_tiles GROUP BY ALL
)
SELECT user_id, tile_x, tile_y, tile_z,
    CASE WHEN saved.ms IS NULL THEN 'reported' WHEN reported.ms IS NULL THEN 'saved' ELSE 'both' END AS origin,
    least(reported.ms, saved.ms) AS first_ms, centre.lat, centre.lng
FROM reported FULL JOIN saved USING (user_id, tile_x, tile_y, tile_z)"""

TILE_PYRAMID = f"""
SELECT user_id,
    zoom || '-' || floor(tile_x * pow(2, zoom - 17))::BIGINT || '-' || floor((tile_y + 0.5) * pow(2, zoom - 17))::BIGINT
        AS level_xy,
    zoom::INTEGER AS zoom, {floor_div_sql("min(timestamp)", 1000)} AS date
FROM (SELECT *, unnest(range(2, 22)) AS zoom {_TILE_CLAIMS} AND timestamp IS NOT NULL AND tile_z = 17) GROUP BY 1, 2, 3"""

EXPLORED_TILE_COUNTS = f"""
WITH saved AS (SELECT DISTINCT user_id, tile_x, tile_y, tile_z FROM saved_tiles)
SELECT user_id, count(*) FILTER (kind = 'saved') AS saved_count, count(*) FILTER (kind = 'new') AS new_count,
    saved_count + new_count AS total_count
FROM (
    SELECT user_id, 'saved' AS kind FROM saved
    UNION ALL SELECT user_id, 'new' FROM (SELECT user_id, tile_x, tile_y, tile_z {_TILE_CLAIMS} EXCEPT FROM saved)
    UNION ALL SELECT user_id, 'player' FROM players
) GROUP BY user_id"""

_DISTINCT_SAVED_TILES = (
    "SELECT DISTINCT user_id, tile_z, tile_x, tile_y FROM saved_tiles"
)

EXPLORED_TERRITORIES = f"""
SELECT user_id, tile_z, root_x, root_y, count(*) AS tiles, max(tile_x) AS max_x, min(tile_y) AS min_y,
    max(tile_y) AS max_y
FROM ({_connected_components_sql(_DISTINCT_SAVED_TILES, "user_id, tile_z", "abs(east) + abs(south) = 1")}) GROUP BY ALL"""

_TILED_LOCATIONS = with_tile_coords_sql(f"""
SELECT user_id, latitude, longitude FROM ({LOCATIONS_SQL})
WHERE user_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL""")

_HOTSPOT_TILES = f"SELECT 17 AS zoom, tile_x, tile_y FROM ({_TILED_LOCATIONS}) GROUP BY ALL HAVING count(DISTINCT user_id) >= 3"

ACTIVITY_HOTSPOTS = f"""
SELECT root_x, root_y, count(DISTINCT (tile_x, tile_y)) AS tiles, count(*) AS events, count(DISTINCT user_id) AS users,
    avg(latitude) AS center_lat, avg(longitude) AS center_lng
FROM ({_TILED_LOCATIONS}) JOIN ({_connected_components_sql(_HOTSPOT_TILES, "zoom", "east <> 0 OR south <> 0")}) USING (tile_x, tile_y) GROUP BY 1, 2"""

RESET_USERS = """
SELECT dataset, user_id, count(*) FILTER (ms <= cutoff) AS rows_removed, count(*) - rows_removed AS rows_left
FROM (
    SELECT 'saved_tiles' AS dataset, user_id, saved_ms AS ms FROM saved_tiles
    UNION ALL SELECT 'gps_fixes', user_id, timestamp FROM gps_fixes
    UNION ALL SELECT 'stored_assignments', user_id, assignment_timestamp FROM stored_assignments
) LEFT JOIN (SELECT user_id, max(requested_ms) AS cutoff FROM reset_requests GROUP BY 1) USING (user_id)
GROUP BY 1, 2"""


def _rows_after_reset_sql(relation: str, timestamp_col: str) -> str:
    matching_resets_sql = f"FROM reset_requests WHERE user_id = kept.user_id AND requested_ms >= {timestamp_col}"
    return f"FROM {relation} kept WHERE NOT EXISTS ({matching_resets_sql})"


# The CTEs shadow the three source tables so that the embedded queries see only the rows remaining after resets.
PROGRESS_AFTER_RESETS = f"""
WITH saved_tiles AS ({_rows_after_reset_sql("main.saved_tiles", "saved_ms")}),
gps_fixes AS ({_rows_after_reset_sql("main.gps_fixes", "timestamp")}),
stored_assignments AS ({_rows_after_reset_sql("main.stored_assignments", "assignment_timestamp")})
SELECT user_id, 'saved' AS kind, tile_x || '-' || tile_y || '-' || tile_z AS item, min(saved_ms) AS since_ms
FROM saved_tiles GROUP BY ALL
UNION ALL BY NAME
SELECT user_id, 'discovered' AS kind, tile_x || '-' || tile_y || '-17' AS item, timestamp AS since_ms,
    risk_score AS fraud_score, history_count
FROM ({DISCOVERED_TILES})
UNION ALL BY NAME
SELECT user_id, 'assignment' AS kind, test_name AS item, assignment_timestamp AS since_ms, variant_id
{_rows_after_reset_sql(f"({ASSIGN_EXPERIMENTS})", "assignment_timestamp")}"""
