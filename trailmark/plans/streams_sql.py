"""DuckDB SQL reference queries for the plans in ``streams``."""

from trailmark.plans.common_sql import (
    EVENT_CONTENT_SQL,
    FIXES_SQL,
    RETRY_COUNT_SQL,
    format_date_sql,
    floor_div_sql,
    parse_json_object,
    json_value_as,
    tile_x,
    tile_y,
)
from trailmark.plans.etl_sql import SESSION_METRICS
from trailmark.plans.experiments_sql import ATTRIBUTE_CONVERSIONS
from trailmark.plans.fraud_sql import fraud_alerts_sql, published_alerts_sql
from trailmark.plans.tiles_sql import (
    DISCOVERED_TILES,
    EXPLORE_TILES,
    SAVED_USER_TILES,
    with_tile_coords_sql,
)

_DOCUMENTS = f"""
SELECT record_id, shard_id, epoch_ms(arrived_at) AS arrived_ms, {parse_json_object("payload")} AS document
FROM stream_records"""

_DECODED = f"""
SELECT *, CASE WHEN document IS NULL THEN 'malformed'
    WHEN (document ->> '$.event_type') IS DISTINCT FROM 'location_exploration' THEN 'ignored'
    WHEN gap_field IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS status
FROM (
    SELECT record_id, arrived_ms, document,
        {json_value_as("document", "$.user_id", "VARCHAR")} AS user_id,
        {json_value_as("document", "$.timestamp", "BIGINT")} AS timestamp,
        {json_value_as("document", "$.location.latitude", "DOUBLE")} AS latitude,
        {json_value_as("document", "$.location.longitude", "DOUBLE")} AS longitude,
        {json_value_as("document", "$.location.accuracy", "DOUBLE")} AS accuracy,
        {json_value_as("document", "$.location.speed", "DOUBLE")} AS speed,
        {json_value_as("document", "$.device_info.platform", "VARCHAR")} AS platform,
        {json_value_as("document", "$.session_id", "VARCHAR")} AS session_id,
        {json_value_as("document", "$.device_info.device_id", "VARCHAR")} AS device_id,
        CASE WHEN user_id IS NULL THEN 'user_id' WHEN timestamp IS NULL THEN 'timestamp'
            WHEN latitude IS NULL THEN 'latitude' WHEN longitude IS NULL THEN 'longitude'
            WHEN accuracy IS NULL THEN 'accuracy' WHEN platform IS NULL THEN 'platform'
            WHEN session_id IS NULL THEN 'session_id' WHEN device_id IS NULL THEN 'device_id' END AS gap_field
    FROM ({_DOCUMENTS}))"""

_PINGS = f"""
SELECT record_id AS event_id, arrived_ms, user_id, timestamp, latitude, longitude, accuracy
FROM ({_DECODED}) WHERE status = 'accepted'"""

DECODE_PINGS = f"""
WITH decoded AS MATERIALIZED (SELECT * EXCLUDE (document, arrived_ms) FROM ({_DECODED}))
SELECT record_id, status, if(status = 'rejected', gap_field, NULL) AS reason FROM decoded WHERE status <> 'accepted'
UNION ALL BY NAME SELECT * EXCLUDE (gap_field) FROM decoded WHERE status = 'accepted'"""

READ_EVENT_STREAM = f"""
SELECT record_id, shard_id, {format_date_sql("arrived_ms")} AS folder_date,
    if(document IS NULL, 'quarantined', 'archived') AS status, document ->> '$.event_type' AS event_type,
    document ->> '$.user_id' AS user_id, document ->> '$.device_info.platform' AS platform,
    {json_value_as("document", "$.timestamp", "BIGINT")} AS timestamp,
    {json_value_as("document", "$.location.latitude", "DOUBLE")} AS latitude,
    {json_value_as("document", "$.location.longitude", "DOUBLE")} AS longitude,
    document ->> '$.metadata.tile_x' AS tile_x
FROM ({_DOCUMENTS})"""

_ARRIVAL_ORDER_ALERTS = fraud_alerts_sql(_PINGS, "arrived_ms")

REALTIME_FRAUD_DETECTOR = f"""
SELECT event_id AS record_id, alert_type, user_id, if(about_rate, arrived_ms, timestamp) AS timestamp, risk_score,
    severity,
    if(about_rate, NULL, latitude) AS latitude, if(about_rate, NULL, longitude) AS longitude
FROM (SELECT *, alert_type = 'rapid_location_updates' AS about_rate FROM ({published_alerts_sql(_ARRIVAL_ORDER_ALERTS, "arrived_ms")}))"""

STREAM_FRAUD_ALERTS = f"""
SELECT event_id AS record_id, alert_type, user_id, timestamp, risk_score
FROM ({fraud_alerts_sql(f"{_PINGS} AND abs(timestamp - arrived_ms) <= 120000")})"""

STREAM_HIGH_RISK_ALARM = f"""
SELECT {floor_div_sql("arrived_ms", 300000)} * 300000 AS period_start_ms, count(*) AS high_risk_alerts,
    count(DISTINCT user_id) AS users
FROM ({_ARRIVAL_ORDER_ALERTS}) WHERE risk_score >= 90 GROUP BY 1 HAVING count(*) > 10"""

STREAM_VOLUME_ALARM = f"""
WITH periods AS (
    SELECT {floor_div_sql("epoch_ms(arrived_at)", 300000)} * 300000 AS start_ms, count(*) AS records FROM stream_records
    GROUP BY 1
)
FROM (
    SELECT unnest([10000, 1000, 100, 10]) AS threshold, later.start_ms AS period_start_ms, later.records,
        earlier.records AS previous_records
    FROM periods later JOIN periods earlier ON earlier.start_ms = later.start_ms - 300000
) WHERE records > threshold AND previous_records > threshold"""

INGEST_VOLUME_ALARM = STREAM_VOLUME_ALARM

STREAM_DEDUPE_RETRIES = f"""
SELECT event_id, event_type, timestamp, user_id, coalesce({RETRY_COUNT_SQL}, 0) AS retry_count FROM game_events
QUALIFY coalesce(
    epoch_ms(received_at) - lag(epoch_ms(received_at))
        OVER (PARTITION BY {EVENT_CONTENT_SQL} ORDER BY received_at, event_id)
    > 86400000, true)"""

STREAM_LIVE_ACTIVITY = f"""
SELECT {floor_div_sql("timestamp", 3600000)} * 3600000 AS bucket_ms, device_info.platform, count(*) AS events,
    count(*) FILTER (event_type = 'location_exploration') AS explorations,
    count(*) FILTER (event_type = 'user_action') AS actions,
    count(*) FILTER (event_type = 'suspicious_activity') AS fraud_reports,
    count(DISTINCT user_id) FILTER (event_type = 'location_exploration') AS active_users
FROM game_events WHERE timestamp - epoch_ms(received_at) BETWEEN -604800000 AND 3600000 GROUP BY 1, 2"""

STREAM_SESSION_METRICS = f"""
SELECT user_id, session_id, platform, make_date(year, month, day)::VARCHAR AS date,
    session_start, session_end, tiles_explored, unique_tiles, total_actions
FROM ({SESSION_METRICS})
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND platform IS NOT NULL AND year IS NOT NULL"""

STREAM_TILE_VISITS = f"""
SELECT user_id, tile_x, tile_y, saved IS NULL AS is_new, first_fix_id, first_ms, last_ms
FROM (SELECT *, true AS saved FROM ({SAVED_USER_TILES})) FULL JOIN (
    SELECT user_id, tile_x, tile_y, first(fix_id ORDER BY timestamp, fix_id) AS first_fix_id,
        min(timestamp) AS first_ms, max(timestamp) AS last_ms
    FROM ({with_tile_coords_sql(FIXES_SQL)}) GROUP BY ALL
) USING (user_id, tile_x, tile_y)"""

STREAM_EXPLORE_TILES = f"SELECT * EXCLUDE (date, lat, lng) FROM ({EXPLORE_TILES})"

LIVE_MAP_PUBLISHING = f"""
WITH found AS MATERIALIZED ({DISCOVERED_TILES}),
covered AS (
    SELECT user_id, zoom, {tile_x("center_point.lng", "zoom")} AS x, {tile_y("center_point.lat", "zoom")} AS y
    FROM (SELECT *, unnest(range(2, 22)) AS zoom FROM saved_tiles)
    WHERE center_point.lat IS NOT NULL AND center_point.lng IS NOT NULL
), pyramids AS (
    SELECT *, floor(tile_x * pow(2, zoom - 17))::BIGINT AS x, floor((tile_y + 0.5) * pow(2, zoom - 17))::BIGINT AS y
    FROM (SELECT fix_id, user_id, timestamp, tile_x, tile_y, unnest(range(2, 22)) AS zoom FROM found)
), added AS (
    SELECT fix_id, count(*) AS new_keys, min(zoom) AS widest_zoom FROM (
        FROM pyramids ANTI JOIN covered USING (user_id, zoom, x, y)
        QUALIFY row_number() OVER (PARTITION BY user_id, zoom, x, y ORDER BY timestamp, fix_id) = 1
    ) GROUP BY 1
)
SELECT fix_id, user_id, timestamp, tile_x, tile_y, coalesce(new_keys, 0)::INTEGER AS new_keys,
    widest_zoom::INTEGER AS widest_zoom, rapid.* EXCLUDE (fix_id)
FROM found LEFT JOIN added USING (fix_id) LEFT JOIN (
    SELECT fix_id, if(tiles_per_minute > 10, 90, 70)::DOUBLE AS risk_score, tiles_per_minute, recent_tiles
    FROM found WHERE tiles_per_minute > 8
) rapid USING (fix_id)"""

STREAM_EXPERIMENT_TOTALS = f"""
SELECT test_name, variant_name, metric_name, count(*) AS conversions, count(DISTINCT user_id) AS converters,
    sum(value) AS total_value, max(timestamp) AS last_ms
FROM ({ATTRIBUTE_CONVERSIONS}) GROUP BY ALL"""
