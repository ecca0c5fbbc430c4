"""DuckDB reference queries for the plans in ``etl``."""

from trailmark.plans.common_sql import (
    ACTIONS_SQL,
    EVENT_CONTENT_SQL,
    HAS_TILE_SQL,
    LOCATIONS_SQL,
    REPORTS_SQL,
    RETRY_COUNT_SQL,
    format_date_sql,
    parse_int_sql,
    parse_json_object,
    json_value_as,
)

LOCATION_EVENTS = LOCATIONS_SQL
USER_ACTIONS = ACTIONS_SQL
SUSPICIOUS_ACTIVITIES = REPORTS_SQL

_SESSION_KEYS = "user_id, session_id, platform, year, month, day"
_PARTITION_DATE = "make_date(year, month, day)::VARCHAR"

SESSION_LOCATION_METRICS = f"""
SELECT {_SESSION_KEYS}, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS tiles_explored,
    count(DISTINCT (tile_x, tile_y, tile_z)) FILTER ({HAS_TILE_SQL}) AS unique_tiles,
    avg(movement_speed) AS avg_movement_speed, max(movement_speed) AS max_movement_speed,
    min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lng, max(longitude) AS max_lng,
    (session_end - session_start) / 60000 AS session_duration_minutes,
    unique_tiles / tiles_explored AS exploration_efficiency
FROM ({LOCATIONS_SQL}) GROUP BY {_SESSION_KEYS}"""

SESSION_ACTION_METRICS = f"""
SELECT {_SESSION_KEYS}, count(*) AS total_actions, count(DISTINCT action_type) AS unique_action_types,
    coalesce(string_agg(action_type, ',' ORDER BY timestamp, event_id), '') AS action_sequence
FROM ({ACTIONS_SQL}) GROUP BY {_SESSION_KEYS}"""

SESSION_METRICS = f"""
SELECT explored.*, coalesce(total_actions, 0) AS total_actions,
    coalesce(unique_action_types, 0) AS unique_action_types, action_sequence
FROM ({SESSION_LOCATION_METRICS}) explored LEFT JOIN ({SESSION_ACTION_METRICS}) acted USING ({_SESSION_KEYS})"""

DAILY_USER_METRICS = f"""
SELECT user_id, platform, year, month, day, count(session_id) AS daily_sessions,
    sum(tiles_explored)::BIGINT AS daily_tiles_explored, sum(unique_tiles)::BIGINT AS daily_unique_tiles,
    sum(session_duration_minutes) AS daily_play_time_minutes, avg(exploration_efficiency) AS avg_exploration_efficiency,
    max(max_movement_speed) AS max_daily_speed, sum(total_actions)::BIGINT AS daily_total_actions,
    min(session_start) AS first_activity, max(session_end) AS last_activity,
    daily_tiles_explored / greatest(daily_play_time_minutes, 1) AS tiles_per_minute, {_PARTITION_DATE} AS date
FROM ({SESSION_METRICS}) GROUP BY user_id, platform, year, month, day"""

DEDUPE_RETRIED_EVENTS = f"""
SELECT event_id, event_type, timestamp, user_id, count(*) OVER copies AS deliveries,
    coalesce(max({RETRY_COUNT_SQL}) OVER copies, 0) AS max_retry_count
FROM game_events WINDOW copies AS (PARTITION BY {EVENT_CONTENT_SQL})
QUALIFY row_number() OVER (copies ORDER BY received_at, event_id) = 1"""

EVENT_QUALITY_REPORT = f"""
SELECT {format_date_sql("epoch_ms(received_at)")} AS date, device_info.app_version AS app_version, count(*) AS events,
    count(*) FILTER (coalesce(event_type, '') NOT IN
        ('location_exploration', 'user_action', 'suspicious_activity', 'app_lifecycle')) AS unknown_type,
    count(*) FILTER (user_id IS NULL OR session_id IS NULL OR timestamp IS NULL OR device_info.platform IS NULL)
        AS missing_keys,
    count(*) FILTER (event_type = 'location_exploration'
        AND (location.latitude IS NULL OR location.longitude IS NULL)) AS missing_position,
    count(*) FILTER (event_id IN (SELECT event_id FROM ({LOCATIONS_SQL}) WHERE NOT ({HAS_TILE_SQL}))) AS bad_tile,
    count(metadata['retry_count']) AS resent,
    count(*) FILTER ({format_date_sql("timestamp")} < {format_date_sql("epoch_ms(received_at)")}) AS late,
    count(*) FILTER (timestamp > epoch_ms(received_at)) AS from_future
FROM game_events GROUP BY 1, 2"""

INGEST_UPLOAD_BATCHES = f"""
WITH envelopes AS (
    SELECT upload_id, CASE WHEN json_type(document, '$.events') = 'ARRAY' THEN document END AS envelope
    FROM (SELECT upload_id, {parse_json_object("body")} AS document FROM upload_batches)
), elements AS (
    SELECT *, json_array_length(envelope, '$.events')::BIGINT AS size,
        unnest(CASE WHEN size > 0 THEN range(size) ELSE [-1] END)::INTEGER AS position
    FROM envelopes
)
SELECT upload_id, position,
    CASE WHEN envelope IS NULL THEN 'malformed' WHEN size = 0 THEN 'empty' ELSE 'accepted' END AS status,
    envelope ->> '$.batch_id' AS batch_id, envelope ->> '$.app_version' AS app_version,
    event ->> '$.event_type' AS event_type, {json_value_as("event", "$.timestamp", "BIGINT")} AS timestamp,
    event ->> '$.user_id' AS user_id, event ->> '$.session_id' AS session_id,
    {parse_int_sql("(event ->> '$.metadata.retry_count')")} AS retry_count
FROM (SELECT *, CASE WHEN position >= 0 THEN (envelope -> '$.events') -> position END AS event FROM elements)"""

UNPACK_EVENT_BATCHES = INGEST_UPLOAD_BATCHES

READ_EVENTS_JSON = f"""
SELECT event_id, {format_date_sql("epoch_ms(received_at)")} AS folder_date, event_type, timestamp, user_id, session_id,
    device_info.device_id, device_info.platform, location.latitude, location.longitude, location.accuracy,
    coalesce(list_count(map_values(metadata)), 0)::INTEGER AS metadata_keys, metadata['message'] AS message
FROM game_events"""

_EVENT_ROWS = f"""
SELECT 'location_events' AS dataset, year, month, day, hour, user_id, timestamp AS ms FROM ({LOCATIONS_SQL})
UNION ALL SELECT 'user_actions', year, month, day, hour, user_id, timestamp FROM ({ACTIONS_SQL})
UNION ALL SELECT 'suspicious_activities', year, month, day, hour, user_id, timestamp FROM ({REPORTS_SQL})"""

_DAILY_TABLE_STATS = f"""
SELECT dataset, {_PARTITION_DATE} AS date, count(*) AS row_count, count(DISTINCT user_id) AS users, max(ms) AS latest_ms
FROM (
    {_EVENT_ROWS}
    UNION ALL SELECT 'session_metrics', year, month, day, NULL, user_id, session_end FROM ({SESSION_METRICS})
    UNION ALL SELECT 'daily_user_metrics', year, month, day, NULL, user_id, last_activity FROM ({DAILY_USER_METRICS})
) WHERE year IS NOT NULL GROUP BY 1, 2"""

_ON_TIME_FILTER = (
    f"{format_date_sql('timestamp')} = {format_date_sql('epoch_ms(received_at)')}"
)
_ON_TIME_TABLE_STATS = _DAILY_TABLE_STATS.replace(
    "FROM game_events", f"FROM (SELECT * FROM game_events WHERE {_ON_TIME_FILTER})"
)

DAILY_ETL = f"""
WITH stored AS MATERIALIZED ({_ON_TIME_TABLE_STATS})
SELECT * FROM stored
UNION ALL
SELECT feed, date, row_count, users, if(feed = 'daily_feed', epoch_ms(date::TIMESTAMP), latest_ms)
FROM stored JOIN (VALUES
    ('location_events', 'location_feed'), ('user_actions', 'action_feed'),
    ('suspicious_activities', 'suspicious_feed'), ('daily_user_metrics', 'daily_feed')
) feeds(dataset, feed) USING (dataset)"""

BACKFILL_LATE_EVENTS = f"""
SELECT dataset, date, coalesce(early.row_count, 0) AS rows_before, complete.row_count AS rows_after,
    date IN (
        SELECT {format_date_sql("timestamp")} FROM game_events
        WHERE event_type IN ('location_exploration', 'user_action', 'suspicious_activity') AND NOT {_ON_TIME_FILTER}
    ) AS rebuilt
FROM ({_DAILY_TABLE_STATS}) complete LEFT JOIN ({_ON_TIME_TABLE_STATS}) early USING (dataset, date)"""

INCREMENTAL_ETL = f"""
SELECT dataset, year, month, day, hour, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM ({_EVENT_ROWS}) WHERE ms IS NOT NULL GROUP BY ALL"""

EXPORT_EVENT_FEEDS = f"""
SELECT feed, {format_date_sql("timestamp")} AS date, timestamp AS __time, * EXCLUDE (feed, timestamp) FROM (
    SELECT 'location_feed' AS feed, timestamp, user_id, platform, latitude, longitude, accuracy,
        tile_x, tile_y, tile_z, movement_speed FROM ({LOCATIONS_SQL})
    UNION ALL BY NAME
    SELECT 'action_feed' AS feed, timestamp, user_id, platform, app_version, action_type FROM ({ACTIONS_SQL})
    UNION ALL BY NAME
    SELECT 'suspicious_feed' AS feed, timestamp, user_id, platform, latitude, longitude, suspicious_type, risk_score
    FROM ({REPORTS_SQL})
) WHERE timestamp IS NOT NULL"""

EXPORT_DAILY_FEED = f"""
SELECT date, user_id, platform, epoch_ms(date::TIMESTAMP) AS __time, daily_sessions, daily_tiles_explored,
    daily_unique_tiles, daily_play_time_minutes, tiles_per_minute, max_daily_speed
FROM ({DAILY_USER_METRICS}) WHERE date IS NOT NULL"""

REGISTER_LOCATION_TABLE = f"""
SELECT year::VARCHAR AS year, month::VARCHAR AS month, day::VARCHAR AS day, hour::VARCHAR AS hour,
    count(*) AS events, count(DISTINCT user_id) AS users, max(accuracy) AS worst_accuracy
FROM ({LOCATIONS_SQL}) WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3, 4"""
