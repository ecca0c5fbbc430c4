"""What the plans in ``dashboard`` return, in DuckDB SQL."""

from trailmark.plans.common_sql import (
    ACTIONS_SQL,
    HAS_TILE_SQL,
    LOCATIONS_SQL,
    REPORTS_SQL,
    RETRY_COUNT_SQL,
    format_date_sql,
    floor_div_sql,
    number,
)
from trailmark.plans.fraud_sql import FRAUD_ALERTS, MOVEMENT_STEPS
from trailmark.plans.tiles_sql import with_tile_coords_sql


def _epoch_ms(moment: str) -> str:
    return f"epoch_ms(TIMESTAMP '{moment}')"


def _time_range_filter(start: str, end: str) -> str:
    return f"timestamp >= {_epoch_ms(start)} AND timestamp < {_epoch_ms(end)}"


def _top_n_sql(groups: str, order: str, limit: int) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order})::INTEGER AS rank, * FROM ({groups}) QUALIFY rank <= {limit}"


_DAY_START = "2024-03-02 12:00:00"
_AS_OF = "2024-03-03 12:00:00"
_FORTNIGHT_START = "2024-02-19 00:00:00"
_FORTNIGHT_END = "2024-03-04 00:00:00"
_LAST_DAY_FILTER = _time_range_filter(_DAY_START, _AS_OF)
_TWO_WEEK_FILTER = _time_range_filter(_FORTNIGHT_START, _FORTNIGHT_END)
_HOUR_BUCKETS = (
    f"range({_epoch_ms(_DAY_START)}, {_epoch_ms(_AS_OF)}, 3600000) hours(bucket_ms)"
)
_HOUR_JOIN_CONDITION = f"bucket_ms = {floor_div_sql('timestamp', 3600000)} * 3600000"
_DISTINCT_USER_COUNT = "count(DISTINCT user_id)"


def _hourly_risk_sql(findings: str) -> str:
    return f"""
SELECT bucket_ms, count(event_id) AS alerts, {_DISTINCT_USER_COUNT} AS flagged_users, max(risk_score) AS max_risk_score,
    coalesce(sum(risk_score), 0) AS total_risk
FROM {_HOUR_BUCKETS} LEFT JOIN ({findings}) ON {_HOUR_JOIN_CONDITION} GROUP BY 1"""


OVERVIEW_METRICS = f"""
FROM (SELECT {_DISTINCT_USER_COUNT} AS daily_active_users, count(*) AS total_events FROM ({LOCATIONS_SQL}) WHERE {_LAST_DAY_FILTER})
POSITIONAL JOIN (
    SELECT count(*) AS fraud_alerts, coalesce(sum(risk_score), 0) AS total_risk,
        coalesce(avg(risk_score), 0) AS avg_risk_score
    FROM ({REPORTS_SQL}) WHERE {_LAST_DAY_FILTER})"""

PLATFORM_DISTRIBUTION = _top_n_sql(
    f"SELECT platform, {_DISTINCT_USER_COUNT} AS unique_users, count(*) AS events FROM ({LOCATIONS_SQL}) WHERE {_LAST_DAY_FILTER} GROUP BY 1",
    "unique_users DESC, platform NULLS LAST",
    10,
)

USER_ACTIVITY = f"""
SELECT bucket_ms, count(event_id) AS events, {_DISTINCT_USER_COUNT} AS active_users, count(event_id) AS tiles_explored,
    coalesce(sum(distance_km), 0) AS distance_covered
FROM {_HOUR_BUCKETS} LEFT JOIN ({LOCATIONS_SQL}) ON {_HOUR_JOIN_CONDITION}
LEFT JOIN (SELECT event_id, distance_km FROM ({MOVEMENT_STEPS})) USING (event_id) GROUP BY 1"""

FEATURE_USAGE = _top_n_sql(
    f"SELECT action_type, count(*) AS events, {_DISTINCT_USER_COUNT} AS unique_users FROM ({ACTIONS_SQL}) WHERE {_LAST_DAY_FILTER} GROUP BY 1",
    "events DESC, action_type NULLS LAST",
    20,
)

FRAUD_TIMELINE = _hourly_risk_sql(REPORTS_SQL)
SERVER_ALERT_TIMELINE = _hourly_risk_sql(FRAUD_ALERTS)

TOP_SUSPICIOUS_TYPES = _top_n_sql(
    f"""
SELECT suspicious_type, count(*) AS alerts, {_DISTINCT_USER_COUNT} AS unique_users FROM ({REPORTS_SQL}) WHERE {_LAST_DAY_FILTER} GROUP BY 1""",
    "alerts DESC, suspicious_type NULLS LAST",
    10,
)

HIGH_RISK_USERS = _top_n_sql(
    f"""SELECT user_id, sum(risk_score) AS total_risk, count(*) AS alerts FROM ({REPORTS_SQL})
    WHERE {_LAST_DAY_FILTER} AND risk_score >= 70 AND user_id IS NOT NULL GROUP BY 1""",
    "total_risk DESC, user_id",
    20,
)

AB_TEST_RESULTS = f"""
SELECT metadata['test_name'] AS test_name, {format_date_sql("timestamp")} AS date, metadata['variant_name'] AS variant_name,
    count(*) AS events, {_DISTINCT_USER_COUNT} AS unique_users,
    count(*) FILTER (metadata['action_type'] = 'ab_test_conversion') AS conversions
FROM game_events
WHERE event_type = 'user_action' AND test_name IS NOT NULL AND {_time_range_filter("2024-02-25 12:00:00", _AS_OF)}
GROUP BY 1, 2, 3"""

HEATMAP_POINTS = f"""
SELECT event_id, latitude AS lat, longitude AS lng, 1 AS weight, platform
FROM ({LOCATIONS_SQL}) WHERE {_LAST_DAY_FILTER} ORDER BY timestamp, event_id LIMIT 1000"""

_POSITIONS = f"""
SELECT platform, latitude, longitude FROM ({LOCATIONS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

HEATMAP_CELLS = f"SELECT tile_x, tile_y, platform, count(*) AS weight FROM ({with_tile_coords_sql(_POSITIONS)}) GROUP BY ALL"

DASHBOARD_REFRESH = f"""
SELECT 'overview_metrics' AS panel, label, value
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({OVERVIEW_METRICS})) ON COLUMNS(*) INTO NAME label VALUE value)
UNION ALL SELECT 'platform_distribution', platform, unique_users FROM ({PLATFORM_DISTRIBUTION})
UNION ALL SELECT 'user_activity', bucket_ms::VARCHAR, active_users FROM ({USER_ACTIVITY})
UNION ALL SELECT 'feature_usage', action_type, events FROM ({FEATURE_USAGE})
UNION ALL SELECT 'fraud_timeline', bucket_ms::VARCHAR, alerts FROM ({FRAUD_TIMELINE})
UNION ALL SELECT 'top_suspicious_types', suspicious_type, alerts FROM ({TOP_SUSPICIOUS_TYPES})
UNION ALL SELECT 'high_risk_users', user_id, total_risk FROM ({HIGH_RISK_USERS})
UNION ALL SELECT 'heatmap_points', platform, count(*) FROM ({HEATMAP_POINTS}) GROUP BY platform"""

_EXPLORATION_EVENTS = (
    f"FROM game_events WHERE event_type = 'location_exploration' AND {_TWO_WEEK_FILTER}"
)

FILTER_EVENTS = f"""
SELECT event_id, timestamp, user_id, device_info.platform, location.speed {_EXPLORATION_EVENTS} AND location.speed >= 1"""

TOP_N_BY_DIMENSION = f"""
WITH counted AS (
    SELECT dimension, value, count(*) AS events, {_DISTINCT_USER_COUNT} AS unique_users FROM (
        SELECT user_id, unnest(['session_id', 'device_id', 'app_version', 'os_version']) AS dimension,
            unnest([session_id, device_info.device_id, device_info.app_version, device_info.os_version]) AS value
        {_EXPLORATION_EVENTS} AND location.speed >= 1
    ) GROUP BY 1, 2
)
SELECT dimension, metric, row_number() OVER (
        PARTITION BY dimension, metric ORDER BY if(metric = 'events', events, unique_users) DESC, value NULLS LAST
    )::INTEGER AS rank, value, events, unique_users
FROM (SELECT *, unnest(['events', 'unique_users']) AS metric FROM counted) QUALIFY rank <= 10"""

EVENT_TIMESERIES = f"""
WITH taken AS (
    SELECT event_id, user_id, device_info.platform, location.accuracy, location.speed, {RETRY_COUNT_SQL} AS resent,
        date_trunc('hour', epoch_ms(timestamp)) AS hour_start
    {_EXPLORATION_EVENTS}
), calendar AS (
    SELECT hour_start, unnest(['hour', 'day', 'week', 'month', 'all']) AS granularity,
        unnest([hour_start, date_trunc('day', hour_start), date_trunc('week', hour_start),
            date_trunc('month', hour_start),
            TIMESTAMP '{_FORTNIGHT_START}']) AS bucket
    FROM range(TIMESTAMP '{_FORTNIGHT_START}', TIMESTAMP '{_FORTNIGHT_END}', INTERVAL 1 HOUR) hours(hour_start)
), cells AS (
    SELECT *, unnest((SELECT list(platform) FROM (SELECT DISTINCT platform FROM taken))) AS platform FROM calendar
)
SELECT granularity, epoch_ms(bucket) AS bucket_ms, cells.platform, count(event_id) AS events, {_DISTINCT_USER_COUNT} AS unique_users,
    coalesce(sum(resent), 0)::BIGINT AS retries, coalesce(sum(accuracy), 0) AS total_accuracy, max(speed) AS max_speed
FROM cells LEFT JOIN taken ON taken.hour_start = cells.hour_start AND taken.platform IS NOT DISTINCT FROM cells.platform
GROUP BY 1, 2, 3"""

APPROX_TOP_TILES = _top_n_sql(
    f"SELECT tile_x, tile_y, tile_z, count(*) AS events FROM ({LOCATIONS_SQL}) WHERE {HAS_TILE_SQL} GROUP BY ALL",
    "events DESC, tile_z, tile_x, tile_y",
    100,
)

_USER_ACTIVITY_ROWS = f"""
SELECT {format_date_sql("timestamp")} AS date, platform, user_id FROM ({LOCATIONS_SQL})
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL"""

# The true numbers that ``approx_unique_users`` and ``rolling_active_users`` estimate.
EXACT_UNIQUE_USERS = f"""
SELECT ['day_platform', 'day', 'all'][1 + grouping(date) + grouping(platform)] AS scope, date, platform,
    count(*) AS events, {_DISTINCT_USER_COUNT} AS unique_users
FROM ({_USER_ACTIVITY_ROWS}) GROUP BY ROLLUP (date, platform)"""

EXACT_ROLLING_USERS = f"""
SELECT days.date, events, {_DISTINCT_USER_COUNT} FILTER (seen.date = days.date) AS daily_users,
    {_DISTINCT_USER_COUNT} FILTER (days.date::DATE - seen.date::DATE < 7) AS weekly_users, {_DISTINCT_USER_COUNT} AS monthly_users
FROM (SELECT date, count(*) AS events FROM ({_USER_ACTIVITY_ROWS}) GROUP BY 1) days
JOIN (SELECT DISTINCT date, user_id FROM ({_USER_ACTIVITY_ROWS})) seen ON days.date::DATE - seen.date::DATE BETWEEN 0 AND 29
GROUP BY 1, 2"""

# The counts of users are exact here. The plan's are too, up to the size of its sketches.
DASHBOARD_ROLLUPS = f"""
WITH placed AS (
    SELECT *, unnest(['hour', 'day', 'week', 'month', 'all']) AS granularity,
        CASE event_type WHEN 'location_exploration' THEN 'activity' WHEN 'suspicious_activity' THEN 'fraud'
            WHEN 'user_action' THEN if(metadata['test_name'] IS NULL, NULL, 'ab_test') END AS panel
    FROM game_events WHERE {_time_range_filter("2024-02-25 12:00:00", _AS_OF)}
)
SELECT panel, granularity,
    if(granularity = 'all', {_epoch_ms("2024-02-25 12:00:00")},
        epoch_ms(date_trunc(replace(granularity, 'all', 'year'), epoch_ms(timestamp)))) AS bucket_ms,
    if(panel = 'ab_test', metadata['test_name'], NULL) AS test_name,
    if(panel = 'ab_test', metadata['variant_name'], NULL) AS variant_name,
    count(*) AS events, {_DISTINCT_USER_COUNT} AS unique_users,
    if(panel = 'ab_test', count(*) FILTER (metadata['action_type'] = 'ab_test_conversion'), NULL) AS conversions,
    if(panel = 'fraud', coalesce(sum({number("metadata['risk_score']")}), 0), NULL) AS total_risk
FROM placed WHERE panel IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""
