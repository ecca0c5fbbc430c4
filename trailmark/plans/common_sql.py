"""DuckDB SQL fragments used to build the plans' expected results.

The SQL is a straightforward reference implementation using full per-key windows, self-joins and
recursion. It shares no logic with the Spark code, so it serves as an independent check.
"""


def parse_int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS INTEGER) END)"


def number(expr: str) -> str:
    decimal_pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({value}) THEN {value} END)"


def floor_div_sql(ms: str, width: int) -> str:
    return f"floor(({ms}) / {width})::BIGINT"


def format_date_sql(ms: str) -> str:
    return f"strftime(epoch_ms({ms}), '%Y-%m-%d')"


def tile_x(lng: str, zoom: str = "17") -> str:
    return f"floor(pow(2, {zoom}) * (0.5 + {lng} / 360))::INTEGER"


def tile_y(lat: str, zoom: str = "17") -> str:
    sin_lat = f"least(greatest(sin(radians({lat})), -0.9999), 0.9999)"
    return f"floor(pow(2, {zoom}) * (0.5 - ln((1 + {sin_lat}) / (1 - {sin_lat})) / (4 * pi())))::INTEGER"


ANCHOR_COLUMNS_SQL = """
    round(degrees(atan(sinh(pi() * (1 - (2 * tile_y + 1) / 131072)))), 10) AS lat,
    round(360 * tile_x / 131072 - 180, 10) AS lng"""

TIME_PARTS_SQL = """
    strftime(epoch_ms(timestamp), '%Y-%m-%d %H:%M:%S') AS event_datetime,
    year(epoch_ms(timestamp))::INTEGER AS year, month(epoch_ms(timestamp))::INTEGER AS month,
    day(epoch_ms(timestamp))::INTEGER AS day, hour(epoch_ms(timestamp))::INTEGER AS hour"""

_METADATA_JSON_SQL = (
    "to_json(map_from_entries(list_sort(map_entries(metadata))))::VARCHAR"
)

RETRY_COUNT_SQL = parse_int_sql("metadata['retry_count']")
HAS_TILE_SQL = "tile_x IS NOT NULL AND tile_y IS NOT NULL AND tile_z IS NOT NULL"

LOCATIONS_SQL = f"""
SELECT event_id, timestamp, user_id, session_id, device_info.platform, device_info.app_version,
    location.latitude, location.longitude, location.accuracy, location.speed,
    {parse_int_sql("metadata['tile_x']")} AS tile_x,
    {parse_int_sql("metadata['tile_y']")} AS tile_y,
    {parse_int_sql("metadata['tile_z']")} AS tile_z,
    coalesce(metadata['event_type'], metadata['exploration_type']) AS exploration_type,
    {number("metadata['movement_speed']")} AS movement_speed, {TIME_PARTS_SQL}
FROM game_events WHERE event_type = 'location_exploration'"""

ACTIONS_SQL = f"""
SELECT event_id, timestamp, user_id, session_id, device_info.platform, device_info.app_version,
    metadata['action_type'] AS action_type, {TIME_PARTS_SQL}, {_METADATA_JSON_SQL} AS metadata_json
FROM game_events WHERE event_type = 'user_action'"""

REPORTS_SQL = f"""
SELECT event_id, timestamp, user_id, session_id, device_info.platform, location.latitude, location.longitude,
    metadata['suspicious_type'] AS suspicious_type, {number("metadata['risk_score']")} AS risk_score,
    {TIME_PARTS_SQL}, {_METADATA_JSON_SQL} AS fraud_details
FROM game_events WHERE event_type = 'suspicious_activity'"""

PINGS_SQL = f"""
SELECT event_id, user_id, timestamp, latitude, longitude, accuracy, tile_x, tile_y, tile_z FROM ({LOCATIONS_SQL})
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""

FIXES_SQL = "SELECT DISTINCT * FROM gps_fixes WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

FIRST_ASSIGNMENTS_SQL = """
SELECT * FROM stored_assignments
QUALIFY row_number() OVER (PARTITION BY user_id, test_name ORDER BY assignment_timestamp, device_id) = 1"""

# Deduplication key: events that match on all of these expressions are duplicates.
EVENT_CONTENT_SQL = """
    event_type, timestamp, user_id, session_id,
    device_info.device_id, device_info.platform, device_info.app_version, device_info.os_version,
    device_info.network_type, location.latitude, location.longitude, location.accuracy, location.speed,
    location.altitude, location.heading,
    list_sort(list_filter(coalesce(map_entries(metadata), []), lambda entry: entry.key <> 'retry_count'))"""


def steps(points_sql: str, partition_by: str, order_by: str) -> str:
    """Build a query adding each point's trajectory position, and its time gap, distance and speed from the previous one."""
    return f"""
SELECT *, gap / 1000 AS time_diff_seconds, distance_km / (nullif(gap, 0) / 1000) * 3600 AS speed_kmh
FROM (
    SELECT *, CASE WHEN gap IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(haversine, 1))) END AS distance_km
    FROM (
        SELECT *, row_number() OVER track AS position, timestamp - lag(timestamp) OVER track AS gap,
            pow(sin(radians(latitude - lag(latitude) OVER track) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
            * pow(sin(radians(longitude - lag(longitude) OVER track) / 2), 2) AS haversine
        FROM ({points_sql}) WINDOW track AS (PARTITION BY {partition_by} ORDER BY {order_by})))"""


def exact_variance_sql(frame: str) -> str:
    """Build SQL for the population variance of ``gap`` over a window frame, using exact integer sums."""
    count = f"count(gap) OVER {frame}"
    total = f"sum(gap) OVER {frame}"
    return f"(({count} * sum(gap::HUGEINT * gap) OVER {frame} - {total} * {total})::DOUBLE / pow({count}, 2))"


def count_identical_points_sql(history: str) -> str:
    """Build SQL that counts the points in the ``history`` list matching the current row's coordinates."""
    is_identical_sql = (
        "abs(point.lat - latitude) < 1e-6 AND abs(point.lng - longitude) < 1e-6"
    )
    return f"coalesce(len(list_filter({history}, lambda point: {is_identical_sql})), 0)::INTEGER"


def json_value_as(document: str, path: str, sql_type: str) -> str:
    """Build SQL that extracts a JSON field as VARCHAR, BIGINT or DOUBLE; null if its JSON type doesn't match."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }[sql_type]
    value = f"try_cast({document} ->> '{path}' AS {sql_type})"
    return f"(CASE WHEN json_type({document}, '{path}') IN ({json_types}) THEN {value} END)"


def parse_json_object(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END)"
