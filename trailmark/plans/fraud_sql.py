"""DuckDB SQL reference queries for the plans in ``fraud``."""

from trailmark.plans.common_sql import (
    FIXES_SQL,
    HAS_TILE_SQL,
    LOCATIONS_SQL,
    PINGS_SQL,
    REPORTS_SQL,
    exact_variance_sql,
    floor_div_sql,
    parse_json_object,
    json_value_as,
    number,
    count_identical_points_sql,
    steps,
    tile_x,
    tile_y,
)


def fraud_alerts_sql(pings_sql: str, time_col: str = "timestamp") -> str:
    """Build the query for the six server-side rules' alerts and evidence, ordering each user's pings by ``time_col``."""
    return f"""
SELECT * FROM (
    SELECT *, unnest([
        {{alert_type: 'impossible_speed',
            risk_score: if(speed_kmh > 50 AND time_diff_seconds > 5, least(95, speed_kmh), NULL)}},
        {{alert_type: 'teleportation', risk_score: if(distance_km > 1 AND time_diff_seconds < 3, 90, NULL)}},
        {{alert_type: 'rapid_location_updates', risk_score: if(updates_per_minute > 20, 70, NULL)}},
        {{alert_type: 'poor_gps_accuracy', risk_score: if(accuracy > 100, 40, NULL)}},
        {{alert_type: 'identical_coordinates', risk_score: if(position > 5 AND identical_count > 3, 75, NULL)}},
        {{alert_type: 'robotic_timing', risk_score:
            if(position > 5 AND identical_count <= 3 AND timing_variance < 1000 AND average_interval_ms > 0, 80, NULL)}}
    ], recursive := true)
    FROM (
        SELECT * EXCLUDE (history), {count_identical_points_sql("history")} AS identical_count FROM (
            SELECT *, lag(event_id) OVER track AS previous_event_id,
                list({{lat: latitude, lng: longitude}})
                    OVER (track ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history,
                avg(gap) OVER gaps AS average_interval_ms, {exact_variance_sql("gaps")} AS timing_variance,
                count(*) OVER (PARTITION BY user_id ORDER BY bucket RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)
                + row_number() OVER (PARTITION BY user_id, bucket ORDER BY position) - 1 AS updates_per_minute
            FROM (SELECT *, {floor_div_sql(time_col, 10000)} AS bucket FROM ({steps(pings_sql, "user_id", f"{time_col}, event_id")}))
            WINDOW track AS (PARTITION BY user_id ORDER BY position),
                gaps AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)))
) WHERE risk_score IS NOT NULL"""


def published_alerts_sql(alerts_sql: str, time_col: str = "timestamp") -> str:
    """Build a recursive query that applies the cooldown sequentially per user and alert type."""
    return f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id, alert_type ORDER BY {time_col}, event_id) AS turn,
        {time_col} + if(risk_score >= 90, 60000, 300000) AS own_expiry
    FROM ({alerts_sql})
), walk AS (
    SELECT user_id, alert_type, turn, true AS passed, own_expiry AS expiry FROM series WHERE turn = 1
    UNION ALL
    SELECT series.user_id, series.alert_type, series.turn, risk_score >= 90 OR {time_col} >= expiry,
        if(risk_score >= 90 OR {time_col} >= expiry, own_expiry, expiry)
    FROM walk JOIN series
        ON series.user_id = walk.user_id AND series.alert_type = walk.alert_type AND series.turn = walk.turn + 1
)
SELECT series.*, CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 60 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM series JOIN walk USING (user_id, alert_type, turn) WHERE passed"""


def spoofing_verdicts_sql(fixes_sql: str) -> str:
    """Build the query that adds the client-side spoofing verdict to each GPS fix."""
    return f"""
SELECT * EXCLUDE (checks),
    coalesce(array_to_string(list_transform(checks, lambda failed: failed.name), ','), '') AS failed_checks,
    coalesce(list_max(list_transform(checks, lambda failed: failed.score)), 0) AS risk_score,
    coalesce(list_min(list_transform(checks, lambda failed,
        turn: {{rank: -failed.score, turn: turn, name: failed.name}})).name,
        'location_valid') AS reason,
    least(position, 100)::INTEGER AS history_count
FROM (
    SELECT * EXCLUDE (history), list_filter([
        {{name: 'impossible_speed', score: if(speed_kmh > 50 AND time_diff_seconds > 5, least(90, speed_kmh), 0)}},
        {{name: 'poor_accuracy', score: if(accuracy > 100, 30, 0)}},
        {{name: 'identical_coordinates', score: if(position >= 5 AND {count_identical_points_sql("history")} > 3, 70, 0)}},
        {{name: 'teleportation', score: if(distance_km > 1 AND time_diff_seconds < 2, 95, 0)}}
    ], lambda candidate: candidate.score > 0) AS checks
    FROM (
        SELECT *, list({{lat: latitude, lng: longitude}})
            OVER (PARTITION BY user_id, device_id ORDER BY position ROWS 99 PRECEDING) AS history
        FROM ({steps(fixes_sql, "user_id, device_id", "timestamp, fix_id")})))"""


_ALERTS = fraud_alerts_sql(PINGS_SQL)


def _alerts_by_type_sql(alert_type: str, evidence_cols: str) -> str:
    return f"""
SELECT event_id, user_id, timestamp, {evidence_cols}, risk_score FROM ({_ALERTS}) WHERE alert_type = '{alert_type}'"""


MOVEMENT_STEPS = f"""
SELECT event_id, user_id, timestamp, distance_km, time_diff_seconds, speed_kmh
FROM ({steps(PINGS_SQL, "user_id", "timestamp, event_id")})"""

RECENT_LOCATIONS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id)::INTEGER AS position,
    event_id, timestamp, latitude, longitude, accuracy
FROM (FROM ({PINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, event_id DESC) <= 10)"""

IMPOSSIBLE_SPEED = _alerts_by_type_sql(
    "impossible_speed",
    "distance_km, time_diff_seconds, speed_kmh AS calculated_speed_kmh",
)
TELEPORTATION = _alerts_by_type_sql(
    "teleportation", "previous_event_id, distance_km, time_diff_seconds"
)
RAPID_LOCATION_UPDATES = _alerts_by_type_sql(
    "rapid_location_updates", "updates_per_minute"
)
POOR_ACCURACY = _alerts_by_type_sql("poor_gps_accuracy", "accuracy")
IDENTICAL_COORDINATES = _alerts_by_type_sql(
    "identical_coordinates", "latitude, longitude, identical_count"
)
ROBOTIC_TIMING = _alerts_by_type_sql(
    "robotic_timing", "average_interval_ms, timing_variance"
)

FRAUD_ALERTS = (
    f"SELECT event_id, alert_type, user_id, timestamp, risk_score FROM ({_ALERTS})"
)

# Expected output of ``alert_cooldown``, excluding the subject and message columns.
PUBLISHED_ALERTS = f"""
SELECT event_id, alert_type, user_id, timestamp, risk_score, severity FROM ({published_alerts_sql(FRAUD_ALERTS)})"""

INCREMENTAL_FRAUD_SCAN = f"""
SELECT event_id, alert_type, user_id, risk_score,
    if(timestamp < epoch_ms(TIMESTAMP '2024-03-02 18:05:00'), 1, 2) AS run_number
FROM ({FRAUD_ALERTS})"""

HIGH_RISK_ALARM = f"""
SELECT {floor_div_sql("timestamp", 300000)} * 300000 AS period_start_ms, count(*) AS high_risk_alerts,
    count(DISTINCT user_id) AS users
FROM ({FRAUD_ALERTS}) WHERE risk_score >= 90 GROUP BY 1 HAVING count(*) > 10"""

LOCATION_VERDICT = f"""
SELECT fix_id, user_id, failed_checks, risk_score, reason, history_count FROM ({spoofing_verdicts_sql(FIXES_SQL)})"""

AUTOMATION_VERDICT = f"""
WITH recent AS (
    SELECT fix_id, user_id, position, avg(gap) OVER gaps AS mean, {exact_variance_sql("gaps")} AS variance,
        bool_and(distance_km > 0 AND distance_km < 1e-3) OVER gaps AS creeping,
        list({{lat: latitude, lng: longitude}})
            OVER (PARTITION BY user_id, device_id ORDER BY position ROWS 19 PRECEDING) AS path
    FROM ({steps(FIXES_SQL, "user_id, device_id", "timestamp, fix_id")})
    WINDOW gaps AS (PARTITION BY user_id, device_id ORDER BY position ROWS 18 PRECEDING)
), signs AS (
    SELECT fix_id, mean AS average_interval_ms, variance AS interval_variance, variance < 100 AS perfect_timing,
        creeping AS unnatural_precision,
        list_bool_and(list_transform([1, 2, 3], lambda n:
            abs(path[n].lat - path[n + 3].lat) < 1e-4 AND abs(path[n].lng - path[n + 3].lng) < 1e-4))
                AS repetitive_movement
    FROM recent WHERE position >= 10
)
SELECT fix_id, user_id,
    CASE WHEN position < 10 THEN 'insufficient_data'
        WHEN perfect_timing OR unnatural_precision OR repetitive_movement THEN 'automation_detected'
        ELSE 'human_behavior' END AS reason,
    if(reason = 'automation_detected', 95, 0)::DOUBLE AS risk_score, signs.* EXCLUDE (fix_id)
FROM recent LEFT JOIN signs USING (fix_id)"""

RESCORE_SUSPICIOUS_EVENTS = f"""
SELECT event_id, user_id, metadata['suspicious_type'] AS suspicious_type,
    (CASE suspicious_type
        WHEN 'location_spoofing' THEN if(list_contains(details ->> '$.failed_checks[*]', 'impossible_speed'), 80, 60)
        WHEN 'rapid_exploration' THEN if({json_value_as("details", "$.tiles_per_minute", "DOUBLE")} > 10, 90, 70)
        WHEN 'automation_detected' THEN 95 ELSE 50 END)::DOUBLE AS risk_score,
    {number("metadata['risk_score']")} AS sent_score, sent_score IS DISTINCT FROM risk_score AS changed
FROM (SELECT *, {parse_json_object("metadata['details']")} AS details FROM game_events
    WHERE event_type = 'suspicious_activity')"""

USER_RISK_PROFILE = f"""
WITH findings AS (
    SELECT user_id, event_id, alert_type, timestamp, risk_score, count(*)
        OVER (PARTITION BY user_id, alert_type) AS times
    FROM ({FRAUD_ALERTS})
    UNION ALL BY NAME SELECT user_id, risk_score FROM ({REPORTS_SQL}) WHERE user_id IS NOT NULL
)
SELECT user_id, count(alert_type) AS server_alerts, count(DISTINCT event_id) AS flagged_pings,
    first(alert_type ORDER BY times DESC NULLS LAST, alert_type) AS top_alert_type, max(timestamp) AS last_alert_ms,
    count(*) - count(alert_type) AS phone_reports, max(risk_score) AS max_risk_score
FROM findings GROUP BY user_id"""

ALERT_INCIDENTS = f"""
SELECT user_id, incident, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS alerts,
    max(risk_score) AS max_risk_score, string_agg(DISTINCT alert_type, ',' ORDER BY alert_type) AS alert_types
FROM (
    SELECT *, 1 + count(*) FILTER (pause >= 600000) OVER (PARTITION BY user_id ORDER BY timestamp) AS incident
    FROM (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
        FROM ({FRAUD_ALERTS}))
) GROUP BY 1, 2"""

PHONE_SERVER_AGREEMENT = f"""
SELECT report.event_id, report.user_id, suspicious_type,
    count(alert_type) OVER (PARTITION BY report.event_id) AS near_alerts,
    alert_type AS nearest_alert_type, alert.timestamp - report.timestamp AS offset_ms
FROM ({REPORTS_SQL}) report LEFT JOIN ({FRAUD_ALERTS}) alert
    ON alert.user_id = report.user_id AND alert.timestamp BETWEEN report.timestamp - 60000 AND report.timestamp + 60000
WHERE report.user_id IS NOT NULL AND report.timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report.event_id ORDER BY abs(offset_ms), offset_ms, alert_type) = 1"""

FRAUD_THRESHOLD_SWEEP = f"""
WITH flagged AS (
    SELECT limit_kmh, count(event_id) AS flagged_pings, count(DISTINCT user_id) AS flagged_users,
        count(DISTINCT user_id) FILTER (review_label = 1) AS flagged_cheaters,
        count(DISTINCT user_id) FILTER (review_label = 0) AS flagged_fair
    FROM (VALUES (30), (50), (80), (120), (200), (500)) limits(limit_kmh)
    LEFT JOIN (FROM ({MOVEMENT_STEPS}) WHERE time_diff_seconds > 5) ON speed_kmh > limit_kmh
    LEFT JOIN players USING (user_id)
    GROUP BY limit_kmh
)
SELECT *, flagged_cheaters / nullif(flagged_cheaters + flagged_fair, 0) AS hit_rate,
    flagged_cheaters / (SELECT nullif(count(*), 0) FROM players WHERE review_label = 1) AS recall
FROM flagged"""

TILE_CLAIM_AUDIT = f"""
SELECT *, greatest(abs(tile_x::BIGINT - actual_x), abs(tile_y::BIGINT - actual_y)) AS tiles_off
FROM (
    SELECT event_id, user_id, tile_x, tile_y, tile_z,
        {tile_x("longitude", "least(tile_z, 21)")} AS actual_x, {tile_y("latitude", "least(tile_z, 21)")} AS actual_y
    FROM ({LOCATIONS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {HAS_TILE_SQL} AND tile_z BETWEEN 0 AND 21
) WHERE tiles_off > 0"""

FAIR_LEADERBOARD = f"""
WITH tiles AS (
    SELECT user_id, tile_x, tile_y, tile_z, bool_or(fair) AS fair FROM (
        SELECT user_id, tile_x, tile_y, tile_z, true AS fair FROM saved_tiles
        UNION ALL
        SELECT user_id, tile_x, tile_y, tile_z,
            event_id NOT IN (SELECT event_id FROM ({FRAUD_ALERTS}) WHERE risk_score >= 80)
        FROM ({PINGS_SQL}) WHERE {HAS_TILE_SQL}
    ) WHERE user_id <> 'anonymous' GROUP BY ALL
), users AS (
    SELECT user_id, count(*) FILTER (fair) AS fair_tiles, count(*) FILTER (NOT fair) AS voided_tiles FROM tiles
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY fair_tiles DESC, user_id)::INTEGER AS rank, * FROM users
WHERE fair_tiles > 0 QUALIFY rank <= 100"""

CO_TRAVELLING_ACCOUNTS = f"""
WITH visits AS (
    SELECT DISTINCT user_id, tile_x, tile_y, tile_z, {floor_div_sql("timestamp", 60000)} AS slot
    FROM ({LOCATIONS_SQL}) WHERE user_id <> 'anonymous'
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS meetings,
    count(DISTINCT (tile_x, tile_y, tile_z)) AS tiles, min(slot) * 60000 AS first_minute_ms
FROM visits a JOIN visits b USING (tile_x, tile_y, tile_z, slot)
WHERE a.user_id < b.user_id GROUP BY 1, 2 HAVING tiles >= 3"""

ACCOUNT_RINGS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT user_id, device_info.device_id AS device_id FROM game_events
    WHERE user_id NOT IN ('', 'anonymous') AND device_info.device_id NOT IN ('', 'unknown')
), sharing AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM links a JOIN links b USING (device_id)
), reach AS (
    SELECT user_id, other FROM sharing
    UNION SELECT reach.user_id, sharing.other FROM reach JOIN sharing ON sharing.user_id = reach.other
), members AS (
    SELECT user_id, min(other) AS ring_id, count(*) AS ring_users FROM reach GROUP BY 1 HAVING count(*) > 1
), phones AS (
    SELECT ring_id, count(DISTINCT device_id) AS ring_devices FROM members JOIN links USING (user_id) GROUP BY 1
), reports AS (
    SELECT ring_id, count(*) FILTER (event_type = 'suspicious_activity') AS ring_reports
    FROM members JOIN game_events USING (user_id) GROUP BY 1
)
SELECT * FROM members JOIN phones USING (ring_id) JOIN reports USING (ring_id)"""
