"""DuckDB SQL reference queries for the non-ML plans in ``players``."""

from trailmark.plans.common_sql import ACTIONS_SQL, FIXES_SQL, format_date_sql, steps

RETENTION_COHORTS = f"""
WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort FROM (
        SELECT DISTINCT user_id, {format_date_sql("epoch_ms(received_at)")}::DATE AS day
        FROM game_events WHERE user_id <> 'anonymous')
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY 1
)
SELECT cohort::VARCHAR AS cohort_date, (day - cohort)::INTEGER AS day_offset, count(*) AS active_users, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort) GROUP BY 1, 2, cohort_size"""

ACTION_TRANSITIONS = f"""
SELECT from_action, to_action, count(*) AS transitions, count(DISTINCT (user_id, session_id)) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share
FROM (
    SELECT user_id, session_id, action_type AS from_action,
        lead(action_type) OVER (PARTITION BY user_id, session_id ORDER BY timestamp, event_id) AS to_action
    FROM ({ACTIONS_SQL})
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL AND action_type IS NOT NULL
) WHERE to_action IS NOT NULL GROUP BY 1, 2"""

LIFECYCLE_BY_VERSION = """
WITH tagged AS (
    SELECT device_info.platform, device_info.app_version, event_type, metadata['lifecycle_event'] AS lifecycle_event,
        if(user_id IS NULL OR session_id IS NULL, NULL, [user_id, session_id]) AS session
    FROM game_events
), kinds AS (
    SELECT platform, app_version, lifecycle_event, count(*) AS events, count(DISTINCT session) AS sessions
    FROM tagged WHERE event_type = 'app_lifecycle' GROUP BY ALL
), releases AS (
    SELECT platform, app_version, count(DISTINCT session) AS release_sessions FROM tagged GROUP BY ALL
)
SELECT kinds.*, release_sessions, sessions / nullif(release_sessions, 0) AS session_share
FROM kinds JOIN releases
    ON kinds.platform IS NOT DISTINCT FROM releases.platform AND kinds.app_version IS NOT DISTINCT
    FROM releases.app_version"""

PLAYER_FUNNEL = """
WITH RECURSIVE marked AS MATERIALIZED (
    SELECT user_id, timestamp, event_id, device_info.platform,
        CASE WHEN event_type = 'app_lifecycle' AND metadata['lifecycle_event'] = 'launch' THEN 1
            WHEN event_type = 'location_exploration' THEN 2
            WHEN event_type = 'user_action' AND metadata['action_type'] = 'reward_claimed' THEN 3
            WHEN event_type = 'user_action' AND metadata['action_type'] = 'offer_bought' THEN 4 END AS step
    FROM game_events WHERE user_id <> 'anonymous' AND timestamp IS NOT NULL
), chains AS (
    SELECT user_id, platform, timestamp AS start, step, timestamp, event_id FROM marked WHERE step = 1
    UNION
    SELECT user_id, chains.platform, start, marked.step, marked.timestamp, marked.event_id
    FROM chains JOIN marked USING (user_id)
    WHERE marked.step = chains.step + 1 AND marked.timestamp - start <= 86400000
        AND (marked.timestamp, marked.event_id) > (chains.timestamp, chains.event_id)
), quickest AS (
    SELECT platform, step, min(timestamp - start) / 1000 AS seconds FROM chains GROUP BY platform, step, user_id
    UNION ALL SELECT DISTINCT platform, unnest([1, 2, 3, 4]), NULL FROM chains
)
SELECT platform, step, count(seconds) AS users,
    users / nullif(lag(users) OVER (PARTITION BY platform ORDER BY step), 0) AS step_rate, avg(seconds) AS mean_seconds
FROM quickest GROUP BY 1, 2"""

ATTRIBUTE_SIGNED_OUT_PLAY = """
WITH marked AS (
    SELECT event_id, event_type, timestamp, device_info.device_id AS device_id, user_id,
        if(timestamp IS NOT NULL AND user_id NOT IN ('', 'anonymous') AND device_id NOT IN ('', 'unknown'),
            {user_id: user_id, ms: timestamp}, NULL) AS sighting
    FROM game_events
), neighboured AS (
    SELECT *, count(DISTINCT sighting.user_id) OVER (PARTITION BY device_id) AS device_accounts,
        if(timestamp IS NULL, NULL, lag(sighting IGNORE NULLS) OVER phone) AS earlier,
        if(timestamp IS NULL, NULL, lead(sighting IGNORE NULLS) OVER phone) AS later
    FROM marked WINDOW phone AS (PARTITION BY device_id ORDER BY timestamp, event_id)
)
SELECT event_id, event_type, timestamp, device_id, coalesce(earlier.user_id, later.user_id) AS owner_id,
    CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS basis,
    abs(timestamp - coalesce(earlier.ms, later.ms)) AS gap_ms, device_accounts
FROM neighboured WHERE user_id = 'anonymous'
"""

# Sorted input values from which ``movement_quantiles`` selects its percentiles.
SORTED_MOVEMENT_VALUES = f"""
SELECT platform, measure, list(value ORDER BY value) AS sorted_values FROM (
    SELECT platform, 'accuracy' AS measure, accuracy AS value FROM ({FIXES_SQL}) WHERE accuracy > 0
    UNION ALL
    SELECT platform, 'speed_kmh', speed_kmh FROM ({steps(FIXES_SQL, "user_id, device_id", "timestamp, fix_id")})
    WHERE time_diff_seconds > 5
) GROUP BY 1, 2"""
