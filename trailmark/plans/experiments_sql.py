"""DuckDB SQL reference queries for the plans in ``experiments``."""

from trailmark.plans.common_sql import FIRST_ASSIGNMENTS_SQL

_AS_OF_MS = "epoch_ms(TIMESTAMP '2024-03-03 12:00:00')"

_LATEST_EXPERIMENTS = "FROM experiments QUALIFY list_position = max(list_position) OVER (PARTITION BY test_name)"
_SIGNED_IN_ASSIGNMENTS = f"FROM ({FIRST_ASSIGNMENTS_SQL}) WHERE user_id <> 'anonymous'"


def _parse_epoch_ms(date_expr: str) -> str:
    return f"epoch_ms(try_cast(if(len({date_expr}) = 10, {date_expr} || 'T00:00:00Z', {date_expr}) AS TIMESTAMPTZ))"


USER_ATTRIBUTES = """
SELECT user_id, coalesce(level, 0) AS level, created_at AS registration_date, platform, app_version, device_id,
    model AS device_model
FROM players LEFT JOIN devices USING (device_id)"""

_ACTIVE_EXPERIMENT_ROWS = f"""
FROM ({_LATEST_EXPERIMENTS}) WHERE status = 'active'
    AND coalesce({_parse_epoch_ms("start_date")} <= {_AS_OF_MS}, true) AND coalesce({_parse_epoch_ms("end_date")} >= {_AS_OF_MS}, true)"""

ACTIVE_EXPERIMENTS = f"SELECT test_name, test_id, traffic_allocation, start_date, end_date, primary_metric {_ACTIVE_EXPERIMENT_ROWS}"

TARGET_USERS = f"""
WITH pairs AS (
    SELECT *, unnest((SELECT list({{test_name: test_name, test_id: test_id, rules: targeting_rules}}) {_ACTIVE_EXPERIMENT_ROWS}),
        max_depth := 2)
    FROM ({USER_ATTRIBUTES})
), operands AS (
    SELECT user_id, test_name, rule.operator AS operator, rule.value.s AS wanted_text,
        if(rule.value.s IS NULL, rule.value.n, NULL) AS wanted_number,
            if(rule.attribute = 'level', level, NULL) AS number,
        CASE rule.attribute
            WHEN 'user_id' THEN user_id WHEN 'registration_date' THEN registration_date WHEN 'platform' THEN platform
            WHEN 'app_version' THEN app_version WHEN 'device_id' THEN device_id WHEN 'device_model' THEN device_model
        END AS text
    FROM (SELECT *, unnest(rules) AS rule FROM pairs)
), broken AS (
    FROM operands WHERE (CASE operator
        WHEN 'equals' THEN text = wanted_text OR number = wanted_number
        WHEN 'not_equals' THEN (text = wanted_text OR number = wanted_number) IS NOT TRUE
        WHEN 'contains' THEN contains(text, wanted_text)
        WHEN 'greater_than' THEN number > wanted_number
        WHEN 'less_than' THEN number < wanted_number
    END) IS NOT TRUE
)
SELECT user_id, test_name, test_id FROM pairs ANTI JOIN broken USING (user_id, test_name)"""


def _bucket_users_sql(users_table: str) -> str:
    return f"""
WITH texts AS (
    SELECT user_id, unnest((SELECT list(DISTINCT test_name) FROM experiments)) AS test_name FROM {users_table}
), hashed AS (
    SELECT *, list_reduce(
        flatten(list_transform(
            list_transform(string_split(if(user_id = '', 'anonymous', user_id) || '_' || test_name, ''),
                lambda letter: unicode(letter)::BIGINT),
            lambda code: if(code < 65536, [code], [55296 + (code - 65536) // 1024, 56320 + (code - 65536) % 1024]))),
        lambda total, unit: (31 * total + unit) % 4294967296) AS unsigned
    FROM texts
), placed AS (
    SELECT user_id, test_name, least(unsigned, 4294967296 - unsigned) AS user_hash,
        user_hash % 100 < traffic_allocation * 100 AS in_traffic
    FROM hashed JOIN ({_LATEST_EXPERIMENTS}) USING (test_name)
), limits AS (
    SELECT test_name, turn, variants[turn] AS variant, list_reduce(
        list_transform(variants[1:turn], lambda listed: coalesce(listed.traffic_weight, 0) * 1000),
        lambda total, share: total + share) AS upper
    FROM (SELECT *, generate_subscripts(variants, 1) AS turn FROM ({_LATEST_EXPERIMENTS}))
)
SELECT placed.*, variant.variant_id, variant.variant_name, variant.config
FROM placed LEFT JOIN limits ON limits.test_name = placed.test_name AND in_traffic AND upper > user_hash % 1000
QUALIFY row_number() OVER (PARTITION BY user_id, placed.test_name ORDER BY turn) = 1"""


_USER_BUCKETS = _bucket_users_sql("players")

BUCKET_USERS = f"SELECT * EXCLUDE (config) FROM ({_USER_BUCKETS})"

_ASSIGNMENTS = f"""
SELECT user_id, test_name, variant_id, variant_name, assignment_timestamp, false AS is_new, config
FROM ({FIRST_ASSIGNMENTS_SQL})
UNION ALL
SELECT user_id, test_name, variant_id, variant_name, {_AS_OF_MS}, true, config
FROM ({_USER_BUCKETS}) SEMI JOIN ({TARGET_USERS}) USING (user_id, test_name)
    ANTI JOIN stored_assignments USING (user_id, test_name)
WHERE variant_id IS NOT NULL"""

ASSIGN_EXPERIMENTS = f"SELECT * EXCLUDE (config) FROM ({_ASSIGNMENTS})"
STICKY_ASSIGNMENTS = ASSIGN_EXPERIMENTS

RESOLVE_FEATURE_FLAGS = f"""
SELECT user_id, test_name, variant_name, variant_name IS NOT DISTINCT FROM 'treatment' AS in_treatment,
    coalesce(config['enabled'], 'true') AS enabled, coalesce(config['reward_multiplier'], '1') AS reward_multiplier,
    coalesce(config['theme'], 'standard') AS theme
FROM (SELECT user_id, unnest((SELECT list(DISTINCT test_name) FROM experiments)) AS test_name FROM players)
LEFT JOIN ({_ASSIGNMENTS}) USING (user_id, test_name)"""

ATTRIBUTE_CONVERSIONS = f"""
SELECT DISTINCT conversion_id, user_id, test_name, variant_id, variant_name, metric_name,
    coalesce(value, 1) AS value, timestamp
FROM conversion_calls JOIN ({FIRST_ASSIGNMENTS_SQL}) USING (user_id, test_name) WHERE assignment_timestamp <= timestamp"""


def _lift_sql(metrics_expr: str) -> str:
    return f"""
WITH rates AS (
    SELECT test_name, metric_name, variant_name, count(*) AS users, count(*) FILTER (converted) AS converters,
        converters / users AS rate
    FROM (
        SELECT test_name, metric_name, variant_name, EXISTS (
            FROM conversion_calls calls
            WHERE calls.user_id = held.user_id AND calls.test_name = held.test_name
                AND calls.metric_name = judged.metric_name AND timestamp >= assignment_timestamp) AS converted
        FROM ({_SIGNED_IN_ASSIGNMENTS}) held
        JOIN (SELECT test_name, unnest(list_distinct({metrics_expr})) AS metric_name FROM ({_LATEST_EXPERIMENTS})) judged
            USING (test_name)
    ) GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (difference, pooled, sizes), difference / nullif(sqrt(pooled * (1 - pooled) * sizes), 0) AS z_score
FROM (
    SELECT own.*, own.rate / nullif(control.rate, 0) - 1 AS lift, own.rate - control.rate AS difference,
        (own.converters + control.converters) / (own.users + control.users) AS pooled,
        1 / own.users + 1 / control.users AS sizes
    FROM rates own LEFT JOIN rates control
        ON control.test_name = own.test_name AND control.metric_name = own.metric_name
            AND control.variant_name = 'control' AND own.variant_name <> 'control')"""


EXPERIMENT_LIFT = (
    f"SELECT * EXCLUDE (metric_name) FROM ({_lift_sql('[primary_metric]')})"
)
SECONDARY_METRIC_LIFT = _lift_sql("secondary_metrics")

ASSIGNMENT_CONFLICTS = f"""
WITH variety AS (
    SELECT user_id, test_name, count(DISTINCT variant_id) AS variants FROM stored_assignments GROUP BY 1, 2
)
SELECT test_name, count(*) AS users, count(*) FILTER (variants > 1) AS split_users,
    count(*) FILTER (held.variant_id IS DISTINCT FROM today.variant_id) AS drifted_users
FROM ({_SIGNED_IN_ASSIGNMENTS}) held JOIN variety USING (user_id, test_name)
JOIN ({_bucket_users_sql("(SELECT DISTINCT user_id FROM stored_assignments)")}) today USING (user_id, test_name)
GROUP BY 1"""

SAMPLE_RATIO_CHECK = f"""
WITH listed AS (
    SELECT test_name, variant.variant_id, sum(coalesce(variant.traffic_weight, 0)) AS weight
    FROM (SELECT test_name, unnest(variants) AS variant FROM ({_LATEST_EXPERIMENTS})) GROUP BY 1, 2
), assigned AS (
    SELECT test_name, variant_id, count(*) AS users {_SIGNED_IN_ASSIGNMENTS} AND test_name IN (SELECT test_name FROM experiments)
    GROUP BY 1, 2
), compared AS (
    SELECT test_name, variant_id, coalesce(users, 0) AS observed,
        coalesce(sum(users) OVER test * weight / nullif(sum(weight) OVER test, 0), 0) AS expected
    FROM listed FULL JOIN assigned USING (test_name, variant_id)
    WHERE test_name IN (SELECT test_name FROM assigned) WINDOW test AS (PARTITION BY test_name)
)
SELECT * REPLACE (round(expected, 6) AS expected),
    round(sum(if(expected > 0, pow(observed - expected, 2) / expected, 0)) OVER (PARTITION BY test_name),
        6) AS chi_square
FROM compared WHERE variant_id IS NOT NULL"""

EXPERIMENT_GUARDRAILS = f"""
WITH members AS (
    SELECT test_name, variant_name, held.user_id, count(event_id) AS events,
        count(*) FILTER (event_type = 'location_exploration') AS explored,
        count(*) FILTER (event_type = 'suspicious_activity') AS reports
    FROM ({_SIGNED_IN_ASSIGNMENTS}) held LEFT JOIN game_events
        ON game_events.user_id = held.user_id AND timestamp >= assignment_timestamp
    GROUP BY 1, 2, 3
)
SELECT test_name, variant_name, count(*) AS users, count(*) FILTER (events > 0) AS active_users,
    sum(explored)::BIGINT AS explorations, avg(explored) AS mean_explorations,
    stddev_samp(explored) AS stddev_explorations, count(*) FILTER (reports > 0) AS reported_users
FROM members GROUP BY 1, 2"""
