"""Experiment targeting, variant assignment and conversion attribution.

Bucketing matches the app's implementation exactly, so the job and the clients assign the same variants.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import epoch_ms, iso_to_ms
from trailmark.functions.columns import fill_null
from trailmark.functions.hashing import combine_hashes, text_hash, text_hash_multiplier
from trailmark.operators.joins import for_each_definition, skew_join
from trailmark.schemas import (
    ANONYMOUS_USER,
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    STRING_MAP,
    build_struct,
)

USER_TEST_KEY = ["user_id", "test_name"]

# Attributes available to targeting rules, by type.
TEXT_ATTRIBUTES = (
    "user_id",
    "registration_date",
    "platform",
    "app_version",
    "device_id",
    "device_model",
)
NUMERIC_ATTRIBUTES = ("level",)

# The same hash determines both traffic allocation and variant assignment.
TRAFFIC_BUCKETS = 100
VARIANT_BUCKETS = 1000

ASSIGNMENT_SCHEMA = build_struct(
    user_id=STRING,
    test_name=STRING,
    variant_id=STRING,
    variant_name=STRING,
    assignment_timestamp=LONG,
    config=STRING_MAP,
    is_new=BOOLEAN,
)
CONVERSION_SCHEMA = build_struct(
    conversion_id=LONG,
    user_id=STRING,
    test_name=STRING,
    variant_id=STRING,
    variant_name=STRING,
    metric_name=STRING,
    value=DOUBLE,
    timestamp=LONG,
)


def build_user_attributes(players: DataFrame, devices: DataFrame) -> DataFrame:
    """Join player profiles with their device model to build the attributes used by targeting rules."""
    return players.join(devices, "device_id", "left").selectExpr(
        "user_id",
        "zeroifnull(level) AS level",
        "created_at AS registration_date",
        "platform",
        "app_version",
        "device_id",
        "model AS device_model",
    )


def get_latest_definitions(experiments: DataFrame) -> DataFrame:
    """Deduplicate definitions by ``test_name``, keeping the last one listed."""
    latest = F.max_by(F.struct(*experiments.columns), "list_position").alias(
        "definition"
    )
    return experiments.groupBy("test_name").agg(latest).select("definition.*")


def filter_active_experiments(experiments: DataFrame, as_of: datetime) -> DataFrame:
    """Return the tests active at ``as_of``. Date bounds are inclusive; an unparseable date is treated as unbounded."""
    as_of_ms = epoch_ms(as_of)
    has_started = fill_null(iso_to_ms("start_date") <= as_of_ms, True)
    not_ended = fill_null(iso_to_ms("end_date") >= as_of_ms, True)
    return get_latest_definitions(experiments).filter(
        (F.col("status") == "active") & has_started & not_ended
    )


def _matches_rule(rule: Column) -> Column:
    """Evaluate a targeting rule without type coercion. A missing attribute or value only matches ``not_equals``."""

    def get_attribute(names: tuple[str, ...]) -> Column:
        return F.coalesce(
            *[F.when(rule["attribute"] == name, F.col(name)) for name in names]
        )

    actual_text = get_attribute(TEXT_ATTRIBUTES)
    actual_number = get_attribute(NUMERIC_ATTRIBUTES)
    expected_text = rule["value"]["s"]
    expected_number = F.when(expected_text.isNull(), rule["value"]["n"])
    is_equal = F.coalesce(
        actual_text == expected_text, actual_number == expected_number, F.lit(False)
    )
    conditions = {
        "equals": is_equal,
        "not_equals": ~is_equal,
        "contains": actual_text.contains(expected_text),
        "greater_than": actual_number > expected_number,
        "less_than": actual_number < expected_number,
    }
    return F.coalesce(
        *[
            F.when(rule["operator"] == name, condition)
            for name, condition in conditions.items()
        ],
        F.lit(False),
    )


def _is_targeted() -> Column:
    return fill_null(F.forall("targeting_rules", _matches_rule), True)


def target_users(attributes: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the (user, test) pairs where the user matches all of the test's targeting rules."""
    return for_each_definition(attributes, experiments, "user_id").filter(
        _is_targeted()
    )


def variant_bucket_limits() -> Column:
    """Return a test's cumulative variant weights as bucket upper bounds. Weights are not normalised."""

    def append_limit(limits: Column, variant: Column) -> Column:
        bucket_count = F.zeroifnull(variant["traffic_weight"]) * VARIANT_BUCKETS
        return F.array_append(
            limits, F.zeroifnull(F.try_element_at(limits, F.lit(-1))) + bucket_count
        )

    return F.aggregate("variants", F.array().cast("array<double>"), append_limit)


def pick_variant(user_hash: Column, limits: Column) -> Column:
    """Return the first variant whose upper bound exceeds the hash bucket, or null if there is none."""
    bucket = user_hash % VARIANT_BUCKETS
    position = F.array_position(F.transform(limits, lambda limit: limit > bucket), True)
    return F.get("variants", position.cast("int") - 1)


def bucket_users(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Cross join users with tests and add ``user_hash``, ``in_traffic`` and the candidate ``variant``, if any."""
    return _assign_buckets(
        users, experiments, partial(for_each_definition, spread_by="user_id")
    )


def bucket_pairs(pairs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Like ``bucket_users``, but only for the given (``user_id``, ``test_name``) pairs."""
    return _assign_buckets(pairs, experiments, partial(skew_join, keys=["test_name"]))


def _assign_buckets(
    users: DataFrame,
    experiments: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    user_prefix = F.concat(
        fill_null(F.nullif("user_id", F.lit("")), ANONYMOUS_USER), F.lit("_")
    )
    hashed_experiments = experiments.withColumns(
        {
            "_tail": text_hash("test_name"),
            "_shift": text_hash_multiplier("test_name"),
            "_limits": variant_bucket_limits(),
        }
    )
    pairs = join_fn(
        users.withColumn("_head", text_hash(user_prefix)), hashed_experiments
    )
    return (
        pairs.withColumn("user_hash", F.abs(combine_hashes("_head", "_tail", "_shift")))
        .withColumn(
            "in_traffic",
            F.col("user_hash") % TRAFFIC_BUCKETS
            < F.col("traffic_allocation") * TRAFFIC_BUCKETS,
        )
        .withColumn(
            "variant",
            F.when(
                F.col("in_traffic"), pick_variant(F.col("user_hash"), F.col("_limits"))
            ),
        )
        .drop("_head", "_tail", "_shift", "_limits")
    )


def get_first_assignments(stored_assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments by user and test, keeping the earliest across the user's devices."""
    assignment = F.struct(
        "variant_id", "variant_name", "assignment_timestamp", "config"
    )
    earliest = F.min_by(
        assignment, F.struct("assignment_timestamp", "device_id")
    ).alias("earliest")
    return (
        stored_assignments.groupBy(USER_TEST_KEY)
        .agg(earliest)
        .select(*USER_TEST_KEY, "earliest.*", F.lit(False).alias("is_new"))
    )


def compute_new_assignments(
    attributes: DataFrame,
    experiments: DataFrame,
    stored_assignments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Assign variants in active tests to eligible users who have no assignment yet."""
    candidates = bucket_users(attributes, filter_active_experiments(experiments, as_of))
    return (
        candidates.filter(_is_targeted() & F.isnotnull("variant"))
        .join(stored_assignments.select(USER_TEST_KEY), USER_TEST_KEY, "left_anti")
        .select(
            *USER_TEST_KEY,
            "variant.variant_id",
            "variant.variant_name",
            F.lit(epoch_ms(as_of)).cast("long").alias("assignment_timestamp"),
            "variant.config",
            F.lit(True).alias("is_new"),
        )
    )


def resolve_sticky_assignments(
    attributes: DataFrame,
    experiments: DataFrame,
    stored_assignments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return stored and new assignments. A stored one always takes precedence, even after its test has ended."""
    return get_first_assignments(stored_assignments).unionByName(
        compute_new_assignments(attributes, experiments, stored_assignments, as_of)
    )


def resolve_feature_flags(
    players: DataFrame,
    experiments: DataFrame,
    assignments: DataFrame,
    defaults: Mapping[str, str],
    variant: str,
) -> DataFrame:
    """Return each player's variant per test, whether it equals ``variant``, and each setting in ``defaults``.

    Defaults apply only to missing or null settings, so ``false``, ``0`` and ``""`` are preserved.
    """
    pairs = for_each_definition(
        players.select("user_id"), experiments.select("test_name").distinct(), "user_id"
    )
    return pairs.join(assignments, USER_TEST_KEY, "left").select(
        *USER_TEST_KEY,
        "variant_name",
        F.col("variant_name").eqNullSafe(variant).alias(f"in_{variant}"),
        *[
            fill_null(F.col("config")[key], default).alias(key)
            for key, default in defaults.items()
        ],
    )


def match_conversions(conversion_calls: DataFrame, assignments: DataFrame) -> DataFrame:
    """Left join deduplicated conversion calls to assignments; ``credited`` marks calls at or after assignment."""
    assigned_variants = assignments.select(
        *USER_TEST_KEY, "variant_id", "variant_name", "assignment_timestamp"
    )
    return skew_join(
        conversion_calls, assigned_variants, USER_TEST_KEY, "left"
    ).withColumns(
        {
            "value": fill_null("value", 1.0),
            "credited": fill_null(
                F.col("assignment_timestamp") <= F.col("timestamp"), False
            ),
        }
    )


def select_credited_conversions(matched_conversions: DataFrame) -> DataFrame:
    """Return the credited rows from ``match_conversions``, projected to ``CONVERSION_SCHEMA``."""
    return matched_conversions.filter("credited").select(CONVERSION_SCHEMA.names)
