"""Experiment analysis: lift, sample ratio mismatch, assignment conflicts and guardrail metrics.

Anonymous activity is excluded throughout because many users share the same anonymous id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.events import is_event_type
from trailmark.operators.experiments import (
    USER_TEST_KEY,
    bucket_pairs,
    get_latest_definitions,
)
from trailmark.operators.joins import skew_join
from trailmark.schemas import ANONYMOUS_USER, EXPLORATION_EVENT, SUSPICIOUS_EVENT

_VARIANT_KEY = ["test_name", "variant_name"]


def _filter_signed_in(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user_id") != ANONYMOUS_USER)


def compute_experiment_lift(
    assignments: DataFrame,
    experiments: DataFrame,
    conversion_calls: DataFrame,
    control_variant: str = "control",
    secondary: bool = False,
) -> DataFrame:
    """Compute the conversion rate, lift over control and pooled z-score per variant and ``metric_name``.

    Uses the test's primary metric or, if ``secondary`` is set, each of its secondary metrics.
    """
    metric_names = (
        F.array_distinct(F.array_compact("secondary_metrics"))
        if secondary
        else F.array("primary_metric")
    )
    metrics = get_latest_definitions(experiments).select(
        "test_name", F.explode(metric_names).alias("metric_name")
    )
    last_calls = conversion_calls.groupBy(*USER_TEST_KEY, "metric_name").agg(
        F.max("timestamp").alias("last_call_ms")
    )
    variant_stats = (
        skew_join(_filter_signed_in(assignments), metrics, ["test_name"])
        .join(last_calls, [*USER_TEST_KEY, "metric_name"], "left")
        .groupBy("test_name", "metric_name", "variant_name")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("last_call_ms") >= F.col("assignment_timestamp")).alias(
                "converters"
            ),
        )
        .withColumn("rate", F.col("converters") / F.col("users"))
    )
    metric_window = Window.partitionBy("test_name", "metric_name")
    is_control = F.col("variant_name") == control_variant

    def get_control_value(name: str) -> Column:
        return F.when(
            ~is_control, F.max(F.when(is_control, F.col(name))).over(metric_window)
        )

    with_control = variant_stats.withColumns(
        {
            f"control_{name}": get_control_value(name)
            for name in ("users", "converters", "rate")
        }
    )
    pooled_rate = F.expr("(converters + control_converters) / (users + control_users)")
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * F.expr("1 / users + 1 / control_users")
    )
    return with_control.select(
        *variant_stats.columns,
        (F.try_divide("rate", "control_rate") - 1).alias("lift"),
        F.try_divide(F.col("rate") - F.col("control_rate"), standard_error).alias(
            "z_score"
        ),
    )


def sample_ratio_check(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compare each variant's observed users to the count expected from its weight, with a chi-square per test."""
    defined_variants = (
        get_latest_definitions(experiments)
        .select("test_name", F.inline_outer("variants"))
        .selectExpr(
            "test_name",
            "variant_id",
            "zeroifnull(traffic_weight) AS weight",
            "0 AS users",
            "true AS defined",
        )
    )
    assigned_users = _filter_signed_in(assignments).selectExpr(
        "test_name", "variant_id", "0D AS weight", "1 AS users", "false AS defined"
    )
    variant_counts = (
        defined_variants.unionByName(assigned_users)
        .groupBy("test_name", "variant_id")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("users").alias("observed"),
            F.bool_or("defined").alias("defined"),
        )
    )
    test_window = Window.partitionBy("test_name")
    total_users = F.sum("observed").over(test_window)
    with_expected = variant_counts.withColumns(
        {
            "checked": F.bool_or("defined").over(test_window) & (total_users > 0),
            "expected": F.zeroifnull(
                F.try_divide(
                    total_users * F.col("weight"), F.sum("weight").over(test_window)
                )
            ),
        }
    )
    chi_square_term = F.expr(
        "if(expected > 0, pow(observed - expected, 2) / expected, 0)"
    )
    return with_expected.filter("checked AND variant_id IS NOT NULL").select(
        "test_name",
        "variant_id",
        "observed",
        F.round("expected", 6).alias("expected"),
        F.round(F.sum(chi_square_term).over(test_window), 6).alias("chi_square"),
    )


def assignment_conflicts(
    stored_assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Count the users in each defined test whose inconsistent assignments contaminate its results.

    ``split_users`` have different variants across devices. ``drifted_users`` have a stored variant that differs
    from the one their hash maps to under the current traffic allocation and weights, or map to no variant.
    Targeting, status and dates are ignored because they affect eligibility, not bucketing.
    """
    user_variants = (
        _filter_signed_in(stored_assignments)
        .groupBy(USER_TEST_KEY)
        .agg(
            F.min_by("variant_id", F.struct("assignment_timestamp", "device_id")).alias(
                "held"
            ),
            (F.min("variant_id") != F.max("variant_id")).alias("split"),
        )
    )
    return (
        bucket_pairs(user_variants, get_latest_definitions(experiments))
        .groupBy("test_name")
        .agg(
            F.count("*").alias("users"),
            F.count_if("split").alias("split_users"),
            F.count_if(~F.col("held").eqNullSafe(F.col("variant.variant_id"))).alias(
                "drifted_users"
            ),
        )
    )


def experiment_guardrails(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Compute post-assignment guardrail metrics per variant: exploration activity and users reported for fraud."""
    participants = _filter_signed_in(assignments).select(
        *USER_TEST_KEY, "variant_name", "assignment_timestamp"
    )
    activity = _filter_signed_in(events).select(
        "user_id",
        "timestamp",
        is_event_type(EXPLORATION_EVENT).alias("explored"),
        is_event_type(SUSPICIOUS_EVENT).alias("reported"),
    )
    post_assignment_activity = (
        skew_join(activity, participants, ["user_id"])
        .filter("timestamp >= assignment_timestamp")
        .groupBy(USER_TEST_KEY)
        .agg(
            F.count_if("explored").alias("explored"),
            F.bool_or("reported").alias("reported"),
        )
    )
    explorations = F.zeroifnull("explored")
    return (
        participants.join(post_assignment_activity, USER_TEST_KEY, "left")
        .groupBy(_VARIANT_KEY)
        .agg(
            F.count("*").alias("users"),
            F.count("explored").alias("active_users"),
            F.sum(explorations).alias("explorations"),
            F.avg(explorations).alias("mean_explorations"),
            F.stddev_samp(explorations).alias("stddev_explorations"),
            F.count_if("reported").alias("reported_users"),
        )
    )
