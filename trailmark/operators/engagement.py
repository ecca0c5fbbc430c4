"""Engagement metrics: retention, action transitions, lifecycle events per release, and funnels."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.clock import DAY_MS, SECOND_MS, timestamp_to_utc_date
from trailmark.functions.columns import all_not_null, alias_columns
from trailmark.operators.events import is_event_type, meta
from trailmark.operators.joins import skew_join
from trailmark.operators.timeline import Timeline
from trailmark.schemas import (
    ACTION_EVENT,
    ANONYMOUS_USER,
    EXPLORATION_EVENT,
    LIFECYCLE_EVENT,
)
from trailmark.sources.scratch import materialize, staged

BY_SESSION = Timeline(("user_id", "session_id"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for signed-in users, grouped into cohorts by first-seen date.

    Dates use server time because device clocks may be wrong.
    """
    user_days = (
        events.filter(F.col("user_id") != ANONYMOUS_USER)
        .groupBy("user_id")
        .agg(F.collect_set(timestamp_to_utc_date("received_at")).alias("days"))
    )
    active_counts = (
        user_days.select(
            F.array_min("days").alias("cohort"), F.explode("days").alias("day")
        )
        .groupBy(
            F.col("cohort").cast("string").alias("cohort_date"),
            F.datediff("day", "cohort").alias("day_offset"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active on day 0, so the maximum daily count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return active_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.expr("active_users / cohort_size")
    )


def action_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions between consecutive actions in a session, and the sessions containing each transition."""

    def with_previous_action(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("from_action", F.lag("to_action").over(window))

    valid_actions = actions.filter(
        all_not_null("user_id", "session_id", "timestamp", "action_type")
    )
    steps = valid_actions.selectExpr(
        "user_id", "session_id", "timestamp", "event_id", "action_type AS to_action"
    )
    transition_counts = (
        BY_SESSION.look_back(steps, 1, with_previous_action)
        .filter(F.isnotnull("from_action"))
        .groupBy("from_action", "to_action")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id", "session_id").alias("sessions"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_action"))
    return transition_counts.withColumn("share", F.col("transitions") / outgoing_total)


def lifecycle_by_version(events: DataFrame) -> DataFrame:
    """Count launches, crashes and other lifecycle events per release, with the share of sessions containing each."""
    release_key = ["platform", "app_version"]
    # Every event counts towards the release total; lifecycle events also count towards their own type.
    is_total_flags = F.when(
        is_event_type(LIFECYCLE_EVENT), F.lit([True, False])
    ).otherwise(F.lit([True]))
    counts = (
        events.withColumn("is_total", F.explode(is_total_flags))
        .groupBy(
            *[f"device_info.{name}" for name in release_key],
            "is_total",
            F.when(~F.col("is_total"), meta("lifecycle_event")).alias(
                "lifecycle_event"
            ),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id", "session_id").alias("sessions"),
        )
    )
    return (
        counts.withColumn(
            "release_sessions", F.max("sessions").over(Window.partitionBy(release_key))
        )
        .filter("NOT is_total")
        .drop("is_total")
        .withColumn("session_share", F.try_divide("sessions", "release_sessions"))
    )


def purchase_funnel_steps() -> list[Column]:
    """Return the purchase funnel's step conditions: launch, explore, claim a reward, buy an offer."""
    is_launch = is_event_type(LIFECYCLE_EVENT) & (meta("lifecycle_event") == "launch")
    action_steps = [
        is_event_type(ACTION_EVENT) & (meta("action_type") == name)
        for name in ("reward_claimed", "offer_bought")
    ]
    return [is_launch, is_event_type(EXPLORATION_EVENT), *action_steps]


def compute_funnel(
    events: DataFrame, steps: Sequence[Column], within_ms: int = DAY_MS
) -> DataFrame:
    """Count the signed-in ``users`` per platform who reached each ``step`` in order and within ``within_ms``.

    A funnel path is attributed to the platform of its first event, and each event is assigned to the first
    step it matches. ``step_rate`` is the conversion rate from the previous step, and ``mean_seconds`` is the
    mean duration of each user's fastest path. Each event only needs the latest start time of a path that
    reached the previous step, so paths are never enumerated.
    """
    step = F.coalesce(
        *[
            F.when(condition, step_number)
            for step_number, condition in enumerate(steps, 1)
        ]
    )
    funnel_events = events.filter(
        (F.col("user_id") != ANONYMOUS_USER)
        & F.isnotnull("timestamp")
        & step.isNotNull()
    )
    step_numbers = range(1, len(steps) + 1)
    elapsed_ms = F.col("timestamp") - F.col("start_ms")

    def build_step_metrics(step_number: int) -> Column:
        user_count = F.count(f"ms_{step_number}")
        previous_count = (
            F.count(f"ms_{step_number - 1}") if step_number > 1 else F.lit(0)
        )
        metrics = {
            "step": F.lit(step_number),
            "users": user_count,
            "step_rate": F.try_divide(user_count, previous_count),
        }
        return F.struct(
            *alias_columns(metrics),
            (F.avg(f"ms_{step_number}") / SECOND_MS).alias("mean_seconds"),
        )

    with staged(
        funnel_events.select(
            "user_id",
            "timestamp",
            "event_id",
            "device_info.platform",
            step.alias("step"),
        )
    ) as step_events:
        # Serialize the platform as JSON to get a non-null key.
        start_events = step_events.filter("step = 1").withColumn(
            "origin", F.to_json(F.array("platform"))
        )
        origins = start_events.select("user_id", "platform", "origin").distinct()
        reached_by_step = [start_events.withColumn("start_ms", F.col("timestamp"))]
        for step_number in step_numbers[1:]:
            candidates = skew_join(
                step_events.filter(F.col("step") == step_number).drop("platform"),
                origins,
                ["user_id"],
            )
            combined = reached_by_step[-1].unionByName(
                candidates, allowMissingColumns=True
            )
            with_latest_start = Timeline(("user_id", "origin")).running_max(
                combined, "start_ms", F.col("start_ms")
            )
            reached_by_step.append(
                materialize(
                    with_latest_start.filter(
                        (F.col("step") == step_number) & (elapsed_ms <= within_ms)
                    )
                )
            )

        min_durations = {
            f"ms_{step_number}": F.min(F.when(F.col("step") == step_number, elapsed_ms))
            for step_number in step_numbers
        }
        user_durations = (
            reduce(DataFrame.unionByName, reached_by_step)
            .groupBy("platform", "user_id")
            .agg(*alias_columns(min_durations))
        )
        platform_metrics = user_durations.groupBy("platform").agg(
            F.array(*map(build_step_metrics, step_numbers)).alias("steps")
        )
        return materialize(platform_metrics.select("platform", F.inline("steps")))
