"""Predict which players will return, so that experiments can target those at risk of churning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import DAY_MS, epoch_ms
from trailmark.functions.columns import floor_div
from trailmark.models import logistic
from trailmark.schemas import ANONYMOUS_USER
from trailmark.sources.scratch import materialize

_HALF_LIFE_DAYS = 2


def predict_returns(
    events: DataFrame,
    cutoff: datetime,
    horizon_days: int = 3,
    training_snapshots: int = 4,
) -> DataFrame:
    """Predict the probability of an event within the horizon for each signed-in user seen before the cutoff.

    The model is trained on snapshots from ``training_snapshots`` earlier days whose horizons all end by
    the cutoff, so no later data leaks into training. ``returned`` is the observed outcome.
    All times are server timestamps.
    """
    offset_ms = F.unix_millis("received_at") - epoch_ms(cutoff)
    daily_activity = (
        events.filter(
            (F.col("user_id") != ANONYMOUS_USER) & (offset_ms < horizon_days * DAY_MS)
        )
        .groupBy("user_id", floor_div(offset_ms, DAY_MS).alias("day"))
        .agg(
            F.count("*").alias("events"), (F.max(offset_ms) / DAY_MS).alias("last_seen")
        )
    )
    snapshot_days = [
        0,
        *[-horizon_days - lag_days for lag_days in range(training_snapshots)],
    ]
    age_days = F.col("asked_on") - F.col("day")
    is_before_snapshot = age_days > 0
    snapshots = (
        daily_activity.withColumn("asked_on", F.explode(F.lit(snapshot_days)))
        .groupBy("user_id", "asked_on")
        .agg(
            F.count_if(is_before_snapshot).cast("int").alias("active_days"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("returned"),
            F.max(age_days).alias("tenure"),
            F.min(
                F.when(is_before_snapshot, F.col("asked_on") - F.col("last_seen"))
            ).alias("absence"),
            F.sum(F.when(is_before_snapshot, F.col("events"))).alias("events"),
            F.sum(
                F.when(
                    is_before_snapshot, F.pow(F.lit(0.5), age_days / _HALF_LIFE_DAYS)
                )
            ).alias("momentum"),
        )
        .filter("active_days > 0")
    )
    features = {
        "absence": F.log1p("absence"),
        "momentum": F.col("momentum"),
        "regularity": F.col("active_days") / F.col("tenure"),
        "active_days": F.log1p("active_days"),
        "events_per_day": F.log1p(F.col("events") / F.col("active_days")),
    }
    examples = materialize(
        snapshots.select(
            "user_id",
            "asked_on",
            "active_days",
            "returned",
            logistic.feature_array(features),
        )
    )
    probability = logistic.predict_probability(
        logistic.fit(examples.filter("asked_on < 0"), F.col("returned"))
    )
    return examples.filter("asked_on = 0").select(
        "user_id", "active_days", "returned", probability.alias("return_probability")
    )
