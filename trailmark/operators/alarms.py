"""Operational alarms over five-minute windows. Both detectors support batch input and watermarked streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import SECOND_MS

# The alarm period and the production thresholds. An alarm fires on counts per period above its threshold.
PERIOD_SECONDS = 300
MAX_HIGH_RISK_ALERTS = 10
MAX_RECORDS = 10_000


def detect_high_risk_alarms(
    alerts: DataFrame,
    time_col: str,
    is_high_risk: Column,
    threshold: int = MAX_HIGH_RISK_ALERTS,
) -> DataFrame:
    """Return the tumbling windows over ``time_col`` with more than ``threshold`` high-risk alerts.

    Aggregating per user first avoids a distinct count of users, which streaming queries don't support.
    """
    user_counts = alerts.groupBy(
        F.window(time_col, f"{PERIOD_SECONDS} seconds"), "user_id"
    ).agg(F.count_if(is_high_risk).alias("alerts"))
    period_counts = user_counts.groupBy("window").agg(
        F.sum("alerts").alias("high_risk_alerts"),
        F.count_if(F.col("alerts") > 0).alias("users"),
    )
    return period_counts.filter(F.col("high_risk_alerts") > threshold).select(
        F.unix_millis("window.start").alias("period_start_ms"),
        "high_risk_alerts",
        "users",
    )


def detect_volume_alarms(
    records: DataFrame, thresholds: Sequence[int] = (MAX_RECORDS,)
) -> DataFrame:
    """For each threshold, return the periods where both the current and previous record counts exceed it.

    A two-period window that slides by one period covers both counts, which avoids a self-join.
    """
    windowed_df = records.withColumn(
        "pair",
        F.window(
            "arrived_at", f"{2 * PERIOD_SECONDS} seconds", f"{PERIOD_SECONDS} seconds"
        ),
    )
    period_start_ms = F.unix_millis("pair.start") + PERIOD_SECONDS * SECOND_MS
    in_current_period = F.unix_millis("arrived_at") >= period_start_ms
    counts = windowed_df.groupBy("pair").agg(
        F.count(F.when(in_current_period, F.col("record_id"))).alias("records"),
        F.count(F.when(~in_current_period, F.col("record_id"))).alias(
            "previous_records"
        ),
    )
    return counts.select(
        F.explode(F.lit(sorted(set(thresholds)))).alias("threshold"),
        period_start_ms.alias("period_start_ms"),
        "records",
        "previous_records",
    ).filter("least(records, previous_records) > threshold")
