"""Rate-limit alerts with a cooldown so that a single user cannot flood the moderators.

Whether an alert is published depends on the last published alert, which a window function cannot
express, so each (user, alert type) series must be scanned in order. Short series are scanned in a
single pass, while long series are split into time slices. The only state a slice inherits is the
cooldown expiry at its start, so each slice is first summarised as a mapping from incoming to
outgoing expiry. The summaries are then chained, and all slices are scanned in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trailmark.functions.clock import HOUR_MS, SECOND_MS, period_start
from trailmark.operators import kernels
from trailmark.operators.timeline import Timeline
from trailmark.schemas import LONG, build_struct

SERIES_KEY = ("user_id", "alert_type")


@dataclass(frozen=True)
class Cooldown:
    """Cooldown settings. Urgent alerts are always published; others only after the series' cooldown expires.

    Publishing an alert resets the cooldown, so an urgent alert may shorten the remaining time.
    Suppressed alerts leave it unchanged. ``slice_ms`` affects only partitioning, not the result.
    """

    seconds: int = 300
    urgent_seconds: int = 60
    urgent_score: float = 90.0
    slice_ms: int = HOUR_MS

    def __post_init__(self) -> None:
        if min(self.seconds, self.urgent_seconds, self.slice_ms) <= 0:
            raise ValueError("cooldown periods must be positive")

    def is_urgent(self) -> Column:
        return F.col("risk_score") >= self.urgent_score

    def expiry(self, time_col: str) -> Column:
        """Return the expiry time of the cooldown that an alert would start if published."""
        seconds = F.when(self.is_urgent(), self.urgent_seconds).otherwise(self.seconds)
        return F.col(time_col) + seconds.cast("long") * SECOND_MS


def apply_cooldown(
    alerts: DataFrame, policy: Cooldown = Cooldown(), time_col: str = "timestamp"
) -> DataFrame:
    """Return the alerts to publish, processing each series in order of ``time_col``, then ``event_id``.

    ``alerts`` is read more than once, so materialize it if it is expensive to compute.
    """
    annotated_alerts = alerts.withColumns(
        {
            "_time": F.col(time_col),
            "_id": F.col("event_id"),
            "_urgent": policy.is_urgent(),
            "_expiry": policy.expiry(time_col),
        }
    )
    long_series_keys = Timeline(SERIES_KEY, time_col).long_keys(alerts)
    if long_series_keys is None:
        return _scan_cooldown(annotated_alerts, SERIES_KEY).select(alerts.columns)
    short_series_alerts = _scan_cooldown(
        annotated_alerts.join(long_series_keys, list(SERIES_KEY), "left_anti"),
        SERIES_KEY,
    )
    long_series_alerts = _scan_cooldown_in_slices(
        annotated_alerts.join(long_series_keys, list(SERIES_KEY), "left_semi"), policy
    )
    return short_series_alerts.select(alerts.columns).unionByName(
        long_series_alerts.select(alerts.columns)
    )


def _sort_within_groups(
    df: DataFrame, keys: tuple[str, ...], *order_cols: str
) -> DataFrame:
    """Sort rows within each group and flag the group's first row with ``_opens``."""
    is_first_row = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) == 1
    )
    return df.withColumn("_opens", is_first_row).sortWithinPartitions(
        *keys, *order_cols
    )


def _scan_cooldown(annotated_alerts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    sorted_alerts = _sort_within_groups(annotated_alerts, keys, "_time", "_id")
    return sorted_alerts.mapInArrow(kernels.pass_cooldown, sorted_alerts.schema).drop(
        "_opens"
    )


def _scan_cooldown_in_slices(
    annotated_alerts: DataFrame, policy: Cooldown
) -> DataFrame:
    keys = (*SERIES_KEY, "_slice")
    # Within a millisecond, only the first non-urgent alert can be published and all urgent alerts have the
    # same effect. Deduplicating to one of each bounds the slice size regardless of the alert rate.
    deduplicated_alerts = (
        annotated_alerts.groupBy(*SERIES_KEY, "_time", "_urgent", "_expiry")
        .agg(F.min("_id").alias("_id"))
        .withColumn("_slice", period_start("_time", policy.slice_ms))
    )

    max_cooldown_ms = max(policy.seconds, policy.urgent_seconds) * SECOND_MS
    key_schema = deduplicated_alerts.select(*keys).schema
    slice_summaries = (
        deduplicated_alerts.withColumn("_max_entry", F.col("_slice") + max_cooldown_ms)
        .groupBy(*keys)
        .applyInArrow(
            kernels.cooldown_exits,
            build_struct(key_schema, _entries=ArrayType(LONG), _exits=ArrayType(LONG)),
        )
    )
    initial_expiries = _sort_within_groups(
        slice_summaries, SERIES_KEY, "_slice"
    ).mapInArrow(kernels.cooldown_entries, build_struct(key_schema, _expiry=LONG))

    # Prepend a sentinel row to each slice. It is not an alert and only sets the inherited expiry.
    sentinel_rows = initial_expiries.withColumns(
        {"_time": F.col("_slice") - 1, "_urgent": F.lit(False)}
    )
    published_keys = _scan_cooldown(
        deduplicated_alerts.unionByName(sentinel_rows, allowMissingColumns=True), keys
    ).select(*SERIES_KEY, "_time", "_id")
    non_urgent_alerts = annotated_alerts.filter("NOT _urgent").join(
        published_keys, [*SERIES_KEY, "_time", "_id"], "left_semi"
    )
    return annotated_alerts.filter("_urgent").unionByName(non_urgent_alerts)
