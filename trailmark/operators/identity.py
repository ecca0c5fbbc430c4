"""Identity resolution: attribute signed-out events to user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import all_not_null
from trailmark.operators.joins import skew_join
from trailmark.operators.timeline import Timeline
from trailmark.schemas import ANONYMOUS_USER, UNKNOWN_DEVICE

BY_DEVICE = Timeline(("device_id",))


def attribute_signed_out_play(events: DataFrame) -> DataFrame:
    """Return each signed-out event with an ``owner_id`` inferred from its device, the match ``basis`` and ``gap_ms``.

    The owner is the last account seen on the device before the event, falling back to the first one seen after
    it. ``device_accounts``, the number of distinct accounts on the device, indicates how reliable the match is.
    """
    device_events = events.select(
        "event_id", "event_type", "timestamp", "device_info.device_id", "user_id"
    )
    is_signed_out = F.col("user_id") == ANONYMOUS_USER
    has_time_and_device = all_not_null("timestamp", "device_id")
    is_identified = (
        has_time_and_device
        & ~F.col("user_id").isin("", ANONYMOUS_USER)
        & ~F.col("device_id").isin("", UNKNOWN_DEVICE)
    )
    account_event = F.struct("timestamp", "event_id", "user_id")

    device_stats = (
        device_events.filter(is_identified)
        .groupBy("device_id")
        .agg(
            F.min(account_event).alias("first"),
            F.count_distinct("user_id").alias("device_accounts"),
        )
    )
    forward_filled = BY_DEVICE.running_max(
        device_events.filter(is_identified | is_signed_out & has_time_and_device),
        "earlier",
        F.when(is_identified, account_event),
    )
    signed_out_events = forward_filled.unionByName(
        device_events.filter(~has_time_and_device), allowMissingColumns=True
    ).filter(is_signed_out)
    owner = F.coalesce("earlier", F.when(has_time_and_device, F.col("first")))
    return skew_join(signed_out_events, device_stats, ["device_id"], "left").select(
        *("event_id", "event_type", "timestamp", "device_id"),
        owner["user_id"].alias("owner_id"),
        F.when(F.isnotnull("earlier"), "earlier")
        .when(owner.isNotNull(), "later")
        .otherwise("none")
        .alias("basis"),
        F.abs(F.col("timestamp") - owner["timestamp"]).alias("gap_ms"),
        F.zeroifnull("device_accounts").alias("device_accounts"),
    )
