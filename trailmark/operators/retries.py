"""Deduplication of events that are delivered again when a phone retries an upload.

Events have no client-assigned id, so duplicates are identified by content. A retried event differs
only in the metadata key ``retry_count``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.parsing import try_parse_int
from trailmark.operators.events import meta
from trailmark.schemas import DEVICE_INFO, LOCATION

RETRY_KEY = "retry_count"


def retry_count() -> Column:
    """Return the retry count from the event's metadata, or null if it is missing or invalid."""
    return try_parse_int(meta(RETRY_KEY))


def fingerprint_columns() -> dict[str, Column]:
    """Return the deduplication key: the event timestamp and a 128-bit content hash.

    The key is 24 bytes to shuffle, regardless of event size. A null struct equals a struct of nulls,
    null metadata equals empty metadata, and metadata entry order is ignored. Spark's hash skips
    nulls, so null indicators are hashed too.
    """
    fields = ["event_type", "user_id", "session_id"]
    fields += [f"device_info.{name}" for name in DEVICE_INFO.names] + [
        f"location.{name}" for name in LOCATION.names
    ]
    metadata_entries = F.expr(
        f"transform(sort_array(filter(map_entries(metadata), entry -> entry.key != '{RETRY_KEY}')),"
        " entry -> (entry.key, entry.value, entry.value IS NULL))"
    )
    content = F.struct(*fields, *[F.isnull(name) for name in fields], metadata_entries)
    return {f"_hash_{seed}": F.xxhash64(F.lit(seed), content) for seed in (1, 2)} | {
        "_sent_ms": F.col("timestamp")
    }


def dedupe_retried_events(events: DataFrame) -> DataFrame:
    """Keep the first delivery of each event with all its columns, adding ``deliveries`` and ``max_retry_count``.

    Duplicates are partially aggregated before the shuffle, so a heavily retried event does not cause skew.
    """
    arrival_order = F.struct("received_at", "event_id")
    dedupe_keys = fingerprint_columns()
    grouped = events.withColumns({**dedupe_keys, "retries": retry_count()}).groupBy(
        *dedupe_keys
    )
    return grouped.agg(
        *[F.min_by(name, arrival_order).alias(name) for name in events.columns],
        F.count("*").alias("deliveries"),
        F.zeroifnull(F.max("retries")).alias("max_retry_count"),
    ).drop(*dedupe_keys)
