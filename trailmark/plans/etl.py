"""ETL plans that transform uploads and raw files into typed tables, session metrics and feeds."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import (
    DAY_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    date_from_parts,
    epoch_ms,
    timestamp_to_utc_date,
)
from trailmark.jobs import daily
from trailmark.jobs.uploads import UploadIngest
from trailmark.operators import decoding, quality, retries, sessions
from trailmark.operators.events import meta
from trailmark.plans.common import (
    create_temp_warehouse,
    read_actions,
    read_events,
    read_locations,
    read_reports,
    stack,
)
from trailmark.session import repartition_if_small, run_concurrently
from trailmark.sources.feeds import (
    DAILY_FEED,
    EVENT_FEEDS,
    FEEDS,
    TIME_COLUMN,
    FeedStore,
)
from trailmark.sources.inputs import read_input
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import materialize, create_scratch_dir, temporary_folder
from trailmark.sources.warehouse import (
    DAILY_METRICS_TABLE,
    EVENT_TABLES,
    LOCATIONS_TABLE,
    SESSIONS_TABLE,
    TABLE_NAMES,
    Warehouse,
)
from trailmark.streaming.ingest import IncrementalLoad

log = logging.getLogger(__name__)

_LATEST_COLUMNS = {SESSIONS_TABLE: "session_end", DAILY_METRICS_TABLE: "last_activity"}


def location_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened exploration events with tile coordinates and time partition columns."""
    return read_locations(spark, data_dir)


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened user actions with metadata serialized as JSON."""
    return read_actions(spark, data_dir)


def suspicious_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened client-side fraud reports."""
    return read_reports(spark, data_dir)


def session_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, tile counts, speed and bounding box per session from exploration events."""
    return sessions.session_location_metrics(read_locations(spark, data_dir))


def session_action_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action count, distinct types and sequence per session, including sessions without exploration events."""
    return sessions.session_action_metrics(read_actions(spark, data_dir))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exploration and action metrics per session and day."""
    return sessions.session_metrics(
        read_locations(spark, data_dir), read_actions(spark, data_dir)
    )


def daily_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exploration and play time metrics per user and day."""
    return sessions.daily_user_metrics(session_metrics(spark, data_dir))


def dedupe_retried_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried events, keeping the first delivery of each along with its delivery count."""
    deduped_df = retries.dedupe_retried_events(read_events(spark, data_dir))
    return deduped_df.select(
        "event_id",
        "event_type",
        "timestamp",
        "user_id",
        "deliveries",
        "max_retry_count",
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, retried, late and future-dated events by arrival date and app version."""
    return quality.event_quality_report(read_events(spark, data_dir))


def _select_upload_outcomes(df: DataFrame) -> DataFrame:
    envelope_columns = ("upload_id", "position", "status", "batch_id", "app_version")
    event_columns = ("event_type", "timestamp", "user_id", "session_id")
    return df.select(
        *envelope_columns, *event_columns, retries.retry_count().alias("retry_count")
    )


def unpack_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of ingesting the uploads without writing anything (dry run)."""
    return _select_upload_outcomes(
        decoding.unpack_event_batches(
            repartition_if_small(read_input(spark, data_dir, "upload_batches"))
        )
    )


def ingest_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads into the raw event store and return the accepted events and quarantined uploads."""
    scratch_dir = create_scratch_dir(spark, "uploads")
    ingest = UploadIngest(spark, f"{scratch_dir}/raw", f"{scratch_dir}/quarantine")
    ingest.run(read_input(spark, data_dir, "upload_batches"))
    accepted_df = ingest.raw.read().withColumn("status", F.lit(decoding.ACCEPTED))
    return _select_upload_outcomes(stack([accepted_df, ingest.quarantine.read()]))


@contextmanager
def _temp_raw_events(events: DataFrame) -> Iterator[RawEvents]:
    """Yield a temporary raw JSON store containing the events, and delete it on exit."""
    with temporary_folder(events.sparkSession, "raw") as path:
        raw_store = RawEvents(events.sparkSession, path)
        raw_store.append(events)
        yield raw_store


def read_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events as JSON Lines for even days and JSON arrays for odd days, then read them back."""
    events = read_events(spark, data_dir)
    is_odd_day = F.dayofmonth(timestamp_to_utc_date("received_at")).isin(
        *range(1, 32, 2)
    )
    columns = [
        "event_id",
        date_from_parts().cast("string").alias("folder_date"),
        *("event_type", "timestamp", "user_id", "session_id"),
        *("device_info.device_id", "device_info.platform"),
        *("location.latitude", "location.longitude", "location.accuracy"),
        F.zeroifnull(F.array_size(F.array_compact(F.map_values("metadata")))).alias(
            "metadata_keys"
        ),
        meta("message"),
    ]
    with _temp_raw_events(events.filter(~is_odd_day)) as raw_store:
        raw_store.append_arrays(events.filter(is_odd_day))
        loaded_df = materialize(raw_store.read().select(columns))
    log.info("loaded %d raw events", loaded_df.count())
    return loaded_df


def _read_warehouse_rows(warehouse: Warehouse) -> DataFrame:
    return stack(
        warehouse.table(name)
        .read()
        .select(
            F.lit(name).alias("dataset"),
            date_from_parts().cast("string").alias("date"),
            "user_id",
            F.col(_LATEST_COLUMNS.get(name, "timestamp")).alias("ms"),
        )
        for name in TABLE_NAMES
    )


def daily_etl(
    spark: SparkSession, data_dir: str, rerun: date = date(2024, 3, 2)
) -> DataFrame:
    """Run the daily job for all dates, rerun one date, and summarize the nine output datasets by date."""
    warehouse = create_temp_warehouse(spark)
    feed_path = create_scratch_dir(spark, "feeds")
    with _temp_raw_events(read_events(spark, data_dir)) as raw_store:
        for days in (raw_store.days(), raw_store.folders([rerun]).values()):
            daily.run_daily_etl(
                spark, "daily", raw_store.path, warehouse.root, feed_path, days
            )
    feed_dfs = [
        FeedStore(spark, feed_path, feed)
        .read()
        .withColumns({"dataset": F.lit(feed.name), "ms": F.col(TIME_COLUMN)})
        for feed in FEEDS
    ]
    return (
        stack([_read_warehouse_rows(warehouse), *feed_dfs])
        .groupBy("dataset", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.max("ms").alias("latest_ms"),
        )
    )


def backfill_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables from on-time events, backfill late events, and return row counts per date before and after."""
    warehouse = create_temp_warehouse(spark)

    def count_rows(count_column: str) -> DataFrame:
        return (
            _read_warehouse_rows(warehouse)
            .groupBy("dataset", "date")
            .agg(F.count("*").alias(count_column))
        )

    with _temp_raw_events(read_events(spark, data_dir)) as raw_store:
        daily.run_daily_etl(
            spark, "on-time", raw_store.path, warehouse.root, None, raw_store.days()
        )
        counts_before_df = materialize(count_rows("rows_before"))
        rebuilt_dates = [
            str(day)
            for day in daily.backfill_late_events(spark, raw_store.path, warehouse.root)
        ]
    return (
        count_rows("rows_after")
        .join(counts_before_df, ["dataset", "date"], "left")
        .select(
            "dataset",
            "date",
            F.zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
            F.col("date").isin(rebuilt_dates).alias("rebuilt"),
        )
    )


def incremental_etl(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 2, 26, tzinfo=timezone.utc),
) -> DataFrame:
    """Run three incremental loads (JSON Lines, JSON arrays, no new files) and count rows and users per stored hour."""
    events = read_events(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    loader = IncrementalLoad(spark, create_scratch_dir(spark, "load"), warehouse)
    in_first_batch = F.unix_millis("received_at") < epoch_ms(first_run)
    with _temp_raw_events(events.filter(in_first_batch)) as raw_store:
        loader.catch_up(raw_store.stream())
        raw_store.append_arrays(events.filter(~in_first_batch))
        loader.catch_up(raw_store.stream())
        loader.catch_up(raw_store.stream())
    stored_df = stack(
        warehouse.table(name).read().withColumn("dataset", F.lit(name))
        for name in EVENT_TABLES
    )
    return stored_df.groupBy("dataset", *HOUR_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"), F.count_distinct("user_id").alias("users")
    )


def export_event_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the location, action and suspicious activity feeds and read back all records."""
    events = read_events(spark, data_dir)
    feed_path = create_scratch_dir(spark, "feeds")
    feed_stores = [FeedStore(spark, feed_path, feed) for feed in EVENT_FEEDS]
    run_concurrently(
        spark,
        *[
            partial(store.export, EVENT_TABLES[store.feed.table](events))
            for store in feed_stores
        ],
    )
    return stack(
        store.read().withColumn("feed", F.lit(store.feed.name)) for store in feed_stores
    ).select(
        *("feed", "date", TIME_COLUMN, "user_id", "platform"),
        *(
            "latitude",
            "longitude",
            "accuracy",
            "tile_x",
            "tile_y",
            "tile_z",
            "movement_speed",
        ),
        *("app_version", "action_type", "suspicious_type", "risk_score"),
    )


def export_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily per-user feed and read back its records."""
    store = FeedStore(spark, create_scratch_dir(spark, "feeds"), DAILY_FEED)
    store.export(daily_user_metrics(spark, data_dir))
    key_columns = ("date", "user_id", "platform")
    return store.read().select(
        *key_columns,
        TIME_COLUMN,
        *[name for name in DAILY_FEED.fields if name not in key_columns],
    )


def register_location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write location events, register them as an external table, and query it for hourly aggregates."""
    warehouse = create_temp_warehouse(spark)
    table_name = f"{LOCATIONS_TABLE}_{uuid.uuid4().hex}"
    warehouse.table(LOCATIONS_TABLE).append(
        read_locations(spark, data_dir).dropna(subset=list(DAY_PARTITION_COLUMNS))
    )
    warehouse.register_location_table(table_name)
    hourly_df = (
        spark.table(table_name)
        .groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.max("accuracy").alias("worst_accuracy"),
        )
    )
    try:
        return materialize(hourly_df)
    finally:
        # The data files are temporary, so drop the table to avoid a dangling entry in a persistent catalog.
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
