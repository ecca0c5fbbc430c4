"""Streaming plans that run each job to completion over a replay of a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import HOUR_MS, date_from_parts, timestamp_to_utc_date
from trailmark.operators import alarms, decoding
from trailmark.operators.events import meta
from trailmark.operators.experiments import get_first_assignments
from trailmark.operators.exploration import USER_TILE_KEY
from trailmark.operators.phone_rules import RAPID_EXPLORATION
from trailmark.operators.retries import retry_count
from trailmark.plans.common import create_temp_warehouse, read_events, stack
from trailmark.session import repartition_if_small
from trailmark.sources.inputs import read_input, read_inputs
from trailmark.sources.scratch import materialize, create_scratch_dir
from trailmark.sources.warehouse import SUSPICIOUS_TABLE, Warehouse
from trailmark.streaming.alarms import HighRiskAlarm, VolumeAlarm
from trailmark.streaming.detectors import ArrivalOrderDetector, EventTimeDetector
from trailmark.streaming.ingest import RetryDeduplicator, StreamArchive
from trailmark.streaming.serving import LiveActivity, LiveExperimentTotals, LiveSessions
from trailmark.streaming.sources import replay
from trailmark.streaming.tiles import LiveExploration, LiveTileVisits

# Records per window: the production threshold, plus three for smaller deployments.
VOLUME_THRESHOLDS = (alarms.MAX_RECORDS, 1000, 100, 10)

_AS_ARRIVED = ["arrived_at", "record_id"]
_AS_RECEIVED = ["received_at", "event_id"]


def _read_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stream_records")


def _get_flush_time_ms(records_df: DataFrame) -> int:
    """Return a timestamp late enough to close all windows and expire all timeouts for these records."""
    return (
        records_df.agg(F.zeroifnull(F.unix_millis(F.max("arrived_at")))).first()[0]
        + HOUR_MS
    )


def decode_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stream records, quarantine undecodable ones and return each record's status."""
    records_df = repartition_if_small(_read_stream_records(spark, data_dir))
    decoded_df = materialize(
        decoding.drop_decoded_payloads(decoding.decode_pings(records_df))
    )
    decoding.select_undecodable_records(decoded_df).write.parquet(
        f"{create_scratch_dir(spark, 'decoding')}/quarantine"
    )
    return decoded_df.select("record_id", "status", "reason", *decoding.PING_FIELDS)


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream to raw partitions and return whether each record was archived or quarantined."""
    archive_dir = create_scratch_dir(spark, "archive")
    archive = StreamArchive(spark, archive_dir, f"{archive_dir}/raw")
    with replay(_read_stream_records(spark, data_dir), _AS_ARRIVED) as stream:
        archive.catch_up(stream)
    archived_df = archive.raw.read().select(
        F.col("event_id").alias("record_id"),
        "shard_id",
        date_from_parts().cast("string").alias("folder_date"),
        F.lit("archived").alias("status"),
        *(
            "event_type",
            "user_id",
            "device_info.platform",
            "timestamp",
            "location.latitude",
            "location.longitude",
        ),
        meta("tile_x"),
    )
    quarantined_df = archive.quarantine.read().select(
        "record_id",
        "shard_id",
        timestamp_to_utc_date("arrived_at").cast("string").alias("folder_date"),
        F.lit("quarantined").alias("status"),
    )
    return stack([archived_df, quarantined_df])


def realtime_fraud_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published by the streaming detector that processes pings in arrival order."""
    detector = ArrivalOrderDetector(spark, create_scratch_dir(spark, "detector"))
    with replay(_read_stream_records(spark, data_dir), _AS_ARRIVED) as stream:
        detector.catch_up(stream)
    return detector.alerts.read().selectExpr(
        "event_id AS record_id",
        "alert_type",
        "user_id",
        "timestamp",
        "risk_score",
        "severity",
        "latitude",
        "longitude",
    )


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by the streaming detector that buffers pings and processes them in event-time order."""
    records_df = _read_stream_records(spark, data_dir)
    detector = EventTimeDetector(spark, create_scratch_dir(spark, "detector"))
    with replay(records_df, _AS_ARRIVED) as stream:
        detector.run_to_end(stream, _get_flush_time_ms(records_df))
    return detector.alerts.read().selectExpr(
        "event_id AS record_id", "alert_type", "user_id", "timestamp", "risk_score"
    )


def stream_high_risk_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which the streaming detector published more than ten high-risk alerts."""
    records_df = _read_stream_records(spark, data_dir)
    alarm = HighRiskAlarm(spark, create_scratch_dir(spark, "alarm"))
    detector = ArrivalOrderDetector(spark, create_scratch_dir(spark, "detector"))
    with replay(records_df, _AS_ARRIVED) as stream:
        alarm.run_to_end(
            detector.alerts.stream(),
            _get_flush_time_ms(records_df),
            lambda: detector.catch_up(stream),
        )
    return alarm.read()


def stream_volume_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alarms raised on the second consecutive five-minute window above a volume threshold."""
    records_df = _read_stream_records(spark, data_dir).select("record_id", "arrived_at")
    alarm = VolumeAlarm(spark, create_scratch_dir(spark, "alarm"), VOLUME_THRESHOLDS)
    with replay(records_df, _AS_ARRIVED) as stream:
        alarm.run_to_end(stream, _get_flush_time_ms(records_df))
    return alarm.read()


def ingest_volume_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume alarms over stored records in a single batch query, for threshold tuning."""
    return alarms.detect_volume_alarms(
        _read_stream_records(spark, data_dir), VOLUME_THRESHOLDS
    )


def stream_dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, dropping retries received within a day of each other."""
    job = RetryDeduplicator(spark, create_scratch_dir(spark, "retries"))
    with replay(read_events(spark, data_dir), _AS_RECEIVED) as stream:
        job.catch_up(stream)
    retry_count_col = F.zeroifnull(retry_count()).alias("retry_count")
    return job.passed.read().select(
        "event_id", "event_type", "timestamp", "user_id", retry_count_col
    )


def stream_live_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of hourly activity per platform."""
    job = LiveActivity(spark, create_scratch_dir(spark, "activity"))
    with replay(
        read_events(spark, data_dir).drop("session_id", "location", "metadata"),
        _AS_RECEIVED,
    ) as stream:
        job.catch_up(stream)
    return job.table.read()


def stream_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of session metrics."""
    job = LiveSessions(spark, create_scratch_dir(spark, "sessions"))
    with replay(read_events(spark, data_dir).drop("location"), _AS_RECEIVED) as stream:
        job.catch_up(stream)
    return job.table.read()


def stream_tile_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of each user's first and last visit per tile."""
    fixes_df, saved_tiles_df = read_inputs(spark, data_dir, "gps_fixes", "saved_tiles")
    job = LiveTileVisits(spark, create_scratch_dir(spark, "visits"), saved_tiles_df)
    with replay(fixes_df, ["fix_id"]) as stream:
        job.catch_up(stream)
    return job.table.read()


def _run_live_exploration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> LiveExploration:
    fixes_df, *static_dfs = read_inputs(
        spark, data_dir, "gps_fixes", "players", "blocked_regions", "saved_tiles"
    )
    job = LiveExploration(
        spark,
        create_scratch_dir(spark, "exploration"),
        *static_dfs,
        warehouse=warehouse,
    )
    with replay(fixes_df, ["timestamp", "fix_id"]) as stream:
        job.catch_up(stream)
    return job


def stream_explore_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles awarded by the streaming exploration job."""
    discoveries_df = _run_live_exploration(spark, data_dir).discoveries()
    return discoveries_df.select(
        *USER_TILE_KEY, "fix_id", "fraud_score", "exploration_suspicious"
    )


def live_map_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tile awarded by the streaming job to its added map coverage and any fraud evidence in the event tables."""
    job = _run_live_exploration(spark, data_dir, create_temp_warehouse(spark))
    coverage_by_fix = (
        job.maps.coverage.read().filter(F.isnotnull("fix_id")).groupBy("fix_id")
    )
    coverage_stats_df = coverage_by_fix.agg(
        F.count("*").cast("int").alias("new_keys"), F.min("zoom").alias("widest_zoom")
    )
    reports_df = (
        job.warehouse.table(SUSPICIOUS_TABLE)
        .read()
        .filter(F.col("suspicious_type") == RAPID_EXPLORATION)
    )
    details_json = F.get_json_object("fraud_details", "$.details")
    evidence_df = reports_df.select(
        F.get_json_object("fraud_details", "$.fix_id").cast("long").alias("fix_id"),
        "risk_score",
        F.from_json(
            details_json, "tiles_per_minute int, recent_tiles array<string>"
        ).alias("details"),
    )
    return (
        job.discoveries()
        .join(coverage_stats_df, "fix_id", "left")
        .join(evidence_df.hint("merge"), "fix_id", "left")
        .selectExpr(
            *("fix_id", "user_id", "first_ms AS timestamp", "tile_x", "tile_y"),
            *("zeroifnull(new_keys) AS new_keys", "widest_zoom", "risk_score"),
            *(
                "details.tiles_per_minute",
                "array_join(details.recent_tiles, ',') AS recent_tiles",
            ),
        )
    )


def stream_experiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of conversion totals per test, variant and metric."""
    conversions_df, assignments_df = read_inputs(
        spark, data_dir, "conversion_calls", "stored_assignments"
    )
    job = LiveExperimentTotals(
        spark,
        create_scratch_dir(spark, "totals"),
        materialize(get_first_assignments(assignments_df)),
    )
    with replay(conversions_df, ["conversion_id"]) as stream:
        job.catch_up(stream)
    return job.table.read()
