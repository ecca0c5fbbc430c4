"""Incrementally updated serving tables: hourly activity, sessions, and experiment totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailmark.functions.clock import HOUR_MS, period_start, utc_date
from trailmark.functions.columns import all_not_null, alias_columns
from trailmark.functions.geo import TILE_COLUMNS
from trailmark.operators.events import claimed_tile_columns, is_event_type
from trailmark.operators.experiments import (
    select_credited_conversions,
    match_conversions,
)
from trailmark.schemas import (
    ACTION_EVENT,
    DOUBLE,
    EXPLORATION_EVENT,
    LONG,
    STRING,
    SUSPICIOUS_EVENT,
    build_struct,
)
from trailmark.sources.batches import BatchLog, KeyedTable
from trailmark.sources.scratch import staged
from trailmark.streaming.base import StreamJob, deduplicate_stream

_HOUR_KEY_SCHEMA = build_struct(bucket_ms=LONG, platform=STRING)
_ACTIVITY_METRICS = (
    "events",
    "explorations",
    "actions",
    "fraud_reports",
    "active_users",
)
_HOURLY_ACTIVITY_SCHEMA = build_struct(
    _HOUR_KEY_SCHEMA, **dict.fromkeys(_ACTIVITY_METRICS, LONG)
)
_ACTIVE_USER_SCHEMA = build_struct(_HOUR_KEY_SCHEMA, user_id=STRING)
_SESSION_KEYS = ["user_id", "session_id", "platform", "date"]
_SESSION_SCHEMA = build_struct(
    **dict.fromkeys(_SESSION_KEYS, STRING),
    session_start=LONG,
    session_end=LONG,
    tiles_explored=LONG,
    unique_tiles=LONG,
    total_actions=LONG,
)
_METRIC_KEYS = ["test_name", "variant_name", "metric_name"]
_TOTALS_SCHEMA = build_struct(
    **dict.fromkeys(_METRIC_KEYS, STRING),
    conversions=LONG,
    converters=LONG,
    total_value=DOUBLE,
    last_ms=LONG,
)


def _upsert_if_new_batch(table: KeyedTable, changed: DataFrame, batch: int) -> None:
    if table.log.has(batch):
        # The output was written before a failure, but Spark only commits state if the batch is computed.
        changed.write.format("noop").mode("append").save()
    else:
        table.upsert(changed, batch)


def _aggregate_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_HOUR_KEY_SCHEMA.names).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in _ACTIVITY_METRICS]
    )


class LiveActivity(StreamJob):
    """Maintains the dashboard's hourly metrics per platform. Late events update their event-time hour.

    An event is excluded if its timestamp is more than ``max_late_hours`` before its arrival or more than
    ``max_early_hours`` after it. Events without an arrival time are included. The metrics are exact
    regardless of input order. The state store tracks exploring users for the hours that events in arrival
    order can still update. The full ``explorers`` log is only read for events older than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_late_hours: int = 7 * 24,
        max_early_hours: int = 1,
    ):
        super().__init__(spark, path)
        self.max_late_hours = max_late_hours
        self.max_early_hours = max_early_hours
        self.table = KeyedTable(
            spark,
            f"{self.path}/hours",
            _HOURLY_ACTIVITY_SCHEMA,
            _HOUR_KEY_SCHEMA.names,
            merge=_aggregate_activity,
        )
        self.explorers = BatchLog(spark, f"{self.path}/explorers", _ACTIVE_USER_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        received_ms = F.coalesce(F.unix_millis("received_at"), "timestamp")
        is_within_tolerance = F.col("timestamp").between(
            received_ms - self.max_late_hours * HOUR_MS,
            received_ms + self.max_early_hours * HOUR_MS,
        )
        valid_events = stream.filter(is_within_tolerance).select(
            F.timestamp_millis(period_start("timestamp", HOUR_MS)).alias("hour"),
            "device_info.platform",
            F.when(is_event_type(EXPLORATION_EVENT), F.col("user_id")).alias("user_id"),
            "event_type",
        )
        # Add two hours to the delay: one for truncation to the hour and one for out-of-order arrival times.
        watermarked = valid_events.withWatermark(
            "hour", f"{self.max_late_hours + self.max_early_hours + 2} hours"
        )
        by_user_hour = watermarked.dropna(subset="user_id").groupBy(
            "hour", "platform", "user_id"
        )
        events_and_counts = valid_events.unionByName(
            by_user_hour.agg(F.count("*").alias("so_far")), allowMissingColumns=True
        )
        return events_and_counts.writeStream.outputMode("update").foreachBatch(
            self._process
        )

    def _process(self, rows: DataFrame, batch: int) -> None:
        per_user = rows.groupBy(
            F.unix_millis("hour").alias("bucket_ms"), "platform", "user_id"
        ).agg(
            F.count_if(F.isnull("so_far")).alias("events"),
            F.count_if(is_event_type(EXPLORATION_EVENT)).alias("explorations"),
            F.count_if(is_event_type(ACTION_EVENT)).alias("actions"),
            F.count_if(is_event_type(SUSPICIOUS_EVENT)).alias("fraud_reports"),
            F.max("so_far").alias("so_far"),
        )
        with staged(per_user, self.spark) as user_metrics:
            new_users = user_metrics.filter("so_far = explorations").select(
                _ACTIVE_USER_SCHEMA.names
            )
            late_users = user_metrics.filter(
                "so_far IS NULL AND user_id IS NOT NULL"
            ).select(_ACTIVE_USER_SCHEMA.names)
            min_bucket_ms, max_bucket_ms = late_users.agg(
                F.min("bucket_ms"), F.max("bucket_ms")
            ).first()
            if min_bucket_ms is not None:
                known_users = self.explorers.read(
                    self.explorers.batches(before=batch)
                ).select(_ACTIVE_USER_SCHEMA.names)
                new_users = new_users.union(
                    late_users.subtract(
                        known_users.filter(
                            F.col("bucket_ms").between(min_bucket_ms, max_bucket_ms)
                        )
                    )
                )
            self.explorers.write(new_users, batch)
            active_user_deltas = self.explorers.read([batch]).withColumn(
                "active_users", F.lit(1)
            )
            self.table.upsert(
                _aggregate_activity(
                    user_metrics.unionByName(
                        active_user_deltas, allowMissingColumns=True
                    )
                ),
                batch,
            )


class LiveSessions(StreamJob):
    """Maintains session metrics ahead of the daily job. Late events are always accepted, so state never expires."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{self.path}/sessions", _SESSION_SCHEMA, _SESSION_KEYS
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(partial(_upsert_if_new_batch, self.table))
        )

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        has_session_keys = all_not_null(
            "user_id", "session_id", "device_info.platform", "timestamp"
        )
        events = stream.filter(
            has_session_keys & F.col("event_type").isin(EXPLORATION_EVENT, ACTION_EVENT)
        ).withColumns(
            {
                "platform": F.col("device_info.platform"),
                "date": utc_date("timestamp").cast("string"),
            }
        )
        tiles = events.filter(is_event_type(EXPLORATION_EVENT)).select(
            *_SESSION_KEYS, *alias_columns(claimed_tile_columns())
        )
        explored_at = F.when(is_event_type(EXPLORATION_EVENT), F.col("timestamp"))
        return (
            events.select(*_SESSION_KEYS, "event_type", "timestamp")
            .unionByName(deduplicate_stream(tiles), allowMissingColumns=True)
            .groupBy(_SESSION_KEYS)
            .agg(
                F.min(explored_at).alias("session_start"),
                F.max(explored_at).alias("session_end"),
                F.count(explored_at).alias("tiles_explored"),
                F.count_if(all_not_null(*TILE_COLUMNS)).alias("unique_tiles"),
                F.count_if(is_event_type(ACTION_EVENT)).alias("total_actions"),
            )
            .filter("tiles_explored > 0")
        )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("conversions", "converters", "total_value")
    ]
    return rows.groupBy(_METRIC_KEYS).agg(*sums, F.max("last_ms").alias("last_ms"))


class LiveExperimentTotals(StreamJob):
    """Maintains running totals of credited conversions per test, variant and metric, in any input order.

    Duplicate calls count once, however late they arrive. ``assignments`` has one row per user and test.
    """

    def __init__(self, spark: SparkSession, path: str, assignments: DataFrame):
        super().__init__(spark, path)
        self.assignments = assignments
        self.table = KeyedTable(
            spark,
            f"{self.path}/totals",
            _TOTALS_SCHEMA,
            _METRIC_KEYS,
            merge=_aggregate_totals,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        credited = select_credited_conversions(
            match_conversions(stream, self.assignments)
        )
        conversions = deduplicate_stream(credited).selectExpr(
            *_METRIC_KEYS,
            "1 AS conversions",
            "0 AS converters",
            "value AS total_value",
            "timestamp AS last_ms",
        )
        converters = deduplicate_stream(
            credited.select(*_METRIC_KEYS, "user_id")
        ).withColumn("converters", F.lit(1))
        deltas = conversions.unionByName(converters, allowMissingColumns=True)
        return deltas.writeStream.foreachBatch(
            lambda rows, batch: _upsert_if_new_batch(
                self.table, _aggregate_totals(rows), batch
            )
        )
