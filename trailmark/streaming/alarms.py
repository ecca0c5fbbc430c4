"""Streaming operational alarms. Each alarm is emitted once, after its window closes."""

import logging
from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailmark.operators.alarms import (
    MAX_HIGH_RISK_ALERTS,
    MAX_RECORDS,
    detect_high_risk_alarms,
    detect_volume_alarms,
)
from trailmark.operators.cooldown import Cooldown
from trailmark.schemas import LONG, STRING, build_struct
from trailmark.sources.batches import BatchLog
from trailmark.streaming.base import ClockedJob

log = logging.getLogger(__name__)

# Records are pre-aggregated per window before the watermark is applied, so Spark reports dropped partial counts,
# not dropped records. The gap between ``earliest`` and ``watermark`` shows how much more watermark delay was needed.
_LATE_INPUT_SCHEMA = build_struct(
    counts_left_out=LONG, earliest=STRING, watermark=STRING
)


class _BaseAlarm(ClockedJob):
    """Base class for streaming alarms. ``disorder`` is the watermark delay, i.e. the allowed lag between shards.

    Alarms are delayed by that amount. A batch with late data for a closed window is logged as a warning
    and recorded in ``late``.
    """

    emits_on_watermark = True
    columns: str

    def __init__(self, spark: SparkSession, path: str, disorder: str):
        super().__init__(spark, path)
        self.disorder = disorder
        self.late = BatchLog(spark, f"{self.path}/late", _LATE_INPUT_SCHEMA, "json")

    @abstractmethod
    def _alarms(self, stream_df: DataFrame) -> DataFrame:
        """Compute alarms from the input stream."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._alarms(stream_df)
            .writeStream.format("json")
            .option("path", f"{self.path}/alarms")
        )

    def read(self) -> DataFrame:
        """Read all alarms emitted so far."""
        return self.spark.read.schema(self.columns).json(f"{self.path}/alarms")

    def _review(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_count and not self.late.has(progress.batchId):
                late_stats = (
                    dropped_count,
                    progress.eventTime.get("min"),
                    progress.eventTime.get("watermark"),
                )
                log.warning(
                    "%d counts came too late for their alarm period: from %s on, with the clock at %s",
                    *late_stats,
                )
                self.late.write(
                    self.spark.createDataFrame([late_stats], _LATE_INPUT_SCHEMA),
                    progress.batchId,
                )

    def _timed(self, stream_df: DataFrame, time_col: str) -> DataFrame:
        return self._with_ticks(stream_df, time_col).withWatermark(
            time_col, self.disorder
        )


class HighRiskAlarm(_BaseAlarm):
    """Consumes a detector's published alerts (``detector.alerts.stream()``) and counts high-risk alerts per window."""

    columns = "period_start_ms bigint, high_risk_alerts bigint, users bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = MAX_HIGH_RISK_ALERTS,
        min_score: float = Cooldown.urgent_score,
        disorder: str = "1 minute",
    ):
        super().__init__(spark, path, disorder)
        self.threshold = threshold
        self.min_score = min_score

    def _alarms(self, stream_df: DataFrame) -> DataFrame:
        alerts_df = stream_df.select(
            F.timestamp_millis("published_ms").alias("published_at"),
            "user_id",
            "risk_score",
        )
        is_high_risk = F.col("risk_score") >= self.min_score
        return detect_high_risk_alarms(
            self._timed(alerts_df, "published_at"),
            "published_at",
            is_high_risk,
            self.threshold,
        )


class VolumeAlarm(_BaseAlarm):
    """Counts all stream records, including malformed ones, and raises an alarm on two consecutive high-volume windows."""

    columns = (
        "threshold int, period_start_ms bigint, records bigint, previous_records bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Sequence[int] = (MAX_RECORDS,),
        disorder: str = "1 minute",
    ):
        super().__init__(spark, path, disorder)
        self.thresholds = thresholds

    def _alarms(self, stream_df: DataFrame) -> DataFrame:
        return detect_volume_alarms(
            self._timed(stream_df.select("record_id", "arrived_at"), "arrived_at"),
            self.thresholds,
        )
