"""Shared streaming job infrastructure: checkpointing, run modes, and a heartbeat clock for idle streams."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailmark.operators import kernels
from trailmark.operators.timeline import WEIGHT_COLUMN, RateWindow, Timeline
from trailmark.sources.files import Location, ManagedFolder, create_file_stream_reader

# State grows with users and events, so store it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_POLL_INTERVAL_SECONDS = 10


@contextmanager
def _temp_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that the session has not set, so a query can copy them at startup."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and, by default, its output under ``path``."""

    # Whether a watermark advance alone can produce output, without new input.
    emits_on_watermark = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._attempt: ManagedFolder | None = None

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query and its sink, without setting a checkpoint location or trigger."""

    def start(self, stream: DataFrame, every: str = "10 seconds") -> StreamingQuery:
        """Start the job in the background and return its query, which runs until stopped."""
        return self._start(self.writer(stream).trigger(processingTime=every))

    def follow(self, stream: DataFrame, every: str = "10 seconds") -> None:
        """Start the job and block until it terminates."""
        self._await(self.start(stream, every))

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that arrived since the last run, using the source's batch size, then stop."""
        self._await(self._start(self.writer(stream).trigger(availableNow=True)))

    def is_first_attempt(self, batch: int) -> bool:
        """Return True only once per batch. If False, a failed attempt may have written partial output."""
        attempts_dir = Location(self.spark, f"{self.path}/checkpoint/attempts")
        if any(attempts_dir.glob(f"{batch}-*")):
            return False
        # Spark has committed the previous batch, so its attempt marker can be removed.
        if self._attempt:
            self._attempt.remove()
        self._attempt = ManagedFolder(self.spark, attempts_dir.path, str(batch))
        self._attempt.make_folder()
        return True

    def _await(self, query: StreamingQuery) -> None:
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            self._review(query)
        self._review(query)

    def _review(self, query: StreamingQuery) -> None:
        """Hook for inspecting recent query progress. Called every few seconds and on termination."""

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = _STATE_STORE_SETTINGS | {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.emits_on_watermark
            )
        }
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each shuffle partition has its own state store, and the default of 200 would overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _QUERY_START_LOCK, _temp_default_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()


def advance_clock(spark: SparkSession, job_path: str, now_ms: int) -> None:
    """Send a heartbeat to the ``ClockedJob`` at ``job_path``, which may be running in any application."""
    clock_path = f"{job_path.rstrip('/')}/clock"
    if not Location(spark, f"{clock_path}/{now_ms}").exists():
        staging_dir = ManagedFolder(spark, clock_path, "_writing")
        Location(spark, f"{staging_dir.path}/tick.txt").write_text(str(now_ms))
        staging_dir.publish_as(f"{clock_path}/{now_ms}")


class ClockedJob(StreamJob):
    """A job that buffers output until time advances.

    Time is derived from the input, so an idle stream would stall the output indefinitely. The job
    therefore also reads a heartbeat stream, which a scheduler can use to advance its clock.
    """

    def advance_clock(self, now_ms: int) -> None:
        """Send a heartbeat guaranteeing that the job has read every record that arrived before ``now_ms``."""
        advance_clock(self.spark, self.path, now_ms)

    def run_to_end(
        self,
        stream: DataFrame,
        end_ms: int,
        upstream: Callable[[], None] = lambda: None,
    ) -> None:
        """Process a bounded stream, then advance the clock to flush buffered output.

        ``upstream`` is called while the job runs. The stream is considered complete when it returns.
        """
        query = self.start(stream, every="100 milliseconds")
        try:
            upstream()
            query.processAllAvailable()
            self.advance_clock(end_ms)
            # Wait twice: the first call can return on a source poll that started before the heartbeat.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        self._review(query)

    def _with_ticks(self, stream: DataFrame, time_column: str) -> DataFrame:
        """Union the stream with heartbeat rows, in which only the timestamp ``time_column`` is set."""
        Location(self.spark, f"{self.path}/clock").make_folder()
        raw_heartbeats = create_file_stream_reader(self.spark).text(
            f"{self.path}/clock"
        )
        heartbeats = raw_heartbeats.select(
            F.timestamp_millis(F.col("value").cast("long")).alias(time_column)
        )
        return stream.unionByName(heartbeats, allowMissingColumns=True)


def deduplicate_stream(
    stream: DataFrame, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Drop duplicate rows from a stream. An optional ``(column, delay)`` watermark lets old state expire.

    Spark's streaming deduplication has no map-side combine, so every copy of a heavily duplicated
    row would go to one task. To avoid that skew, each task deduplicates locally before the shuffle.
    """
    locally_deduplicated = stream.mapInArrow(kernels.distinct_per_batch, stream.schema)
    return (
        locally_deduplicated.withWatermark(*watermark)
        if watermark
        else locally_deduplicated
    ).dropDuplicates()


def get_prior_context(
    points: DataFrame, timeline: Timeline, depth: int, rate_window: RateWindow
) -> DataFrame:
    """Return the ``Timeline.context`` from all earlier micro-batches for each key in the current one.

    ``points`` must contain the timeline's single key and otherwise only non-null 64-bit numeric columns.
    Each task reduces its points to their context before the shuffle, so hot keys stay cheap.
    """
    (key,), packed_schema = timeline.keys, "key string, points binary"
    weighted = points.withColumn(WEIGHT_COLUMN, F.lit(1).cast("long"))
    fields = [
        (name, "f8" if dtype == "double" else "i8")
        for name, dtype in weighted.dtypes
        if name != key
    ]
    buffer = kernels.LookbackBuffer(
        key,
        fields,
        (timeline.time, timeline.tiebreak, WEIGHT_COLUMN),
        depth,
        *astuple(rate_window),
    )
    packed = weighted.mapInArrow(buffer.pack, packed_schema).groupBy("key")
    prior_context = packed.applyInPandasWithState(
        buffer.swap, packed_schema, "points binary", "append", "NoTimeout"
    )
    return prior_context.mapInArrow(
        buffer.unpack, weighted.select(key, *dict(fields)).schema.toNullable()
    )
