"""Event ingestion: stream archiving, retry deduplication, and incremental loading of raw files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailmark.functions.clock import DAY_PARTITION_COLUMNS, HOUR_MS, period_start
from trailmark.functions.columns import alias_columns
from trailmark.functions.parsing import try_parse_json_object
from trailmark.operators.decoding import to_json_line
from trailmark.operators.event_files import parse_event_files, with_event_ids
from trailmark.operators.joins import lookup_join, skew_join
from trailmark.operators.retries import fingerprint_columns
from trailmark.schemas import (
    BINARY,
    GAME_EVENTS,
    INT,
    LONG,
    STREAM_RECORDS,
    STRING,
    build_struct,
)
from trailmark.session import run_concurrently
from trailmark.sources.batches import BatchLog
from trailmark.sources.files import Location
from trailmark.sources.marks import SELECTED_COLUMN, marked
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import staged
from trailmark.sources.warehouse import Warehouse
from trailmark.streaming.base import StreamJob

# Audit schemas: where and when each raw file was found, and its ingestion outcome.
_DELIVERY_SCHEMA = build_struct(
    file=STRING, folder_date=STRING, layout=STRING, run_number=INT
)
_LEDGER_ENTRY_SCHEMA = build_struct(
    _DELIVERY_SCHEMA, status=STRING, events=LONG, reason=STRING
)
_REJECTED_FILE_SCHEMA = build_struct(file=STRING, reason=STRING, content=BINARY)


class StreamArchive(StreamJob):
    """Archives stream records to the raw folders and quarantines unparseable records unchanged.

    Each event is archived as sent, with the record's id, shard and arrival time added. The folders
    must contain only files with one event per line.
    """

    def __init__(self, spark: SparkSession, path: str, raw_path: str):
        super().__init__(spark, path)
        self.raw = RawEvents(spark, raw_path, build_struct(shard_id=STRING), lines=True)
        self.quarantine = BatchLog(spark, f"{self.path}/quarantine", STREAM_RECORDS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.withColumn(
            "readable", try_parse_json_object("payload").isNotNull()
        ).writeStream.foreachBatch(self._process)

    def _process(self, records: DataFrame, batch: int) -> None:
        with staged(records, self.spark) as staged_records:
            events = staged_records.filter("readable").withColumnsRenamed(
                {"record_id": "event_id", "arrived_at": "received_at"}
            )
            if not self.is_first_attempt(batch):
                events = self.raw.missing(events, ["event_id", "shard_id"])
            lines = events.withColumn(
                "line", to_json_line("payload", ["event_id", "received_at", "shard_id"])
            )
            run_concurrently(
                self.spark,
                lambda: self.raw.append_lines(lines),
                lambda: self.quarantine.write(
                    staged_records.filter("NOT readable"), batch
                ),
            )


class IncrementalLoad(StreamJob):
    """Loads events from unprocessed raw files into the three event tables.

    Run it with ``catch_up(RawEvents(...).stream())``; the checkpoint tracks processed files. Late events
    are written to their event-time hour, and events without a timestamp go to ``undated``.
    """

    def __init__(self, spark: SparkSession, path: str, warehouse: Warehouse):
        super().__init__(spark, path)
        self.warehouse = warehouse
        self.undated = BatchLog(spark, f"{self.path}/undated", GAME_EVENTS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._process)

    def _process(self, events: DataFrame, batch: int) -> None:
        with staged(events, self.spark) as staged_events:
            run_concurrently(
                self.spark,
                lambda: self.warehouse.add_events(
                    staged_events, may_repeat=not self.is_first_attempt(batch)
                ),
                lambda: self.undated.write(
                    staged_events.filter(F.isnull("timestamp")), batch
                ),
            )


class AuditedIngest(StreamJob):
    """Ingests raw files of any layout with an audit trail. Each file is stored or rejected in full.

    Run it with ``catch_up(RawEvents(...).stream_files())``. The ``ledger`` has one row per file, with
    its run, status and event count. A corrupt file goes to ``quarantine`` with its content and a
    reason. None of its events are stored, so it can be redelivered under a new name. Runs are
    numbered from 1, and a run resumed after a failure keeps its number.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.events = BatchLog(
            spark, f"{self.path}/events", build_struct(GAME_EVENTS, _DELIVERY_SCHEMA)
        )
        self.ledger = BatchLog(spark, f"{self.path}/ledger", _LEDGER_ENTRY_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{self.path}/quarantine", _REJECTED_FILE_SCHEMA, large_rows=True
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            partial(self._process, run=self._run_number())
        )

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        Location(self.spark, f"{self.path}/runs/{self._run_number()}").claim()

    def _run_number(self) -> int:
        return (
            max(
                map(int, Location(self.spark, f"{self.path}/runs").glob("*")), default=0
            )
            + 1
        )

    def _process(self, files: DataFrame, batch: int, run: int) -> None:
        date_parts = [
            F.regexp_extract("file", rf"/{part}=(\d+)/", 1).try_cast("int")
            for part in DAY_PARTITION_COLUMNS
        ]
        delivery_columns = {
            "folder_date": F.make_date(*date_parts).cast("string"),
            "run_number": F.lit(run),
        }
        with staged(
            parse_event_files(files.withColumns(delivery_columns), GAME_EVENTS),
            self.spark,
        ) as parsed:
            reason = F.max("damage")
            ledger_aggregates = {
                "status": F.when(reason.isNull(), "stored").otherwise("quarantined"),
                "events": F.when(reason.isNull(), F.count("event")).otherwise(0),
                "reason": reason,
            }
            self.ledger.write(
                parsed.groupBy(_DELIVERY_SCHEMA.names).agg(
                    *alias_columns(ledger_aggregates)
                ),
                batch,
            )
            rejected_files = (
                self.ledger.read([batch])
                .filter(F.isnotnull("reason"))
                .select("file", "reason")
            )
            valid_events = lookup_join(
                parsed.filter(F.isnotnull("event")),
                rejected_files,
                ["file"],
                "left_anti",
            )
            self.events.write(
                with_event_ids(valid_events.select("event.*", *_DELIVERY_SCHEMA.names)),
                batch,
            )
            if not rejected_files.isEmpty():
                contents = files.select(
                    "file", F.col("value").cast("binary").alias("content")
                )
                self.quarantine.write(
                    lookup_join(contents, rejected_files, ["file"]), batch
                )


class RetryDeduplicator(StreamJob):
    """Drops events with a duplicate received at most ``memory_hours`` earlier, and writes the rest unchanged.

    Time is split into periods of that length. Within a period, only the first event per fingerprint
    can be kept, and only if the last duplicate in the previous period is old enough. Both are
    aggregates, so duplicates are combined before the shuffle, and the watermark evicts a period once
    the next one ends. An event that arrives more than ``disorder`` after its period ends can't be
    checked and is kept. Order within a batch does not matter, so a backlog of files that overlap in
    time must be processed as a single batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        memory_hours: int = 24,
        disorder: str = "10 minutes",
    ):
        super().__init__(spark, path)
        self.memory_ms = memory_hours * HOUR_MS
        self.disorder = disorder
        self.passed = BatchLog(spark, f"{self.path}/events", GAME_EVENTS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        two_period_window = F.window(
            "received_at",
            f"{2 * self.memory_ms} milliseconds",
            f"{self.memory_ms} milliseconds",
        )
        second_period_start = F.unix_millis("periods.start") + self.memory_ms
        received_ms = F.unix_millis("received_at").alias("ms")
        fingerprint = fingerprint_columns()
        keep_first = F.isnull("last_before") | (
            F.col("first.ms") - F.col("last_before") > self.memory_ms
        )
        dedup_decisions = (
            stream.select("event_id", "received_at", *alias_columns(fingerprint))
            .withWatermark("received_at", self.disorder)
            .withColumn("periods", two_period_window)
            .groupBy(*fingerprint, "periods")
            .agg(
                F.min(
                    F.when(
                        received_ms >= second_period_start,
                        F.struct(received_ms, "event_id"),
                    )
                ).alias("first"),
                F.max(F.when(received_ms < second_period_start, received_ms)).alias(
                    "last_before"
                ),
            )
            .filter(F.isnotnull("first"))
            .select(
                *fingerprint,
                second_period_start.alias("period"),
                F.when(keep_first, F.col("first.event_id")).alias("passing_id"),
            )
        )
        # The full events bypass the state store and are joined to the decisions in the sink.
        events_and_decisions = stream.unionByName(
            dedup_decisions, allowMissingColumns=True
        )
        return events_and_decisions.writeStream.outputMode("update").foreachBatch(
            self._process
        )

    def _process(self, batch_df: DataFrame, batch: int) -> None:
        with staged(batch_df, self.spark) as events_and_decisions, marked(
            events_and_decisions, self._copies
        ) as flagged:
            self.passed.write(
                flagged.filter(F.isnull("period") & ~F.col(SELECTED_COLUMN)), batch
            )

    def _copies(self, events_and_decisions: DataFrame) -> DataFrame:
        """Return the duplicates: events rejected by the decision for their fingerprint and period."""
        key_columns = fingerprint_columns() | {
            "period": period_start(F.unix_millis("received_at"), self.memory_ms)
        }
        events = (
            events_and_decisions.filter(F.isnull("period"))
            .drop("passing_id")
            .withColumn("case", F.struct(*alias_columns(key_columns)))
        )
        dedup_decisions = events_and_decisions.dropna(subset="period").select(
            F.struct(*key_columns).alias("case"), "passing_id"
        )
        return skew_join(events, dedup_decisions, ["case"]).filter(
            "(event_id = passing_id) IS NOT TRUE"
        )
