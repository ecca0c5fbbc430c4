"""Raw event storage: JSON files partitioned as ``year=YYYY/month=MM/day=DD`` by UTC arrival date."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from trailmark.functions.clock import (
    DAY_PARTITION_COLUMNS,
    day_parts,
    timestamp_to_utc_date,
)
from trailmark.functions.columns import lane, with_column_evaluated_once
from trailmark.operators.event_files import (
    READ_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    corruption_reason,
    parse_event_files,
    with_event_ids,
)
from trailmark.schemas import GAME_EVENTS, INT, STRING, build_struct
from trailmark.sources.files import (
    Location,
    ManagedFolder,
    create_file_stream_reader,
    create_writer,
)
from trailmark.sources.marks import SELECTED_COLUMN, marked
from trailmark.sources.scratch import staged
from trailmark.sources.tables import (
    DatePartitionedTable,
    Day,
    collect_distinct_days,
    create_empty_df,
)

_PARTITION_SCHEMA = build_struct(**dict.fromkeys(DAY_PARTITION_COLUMNS, INT))
# Files are loaded whole unless declared as JSON Lines, so limit the size of the files written here.
_LINES_PER_FILE = 100_000
_FILES_PER_TASK = 4

_Reader = DataFrameReader | DataStreamReader


def _build_partition_columns() -> dict[str, Column]:
    date_parts = day_parts(timestamp_to_utc_date("received_at"))
    return {
        name: part if name == "year" else F.lpad(part.cast("string"), 2, "0")
        for name, part in date_parts.items()
    }


def _read_whole_files(
    reader: _Reader, paths: str | list[str], partition_schema: StructType
) -> DataFrame:
    files_df = (
        reader.format("text")
        .schema(build_struct(build_struct(value=STRING), partition_schema))
        .option("wholetext", True)
        .load(paths)
    )
    return files_df.withColumn("file", F.col("_metadata.file_path"))


def group_by_file(
    events_df: DataFrame, keys: Sequence[str], estimated_file_count: float
) -> GroupedData:
    """Group events by the ``keys`` of their output file. ``estimated_file_count`` assumes every file is full.

    A task holds the text of all its groups in memory and cannot spill it, so each task gets only a few files.
    """
    num_partitions = max(
        events_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_file_count / _FILES_PER_TASK),
    )
    return events_df.repartition(num_partitions, *keys).groupBy(*keys)


class RawEvents(DatePartitionedTable):
    """Landing zone for raw events. Batch reads include the ``year``, ``month`` and ``day`` partition columns.

    A file can contain JSON Lines, a JSON array of events, or a single event. The reading task loads
    the whole file to detect its format. With ``lines``, all files are read as JSON Lines: they can
    then be any size, and unquoted numbers in the metadata keep their original text.

    A truncated or otherwise malformed file fails the read with an error naming the file; ``AuditedIngest``
    quarantines such files instead. Fields with the wrong type are read as null. ``extra`` declares fields
    to read in addition to the event schema, such as those added by the ingest jobs.
    """

    format = "json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra: StructType | None = None,
        lines: bool = False,
    ):
        self.members = build_struct(GAME_EVENTS, extra or build_struct())
        self.lines = lines
        super().__init__(
            spark,
            path,
            build_struct(self.members, _PARTITION_SCHEMA),
            DAY_PARTITION_COLUMNS,
        )

    def read(self) -> DataFrame:
        return self._read_folders(list(self.folders()))

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream events from all files not yet recorded in the query's checkpoint, regardless of file age."""
        return self._events(
            create_file_stream_reader(self.spark, max_files), self.path, build_struct()
        )

    def stream_files(self, max_files: int | None = None) -> DataFrame:
        """Stream new files without parsing them, with the path in ``file`` and the contents in ``value``."""
        return _read_whole_files(
            create_file_stream_reader(self.spark, max_files), self.path, build_struct()
        )

    def append(self, events_df: DataFrame) -> None:
        """Append events as gzipped JSON Lines. Events are written soon after arrival, so each task spans few days."""
        dated_df = events_df.withColumns(_build_partition_columns())
        self._append(
            create_writer(dated_df, self.format).options(
                maxRecordsPerFile=_LINES_PER_FILE, compression="gzip"
            )
        )

    def append_lines(
        self, lines: DataFrame, lines_per_file: int = _LINES_PER_FILE
    ) -> None:
        """Append events already serialized as JSON in the ``line`` column, partitioned by ``received_at`` date."""
        dated_df = lines.withColumns(_build_partition_columns()).select(
            "line", *DAY_PARTITION_COLUMNS
        )
        self._append(
            create_writer(dated_df, "text").option("maxRecordsPerFile", lines_per_file)
        )

    def append_arrays(
        self, events_df: DataFrame, events_per_file: int = 10_000
    ) -> None:
        """Append events as JSON arrays. Each file is built and read in memory, so high-volume days get more files."""
        dated_df = events_df.withColumns(
            {
                "line": F.to_json(F.struct(*events_df.columns)),
                "date": timestamp_to_utc_date("received_at"),
            }
        )
        # One row per server-side arrival date, so it is safe to broadcast at any event volume.
        file_counts_df = dated_df.groupBy("date").agg(
            F.ceil(F.count("*") / events_per_file).alias("files")
        )
        json_array = F.concat(
            F.lit("[\n"), F.array_join(F.collect_list("line"), ",\n"), F.lit("\n]")
        )
        bucketed_df = dated_df.join(F.broadcast(file_counts_df), "date").withColumn(
            "file", lane(F.col("files"), "event_id")
        )
        file_groups = group_by_file(
            bucketed_df, ["date", "file"], events_df.count() / events_per_file
        )
        self.append_lines(
            file_groups.agg(
                F.min("received_at").alias("received_at"), json_array.alias("line")
            ),
            1,
        )

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append events that are not yet stored, checking against a narrow key index maintained by this method.

        Stored JSON is parsed only to backfill the index: for days that are not indexed yet, and for
        days listed in a write marker left by an interrupted call.
        """
        index_schema = build_struct(
            StructType([self.members[key] for key in keys]), _PARTITION_SCHEMA
        )
        key_index = DatePartitionedTable(
            self.spark,
            f"{self.path}/_keys/{'-'.join(keys)}",
            index_schema,
            DAY_PARTITION_COLUMNS,
        )
        markers = [
            f"{key_index.path}/{marker}"
            for marker in key_index.location.glob("_writing-*/days")
        ]
        markers = [
            marker
            for marker in markers
            if not Location(self.spark, f"{marker}-checked").exists()
        ]
        backfill_days = {
            Day(*day)
            for marker in markers
            for day in json.loads(Location(self.spark, marker).read_text() or "[]")
        }

        def append_and_index(new_df: DataFrame) -> None:
            # Write the index last: it may lag behind the data files but must never be ahead of them.
            self.append(new_df)
            key_index.append(new_df.select(index_schema.names))

        with staged(
            df.withColumns(day_parts(timestamp_to_utc_date("received_at")))
        ) as incoming_df:
            days = set(collect_distinct_days(incoming_df))
            marker_dir = ManagedFolder(self.spark, key_index.path, "_writing")
            Location(self.spark, f"{marker_dir.path}/days").write_text(
                json.dumps(sorted(days))
            )
            if backfill_days := (
                backfill_days | days.difference(key_index.days())
            ).intersection(self.days()):
                key_index.insert_missing(
                    self.read_days(backfill_days).select(index_schema.names).dropna(),
                    keys,
                )
            for marker in markers:
                Location(self.spark, f"{marker}-checked").claim()
            if days.isdisjoint(key_index.days()):
                append_and_index(incoming_df)
            else:
                with marked(
                    incoming_df,
                    lambda candidates_df: key_index.missing(candidates_df, keys),
                ) as flagged_df:
                    append_and_index(
                        flagged_df.filter(SELECTED_COLUMN).drop(SELECTED_COLUMN)
                    )
            marker_dir.remove()

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        return super()._partitions_of(df.withColumns(_build_partition_columns()))

    def _read_folders(self, partition_dirs: Sequence[str]) -> DataFrame:
        if not partition_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        return self._events(
            reader,
            [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs],
            _PARTITION_SCHEMA,
        )

    def _events(
        self, reader: _Reader, paths: str | list[str], partition_schema: StructType
    ) -> DataFrame:
        if self.lines:
            schema = build_struct(
                self.members,
                build_struct(**{CORRUPT_RECORD_COLUMN: STRING}),
                partition_schema,
            )
            raw_df = (
                reader.format("json").schema(schema).options(**READ_OPTIONS).load(paths)
            )
            parse_error = F.when(
                F.isnotnull(CORRUPT_RECORD_COLUMN),
                corruption_reason(F.col(CORRUPT_RECORD_COLUMN)),
            )
            parsed_df = raw_df.withColumns(
                {
                    "event": F.struct(*self.members.names),
                    "damage": parse_error,
                    "file": F.col("_metadata.file_path"),
                }
            )
        else:
            parsed_df = parse_event_files(
                _read_whole_files(reader, paths, partition_schema), self.members
            )
        corrupt_file_error = F.raise_error(
            F.format_string("the raw file %s is damaged: %s", "file", "damage")
        )
        validated_df = with_column_evaluated_once(
            parsed_df,
            "event",
            F.when(F.isnull("damage"), F.col("event")).otherwise(corrupt_file_error),
        )
        return with_event_ids(
            validated_df.filter(F.isnotnull("event")).select(
                "event.*", *partition_schema.names
            )
        )
