"""Output and state storage for jobs that run in numbered batches.

Each batch writes its own immutable directory, committed atomically by a rename.
A batch that is retried after a failure skips the writes it already committed and can still
read the state that preceded it. Like Spark checkpoints, this requires atomic renames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.schemas import LONG, build_struct
from trailmark.sources.files import (
    Location,
    ManagedFolder,
    create_file_stream_reader,
    create_writer,
)
from trailmark.sources.tables import create_empty_df

BATCH_COLUMN = "batch"

# Marker files for a full snapshot and for a compaction of all batches since a given batch ID.
_COMPLETE = "_COMPLETE"
_SINCE_MARKER_PREFIX = "_SINCE_"

# By default, Parquet buffers 100 rows before checking their size, and readers decode thousands of rows
# from a row group at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 1 << 20,
}


class BatchLog:
    """An append-only table with one ``batch=N`` partition per batch. Set ``large_rows`` for megabyte-sized rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        large_rows: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.format = file_format
        self.options = _LARGE_ROW_PARQUET_OPTIONS if large_rows else {}
        self.location = Location(spark, path)

    def batches(self, before: int | None = None, having: str = "") -> list[int]:
        """Return the committed batch IDs in order. If ``having`` is set, include only batches containing that file."""
        paths = self.location.glob(f"{BATCH_COLUMN}=*/{having}".rstrip("/"))
        batch_ids = sorted(int(path.split("/")[0].split("=")[1]) for path in paths)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def has(self, batch: int) -> bool:
        return Location(self.spark, self._folder(batch)).exists()

    def size(self, batch: int) -> int:
        return Location(self.spark, self._folder(batch)).size()

    def write(
        self, df: DataFrame, batch: int, marker: str | None = None
    ) -> ManagedFolder | None:
        """Write a batch idempotently. Return the new directory, or None if the batch was already committed."""
        if self.has(batch):
            return None
        batch_dir = ManagedFolder(self.spark, self.path, "_writing")
        try:
            create_writer(df.select(self.schema.names), self.format).options(
                **self.options
            ).save(batch_dir.path)
            if marker:
                Location(self.spark, f"{batch_dir.path}/{marker}").claim()
        except Exception:
            batch_dir.remove()
            raise
        batch_dir.publish_as(self._folder(batch))
        return batch_dir

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` partition column."""
        paths = [
            self._folder(batch)
            for batch in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = build_struct(self.schema, batch=LONG)
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.format(self.format)
            .schema(schema)
            .option("basePath", self.path)
            .load(paths)
        )

    def stream(self) -> DataFrame:
        """Read the log as a streaming DataFrame for downstream jobs."""
        self.location.make_folder()
        return (
            create_file_stream_reader(self.spark)
            .format(self.format)
            .schema(self.schema)
            .load(self.path)
        )

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each upsert writes only that batch's rows.

    Reads merge the batches since the last full snapshot, keeping the latest row per key unless a custom
    ``merge`` function is given. Once ``compact_every`` batches are live, the next upsert compacts the most recent.
    A large batch is not compacted until later batches total half its size, so write amplification
    grows only logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 20,
    ):
        self.log = BatchLog(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every
        self._merge = merge or self._newest
        self._own: dict[int, ManagedFolder] = {}

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``, optionally filtered to keys in ``matching``."""
        batch_ids = self._live_batches(before)
        df = self.log.read(batch_ids)
        if matching is not None and batch_ids:
            df = df.join(matching.select(self.keys).distinct(), self.keys, "left_semi")
        return (self._merge(df) if len(batch_ids) > 1 else df).select(
            self.log.schema.names
        )

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert a batch, which must have one row per key. Retrying a committed batch is a no-op."""
        prior_batches = self._live_batches(batch)
        if not prior_batches:
            self.replace(df, batch)
        elif len(prior_batches) < self.compact_every:
            self._write(df, batch)
        else:
            sizes = [self.log.size(batch_id) for batch_id in prior_batches]
            start_index = next(
                (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
                len(sizes) - 1,
            )
            updates_df = df.select(
                *self.log.schema.names, F.lit(batch).alias(BATCH_COLUMN)
            )
            merged_df = self._merge(
                self.log.read(prior_batches[start_index:]).unionByName(updates_df)
            )
            # The marker also covers the ranges of earlier compactions merged here, since they may be deleted first.
            self._write(
                merged_df,
                batch,
                (
                    f"{_SINCE_MARKER_PREFIX}{prior_batches[start_index - 1] + 1}"
                    if start_index
                    else _COMPLETE
                ),
            )

    def replace(self, df: DataFrame, batch: int) -> None:
        """Overwrite the table by writing ``df`` as a full snapshot."""
        self._write(df, batch, _COMPLETE)

    def _write(self, df: DataFrame, batch: int, marker: str | None = None) -> None:
        """Write a batch. If ``marker`` is set, also delete this run's obsolete batches that a retry would not read."""
        if batch_dir := self.log.write(df, batch, marker):
            self._own[batch] = batch_dir
        if marker:
            live_batches = self._live_batches(batch)
            for obsolete_id in [
                batch_id
                for batch_id in self._own
                if batch_id < batch and batch_id not in live_batches
            ]:
                self._own.pop(obsolete_id).remove()

    def _live_batches(self, before: int | None) -> list[int]:
        snapshot_ids = self.log.batches(before, having=_COMPLETE)
        if not snapshot_ids:
            return []
        candidate_ids = [
            batch_id
            for batch_id in self.log.batches(before)
            if batch_id >= snapshot_ids[-1]
        ]
        marker_bounds = (
            path.split("=")[1].split(f"/{_SINCE_MARKER_PREFIX}")
            for path in self.log.location.glob(
                f"{BATCH_COLUMN}=*/{_SINCE_MARKER_PREFIX}*"
            )
        )
        compacted_ranges = [
            range(int(start), int(end))
            for end, start in marker_bounds
            if int(end) in candidate_ids
        ]
        return [
            batch_id
            for batch_id in candidate_ids
            if not any(batch_id in id_range for id_range in compacted_ranges)
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc(BATCH_COLUMN))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1")
