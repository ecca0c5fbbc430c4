"""Tables stored as plain partitioned directories that any tool can read, with writes that are safe to rerun."""

import json
import random
import statistics
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.functions.clock import DAY_PARTITION_COLUMNS, Interval, epoch_ms_to_date
from trailmark.functions.columns import lane
from trailmark.operators.joins import skew_join
from trailmark.schemas import INT, build_struct
from trailmark.session import estimate_size_bytes, estimate_input_bytes
from trailmark.sources.files import Location, ManagedFolder, create_writer
from trailmark.sources.scratch import staged

# Target bucket size and bucket count limits for ``UserTable``.
BUCKET_BYTES_SETTING = "spark.trailmark.tables.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 << 20
MIN_BUCKETS = 16
MAX_BUCKETS = 65_536

_SMALL_WRITE_BYTES = 16 << 20
_FILES_PER_BUCKET = 4
# User lookups use Parquet predicate pushdown up to the first limit, and a broadcast join up to the second.
_MAX_LISTED_USERS = 200
_MAX_BROADCAST_USERS = 500_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


class Day(NamedTuple):
    """A UTC partition date. Unlike ``date``, it supports out-of-range years caused by incorrect clocks."""

    year: int
    month: int
    day: int

    @classmethod
    def of(cls, day: "date | Day") -> "Day":
        return cls(day.year, day.month, day.day)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}-{self.day:02d}"


def collect_distinct_days(df: DataFrame) -> list[Day]:
    """Collect the sorted distinct ``year``, ``month`` and ``day`` values; at most one row per output partition."""
    day_rows = (
        df.select(*[F.col(column).cast("int") for column in DAY_PARTITION_COLUMNS])
        .distinct()
        .dropna()
        .collect()
    )
    return sorted(Day(*row) for row in day_rows)


class Table:
    """A file-based table with a declared schema. Reads return an empty DataFrame until the first write."""

    format = "parquet"
    write_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.location = Location(spark, self.path)

    def read(self) -> DataFrame:
        return (
            create_empty_df(self.spark, self.schema)
            if self.is_new()
            else self._reader().load(self.path)
        )

    def append(self, df: DataFrame) -> None:
        self._append(create_writer(self._clustered(df), self.format))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table. Keys must be non-null."""
        if self.is_new():
            return df
        return df.join(
            self._partitions_of(df).select(*keys), list(keys), "left_anti"
        ).select(df.columns)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append rows with new keys. A retry after any interruption writes only the remaining rows."""
        if self.is_new():
            self.append(df)
            return
        with staged(df) as incoming_df:
            self.append(self.missing(incoming_df, keys))

    def is_new(self) -> bool:
        return not any(self.location.glob("[^._]*"))

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows to compare with ``df``. Subclasses may prune to the partitions ``df`` targets."""
        return self.read()

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .option("basePath", self.path)
        )

    def _read_folders(self, partition_dirs: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
        return (
            self._reader().load(paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by the partition columns to limit the number of files per partition.

        The rebalance hint splits partitions that are too large for one task, but would also coalesce a small
        write into one task. Small writes are dominated by opening files, so they are repartitioned for parallelism.
        """
        if not self.partition_by:
            return df
        if estimate_size_bytes(df) <= _SMALL_WRITE_BYTES:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return df.hint("rebalance", *self.partition_by)

    def _append(self, writer: DataFrameWriter) -> None:
        # A unique attempt ID prevents this write from committing files left behind by a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().getrandbits(31),
        )
        writer.options(**self.write_options).partitionBy(*self.partition_by).mode(
            "append"
        ).save(self.path)

    def _replace(
        self, df: DataFrame, partition_dirs: Sequence[str], is_clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others under ``partition_dirs``."""
        old_files = set(self._read_folders(partition_dirs).inputFiles())
        writer = create_writer(
            df if is_clustered else self._clustered(df), self.format
        ).partitionBy(*self.partition_by)
        writer.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **self.write_options
        ).save(self.path)
        if not old_files:
            return
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        stale_files = old_files.intersection(
            self._read_folders(partition_dirs).inputFiles()
        )
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        for partition in {
            "/".join(file.split("/")[-1 - len(self.partition_by) : -1])
            for file in stale_files
        }:
            create_writer(empty_df, self.format).mode("overwrite").save(
                f"{self.path}/{partition}"
            )


class DatePartitionedTable(Table):
    """A table whose leading partition columns are ``year``, ``month`` and ``day``."""

    def folders(self, days: Iterable[date | Day] | None = None) -> dict[str, Day]:
        """Map existing partition directories, zero-padded or not, to their dates, optionally filtered to ``days``."""
        requested_days = None if days is None else {Day.of(day) for day in days}
        day_by_dir = {
            partition_dir: Day(
                *(int(segment.split("=")[1]) for segment in partition_dir.split("/"))
            )
            for partition_dir in self.location.glob(
                "year=*[0-9]/month=*[0-9]/day=*[0-9]"
            )
        }
        return {
            partition_dir: day
            for partition_dir, day in day_by_dir.items()
            if requested_days is None or day in requested_days
        }

    def days(self) -> list[Day]:
        return sorted(set(self.folders().values()))

    def read_days(self, days: Iterable[date | Day]) -> DataFrame:
        """Read the partitions for the given days without listing files in other partitions."""
        return self._read_folders(list(self.folders(days)))

    def read_interval(self, interval: Interval) -> DataFrame:
        """Read the daily partitions that overlap the interval."""
        first_day = Day.of(epoch_ms_to_date(interval.start_ms))
        last_day = Day.of(epoch_ms_to_date(interval.end_ms - 1))
        return self._read_folders(
            [
                partition_dir
                for partition_dir, day in self.folders().items()
                if first_day <= day <= last_day
            ]
        )

    def replace_days(self, df: DataFrame, days: Iterable[date | Day]) -> None:
        """Overwrite all partitions for ``days`` with ``df``. Every row must belong to one of those days."""
        self._replace(df, list(self.folders(days)))

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        return self.read_days(collect_distinct_days(df))


class UserTable(Table):
    """A table hash-partitioned and sorted by ``user_id`` that supports row updates and deletes.

    The bucket count is at least ``buckets``. It is estimated on the first write, stored with the table
    and increased as the table grows, which bounds the data rewritten to update one user. Changes are
    fully staged before any bucket is overwritten, so an interrupted change is recovered the next time
    the table is opened. As a result, only one job may have the table open at a time.
    """

    # Buckets are sized in bytes, so a higher compression ratio would mean more rows per rewrite.
    write_options = {"compression": "snappy"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: int = MIN_BUCKETS,
    ):
        super().__init__(spark, path, build_struct(schema, bucket=INT), ["bucket"])
        self._min_buckets = buckets
        for marker in self.location.glob("_change-*/_READY"):
            staging_path = f"{self.path}/{marker.split('/')[0]}"
            if not Location(spark, f"{staging_path}/_APPLIED").exists():
                self._apply(staging_path)

    @property
    def buckets(self) -> int:
        return max(
            (int(name.split("-")[1]) for name in self.location.glob("_buckets-*")),
            default=self._min_buckets,
        )

    def read(self) -> DataFrame:
        return super().read().drop("bucket")

    def read_users(self, users_df: DataFrame) -> DataFrame:
        """Read the rows for the users in ``users_df`` without listing files in other buckets."""
        if self.is_new():
            return self.read()
        user_ids_df = users_df.select("user_id").distinct()
        users_per_bucket = dict(
            self._with_bucket(user_ids_df).groupBy("bucket").count().collect()
        )
        df = self._read_buckets(users_per_bucket)
        user_count = sum(users_per_bucket.values())
        if user_count <= _MAX_LISTED_USERS:
            return df.filter(
                F.col("user_id").isin([row["user_id"] for row in user_ids_df.collect()])
            )
        lookup_df = (
            F.broadcast(user_ids_df)
            if user_count <= _MAX_BROADCAST_USERS
            else user_ids_df
        )
        return skew_join(df, lookup_df, ["user_id"], "left_semi").select(df.columns)

    def append(self, df: DataFrame) -> None:
        if self.is_new():
            self._set_buckets(self._buckets_for(estimate_input_bytes(df)))
        super().append(self._with_bucket(df))

    def rewrite(
        self, users_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to all rows in the given users' buckets and overwrite those buckets with the result."""
        if self.is_new():
            self.append(transform(self.read()))
            return
        buckets = [
            row["bucket"]
            for row in self._with_bucket(users_df).select("bucket").distinct().collect()
        ]
        if buckets:
            self._change(buckets, transform(self._read_buckets(buckets)), self.buckets)
            self.regroup()

    def regroup(self) -> None:
        """Increase the bucket count if the median size of a sample of buckets has reached four times the target."""
        num_buckets = self.buckets
        sample_sizes = [
            Location(self.spark, f"{self.path}/{bucket_dir}").size()
            for bucket_dir in self._folders(range(3))
        ]
        if (
            sample_sizes
            and (
                target_num_buckets := self._buckets_for(
                    statistics.median_low(sample_sizes) * num_buckets
                )
            )
            >= 4 * num_buckets
        ):
            self._change(list(range(num_buckets)), self.read(), target_num_buckets)

    def _buckets_for(self, size_bytes: int) -> int:
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return max(self._min_buckets, min(size_bytes // bucket_bytes, MAX_BUCKETS))

    def _set_buckets(self, num_buckets: int) -> None:
        Location(self.spark, f"{self.path}/_buckets-{num_buckets}").claim()

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", lane(self.buckets, "user_id"))

    def _clustered(self, df: DataFrame) -> DataFrame:
        return super()._clustered(df).sortWithinPartitions("bucket", "user_id")

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        return self.read_users(df)

    def _folders(self, buckets: Iterable[int]) -> list[str]:
        return sorted(
            {f"bucket={bucket}" for bucket in buckets}.intersection(
                self.location.glob("bucket=*")
            )
        )

    def _read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        return self._read_folders(self._folders(buckets)).drop("bucket")

    def _change(self, buckets: list[int], df: DataFrame, num_buckets: int) -> None:
        staging_dir = ManagedFolder(self.spark, self.path, "_change")
        create_writer(df).save(f"{staging_dir.path}/rows")
        Location(self.spark, f"{staging_dir.path}/buckets.json").write_text(
            json.dumps({"replaced": buckets, "count": num_buckets})
        )
        Location(self.spark, f"{staging_dir.path}/_READY").claim()
        self._apply(staging_dir.path)
        staging_dir.remove()

    def _apply(self, staging_path: str) -> None:
        manifest = json.loads(
            Location(self.spark, f"{staging_path}/buckets.json").read_text()
        )
        self._set_buckets(manifest["count"])
        df = self._with_bucket(
            self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        )
        bucket_dirs = self._folders(manifest["replaced"])
        # After a delete-only change, rows are still clustered by bucket and produce few files without a shuffle.
        output_file_count = (
            df.select(F.spark_partition_id(), "bucket").distinct().count()
        )
        if output_file_count <= _FILES_PER_BUCKET * (
            len(bucket_dirs) + len(df.inputFiles())
        ):
            self._replace(
                df.sortWithinPartitions("bucket", "user_id"), bucket_dirs, True
            )
        else:
            self._replace(df, bucket_dirs)
        Location(self.spark, f"{staging_path}/_APPLIED").claim()
