"""Streaming sources: a directory of incoming files, a Kafka topic, or a replay of a stored table."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.functions.clock import SECOND_MS
from trailmark.schemas import STREAM_RECORDS
from trailmark.sources.files import Location, create_file_stream_reader, create_writer
from trailmark.sources.scratch import temporary_folder

# Default maximum number of files per micro-batch, for jobs that do not depend on file order.
MAX_FILES = 1000

# A record id is the offset shifted left by this many bits, plus the shard number.
_SHARD_BITS = 16
_MIN_ROWS_PER_FILE = 2_500


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they appear under ``path``.

    By default a backlog is read as one batch, which a job can sort. ``max_files`` splits it by file
    modification time; for an order-dependent job, that is only safe if the files were written in order.
    """
    return create_file_stream_reader(spark, max_files).schema(schema).parquet(path)


def kafka_to_stream_records(messages: DataFrame) -> DataFrame:
    """Convert messages from Spark's Kafka source schema to the stream record schema."""
    return messages.select(
        (F.shiftleft("offset", _SHARD_BITS) + F.col("partition")).alias("record_id"),
        F.col("partition").cast("string").alias("shard_id"),
        F.col("timestamp").alias("arrived_at"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("payload"),
    )


def read_record_stream(
    spark: SparkSession,
    source: str,
    max_files: int | None = None,
    max_records: int = 1_000_000,
) -> DataFrame:
    """Read all shards of the event stream from a Parquet directory or from ``kafka://servers/topic``.

    Kafka requires Spark's connector on the classpath and is limited to ``max_records`` per micro-batch.
    """
    source_url = urlsplit(source)
    if source_url.scheme != "kafka":
        return read_parquet_stream(spark, source, STREAM_RECORDS, max_files)
    options = {
        "kafka.bootstrap.servers": source_url.netloc,
        "subscribe": source_url.path.lstrip("/"),
        "maxOffsetsPerTrigger": max_records,
    }
    return kafka_to_stream_records(
        spark.readStream.format("kafka").options(**options).load()
    )


@contextmanager
def replay(
    rows: DataFrame,
    order: Sequence[str],
    batches: int = 2,
    rows_per_file: int = 1_000_000,
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream in the given order, to backtest a job or rebuild its state.

    The table is range-partitioned into temporary files that are deleted when the context exits. A batch
    reads at most one file per core, so a large table yields more than ``batches`` batches, not larger ones.
    """
    spark, row_count = rows.sparkSession, rows.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        batches,
        min(batches * num_cores, row_count // _MIN_ROWS_PER_FILE),
        math.ceil(row_count / rows_per_file),
    )
    with temporary_folder(spark, "replay") as path:
        # Tied rows may come in any order, so break ties by input partition id to avoid skew.
        create_writer(
            rows.repartitionByRange(num_partitions, *order, F.spark_partition_id())
        ).save(path)
        # The file source orders by modification time, so set the times to match the partition order.
        files = sorted(
            Location(spark, path).glob("part-*"),
            key=lambda name: int(name.split("-")[1]),
        )
        for position, name in enumerate(files, start=1):
            Location(spark, f"{path}/{name}").set_modified(position * SECOND_MS)
        yield read_parquet_stream(
            spark,
            path,
            rows.schema,
            max_files=min(num_cores, math.ceil(len(files) / batches)),
        )
