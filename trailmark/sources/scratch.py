"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks, they survive executor
loss, and downstream reads get column pruning and accurate size statistics for join planning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailmark.sources.files import ManagedFolder, create_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trailmark-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    scratch_dir = ManagedFolder(spark, _get_scratch_root(spark), f"trailmark-{label}")
    scratch_dir.remove_on_exit()
    return scratch_dir.path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the shared directory. Anything written there is deleted when the context exits."""
    temp_dir = ManagedFolder(spark, _get_scratch_root(spark), f"trailmark-{label}")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def _write_and_read_back(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    create_writer(rows).save(path)
    return reader.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage. The files are kept until the application exits."""
    spark = rows.sparkSession
    return _write_and_read_back(
        rows, f"{create_scratch_dir(spark, 'rows')}/data", spark
    )


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the staged files when the context exits.

    ``reader`` is the session used to read the files back. It defaults to the DataFrame's own session.
    """
    spark = reader or rows.sparkSession
    with temporary_folder(spark, "staged") as path:
        yield _write_and_read_back(rows, path, spark)
