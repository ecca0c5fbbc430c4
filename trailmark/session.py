"""SparkSession setup and helpers for size estimation and parallelism."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A job's outputs are written concurrently; a write with many short stages must not queue behind long ones.
    "spark.scheduler.mode": "FAIR",
    # Recording the Python call site of every column makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Without its native library, Hadoop spawns a process per local file. On Linux, vfork avoids the spawn helper.
_VFORK_JVM_OPTION = (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)
# Tuned for local mode, where a single JVM runs many short tasks.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC" + _VFORK_JVM_OPTION,
    "spark.sql.artifact.isolation.enabled": "false",
}
_SMALL_TABLE_BYTES_PER_CORE = 4 << 20
_UNKNOWN_SIZE = 2**63 - 1


def build_session(
    app_name: str = "trailmark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Results do not depend on these settings."""
    local_settings = _LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. Does not trigger a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, skipping unknown sizes. Does not trigger a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so that expensive per-row work is not limited to one or two tasks."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all actions finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
