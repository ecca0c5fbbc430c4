"""Input readers and default parameters shared across plans."""

from collections.abc import Iterable
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from trailmark.operators import events
from trailmark.operators.movement import select_located_fixes, select_pings
from trailmark.sources.inputs import read_input
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import create_scratch_dir
from trailmark.sources.warehouse import Warehouse

# Default as-of time for the plans. No plan reads the wall clock.
AS_OF = datetime(2024, 3, 3, 12, tzinfo=timezone.utc)
# Cutoff between the first and second runs in plans for incremental jobs.
RUN_BOUNDARY = datetime(2024, 3, 2, 18, 5, tzinfo=timezone.utc)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "game_events")


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.location_events(read_events(spark, data_dir))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.user_actions(read_events(spark, data_dir))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.suspicious_activities(read_events(spark, data_dir))


def read_pings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return select_pings(read_locations(spark, data_dir), *columns)


def read_fixes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return select_located_fixes(read_input(spark, data_dir, "gps_fixes"), *columns)


def create_temp_raw_events(spark: SparkSession) -> RawEvents:
    return RawEvents(spark, create_scratch_dir(spark, "raw"))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "tables"))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
