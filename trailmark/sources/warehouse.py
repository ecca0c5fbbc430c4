"""The five Parquet warehouse tables maintained by the daily job, and SQL catalog registration."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.functions.clock import (
    DAY_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    Interval,
    epoch_ms_to_date,
)
from trailmark.operators.events import (
    location_events,
    suspicious_activities,
    user_actions,
)
from trailmark.operators.movement import select_pings
from trailmark.operators.timeline import Timeline
from trailmark.schemas import DOUBLE, INT, LONG, STRING, build_struct
from trailmark.session import run_concurrently
from trailmark.sources.files import Location
from trailmark.sources.tables import DatePartitionedTable, Day

LOCATIONS_TABLE = "location_events"
ACTIONS_TABLE = "user_actions"
SUSPICIOUS_TABLE = "suspicious_activities"
SESSIONS_TABLE = "session_metrics"
DAILY_METRICS_TABLE = "daily_user_metrics"

EVENT_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    LOCATIONS_TABLE: location_events,
    ACTIONS_TABLE: user_actions,
    SUSPICIOUS_TABLE: suspicious_activities,
}

_BASE_EVENT_SCHEMA = build_struct(
    event_id=LONG, timestamp=LONG, user_id=STRING, session_id=STRING, platform=STRING
)
_DAY_PARTITION_SCHEMA = build_struct(**dict.fromkeys(DAY_PARTITION_COLUMNS, INT))
_HOUR_PARTITION_SCHEMA = build_struct(**dict.fromkeys(HOUR_PARTITION_COLUMNS, INT))

_TABLE_LAYOUTS = {
    LOCATIONS_TABLE: (
        build_struct(
            _BASE_EVENT_SCHEMA,
            app_version=STRING,
            latitude=DOUBLE,
            longitude=DOUBLE,
            accuracy=DOUBLE,
            speed=DOUBLE,
            tile_x=INT,
            tile_y=INT,
            tile_z=INT,
            exploration_type=STRING,
            movement_speed=DOUBLE,
            event_datetime=STRING,
        ),
        _HOUR_PARTITION_SCHEMA,
    ),
    ACTIONS_TABLE: (
        build_struct(
            _BASE_EVENT_SCHEMA,
            app_version=STRING,
            action_type=STRING,
            event_datetime=STRING,
            metadata_json=STRING,
        ),
        _HOUR_PARTITION_SCHEMA,
    ),
    SUSPICIOUS_TABLE: (
        build_struct(
            _BASE_EVENT_SCHEMA,
            latitude=DOUBLE,
            longitude=DOUBLE,
            suspicious_type=STRING,
            risk_score=DOUBLE,
            event_datetime=STRING,
            fraud_details=STRING,
        ),
        _HOUR_PARTITION_SCHEMA,
    ),
    SESSIONS_TABLE: (
        build_struct(
            user_id=STRING,
            session_id=STRING,
            platform=STRING,
            session_start=LONG,
            session_end=LONG,
            tiles_explored=LONG,
            unique_tiles=LONG,
            avg_movement_speed=DOUBLE,
            max_movement_speed=DOUBLE,
            min_lat=DOUBLE,
            max_lat=DOUBLE,
            min_lng=DOUBLE,
            max_lng=DOUBLE,
            session_duration_minutes=DOUBLE,
            exploration_efficiency=DOUBLE,
            total_actions=LONG,
            unique_action_types=LONG,
            action_sequence=STRING,
        ),
        _DAY_PARTITION_SCHEMA,
    ),
    DAILY_METRICS_TABLE: (
        build_struct(
            user_id=STRING,
            platform=STRING,
            daily_sessions=LONG,
            daily_tiles_explored=LONG,
            daily_unique_tiles=LONG,
            daily_play_time_minutes=DOUBLE,
            avg_exploration_efficiency=DOUBLE,
            max_daily_speed=DOUBLE,
            daily_total_actions=LONG,
            first_activity=LONG,
            last_activity=LONG,
            tiles_per_minute=DOUBLE,
            date=STRING,
        ),
        _DAY_PARTITION_SCHEMA,
    ),
}
TABLE_NAMES = tuple(_TABLE_LAYOUTS)

_LAST_PING_SCHEMA = build_struct(
    build_struct(
        event_id=LONG, user_id=STRING, timestamp=LONG, latitude=DOUBLE, longitude=DOUBLE
    ),
    _DAY_PARTITION_SCHEMA,
)

# Location event columns exposed to analysts in the SQL catalog, where the partition columns are strings.
_CATALOG_COLUMNS = """
    timestamp BIGINT, user_id STRING, session_id STRING, platform STRING,
    latitude DOUBLE, longitude DOUBLE, tile_x INT, tile_y INT, tile_z INT,
    movement_speed DOUBLE, accuracy DOUBLE,
    year STRING, month STRING, day STRING, hour STRING
"""


def get_table_schema(table_name: str) -> StructType:
    """Return the schema of a warehouse table, with the partition columns last."""
    return build_struct(*_TABLE_LAYOUTS[table_name])


class LocationTable(DatePartitionedTable):
    """The location events table. Every write also updates a narrow summary table of each user's last ping per day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, get_table_schema(LOCATIONS_TABLE), HOUR_PARTITION_COLUMNS
        )
        self.last_pings = DatePartitionedTable(
            spark, f"{self.path}_last_pings", _LAST_PING_SCHEMA, DAY_PARTITION_COLUMNS
        )

    def append(self, df: DataFrame) -> None:
        # Write the summary first: a retry skips events that are already stored, and duplicate last pings are harmless.
        self.last_pings.append(self._last_of_each_day(df))
        super().append(df)

    def replace_days(self, df: DataFrame, days: Iterable[date | Day]) -> None:
        days = list(days)
        run_concurrently(
            self.spark,
            partial(super().replace_days, df, days),
            lambda: self.last_pings.replace_days(self._last_of_each_day(df), days),
        )

    def last_pings_before(self, interval: Interval) -> DataFrame:
        """Return candidate pings that include each user's latest ping before the first day of the interval."""
        prior_days = {
            day
            for day in self.days()
            if day < Day.of(epoch_ms_to_date(interval.start_ms))
        }
        unsummarized_df = self.read_days(
            prior_days.difference(self.last_pings.days())
        ).select(_LAST_PING_SCHEMA.names)
        return self.last_pings.read_days(prior_days).unionByName(unsummarized_df)

    def _last_of_each_day(self, df: DataFrame) -> DataFrame:
        return Timeline(("user_id", *DAY_PARTITION_COLUMNS)).latest(
            select_pings(df, *DAY_PARTITION_COLUMNS).select(_LAST_PING_SCHEMA.names), 1
        )


class Warehouse:
    """Event tables partitioned by UTC hour and metric tables partitioned by day, under a common root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, table_name: str) -> DatePartitionedTable:
        if table_name == LOCATIONS_TABLE:
            return LocationTable(self.spark, f"{self.root}/{table_name}")
        _, partition_schema = _TABLE_LAYOUTS[table_name]
        return DatePartitionedTable(
            self.spark,
            f"{self.root}/{table_name}",
            get_table_schema(table_name),
            partition_schema.names,
        )

    def add_events(self, events_df: DataFrame, may_repeat: bool) -> None:
        """Append events with a non-null timestamp to the three event tables, skipping existing ones if ``may_repeat``."""

        def append_to_table(table_name: str) -> None:
            table = self.table(table_name)
            df = EVENT_TABLES[table_name](events_df.filter(F.isnotnull("timestamp")))
            table.append(
                table.missing(df, ["event_id", "timestamp"]) if may_repeat else df
            )

        run_concurrently(
            self.spark,
            *[partial(append_to_table, table_name) for table_name in EVENT_TABLES],
        )

    def register_location_table(self, table_name: str = LOCATIONS_TABLE) -> None:
        """Register the location events as an external table. Dropping the table does not delete the files.

        Call this again after each load to discover new partitions.
        """
        location = self.table(LOCATIONS_TABLE).location
        location.make_folder()
        escaped_path = location.qualified().replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({_CATALOG_COLUMNS}) USING parquet "
            f"PARTITIONED BY ({', '.join(HOUR_PARTITION_COLUMNS)}) LOCATION '{escaped_path}'",
            args={"name": table_name},
        )
        table_metadata = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
        ).collect()
        registered_path = next(
            row["data_type"] for row in table_metadata if row["col_name"] == "Location"
        )
        if Location(self.spark, registered_path).qualified() != location.qualified():
            raise ValueError(
                f"the table {table_name} exists already, over the files in {registered_path}"
            )
        self.spark.catalog.recoverPartitions(table_name)
