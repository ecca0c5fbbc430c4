"""Narrow JSON time series exported for the dashboard's data store, partitioned by feed and date."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import date_from_parts, day_start_ms
from trailmark.functions.columns import lane
from trailmark.schemas import LONG, STRING, build_struct
from trailmark.sources.tables import Day, Table
from trailmark.sources.warehouse import (
    ACTIONS_TABLE,
    DAILY_METRICS_TABLE,
    LOCATIONS_TABLE,
    SUSPICIOUS_TABLE,
    get_table_schema,
)

TIME_COLUMN = "__time"


@dataclass(frozen=True)
class Feed:
    """A projection of a stored table. ``max_files`` limits files per date partition; None lets Spark size them."""

    name: str
    table: str
    fields: tuple[str, ...]
    max_files: int | None


LOCATION_FEED = Feed(
    "location_feed",
    LOCATIONS_TABLE,
    (
        "user_id",
        "platform",
        "latitude",
        "longitude",
        "tile_x",
        "tile_y",
        "tile_z",
        "movement_speed",
        "accuracy",
    ),
    max_files=10,
)
ACTION_FEED = Feed(
    "action_feed",
    ACTIONS_TABLE,
    ("user_id", "platform", "action_type", "app_version"),
    max_files=5,
)
SUSPICIOUS_FEED = Feed(
    "suspicious_feed",
    SUSPICIOUS_TABLE,
    ("user_id", "platform", "suspicious_type", "risk_score", "latitude", "longitude"),
    max_files=2,
)
DAILY_FEED = Feed(
    "daily_feed",
    DAILY_METRICS_TABLE,
    (
        "user_id",
        "platform",
        "daily_sessions",
        "daily_tiles_explored",
        "daily_unique_tiles",
        "daily_play_time_minutes",
        "tiles_per_minute",
        "max_daily_speed",
    ),
    max_files=2,
)
EVENT_FEEDS = (LOCATION_FEED, ACTION_FEED, SUSPICIOUS_FEED)
FEEDS = (*EVENT_FEEDS, DAILY_FEED)


class FeedStore(Table):
    """Storage for one feed under ``root``. Reads include the ``date`` partition column."""

    format = "json"

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        source_schema = get_table_schema(feed.table)
        fields = {
            TIME_COLUMN: LONG,
            **{name: source_schema[name].dataType for name in feed.fields},
            "date": STRING,
        }
        super().__init__(
            spark, f"{root.rstrip('/')}/{feed.name}", build_struct(**fields), ["date"]
        )
        self.feed = feed

    def export(self, df: DataFrame, days: Iterable[date | Day] = ()) -> None:
        """Overwrite the date partitions present in ``df``, plus those in ``days`` even if they receive no rows.

        Events use their own timestamp and daily rows use midnight. Rows without a date are dropped.
        """
        is_daily = self.feed.table == DAILY_METRICS_TABLE
        date_col = date_from_parts()
        feed_df = df.filter(F.isnotnull("year")).select(
            (day_start_ms(date_col) if is_daily else F.col("timestamp")).alias(
                TIME_COLUMN
            ),
            *self.feed.fields,
            date_col.cast("string").alias("date"),
            lane(self.feed.max_files or 1, "user_id" if is_daily else "event_id").alias(
                "file"
            ),
        )
        target_partitions = {f"date={Day.of(day)}" for day in days}
        self._replace(
            feed_df,
            sorted(target_partitions.intersection(self.location.glob("date=*"))),
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        if self.feed.max_files is None:
            return super()._clustered(df.drop("file"))
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(num_partitions, "date", "file").drop("file")
