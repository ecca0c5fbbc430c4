"""Compute daily, weekly and monthly active users from compact per-day sketches."""

from pyspark.sql import DataFrame, SparkSession

from trailmark.operators.sketches import (
    DAY_SUMMARY_SCHEMA,
    build_day_summaries,
    rolling_active_users,
)
from trailmark.sources.tables import Table


class ActiveUserSketches(Table):
    """Table of daily distinct-user sketches. Once a day is summarised, its events are never read again."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DAY_SUMMARY_SCHEMA, ["date"])

    def summarise(self, locations: DataFrame) -> None:
        """Overwrite the summary of each date in ``locations``. The input must contain all events for those dates."""
        self._replace(build_day_summaries(locations), [])

    def rolling(self) -> DataFrame:
        return rolling_active_users(self.read())
