"""Apply players' requests to reset their progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.columns import ColumnOrName, as_column, fill_null
from trailmark.operators.joins import lookup_join
from trailmark.schemas import RESET_REQUESTS
from trailmark.sources.scratch import materialize
from trailmark.sources.tables import Table, UserTable


def with_cleared_flag(
    df: DataFrame, requests: DataFrame, time_ms: ColumnOrName
) -> DataFrame:
    """Add a ``cleared`` column that is true for rows dated at or before the user's latest reset request."""
    cutoffs = requests.groupBy("user_id").agg(F.max("requested_ms").alias("_cutoff"))
    is_cleared = fill_null(as_column(time_ms) <= F.col("_cutoff"), False)
    return lookup_join(df, cutoffs, ["user_id"], "left").select(
        *df.columns, is_cleared.alias("cleared")
    )


def _drop_cleared_rows(
    df: DataFrame, requests: DataFrame, time_ms: ColumnOrName
) -> DataFrame:
    return (
        with_cleared_flag(df, requests, time_ms).filter("NOT cleared").drop("cleared")
    )


def reset_users(
    table: UserTable, requests: DataFrame, time_ms: ColumnOrName
) -> DataFrame:
    """Delete cleared rows from the table and return ``rows_removed`` for each affected user.

    Rows dated after the user's request are retained. Reapplying the same requests rewrites nothing.
    """
    cleared_rows = with_cleared_flag(
        table.read_users(requests), requests, time_ms
    ).filter("cleared")
    removed_counts = materialize(
        cleared_rows.groupBy("user_id").agg(F.count("*").alias("rows_removed"))
    )
    table.rewrite(removed_counts, lambda df: _drop_cleared_rows(df, requests, time_ms))
    return removed_counts


class Cutoffs:
    """Per-user reset timestamps, persisted so that reloading old data doesn't restore deleted rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, RESET_REQUESTS)

    @classmethod
    def of(cls, spark: SparkSession, store_path: str) -> "Cutoffs":
        """Return the cutoffs of the map or experiment store at ``store_path``. They are readable while another job has it open."""
        return cls(spark, f"{store_path}/cutoffs")

    def add(self, requests: DataFrame) -> None:
        latest_requests = requests.groupBy("user_id").agg(
            F.max("requested_ms").alias("requested_ms")
        )
        self.table.insert_missing(latest_requests, RESET_REQUESTS.names)

    def since(self, df: DataFrame, time_ms: ColumnOrName) -> DataFrame:
        """Filter out rows dated at or before the user's latest reset."""
        return (
            df
            if self.table.is_new()
            else _drop_cleared_rows(df, self.table.read(), time_ms)
        )
