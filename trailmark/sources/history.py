"""Per-key trajectory state persisted between job runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trailmark.operators.timeline import WEIGHT_COLUMN, RateWindow, Timeline
from trailmark.schemas import LONG, STRING, build_struct
from trailmark.sources.tables import UserTable

# Compact superseded versions once a run's keys average more than this many rows each.
_MAX_ROWS_PER_KEY = 8


class KeyedHistory:
    """State store holding each key's latest points in one row, regardless of history length. Keys include ``user_id``.

    A run's rows are appended to the stored points for their keys and processed by the regular batch
    operators, which split hot keys to handle skew. A run reads only its users' buckets and writes a
    new state version only for its own keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeline: Timeline,
        point_schema: StructType,
        depth: int,
        rate: RateWindow | None = None,
    ):
        self.timeline = timeline
        self.keys = list(timeline.keys)
        self.depth = depth
        self.rate = rate
        self.point = build_struct(
            point_schema, **({WEIGHT_COLUMN: LONG} if rate else {})
        )
        schema = build_struct(
            **dict.fromkeys(timeline.keys, STRING),
            run=LONG,
            points=ArrayType(self.point),
        )
        self.table = UserTable(spark, path, schema)

    def recall(self, df: DataFrame, run: int) -> DataFrame:
        """Load the latest points saved before ``run`` for the keys in ``df``, compacting old versions if needed."""
        state_df = self._rows_of(df)
        if not self.table.is_new():
            latest_run, version_count, key_count = state_df.agg(
                F.max("run"), F.count("*"), F.count_distinct(*self.keys)
            ).first()
            if key_count and latest_run > run:
                raise ValueError(
                    f"run {run} would come after run {latest_run}, which has a higher number"
                )
            if version_count > _MAX_ROWS_PER_KEY * key_count:
                # Keep the previous version too, so the latest run can still be retried.
                version_rank = F.row_number().over(
                    Window.partitionBy(self.keys).orderBy(F.desc("run"))
                )
                self.table.rewrite(
                    df,
                    lambda existing_df: existing_df.withColumn("age", version_rank)
                    .filter("age <= 2")
                    .drop("age"),
                )
                state_df = self._rows_of(df)
        latest_df = (
            state_df.filter(F.col("run") < run)
            .groupBy(self.keys)
            .agg(F.max_by("points", "run").alias("points"))
        )
        return latest_df.select(*self.keys, F.inline("points"))

    def remember(self, combined_df: DataFrame, run: int) -> None:
        """Save the state needed by later runs, given this run's rows combined with their previously stored points."""
        context_df = self.timeline.context(
            combined_df.select(*self.keys, *self.point.names), self.depth, self.rate
        )
        state_df = self._packed(context_df.withColumn("run", F.lit(run).cast("long")))
        if self.table.read_users(combined_df).filter(F.col("run") == run).isEmpty():
            self.table.append(state_df)
        else:
            self.table.insert_missing(state_df, [*self.keys, "run"])

    def points(self) -> DataFrame:
        """Return all stored points with their keys and the ``run`` that wrote them."""
        return self._unpacked(self.table.read())

    def forget(
        self, users_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given users' buckets, keeping only the ``points`` returned by ``filter_fn``."""
        self.table.rewrite(
            users_df, lambda state_df: self._packed(filter_fn(self._unpacked(state_df)))
        )

    def _rows_of(self, df: DataFrame) -> DataFrame:
        return self.table.read_users(df).join(
            df.select(self.keys).distinct(), self.keys, "left_semi"
        )

    def _packed(self, points_df: DataFrame) -> DataFrame:
        return points_df.groupBy(*self.keys, "run").agg(
            F.collect_list(F.struct(*self.point.names)).alias("points")
        )

    def _unpacked(self, state_df: DataFrame) -> DataFrame:
        return state_df.select(*self.keys, "run", F.inline("points"))
