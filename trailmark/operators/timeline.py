"""Ordered per-key window operations that stay parallel under heavy key skew.

A plain ``Window.partitionBy("user_id")`` sorts all of a user's rows in one task, and signed-out
play assigns a large share of events to a single user. A ``Timeline`` instead splits each skewed key
into slightly overlapping chunks of similar size, evaluates the window per chunk, and drops the overlap.

As in a range partitioner, chunk boundaries are sampled rows. They use the full sort key, so even
rows that share a timestamp are split. A chunk's overlap starts ``depth`` sampled rows before its
boundary. Since the sample is a subset of the input, the overlap always contains the ``depth`` lookback
rows that the chunk needs: sampling affects only how work is distributed, never the result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.columns import (
    hash_to_unit_interval,
    floor_div,
    alias_columns,
    with_column_evaluated_once,
)
from trailmark.session import estimate_size_bytes

# Target minimum rows per chunk. Chunks grow beyond this to keep the chunk count bounded.
CHUNK_ROWS_SETTING = "spark.trailmark.timeline.pieceRows"
DEFAULT_CHUNK_ROWS = 20_000

WEIGHT_COLUMN = "row_weight"
LOOKBACK_FLAG_COLUMN = "recalled"
RECENT_ROWS_COLUMN = "recent_rows"
SLICE_COLUMN = "slice"
OWN_SLICE_COLUMN = "own_slice"

_CHUNKS_PER_PARTITION = 8
_MAX_CHUNKS = 16_384
# Samples per chunk: enough to balance chunk sizes, and scaled with depth to limit the overlap to about 10%.
_MIN_SAMPLES = 32
_SAMPLES_PER_DEPTH = 10
# Inputs smaller than this many bytes times the chunk row count hold at most a few chunks, even if highly compressed.
_BYTES_PER_ROW = 16
_SLICE_TO_OVERLAP_RATIO = 20
_BOUNDARY_ARRAY_COLUMNS = (
    "_start_times",
    "_start_ids",
    "_overlap_times",
    "_overlap_ids",
)

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class RateWindow:
    """A sliding window made up of a row's epoch-aligned bucket and the preceding buckets."""

    bucket_ms: int
    earlier_buckets: int


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and ordered by the integer columns ``time`` and ``tiebreak``, all non-null.

    Unless the input is small, lookback operations eagerly run a small Spark job to detect skewed keys.
    """

    keys: tuple[str, ...]
    time: str = "timestamp"
    tiebreak: str = "event_id"
    most_rows: int | None = None

    def of_at_most(self, max_rows: int) -> "Timeline":
        """Return a copy with a known row count upper bound, so that inputs too small to be skewed skip sampling."""
        return replace(self, most_rows=max_rows)

    def look_back(
        self,
        df: DataFrame,
        depth: int,
        transform: WindowTransform,
        rate_window: RateWindow | None = None,
    ) -> DataFrame:
        """Apply ``transform(df, window)``, whose values may depend on up to ``depth`` preceding rows.

        ``transform`` adds columns and must preserve its input columns. With a ``rate_window``, the result
        also has ``recent_rows``: the number of preceding rows in that window, not limited by ``depth``.
        Rows are weighted by ``row_weight`` if that column is present, as in the output of ``context``.
        """
        boundaries = _Cuts.choose(self, df, depth)
        chunked_df = (
            boundaries.overlapping(df)
            if boundaries
            else df.withColumn("_own", F.lit(True))
        )
        base_window = Window.partitionBy(
            *self.keys, *(["_piece"] if boundaries else [])
        )
        if rate_window is None:
            return _drop_overlap_rows(
                transform(chunked_df, base_window.orderBy(self.time, self.tiebreak))
            )

        # Both orderings start with the bucket, so they share one sort. The count is the difference of two
        # running totals, which avoids buffering regardless of how many rows are in the rate window.
        window = base_window.orderBy("_bucket", self.time, self.tiebreak)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        expired_window = base_window.orderBy("_bucket").rangeBetween(
            Window.unboundedPreceding, -rate_window.earlier_buckets - 1
        )
        bucketed_df = chunked_df.withColumns(
            {
                "_bucket": floor_div(self.time, rate_window.bucket_ms),
                "_count": F.when(F.col("_own"), _row_weight(df)),
            }
        )
        result_df = transform(
            bucketed_df.withColumn("_earlier", F.sum("_count").over(preceding_window)),
            window,
        )
        result_df = result_df.withColumn(
            RECENT_ROWS_COLUMN,
            F.zeroifnull("_earlier")
            - F.zeroifnull(F.sum("_count").over(expired_window)),
        )
        if boundaries:
            joined_df = result_df.join(
                boundaries.inherited_counts(df, rate_window),
                [*self.keys, "_piece", "_bucket"],
                "left",
            )
            total_count = F.col(RECENT_ROWS_COLUMN) + F.zeroifnull("_inherited")
            result_df = joined_df.withColumn(RECENT_ROWS_COLUMN, total_count).select(
                result_df.columns
            )
        return _drop_overlap_rows(result_df).drop("_bucket", "_count", "_earlier")

    def running_max(
        self, df: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Set ``output_column`` to the running maximum of ``value`` per key, with unbounded lookback.

        If the value's first field is the row's time, this acts as an as-of join. Each chunk of a skewed key
        is seeded with the maximum of all preceding chunks.
        """
        boundaries = _Cuts.choose(self, df, depth=0)
        partition_columns = [*self.keys, *(["_home"] if boundaries else [])]
        running_window = (
            Window.partitionBy(partition_columns)
            .orderBy(self.time, self.tiebreak)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        if boundaries is None:
            return df.withColumn(output_column, F.max(value).over(running_window))
        chunk_max_df = (
            boundaries.placed(df, "inner")
            .groupBy(partition_columns)
            .agg(F.max(value).alias("_inherited"))
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_home")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = F.broadcast(
            chunk_max_df.withColumn(
                "_inherited", F.max("_inherited").over(preceding_window)
            )
        )
        chunked_df = (
            boundaries.placed(df, "left")
            .join(carryover_df, partition_columns, "left")
            .select(*df.columns, "_home", "_inherited")
        )
        return chunked_df.withColumn(
            output_column, F.greatest(F.max(value).over(running_window), "_inherited")
        ).drop("_home", "_inherited")

    def with_piece(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a chunk index, non-decreasing within each key, that splits skewed keys into chunks of similar size."""
        boundaries = _Cuts.choose(self, df, depth=0)
        if boundaries is None:
            return df.withColumn(output_column, F.lit(0))
        return boundaries.placed(df, "left").select(
            *df.columns, F.col("_home").alias(output_column)
        )

    def latest(self, df: DataFrame, limit: int) -> DataFrame:
        """Return the latest ``limit`` rows per key. Spark also applies the limit before the shuffle."""
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc(self.time), F.desc(self.tiebreak)
        )
        ranked_df = df.withColumn("_age", F.row_number().over(newest_first))
        return ranked_df.filter(F.col("_age") <= limit).drop("_age")

    def context(
        self, df: DataFrame, depth: int, rate_window: RateWindow | None = None
    ) -> DataFrame:
        """Reduce ``df`` to the rows per key that later rows need as lookback context.

        These are the last ``depth`` rows. With a ``rate_window``, the first row of each recent bucket is
        also kept, with the bucket's total count in ``row_weight``.
        """
        latest_df = self.latest(df, depth)
        if rate_window is None:
            return latest_df
        order_columns = [self.time, self.tiebreak]
        fields = order_columns + [
            name
            for name in df.columns
            if name not in (*self.keys, *order_columns, WEIGHT_COLUMN)
        ]
        buckets_df = (
            df.groupBy(*self.keys, floor_div(self.time, rate_window.bucket_ms))
            .agg(
                F.min(F.struct(*fields)).alias("first"),
                F.sum(_row_weight(df)).alias(WEIGHT_COLUMN),
            )
            .select(*self.keys, "first.*", WEIGHT_COLUMN)
        )
        recent_buckets_df = self.latest(buckets_df, rate_window.earlier_buckets + 1)
        combined_df = recent_buckets_df.unionByName(
            latest_df.withColumn(WEIGHT_COLUMN, F.lit(0))
        )
        return combined_df.groupBy(*self.keys, *fields).agg(
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN)
        )

    def long_keys(self, df: DataFrame) -> DataFrame | None:
        """Return the skewed keys (too many rows for one task) as a broadcast DataFrame, or None if there are none."""
        skew_stats = None if _fits_in_one_chunk(self, df) else _Census.take(self, df)
        return skew_stats.long_keys if skew_stats else None


def union_with_lookback(context_df: DataFrame, df: DataFrame) -> DataFrame:
    """Union new rows with their lookback context, flagging the context rows in the ``recalled`` column."""
    new_df = df.withColumns(
        {LOOKBACK_FLAG_COLUMN: F.lit(False)}
        | ({WEIGHT_COLUMN: F.lit(1)} if WEIGHT_COLUMN in context_df.columns else {})
    )
    return new_df.unionByName(
        context_df.withColumn(LOOKBACK_FLAG_COLUMN, F.lit(True)),
        allowMissingColumns=True,
    )


def explode_time_slices(df: DataFrame, time_column: str, overlap_ms: int) -> DataFrame:
    """Replicate each row into every time ``slice`` within ``overlap_ms``; ``own_slice`` flags the one containing it.

    Given at most one row per key and millisecond, a window partitioned by key and slice has a bounded
    size and includes every row within ``overlap_ms`` of the slice's own rows.
    """
    slice_ms = _SLICE_TO_OVERLAP_RATIO * max(overlap_ms, 1)
    row_time = F.col(time_column)
    slices = F.sequence(
        floor_div(row_time - overlap_ms, slice_ms),
        floor_div(row_time + overlap_ms, slice_ms),
    )
    return df.withColumn(SLICE_COLUMN, F.explode(slices)).withColumn(
        OWN_SLICE_COLUMN, F.col(SLICE_COLUMN) == floor_div(row_time, slice_ms)
    )


def _get_min_chunk_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def _fits_in_one_chunk(timeline: Timeline, df: DataFrame) -> bool:
    if timeline.most_rows is not None:
        return timeline.most_rows < 2 * _get_min_chunk_rows(df)
    return estimate_size_bytes(df) <= _get_min_chunk_rows(df) * _BYTES_PER_ROW


def _drop_overlap_rows(chunked_df: DataFrame) -> DataFrame:
    return chunked_df.filter("_own").drop("_piece", "_own")


def _row_weight(df: DataFrame) -> Column:
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)


@dataclass(frozen=True)
class _Census:
    """Skew statistics: the keys larger than an average shuffle partition, and their chunk size and count."""

    long_keys: DataFrame
    piece_rows: int
    pieces: int

    @classmethod
    def take(cls, timeline: Timeline, df: DataFrame) -> "_Census | None":
        """Detect skew from a small sample. Skewed keys can't outnumber partitions, which bounds the rows collected."""
        spark = df.sparkSession
        min_rows = _get_min_chunk_rows(df)
        num_partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_CHUNKS
        )
        fraction = min(1.0, _MIN_SAMPLES / min_rows)
        observation = Observation()
        estimated_rows = (F.count("*") / fraction).alias("size")
        sample_df = (
            df.filter(hash_to_unit_interval(timeline.tiebreak) < fraction)
            .select(*timeline.keys)
            .observe(observation, estimated_rows)
        )
        key_sizes_df = (
            sample_df.groupBy(*timeline.keys)
            .agg(estimated_rows)
            .filter(F.col("size") >= 2 * min_rows)
        )
        largest_keys = (
            key_sizes_df.orderBy(F.desc("size")).limit(num_partitions).toArrow()
        )
        if not largest_keys:
            return None
        avg_partition_rows = observation.get["size"] / num_partitions
        skewed_sizes = [
            size
            for size in largest_keys["size"].to_pylist()
            if size > avg_partition_rows
        ]
        if not skewed_sizes:
            return None
        chunk_rows = int(
            max(
                min_rows,
                avg_partition_rows / _CHUNKS_PER_PARTITION,
                sum(skewed_sizes) / _MAX_CHUNKS,
            )
        )
        skewed_keys_df = spark.createDataFrame(
            largest_keys.slice(0, len(skewed_sizes))
        ).drop("size")
        return cls(
            F.broadcast(skewed_keys_df), chunk_rows, int(sum(skewed_sizes) / chunk_rows)
        )


@dataclass(frozen=True)
class _Cuts:
    """Chunk boundaries per skewed key.

    Sorted arrays hold the start time and ID of each chunk after the first, and those of its overlap.
    """

    timeline: Timeline
    points: DataFrame
    most: int

    @classmethod
    def choose(cls, timeline: Timeline, df: DataFrame, depth: int) -> "_Cuts | None":
        """Compute chunk boundaries, or None if no key is skewed. Skew detection shares the sample, so ``df`` is scanned once."""
        if _fits_in_one_chunk(timeline, df):
            return None
        max_samples = max(_MIN_SAMPLES, _SAMPLES_PER_DEPTH * depth)
        keys = list(timeline.keys)
        order_columns = [timeline.time, timeline.tiebreak]
        sample_df = df.filter(
            hash_to_unit_interval(timeline.tiebreak)
            < max_samples / _get_min_chunk_rows(df)
        ).select(*keys, *order_columns)
        try:
            skew_stats = _Census.take(timeline, sample_df.persist())
            if skew_stats is None:
                return None
            chunk_rows = max(skew_stats.piece_rows, depth + 1)
            samples_per_chunk = min(max_samples, chunk_rows)
            # Cap at twice the expected count. Dropping any further boundaries only makes some chunks larger.
            max_boundaries = 2 * skew_stats.pieces

            window = Window.partitionBy(keys).orderBy(order_columns)
            fields = [
                *map(F.col, order_columns),
                *[F.lag(name, depth).over(window) for name in order_columns],
            ]
            boundaries_df = (
                sample_df.filter(
                    hash_to_unit_interval(timeline.tiebreak)
                    < samples_per_chunk / chunk_rows
                )
                .join(skew_stats.long_keys, keys, "left_semi")
                .select(
                    *keys,
                    *alias_columns(dict(zip(_BOUNDARY_ARRAY_COLUMNS, fields))),
                    F.row_number().over(window).alias("rank"),
                )
                .filter(F.col("rank") % samples_per_chunk == 0)
                .limit(max_boundaries)
                .groupBy(keys)
                .agg(
                    F.sort_array(
                        F.collect_list(F.struct(*_BOUNDARY_ARRAY_COLUMNS))
                    ).alias("cuts")
                )
                .select(*keys, *[f"cuts.{name}" for name in _BOUNDARY_ARRAY_COLUMNS])
            )
            return cls(
                timeline,
                F.broadcast(df.sparkSession.createDataFrame(boundaries_df.toArrow())),
                max_boundaries,
            )
        finally:
            sample_df.unpersist()

    def overlapping(self, df: DataFrame) -> DataFrame:
        """Assign each row to its chunk (``_piece``), and copy overlap rows into the next chunk with ``_own`` false."""
        in_overlap_sql = _boundary_at_or_before_sql(
            "_overlap", "_home", self.timeline.time, self.timeline.tiebreak
        )
        chunk_index = F.explode(
            F.expr(f"sequence(_home, _home + if({in_overlap_sql}, 1, 0))")
        )
        exploded_df = self.placed(df, "left").select(
            *df.columns, "_home", chunk_index.alias("_piece")
        )
        return exploded_df.withColumn("_own", F.col("_piece") == F.col("_home")).drop(
            "_home"
        )

    def inherited_counts(self, df: DataFrame, rate_window: RateWindow) -> DataFrame:
        """For each chunk and bucket, count the rows of preceding chunks that fall in the bucket's rate window.

        Only buckets near a boundary are included, so the result has a few rows per chunk and can be broadcast.
        """
        keys = self.timeline.keys
        bucket = floor_div(self.timeline.time, rate_window.bucket_ms)
        is_near_boundary = bucket + rate_window.earlier_buckets >= floor_div(
            F.get("_start_times", "_home"), rate_window.bucket_ms
        )
        affected_buckets = F.sequence(
            F.col("_bucket"), F.col("_bucket") + rate_window.earlier_buckets
        )
        counts_df = (
            self.placed(df, "inner")
            .filter(is_near_boundary)
            .groupBy(*keys, "_home", bucket.alias("_bucket"))
            .agg(F.sum(_row_weight(df)).alias("rows"))
            .withColumn("_bucket", F.explode(affected_buckets))
        )
        running_total = F.sum("rows").over(
            Window.partitionBy(*keys, "_bucket").orderBy("_home")
        )
        carryover_df = counts_df.select(
            *keys,
            (F.col("_home") + 1).alias("_piece"),
            "_bucket",
            running_total.alias("_inherited"),
        )
        return F.broadcast(carryover_df.distinct())

    def placed(self, df: DataFrame, join_type: str) -> DataFrame:
        """Add each row's chunk index as ``_home``. A "left" join keeps all rows; "inner" keeps only skewed keys."""
        joined_df = df.join(self.points, list(self.timeline.keys), join_type)
        return self._search(
            joined_df, "_home", self.timeline.time, self.timeline.tiebreak
        )

    def _search(
        self, df: DataFrame, output_column: str, time_column: str, tiebreak_column: str
    ) -> DataFrame:
        """Add the number of boundaries at or before each row, using a binary search unrolled into one column per step."""
        df = df.withColumn(output_column, F.lit(0))
        for bit in reversed(range(self.most.bit_length())):
            boundary_reached_sql = _boundary_at_or_before_sql(
                "_start",
                f"{output_column} + {(1 << bit) - 1}",
                time_column,
                tiebreak_column,
            )
            df = with_column_evaluated_once(
                df,
                output_column,
                F.expr(f"{output_column} + if({boundary_reached_sql}, {1 << bit}, 0)"),
            )
        return df


def _boundary_at_or_before_sql(
    array_prefix: str, index: str, time_column: str, tiebreak_column: str
) -> str:
    """Build a SQL predicate testing whether the boundary at ``index`` is at or before the row; null if out of range."""
    boundary_time = f"get({array_prefix}_times, {index})"
    boundary_id = f"get({array_prefix}_ids, {index})"
    return f"{boundary_time} < {time_column} OR {boundary_time} = {time_column} AND {boundary_id} <= {tiebreak_column}"
