"""Mix data sources into a single training order, with weights that vary over the course of training.

A source's schedule gives its weight at equally spaced points from the start of training to the end,
with linear interpolation in between. The schedule's integral determines the source's share of the
token budget, and its cumulative integral (the demand curve) gives the number of tokens required from
the source up to any point. Each source's documents are shuffled into an order that repeats every
epoch, and each document is placed where cumulative demand reaches its token offset.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.columns import hash_to_unit_interval
from trailmark.llm.frames import (
    WORD_PATTERN,
    null_safe_key,
    text_or_empty,
    join_lookup_table,
)
from trailmark.operators.joins import lookup_join
from trailmark.sources.scratch import materialize

MAX_SOURCES = 100_000

Schedules = Mapping[str | None, Sequence[float]]


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add the word count of ``text`` as ``size``. Null text counts as 0."""
    return docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> Schedules:
    """Assign schedules to sources round-robin, with sources sorted by code point and nulls last."""
    sources = [
        row[0]
        for row in docs.select(F.col("source").cast("string"))
        .distinct()
        .take(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle(schedules),
        )
    )


def allocate_capped_budget(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate a budget in proportion to ``weights``, redistributing any excess until no cap is exceeded."""
    allocations = np.zeros(len(weights))
    is_capped = np.zeros(len(weights), bool)
    while (uncapped_weight := weights[~is_capped].sum()) > 0:
        allocations[~is_capped] = (
            (budget - caps[is_capped].sum()) * weights[~is_capped] / uncapped_weight
        )
        if not (over_cap := allocations > caps).any():
            break
        allocations[over_cap], is_capped = caps[over_cap], is_capped | over_cap
    return allocations


def _build_demand_curves(
    spark: SparkSession,
    schedules: Schedules,
    size_by_source: Mapping,
    budget: float,
    max_epochs: float,
) -> tuple[DataFrame, Column]:
    """Return the size, target and demand ``curve`` of each scheduled source, and the total curve of all sources.

    For each segment between two schedule points, a curve stores the cumulative tokens ``before`` the
    segment, the ``rate`` at its start and the change in rate across it (``rise``).
    """
    lengths = {len(schedule) for schedule in schedules.values()}
    if (
        len(lengths) > 1
        or min(lengths, default=2) < 2
        or any(min(weights) < 0 for weights in schedules.values())
    ):
        raise ValueError(
            "all schedules must have the same number of weights, at least two, and none negative"
        )
    weights = np.array(list(schedules.values()), float).reshape(
        len(schedules), max(lengths, default=2)
    )
    areas = (weights[:, :-1] + weights[:, 1:]) / 2
    integrals = areas.sum(axis=1)
    source_sizes = np.array(
        [size_by_source.get(source, 0) for source in schedules], np.int64
    )
    targets = allocate_capped_budget(
        budget * source_sizes.sum(), integrals, max_epochs * source_sizes.astype(float)
    )

    scale = np.divide(
        targets, integrals, out=np.zeros(len(targets)), where=integrals > 0
    )[:, None]
    curve_fields = {
        "before": np.cumsum(areas, axis=1) - areas,
        "rate": weights[:, :-1],
        "rise": np.diff(weights),
    }
    curve_fields = {name: scale * values for name, values in curve_fields.items()}
    curve_arrays = [
        pa.array(values.tolist(), pa.list_(pa.float64()))
        for values in curve_fields.values()
    ]
    columns = {
        "source": pa.array(list(schedules), pa.string()),
        "source_size": source_sizes,
        "target": targets,
        "curve": pa.StructArray.from_arrays(curve_arrays, list(curve_fields)),
    }
    total_curve = F.struct(
        *[
            F.lit(values.sum(axis=0).tolist()).alias(name)
            for name, values in curve_fields.items()
        ]
    )
    return spark.createDataFrame(pa.table(columns)), total_curve


def _global_token_position(
    tokens: Column, curve: Column, total_curve: Column
) -> Column:
    """Return the total tokens consumed from all sources when this source's demand reaches ``tokens``."""
    segment = F.size(F.filter(curve["before"], lambda before: before < tokens)) - 1
    remaining = tokens - curve["before"][segment]
    rate = curve["rate"][segment]
    slope = curve["rise"][segment]
    # Solve rate * x + slope * x^2 / 2 = remaining, using the form that stays valid when the slope is zero.
    root = F.try_divide(
        2 * remaining,
        rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))),
    )
    fraction = F.least(root, F.lit(1.0))
    return (
        total_curve["before"][segment]
        + (total_curve["rate"][segment] + total_curve["rise"][segment] * fraction / 2)
        * fraction
    )


def _with_unique_sort_keys(colliding_rows: DataFrame) -> DataFrame:
    """Rehash each row's sort key (``ticket``) from all its columns and its row number among identical rows.

    Identical rows are numbered within each input partition, offset by the counts of earlier partitions, so
    they are never shuffled into a single task. Which duplicate gets which number does not affect the result.
    """
    partition_keys = {
        "content": F.xxhash64("ticket", F.to_json("doc")),
        "task": F.spark_partition_id(),
    }
    keyed_rows = materialize(colliding_rows.withColumns(partition_keys))
    preceding_count = F.sum("count").over(
        Window.partitionBy("content").orderBy("task")
    ) - F.col("count")
    offsets = materialize(
        keyed_rows.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, preceding_count.alias("earlier"))
    )
    row_number = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("ticket")
    )
    rows_with_offsets = lookup_join(keyed_rows, offsets, list(partition_keys))
    return rows_with_offsets.withColumn(
        "ticket", hash_to_unit_interval("content", row_number)
    ).select(colliding_rows.columns)


def _assign_sort_keys(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each ``doc`` with its ``source``, ``size`` and sort key (``ticket``), and the same without ``doc``.

    Rows with the same id and size would share a sort key and end up adjacent, so their keys are rehashed.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("source"),
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        hash_to_unit_interval(F.lit(seed), "doc_id", F.col("size").cast("long")).alias(
            "ticket"
        ),
    )
    key_counts = materialize(keyed_docs.groupBy("source", "size", "ticket").count())
    if key_counts.filter("count > 1").isEmpty():
        return keyed_docs, key_counts.drop("count")
    duplicate_keys = materialize(
        key_counts.filter("count > 1").select("ticket").distinct()
    )
    rehashed_docs = _with_unique_sort_keys(
        lookup_join(keyed_docs, duplicate_keys, ["ticket"], "left_semi")
    )
    return (
        lookup_join(keyed_docs, duplicate_keys, ["ticket"], "left_anti").unionByName(
            rehashed_docs
        ),
        lookup_join(
            key_counts.drop("count"), duplicate_keys, ["ticket"], "left_anti"
        ).unionByName(rehashed_docs.drop("doc")),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add to each document its ``source_size``, its source's ``target``, its ``draws`` and the tokens ``taken``.

    The input needs ``doc_id``, ``source`` and a ``size`` in tokens or words. The scheduled sources share
    ``budget`` times their total size, and no source is read more than ``max_epochs`` times. Each draw has
    an ``epoch``, a ``position`` in tokens from the start of training, and the tokens ``taken``. A draw takes
    the whole document, except for each source's last draw, which is truncated at the target.

    Null is a valid source. Documents with a null or zero size, or from a source without a schedule, are
    never drawn; the latter have a null ``source_size`` and ``target``. Duplicate rows are treated as separate
    documents, each with its own position in the shuffled order. The result depends on the seed but not on
    the partitioning. Cumulative sums are computed per bucket (``lane``), so neither a large source nor a
    heavily duplicated row ends up in a single task.
    """
    spark = docs.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed_docs, sort_keys = (
        df.withColumn("lane", F.floor(F.col("ticket") * num_buckets))
        for df in _assign_sort_keys(docs, seed)
    )

    bucket_sizes = materialize(
        sort_keys.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    )
    scheduled_sources = spark.createDataFrame(
        pa.table({"name": pa.array(list(schedules), pa.string())})
    )
    source_sizes = (
        bucket_sizes.join(F.broadcast(scheduled_sources), F.expr("source <=> name"))
        .groupBy("source")
        .sum("size")
    )
    curves, total_curve = _build_demand_curves(
        spark, schedules, dict(source_sizes.collect()), budget, max_epochs
    )

    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("lane")
    ) - F.col("size")
    bucket_offsets = materialize(
        bucket_sizes.select(
            null_safe_key("source", "lane").alias("key"),
            preceding_size.alias("lane_start"),
        )
    )
    bucket_window = Window.partitionBy("source", "lane").orderBy(
        "ticket", "doc.doc_id", "size"
    )
    doc_offset = (
        F.col("lane_start")
        + F.sum("size").over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size")
    )
    docs_with_offsets = join_lookup_table(
        keyed_docs, null_safe_key("source", "lane"), bucket_offsets
    ).withColumn("start", doc_offset)
    docs_with_offsets = docs_with_offsets.join(
        F.broadcast(curves.withColumnRenamed("source", "name")),
        F.expr("source <=> name"),
        "left",
    )

    def build_draw(epoch: Column) -> Column:
        draw_offset = epoch * F.col("source_size") + F.col("start")
        taken = F.least(
            F.col("size"), F.zeroifnull(F.round("target").cast("long") - draw_offset)
        )
        position = F.when(
            taken > 0,
            _global_token_position(
                draw_offset + taken / 2, F.col("curve"), total_curve
            ),
        )
        return F.struct(
            epoch.alias("epoch"), position.alias("position"), taken.alias("taken")
        )

    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs), 1) - 1))
    curriculum = docs_with_offsets.withColumn(
        "draws",
        F.filter(F.transform(epochs, build_draw), lambda draw: draw["taken"] > 0),
    )
    total_taken = F.aggregate(
        "draws.taken", F.lit(0).cast("long"), lambda acc, taken: acc + taken
    )
    added_cols = ("source_size", "target", "draws", "taken")
    passthrough_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return curriculum.withColumn("taken", total_taken).select(
        *passthrough_cols, *added_cols
    )


def build_training_order(curriculum: DataFrame) -> DataFrame:
    """Explode a curriculum into one row per draw, with ``epoch``, ``position`` and ``taken``, sorted by position.

    The sort uses range partitioning, so files written from the result are in training order.
    Ties are broken by source, id and epoch.
    """
    exploded = curriculum.withColumn("draws", F.explode("draws"))
    flattened = exploded.withColumns(
        {name: F.col("draws")[name] for name in ("epoch", "position", "taken")}
    )
    return flattened.drop("draws").orderBy("position", "source", "doc_id", "epoch")
