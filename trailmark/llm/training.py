"""Deterministic, bounded-size sampling of labelled training examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import hash_to_unit_interval
from trailmark.llm.frames import text_or_empty

MAX_CLASSES = 1000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping other values and documents with conflicting labels."""
    parsed = labels.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.col(column).try_cast("int").alias("label")
    )
    grouped = parsed.filter("label IN (0, 1)").groupBy("doc_id")
    return (
        grouped.agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .filter("label = most")
        .drop("most")
    )


def count_rows_by_label(labelled: DataFrame) -> dict:
    """Return the row count for each ``label``, sorted by label."""
    label_counts = labelled.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    return dict(sorted(map(tuple, label_counts)))


def balanced_sample(labelled: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """Sample at most ``size`` distinct (key, ``label``) pairs, roughly balanced across labels with enough rows.

    Taking any number of the lowest-``priority`` rows also gives a balanced sample. Rows are filtered before
    sorting, so the size of the sort doesn't grow with the input. Duplicate rows don't affect the result.
    """
    label_counts = count_rows_by_label(labelled.select(key, "label").distinct())
    if not label_counts:
        return labelled.select(key, "label", F.lit(0.0).alias("priority"))
    class_size = F.create_map(
        *[F.lit(item) for entry in label_counts.items() for item in entry]
    )[F.col("label")]
    ranked = labelled.select(
        key, "label", (hash_to_unit_interval(key) * class_size).alias("priority")
    )
    return (
        ranked.filter(F.col("priority") < 2 * size)
        .distinct()
        .orderBy("priority", key, "label")
        .limit(size)
    )


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by content hash and repartition to the default parallelism.

    Duplicate rows don't affect the result.
    """
    keyed = rows.select(
        F.xxhash64(*rows.columns).alias("key"), F.struct("*").alias("row")
    )
    distinct_count = keyed.select("key").distinct().count()
    candidates = keyed.filter(
        hash_to_unit_interval("key") * distinct_count < 2 * size
    ).dropDuplicates(["key"])
    sample = candidates.orderBy("key").limit(size).select("row.*")
    return sample.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def join_document_text(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample by ``doc_id`` and repartition to the default parallelism."""
    joined = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))
    return deduplicated.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)
