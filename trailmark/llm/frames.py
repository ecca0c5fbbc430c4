"""Shared Spark helpers for the operators: applying Arrow kernels to text, row keys and lookup joins."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trailmark.functions.columns import (
    ColumnOrName,
    as_column,
    with_column_evaluated_once,
)
from trailmark.llm.arrays import slices
from trailmark.operators.joins import lookup_join

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's default Arrow batch limit is 64 MB, and each task holds several copies of a batch in memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8 << 20

TextKernel = Callable[[pa.Array], Sequence]


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a compact join key built from ``doc_id`` and ``text``. It is non-null even if either is null."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is evaluated once, regardless of downstream use."""
    temp_name = unique_column_name(df, "_fields")
    df = with_column_evaluated_once(df, temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def make_elementwise_kernel(func: Callable[[str], object]) -> TextKernel:
    """Return a kernel that computes a single column by applying ``func`` to each text."""
    return lambda texts: [list(map(func, texts.to_pylist()))]


def with_text_fields(
    df: DataFrame,
    kernel: TextKernel,
    schema_ddl: str,
    text: ColumnOrName = "text",
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, computed by applying ``kernel`` to arrays of texts.

    Only the text column is sent to Python, where the kernel receives about ``slice_bytes`` per call. Nulls
    are replaced with empty strings, and invalid UTF-8 bytes with U+FFFD. If the session has no Arrow batch
    size limit configured, it is set to ``DEFAULT_BATCH_BYTES``.
    """
    conf = df.sparkSession.conf
    conf.set(
        BATCH_BYTES_CONFIG_KEY,
        conf.get(BATCH_BYTES_CONFIG_KEY, None) or DEFAULT_BATCH_BYTES,
    )
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slices(batch, slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(kernel(texts), arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return with_struct_fields(
        df, F.arrow_udf(apply_kernel, schema)(F.make_valid_utf8(text_or_empty(text)))
    )


def join_lookup_table(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to the materialized ``lookup_df`` on ``key == lookup_df.key`` and add its other columns.

    The input columns are packed into a struct during the join to avoid name collisions with the lookup table.
    """
    joined = lookup_join(
        df.select(key.alias("key"), F.struct("*").alias("row")), lookup_df, ["key"], how
    )
    lookup_cols = [name for name in joined.columns if name not in ("key", "row")]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in lookup_cols
    ]
    return joined.select(*passthrough_cols, *lookup_cols)


def null_safe_key(*columns: ColumnOrName) -> Column:
    """Combine the columns into a single join key in which nulls compare equal."""
    return F.to_json(F.array(*[as_column(column).cast("string") for column in columns]))
