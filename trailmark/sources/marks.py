"""Flag rows of a wide staged table based on a few columns, without shuffling the remaining columns."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.joins import lookup_join
from trailmark.sources.scratch import staged

SELECTED_COLUMN = "_chosen"

_BLOCK_KEYS = ["_file", "_block"]


@contextmanager
def marked(
    stored: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield a ``staged`` table with ``SELECTED_COLUMN`` set to true for the rows that ``choose`` returns.

    ``choose`` must preserve its input columns, but column pruning means only those it uses are shuffled.
    The selection is encoded as a bitmap with one bit per row, small enough to broadcast for tens of
    millions of rows.
    """
    indexed_df = stored.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )
    block_index = F.expr("_row >> 6")
    bit_mask = F.expr("1L << int(_row & 63)")
    bitmap_df = (
        choose(indexed_df)
        .withColumn("_block", block_index)
        .groupBy(_BLOCK_KEYS)
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    with staged(bitmap_df) as staged_bitmap_df:
        joined_df = lookup_join(
            indexed_df.withColumn("_block", block_index),
            staged_bitmap_df,
            _BLOCK_KEYS,
            "left",
        )
        yield joined_df.select(
            *stored.columns,
            (F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0).alias(SELECTED_COLUMN)
        )
