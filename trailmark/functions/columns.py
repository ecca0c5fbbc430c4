"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree so that it scales to thousands of them."""
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where none of the columns is null."""
    return all_of(F.isnotnull(column) for column in columns)


def fill_null(column: ColumnOrName, default: object) -> Column:
    return F.coalesce(column, F.lit(default))


def floor_div(column: ColumnOrName, divisor: int) -> Column:
    """Divide and round toward negative infinity. The result is exact for every 64-bit value."""
    divisor_col = F.lit(divisor)
    return F.call_function(
        "div", as_column(column) - F.pmod(column, divisor_col), divisor_col
    )


def lane(num_buckets: int | Column, *columns: ColumnOrName) -> Column:
    """Hash the columns evenly into a bucket in ``[0, num_buckets)``. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def hash_to_unit_interval(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream transformations.

    Predicate pushdown inlines a projected expression into every filter that references it. The optimizer
    does not inline through a generator, so a single-element ``explode`` avoids repeating, say, a JSON parse.
    """
    return df.withColumn(name, F.explode_outer(F.array(expression)))
