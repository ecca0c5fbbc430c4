"""Global top-N ranking without sorting the full dataset in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_rows(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return the top ``limit`` rows with a ``rank`` column. Each task keeps only its local top rows,
    so the unpartitioned window processes at most ``limit`` rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )
