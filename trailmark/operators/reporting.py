"""Generic time series and top-N queries used by all dashboard panels."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    Interval,
    day_start_ms,
    period_start,
    utc_date,
)
from trailmark.functions.columns import all_of, alias_columns
from trailmark.operators.ranking import rank_top_rows
from trailmark.operators.sketches import estimate_distinct_count, build_sketch

WEEK_MS = 7 * DAY_MS

_FIXED_WIDTHS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
GRANULARITIES = (*_FIXED_WIDTHS, "week", "month", "all")

_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "count": F.count,
    "unique": F.count_distinct,
    "approx_unique": lambda column: estimate_distinct_count(build_sketch(column)),
    "sum": lambda column: F.zeroifnull(F.sum(column)),
    "max": F.max,
}


@dataclass(frozen=True)
class Measure:
    """An aggregation over a column. All kinds ignore nulls, and all except ``max`` return 0 if there are no values."""

    kind: str
    column: str = "timestamp"

    def __post_init__(self) -> None:
        if self.kind not in _AGGREGATES:
            raise ValueError(
                f"unknown kind of measure {self.kind!r}; use one of {sorted(_AGGREGATES)}"
            )


EVENTS = Measure("count")
USERS = Measure("unique", "user_id")
DEFAULT_MEASURES = {"events": EVENTS, "unique_users": USERS}

Measures = Mapping[str, Measure]


def build_aggregations(measures: Measures) -> list[Column]:
    return alias_columns(
        {
            name: _AGGREGATES[measure.kind](measure.column)
            for name, measure in measures.items()
        }
    )


def filter_events(
    events: DataFrame,
    interval: Interval,
    equal_to: Mapping[str, object] | None = None,
    at_least: Mapping[str, float] | None = None,
) -> DataFrame:
    """Filter events by time interval, exact column values and inclusive lower bounds."""
    conditions = [
        interval.holds(),
        *[F.col(name) == value for name, value in (equal_to or {}).items()],
        *[F.col(name) >= bound for name, bound in (at_least or {}).items()],
    ]
    return events.filter(all_of(conditions))


def bucket_start(granularity: str, epoch_ms: Column, interval: Interval) -> Column:
    """Truncate ``epoch_ms`` to its UTC bucket. Weeks start on Monday, and "all" starts at the interval start."""
    if granularity in _FIXED_WIDTHS:
        return period_start(epoch_ms, _FIXED_WIDTHS[granularity])
    if granularity in ("week", "month"):
        return day_start_ms(F.trunc(utc_date(epoch_ms), granularity))
    if granularity == "all":
        return F.lit(interval.start_ms).cast("long")
    raise ValueError(f"unknown granularity {granularity!r}; use one of {GRANULARITIES}")


def _all_bucket_starts(granularity: str, interval: Interval) -> Column:
    first_bucket, last_bucket = (
        bucket_start(granularity, F.lit(ms).cast("long"), interval)
        for ms in (interval.start_ms, interval.end_ms - 1)
    )
    if granularity == "month":
        months = F.sequence(
            utc_date(first_bucket), utc_date(last_bucket), F.expr("INTERVAL 1 MONTH")
        )
        return F.transform(months, lambda month: day_start_ms(month))
    return F.sequence(
        first_bucket, last_bucket, F.lit(_FIXED_WIDTHS.get(granularity, WEEK_MS))
    )


def build_timeseries(
    events: DataFrame,
    interval: Interval,
    granularities: Sequence[str] = ("hour",),
    measures: Measures = DEFAULT_MEASURES,
    dimensions: Sequence[str] = (),
    fill_gaps: bool = True,
) -> DataFrame:
    """Aggregate the measures over the interval by ``granularity``, ``bucket_ms`` (UTC) and dimensions.

    With ``fill_gaps``, every bucket that overlaps the interval has a row for each observed combination
    of dimension values. Gaps are filled by unioning one null placeholder row per group, which all
    measures ignore, so no join is needed.
    """
    columns = dict.fromkeys(
        ["timestamp", *dimensions, *[measure.column for measure in measures.values()]]
    )
    filtered = filter_events(events, interval).select(*columns)
    group_keys = {
        f"_dimension_{index}": F.col(name) for index, name in enumerate(dimensions)
    }
    granularity_names = F.lit(list(granularities))
    bucket_starts = F.array(
        *[bucket_start(name, F.col("timestamp"), interval) for name in granularities]
    )
    bucketed = filtered.select(
        "*",
        *alias_columns(group_keys),
        F.posexplode(bucket_starts).alias("_level", "bucket_ms"),
    )
    if fill_gaps:
        groups = (
            filtered.select(alias_columns(group_keys)).distinct()
            if group_keys
            else events.sparkSession.range(1).select()
        )
        time_spine = F.array(
            *[_all_bucket_starts(name, interval) for name in granularities]
        )
        placeholders = groups.select(
            "*", F.posexplode(time_spine).alias("_level", "bucket_ms")
        )
        bucketed = bucketed.unionByName(
            placeholders.withColumn("bucket_ms", F.explode("bucket_ms")),
            allowMissingColumns=True,
        )
    return (
        bucketed.groupBy("_level", "bucket_ms", *group_keys)
        .agg(*build_aggregations(measures))
        .withColumn("_level", granularity_names[F.col("_level")])
        .toDF("granularity", "bucket_ms", *dimensions, *measures)
    )


def top_n(
    events: DataFrame,
    dimension: str,
    metric: str,
    limit: int = 10,
    measures: Measures = DEFAULT_MEASURES,
) -> DataFrame:
    """Return the top ``limit`` values of a dimension by ``metric``. Ties are broken by value, nulls last."""
    aggregated = events.groupBy(dimension).agg(*build_aggregations(measures))
    return rank_top_rows(aggregated, limit, F.desc(metric), F.asc_nulls_last(dimension))


def top_n_by_dimension(
    events: DataFrame,
    dimensions: Sequence[str],
    limit: int = 10,
    measures: Measures = DEFAULT_MEASURES,
) -> DataFrame:
    """Compute ``top_n`` for every combination of string dimension and measure in a single scan.

    Spark applies the limit within each task before shuffling rows for the final ranking.
    """
    dimension_values = F.map_from_arrays(F.lit(list(dimensions)), F.array(*dimensions))
    grouped = events.select(
        "*", F.explode(dimension_values).alias("dimension", "value")
    ).groupBy("dimension", "value")
    metric_values = F.map_from_arrays(F.lit(list(measures)), F.array(*measures))
    rank_window = Window.partitionBy("dimension", "metric").orderBy(
        F.desc("_score"), F.asc_nulls_last("value")
    )
    return (
        grouped.agg(*build_aggregations(measures))
        .select("*", F.explode(metric_values).alias("metric", "_score"))
        .select(
            "dimension",
            "metric",
            F.row_number().over(rank_window).alias("rank"),
            "value",
            *measures,
        )
        .filter(F.col("rank") <= limit)
    )
