"""High-cardinality aggregations using bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import utc_date
from trailmark.functions.columns import ColumnOrName, all_not_null
from trailmark.functions.geo import TILE_COLUMNS
from trailmark.operators.movement import BY_PHONE, compute_movement_steps
from trailmark.operators.phone_rules import PhoneRules
from trailmark.operators.ranking import rank_top_rows
from trailmark.schemas import BINARY, DATE, LONG, build_struct

# A theta sketch keeps the 2**14 smallest hashes: exact up to that many users, within about 0.8%
# beyond, and 128 KB at most. Its estimate depends only on the set of users, not on their order.
SKETCH_BITS = 14

DAY_SUMMARY_SCHEMA = build_struct(events=LONG, users=BINARY, date=DATE)
ROLLING_RANGES = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

PERCENTILES = (50, 90, 99)
_RANK_ACCURACY = 10_000


def build_sketch(column: str) -> Column:
    """Build a theta sketch of distinct non-null values. They are hashed first because the sketch ignores ``""``."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def merge_sketches(sketch: ColumnOrName) -> Column:
    return F.theta_union_agg(sketch, SKETCH_BITS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    return F.theta_sketch_estimate(sketch)


def build_day_summaries(locations: DataFrame, *dimensions: str) -> DataFrame:
    """Compute an exact ``events`` count and a ``users`` sketch, grouped by UTC day and ``dimensions``."""
    valid_df = locations.filter(all_not_null("user_id", "timestamp"))
    grouped = valid_df.groupBy(utc_date("timestamp").alias("date"), *dimensions)
    return grouped.agg(
        F.count("*").alias("events"), build_sketch("user_id").alias("users")
    )


def approx_unique_users(locations: DataFrame) -> DataFrame:
    """Estimate distinct users per day and platform, then merge those sketches for daily and overall totals."""
    scope = F.lit(["day_platform", "day", "all"])[
        F.grouping("date") + F.grouping("platform")
    ]
    totals_df = (
        build_day_summaries(locations, "platform")
        .rollup("date", "platform")
        .agg(
            scope.alias("scope"),
            F.sum("events").alias("events"),
            estimate_distinct_count(merge_sketches("users")).alias("unique_users"),
        )
    )
    return totals_df.select(
        "scope", F.col("date").cast("string"), "platform", "events", "unique_users"
    )


def rolling_active_users(
    summaries: DataFrame, window_days: Mapping[str, int] = ROLLING_RANGES
) -> DataFrame:
    """Estimate distinct users over the rolling windows ending on each day in ``summaries``."""
    exploded_df = summaries.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
    )
    age = F.col("age")
    totals_df = exploded_df.groupBy(
        F.date_add("date", age).cast("string").alias("date")
    ).agg(
        F.sum(F.when(age == 0, F.col("events"))).alias("events"),
        *[
            estimate_distinct_count(
                merge_sketches(F.when(age < days, F.col("users")))
            ).alias(name)
            for name, days in window_days.items()
        ],
    )
    return totals_df.filter(F.isnotnull("events"))


def top_tiles(locations: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequently claimed tiles worldwide.

    Counts are exact. Partial aggregation is distributed across the cluster, whereas sufficiently
    precise frequency sketches would all have to be merged in a single task.
    """
    counts_df = (
        locations.select(*TILE_COLUMNS)
        .groupBy(*TILE_COLUMNS)
        .agg(F.count("*").alias("events"))
        .filter(all_not_null(*TILE_COLUMNS))
    )
    return rank_top_rows(
        counts_df,
        limit,
        F.desc("events"),
        F.asc("tile_z"),
        F.asc("tile_x"),
        F.asc("tile_y"),
    )


def movement_quantiles(fixes: DataFrame, rules: PhoneRules = PhoneRules()) -> DataFrame:
    """Compute approximate GPS accuracy and speed percentiles per platform, for tuning fraud thresholds."""
    measures = F.create_map(
        F.lit("accuracy"),
        F.when(F.col("accuracy") > 0, F.col("accuracy")),
        F.lit("speed_kmh"),
        F.when(
            F.col("time_diff_seconds") > rules.min_speed_seconds, F.col("speed_kmh")
        ),
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], _RANK_ACCURACY
    )
    return (
        compute_movement_steps(fixes, BY_PHONE)
        .select("platform", F.explode(measures).alias("measure", "value"))
        .filter(F.isnotnull("value"))
        .groupBy("platform", "measure")
        .agg(
            F.count("*").alias("observations"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )
