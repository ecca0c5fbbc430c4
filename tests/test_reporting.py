"""Tests for time series, top-N rankings and approximate aggregates."""

import bisect
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import column, make_df
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from trailmark.functions.clock import DAY_MS, Interval, epoch_ms
from trailmark.jobs.active_users import ActiveUserSketches
from trailmark.operators import dashboard, sketches
from trailmark.operators.events import location_events, suspicious_activities
from trailmark.operators.reporting import Measure, build_timeseries, top_n
from trailmark.plans import dashboard as dashboard_plans
from trailmark.plans import dashboard_sql, players, players_sql
from trailmark.schemas import GAME_EVENTS, LONG, STRING, build_struct

ROW_SCHEMA = build_struct(timestamp=LONG, user_id=STRING, platform=STRING)


def midnight_epoch_ms(month: int, day: int) -> int:
    return epoch_ms(datetime(2024, month, day))


@pytest.mark.parametrize(
    ("granularity", "buckets"),
    [
        (
            "week",
            {
                midnight_epoch_ms(3, 25): 1,
                midnight_epoch_ms(4, 1): 0,
                midnight_epoch_ms(4, 8): 0,
            },
        ),
        ("month", {midnight_epoch_ms(3, 1): 1, midnight_epoch_ms(4, 1): 0}),
        ("all", {midnight_epoch_ms(3, 30): 1}),
    ],
)
def test_timeseries_includes_all_buckets_overlapping_interval(
    spark, granularity, buckets
):
    interval = Interval(midnight_epoch_ms(3, 30), midnight_epoch_ms(4, 8) + 1)
    df = make_df(
        spark,
        ROW_SCHEMA,
        [
            (midnight_epoch_ms(3, 30) - 1, "early"),
            (midnight_epoch_ms(3, 31), "ann"),
            (midnight_epoch_ms(4, 8) + 1, "late"),
        ],
    )
    assert_same_rows(
        build_timeseries(df, interval, [granularity]).select("bucket_ms", "events"),
        buckets.items(),
    )


def test_gap_filled_bucket_has_zero_counts_when_measure_column_is_a_dimension(spark):
    measures = {
        "users": Measure("unique", "user_id"),
        "about": Measure("approx_unique", "user_id"),
        "last": Measure("max"),
    }
    series = build_timeseries(
        make_df(spark, ROW_SCHEMA, [(5, "")]),
        Interval(0, 120_000),
        ["minute"],
        measures,
        ["user_id"],
    )
    assert_same_rows(
        series, [("minute", 0, "", 1, 1, 5), ("minute", 60_000, "", 0, 0, None)]
    )


def test_rejects_unknown_granularity_and_measure(spark):
    with pytest.raises(ValueError, match="granularity"):
        build_timeseries(make_df(spark, ROW_SCHEMA), Interval(0, 1), ["fortnight"])
    with pytest.raises(ValueError, match="measure"):
        Measure("median")


def test_top_n_breaks_ties_by_value_with_nulls_last(spark):
    df = make_df(
        spark,
        ROW_SCHEMA,
        [(0, "ann", platform) for platform in ("b", None, "B", "z", "z")],
    )
    assert column(
        top_n(df, "platform", "events", limit=3), "platform", order="rank"
    ) == ["z", "B", "b"]


def test_panels_return_zeros_for_empty_input(spark):
    events = make_df(spark, GAME_EVENTS)
    interval = Interval(0, DAY_MS)
    locations = location_events(events)
    reports = suspicious_activities(events)
    assert_same_rows(
        dashboard.overview_metrics(locations, reports, interval), [(0, 0, 0, 0.0, 0.0)]
    )
    assert_same_rows(
        dashboard.user_activity(locations, interval, "day"), [(0, 0, 0, 0, 0.0)]
    )
    assert_same_rows(
        dashboard.fraud_timeline(reports, interval, "day"), [(0, 0, 0, None, 0.0)]
    )


def test_sketches_are_exact_at_low_cardinality(spark, data_dir, rough_dir):
    for input_dir in (data_dir, rough_dir):
        assert_matches_sql(
            dashboard_plans.approx_unique_users(spark, input_dir),
            dashboard_sql.EXACT_UNIQUE_USERS,
            input_dir,
        )
        assert_matches_sql(
            dashboard_plans.rolling_active_users(spark, input_dir),
            dashboard_sql.EXACT_ROLLING_USERS,
            input_dir,
        )


def many_users(spark):
    """Generate ten days of events with 100,000 users per day, half of them new each day."""
    day = F.expr("id div 100000")
    user_id = F.col("id") % 100_000 + day * 50_000
    return spark.range(1_000_000).select(
        (day * DAY_MS).alias("timestamp"),
        user_id.cast("string").alias("user_id"),
        F.lit("ios").alias("platform"),
    )


def test_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    estimates = sketches.approx_unique_users(many_users(spark)).drop("events").collect()
    for row in estimates:
        assert row["unique_users"] == pytest.approx(
            550_000 if row["scope"] == "all" else 100_000, rel=0.03
        )
    duplicated_df = many_users(spark).union(many_users(spark)).repartition(3)
    assert_same_rows(
        sketches.approx_unique_users(duplicated_df).drop("events"), estimates
    )


def test_rolling_windows_merge_daily_sketches_from_separate_runs(spark, tmp_path):
    sketch_store = ActiveUserSketches(spark, str(tmp_path / "days"))
    sketch_store.summarise(many_users(spark).filter(F.col("timestamp") < 6 * DAY_MS))
    sketch_store.summarise(many_users(spark).filter(F.col("timestamp") >= 5 * DAY_MS))
    assert (
        sketch_store.read().agg(F.max(F.length("users"))).first()[0] <= 128 * 1024 + 64
    )
    assert set(column(sketch_store.rolling(), "events")) == {100_000}
    last_day = sketch_store.rolling().filter("date = '1970-01-10'").first()
    assert last_day[2:] == pytest.approx((100_000, 400_000, 550_000), rel=0.03)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    sorted_values = {
        row[:2]: row[2]
        for row in connect_duckdb(input_dir)
        .sql(players_sql.SORTED_MOVEMENT_VALUES)
        .fetchall()
    }
    rows = players.movement_quantiles(spark, input_dir).collect()
    assert {row[:2] for row in rows} == set(sorted_values)
    for row in rows:
        values = sorted_values[row[:2]]
        assert row["observations"] == len(values)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            tolerance = len(values) / 500 + 1
            min_rank = bisect.bisect_left(values, value * (1 - 1e-9)) + 1
            max_rank = bisect.bisect_right(values, value * (1 + 1e-9))
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile * len(values) / 100
                <= max_rank + tolerance
            )
