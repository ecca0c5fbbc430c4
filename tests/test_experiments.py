from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import column, make_df
from tests.compare import assert_same_rows
from trailmark.operators import experiments
from trailmark.operators.experiment_stats import compute_experiment_lift
from trailmark.schemas import CONVERSION_CALLS, DEVICES, EXPERIMENTS, PLAYERS


def test_targeting_rules_do_not_coerce_types(spark):
    cases = [
        ("level", "equals", {"n": 5.0}, True),
        ("level", "equals", {"s": "5"}, False),
        ("level", "equals", {"s": "5", "n": 5.0}, False),
        ("level", "not_equals", {"b": True}, True),
        ("level", "greater_than", {"n": 5.0}, False),
        ("level", "less_than", {"n": 5.5}, True),
        ("level", "contains", {"s": "5"}, False),
        ("platform", "equals", {"s": "iOS"}, False),
        ("platform", "contains", {"s": "os"}, True),
        ("platform", "starts_with", {"s": "i"}, False),
        ("device_model", "not_equals", {"s": "x"}, True),
        ("device_model", "equals", None, False),
        ("unheard of", "not_equals", None, True),
    ]
    definitions = [
        {
            "list_position": i,
            "targeting_rules": [
                {"attribute": attribute, "operator": operator, "value": value}
            ],
        }
        for i, (attribute, operator, value, _) in enumerate(cases)
    ]
    attributes_df = experiments.build_user_attributes(
        make_df(spark, PLAYERS, [("ann", 5, None, "ios")]), make_df(spark, DEVICES)
    )
    matched_positions = column(
        experiments.target_users(
            attributes_df, make_df(spark, EXPERIMENTS, definitions)
        ),
        "list_position",
    )
    assert matched_positions == [i for i, case in enumerate(cases) if case[-1]]


def test_variant_buckets_follow_cumulative_weights(spark):
    variants = [
        {"variant_id": name, "traffic_weight": weight}
        for name, weight in (("a", 0.4), ("none", None), ("b", 0.4))
    ]
    hashes_df = make_df(spark, EXPERIMENTS, [{"variants": variants}]).withColumn(
        "hash", F.explode(F.lit([399, 400, 799, 1800]))
    )
    assigned_df = hashes_df.withColumn(
        "id",
        experiments.pick_variant(F.col("hash"), experiments.variant_bucket_limits())[
            "variant_id"
        ],
    )
    assert column(assigned_df, "id", order="hash") == ["a", "b", "b", None]


def test_seven_percent_allocation_covers_eight_buckets_to_match_app(spark):
    users_df = spark.range(3000).selectExpr("string(id) AS user_id")
    experiment_df = make_df(
        spark,
        EXPERIMENTS,
        [{"test_name": "t", "traffic_allocation": 0.07, "variants": []}],
    )
    in_traffic_df = (
        experiments.bucket_users(users_df, experiment_df)
        .filter("in_traffic")
        .selectExpr("user_hash % 100 AS bucket")
    )
    assert column(in_traffic_df.distinct(), "bucket") == list(range(8))


def test_active_experiments_use_last_definition_and_inclusive_date_range(spark):
    rows = [
        ("paused later", "active", "2024-01-01", ""),
        ("paused later", "paused", "2024-01-01", ""),
        ("starts now", "active", "2024-03-03", "2025-01-01"),
        ("ends now", "active", "2024-01-01", "2024-03-03T09:00:00+09:00"),
        ("just ended", "active", "2024-01-01", "2024-03-02T23:59:59.999Z"),
    ]
    fields = ("test_name", "status", "start_date", "end_date")
    definitions_df = make_df(
        spark,
        EXPERIMENTS,
        [dict(zip(fields, row), list_position=i) for i, row in enumerate(rows)],
    )
    active_df = experiments.filter_active_experiments(
        definitions_df, datetime(2024, 3, 3)
    )
    assert column(active_df, "test_name") == ["ends now", "starts now"]


def test_conversion_requires_assignment_at_or_before_its_timestamp(spark):
    assignments_df = make_df(
        spark, experiments.ASSIGNMENT_SCHEMA, [("ann", "t", "v1", "treatment", 10)]
    )
    conversions = [
        (1, "ann", "t", "m", 5.0, 9),
        (2, "ann", "t", "m", None, 10),
        (3, "ann", "t", "m", 0.0, 11),
        (4, "ann", "T", "m", 5.0, 11),
    ]
    credited_df = experiments.select_credited_conversions(
        experiments.match_conversions(
            make_df(spark, CONVERSION_CALLS, conversions), assignments_df
        )
    )
    assert_same_rows(credited_df.select("conversion_id", "value"), [(2, 1.0), (3, 0.0)])


def test_lift_and_z_score_match_known_values(spark):
    assignments = [
        (f"{variant}{i}", "t", variant, variant, 0)
        for variant in ("control", "new")
        for i in range(100)
    ]
    conversions = [
        (0, f"{variant}{i}", "t", "m", None, 1)
        for variant, count in (("control", 20), ("new", 30))
        for i in range(count)
    ]
    experiment_df = make_df(
        spark,
        EXPERIMENTS,
        [{"list_position": 0, "test_name": "t", "primary_metric": "m"}],
    )
    lift_df = compute_experiment_lift(
        make_df(spark, experiments.ASSIGNMENT_SCHEMA, assignments),
        experiment_df,
        make_df(spark, CONVERSION_CALLS, conversions),
    )
    assert column(lift_df, "lift", order="variant_name") == [None, pytest.approx(0.5)]
    assert column(lift_df, "z_score", order="variant_name") == [
        None,
        pytest.approx(1.632993),
    ]
