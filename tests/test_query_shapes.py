"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F

from trailmark.operators.joins import for_each_definition, skew_join
from trailmark.plans import get_all_plans

PLANS = get_all_plans()


@pytest.fixture
def physical_plan(spark, data_dir, capsys):
    def explain(name: str) -> str:
        PLANS[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "admit_fixes",
        "target_users",
        "resolve_feature_flags",
        "event_timeseries",
        "overview_metrics",
        "phone_server_agreement",
        "fraud_threshold_sweep",
        "daily_user_metrics",
        "automation_verdict",
    ],
)
def test_plan_has_no_cartesian_products_or_python_udfs(physical_plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Arrow|Pandas", physical_plan(name)
    )


def test_panel_pushes_down_filters_and_prunes_columns(physical_plan):
    plan = physical_plan("platform_distribution")
    assert (
        "GreaterThanOrEqual(timestamp," in plan
        and "EqualTo(event_type,location_exploration)" in plan
    )
    assert (
        "struct<event_type:string,timestamp:bigint,user_id:string,device_info:struct<platform:string>>"
        in plan
    )


def test_alert_timeline_pushes_down_interval_filter(physical_plan):
    (scan,) = [
        line
        for line in physical_plan("server_alert_timeline").splitlines()
        if "EqualTo(event_type" in line
    ]
    assert (
        "GreaterThanOrEqual(timestamp,1709380740000), LessThanOrEqual(timestamp,1709467199999)"
        in scan
    )


def test_all_six_rules_share_one_scan_one_shuffle_and_one_sort(physical_plan):
    operators = re.findall(
        r"^\(\d+\) (\w+)", physical_plan("fraud_alerts"), re.MULTILINE
    )
    assert [operators.count(operator) for operator in ("Scan", "Exchange", "Sort")] == [
        1,
        1,
        1,
    ]


def test_daily_metrics_do_not_collect_action_sequences(physical_plan):
    assert "collect_list" not in physical_plan("daily_user_metrics")


@pytest.mark.parametrize("name", ["recent_locations", "top_n_by_dimension"])
def test_per_group_limit_is_applied_before_shuffle(physical_plan, name):
    assert re.search(r"row_number\(\), 10, Partial", physical_plan(name))


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_definitions_are_broadcast_only_within_size_limit(spark, capsys, limit, join):
    pairs = for_each_definition(
        spark.range(100), spark.range(7).toDF("test"), "id", limit
    )
    assert len(set(pairs.collect())) == pairs.count() == 700
    pairs.explain()
    assert set(re.findall(r"\w+Join|Cartesian", capsys.readouterr().out)) == {join}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    facts = session.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    lookup = facts.groupBy("key").agg(F.min("id").alias("least"))
    result = (
        skew_join(facts, lookup, ["key"], "left")
        .groupBy("key")
        .agg(F.sum(F.expr("id - least")))
    )
    assert len(result.collect()) == 20_000
    result.explain()
    assert "skew=true" in capsys.readouterr().out
