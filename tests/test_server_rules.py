import json

import pytest

from tests.builders import column, make_pings_df
from trailmark.operators.alerts import format_alerts, severity
from trailmark.operators.movement import recent_locations
from trailmark.operators.server_rules import (
    ServerRules,
    fraud_alerts,
    detect_rule_alerts,
)
from trailmark.operators.timeline import Timeline


def alerts(spark, points, rules=ServerRules()) -> list[tuple]:
    alerts_df = fraud_alerts(make_pings_df(spark, points), rules).select(
        "event_id", "alert_type", "risk_score"
    )
    return sorted(tuple(row) for row in alerts_df.collect())


def make_walk_points(gaps_ms: list[int]) -> list[tuple]:
    """Return points that move slowly north, with the given time gaps between pings."""
    return [(sum(gaps_ms[:step]), step * 1e-4) for step in range(len(gaps_ms) + 1)]


@pytest.mark.parametrize(
    ("gap_ms", "expected"),
    [
        (0, [(1, "teleportation", 90)]),
        (2999, [(1, "teleportation", 90)]),
        (3000, []),
        (5000, []),
        (5001, [(1, "impossible_speed", 95)]),
    ],
)
def test_alert_for_two_km_move_depends_on_time_gap(spark, gap_ms, expected):
    assert alerts(spark, [(0, 0.0), (gap_ms, 0.018)]) == expected


def test_speed_risk_score_scales_with_excess_over_limit(spark):
    points = [(0, 0.0), (10_000, 0.002)]
    assert alerts(spark, points) == [(1, "impossible_speed", pytest.approx(80.060347))]
    assert alerts(spark, points, ServerRules(max_speed_kmh=70)) == [
        (1, "impossible_speed", pytest.approx(60.060347))
    ]


def test_rapid_updates_alert_starts_at_22nd_ping_in_a_minute(spark):
    flagged_df = detect_rule_alerts(
        make_pings_df(spark, [(9_999, 0.0)] * 21 + [(59_999, 0.0), (60_000, 0.0)]),
        "rapid_location_updates",
    )
    assert [
        tuple(row)
        for row in flagged_df.select("event_id", "updates_per_minute").collect()
    ] == [(21, 21)]


def test_poor_accuracy_alerts_only_above_threshold(spark):
    pings = [(0, 0.0, 0.0, 100.0), (1, 0.0, 0.0, 100.1), (2, 0.0, 0.0, None)]
    assert alerts(spark, pings) == [(1, "poor_gps_accuracy", 40)]


def test_identical_coordinates_takes_precedence_over_robotic_timing(spark):
    assert alerts(spark, [(step * 10_000, 1.0) for step in range(6)]) == [
        (5, "identical_coordinates", 75)
    ]


def test_robotic_timing_ignores_latest_gap(spark):
    assert alerts(spark, make_walk_points([10_000] * 4 + [777_777, 10_000])) == [
        (5, "robotic_timing", 80)
    ]


def test_robotic_timing_variance_threshold_is_exclusive(spark):
    assert alerts(spark, make_walk_points([10_040, 9_960, 10_020, 9_980, 10_000])) == []
    assert alerts(spark, make_walk_points([10_040, 9_961, 10_020, 9_980, 10_000])) == [
        (5, "robotic_timing", 80)
    ]


def test_multi_year_gaps_do_not_overflow(spark):
    assert alerts(spark, make_walk_points([10**13, 7_000, 10**13, 9_000, 10**12])) == []


def test_timeline_keyed_by_session_separates_signed_out_players(spark):
    pings_df = make_pings_df(spark, [(0, 0.0), (1, 50.0)]).selectExpr(
        "*", "string(event_id) AS session_id"
    )
    assert fraud_alerts(pings_df).count() == 1
    assert fraud_alerts(
        pings_df, timeline=Timeline(("user_id", "session_id"))
    ).isEmpty()


def test_rules_reject_too_short_history():
    with pytest.raises(ValueError):
        ServerRules(history=3)


def test_recent_locations_returns_latest_pings_in_order(spark):
    recent_df = recent_locations(
        make_pings_df(spark, [(5, 0.0), (9, 0.0), (1, 0.0), (9, 0.0)]), count=3
    )
    assert column(recent_df, "event_id", order="position") == [0, 1, 3]


def test_severity_boundaries(spark):
    scores_df = make_pings_df(spark, [(0, score) for score in (59.9, 60.0, 79.9, 80.0)])
    labelled_df = scores_df.withColumn("severity", severity(scores_df["latitude"]))
    assert column(labelled_df, "severity", order="event_id") == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]


def test_alert_message_contains_rule_specific_details(spark):
    formatted_df = format_alerts(
        fraud_alerts(
            make_pings_df(spark, [(0, 1.5, 2.5)] * 21 + [(0, 1.5, 2.5, 250.0)])
        )
    )
    alerts_by_type = {
        row["alert_type"]: row for row in formatted_df.filter("event_id = 21").collect()
    }
    assert (
        alerts_by_type["poor_gps_accuracy"]["subject"]
        == "Fraud Alert: poor_gps_accuracy (Score: 40.0)"
    )
    assert json.loads(alerts_by_type["poor_gps_accuracy"]["message"]) == {
        "alert_type": "poor_gps_accuracy",
        "user_id": "ann",
        "risk_score": 40,
        "timestamp": 0,
        "details": {"accuracy_meters": 250, "threshold_meters": 100},
        "location": [1.5, 2.5],
        "severity": "LOW",
    }
    rate_message = json.loads(alerts_by_type["rapid_location_updates"]["message"])
    assert rate_message["location"] is None and rate_message["details"] == {
        "updates_per_minute": 21,
        "threshold": 20,
    }
    assert json.loads(alerts_by_type["identical_coordinates"]["message"])[
        "details"
    ] == {"identical_count": 10, "coordinate": "1.5,2.5"}
