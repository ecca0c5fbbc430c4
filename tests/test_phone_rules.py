import pytest

from tests.builders import column, fix, make_df
from trailmark.operators.movement import select_located_fixes
from trailmark.operators.phone_rules import (
    with_automation_verdicts,
    with_location_verdicts,
)
from trailmark.schemas import GPS_FIXES


def fixes(spark, rows):
    return select_located_fixes(make_df(spark, GPS_FIXES, rows), "accuracy")


def uneven(step: int) -> int:
    """Return a timestamp for the step, spaced irregularly so the timing does not look automated."""
    return step * 60_000 + step * step * 100


def test_verdict_lists_failed_checks_in_order_and_reports_most_severe(spark):
    rows = [
        fix(0, 0),
        fix(1, 1999, 11.0, accuracy=101.0),
        fix(2, 3999, 12.0),
        fix(3, 9999, 13.0, accuracy=101.0),
    ]
    verdicts = (
        with_location_verdicts(fixes(spark, rows))
        .orderBy("fix_id")
        .select("failed_checks", "risk_score", "reason")
    )
    assert [tuple(row) for row in verdicts.collect()] == [
        ([], 0, "location_valid"),
        (["poor_accuracy", "teleportation"], 95, "teleportation"),
        ([], 0, "location_valid"),
        (["impossible_speed", "poor_accuracy"], 90, "impossible_speed"),
    ]


def test_identical_coordinates_check_counts_current_fix_but_not_duplicates(spark):
    rows = [fix(step, uneven(step)) for step in range(5)] * 3
    reasons = column(
        with_location_verdicts(fixes(spark, rows)), "reason", order="fix_id"
    )
    assert reasons == ["location_valid"] * 4 + ["identical_coordinates"]


@pytest.mark.parametrize(
    ("last", "reason"), [(99, "identical_coordinates"), (100, "location_valid")]
)
def test_history_window_is_exactly_100_fixes(cramped, last, reason):
    rows = [
        fix(step, uneven(step), 10.0 if step in (0, 1, 2, last) else 10 + step * 1e-5)
        for step in range(last + 1)
    ]
    verdict = (
        with_location_verdicts(fixes(cramped, rows)).filter(f"fix_id = {last}").first()
    )
    assert (verdict["reason"], verdict["history_count"]) == (reason, 100)


def test_history_is_partitioned_by_device(spark):
    rows = [
        fix(step, step, 10.0 + step % 2, device_id=f"phone{step}") for step in range(8)
    ]
    assert set(column(with_location_verdicts(fixes(spark, rows)), "reason")) == {
        "location_valid"
    }


@pytest.mark.parametrize(
    ("time", "north", "signs"),
    [
        (uneven, lambda step: step * 3e-4, (False, False, False)),
        (lambda step: step * 10_000, lambda step: step * 3e-4, (True, False, False)),
        (uneven, lambda step: step * 5e-6, (False, True, True)),
        (uneven, lambda step: step % 3 * 3e-3, (False, False, True)),
    ],
    ids=["walker", "metronome", "creeper", "looper"],
)
def test_detects_automation_signals(spark, time, north, signs):
    rows = [fix(step, time(step), 10 + north(step)) for step in range(10)]
    *warmup_rows, last_row = (
        with_automation_verdicts(fixes(spark, rows)).orderBy("fix_id").collect()
    )
    assert {
        (row["reason"], row["risk_score"], row["perfect_timing"]) for row in warmup_rows
    } == {("insufficient_data", 0, None)}
    assert (
        last_row["perfect_timing"],
        last_row["unnatural_precision"],
        last_row["repetitive_movement"],
    ) == signs
    assert (last_row["reason"], last_row["risk_score"]) == (
        ("automation_detected", 95) if any(signs) else ("human_behavior", 0)
    )


def test_repetitive_movement_is_flagged_only_at_start_of_history_window(spark):
    rows = [
        fix(step, uneven(step), 10 + (step % 3 if 2 <= step < 8 else step + 5) * 3e-3)
        for step in range(25)
    ]
    flagged_df = with_automation_verdicts(fixes(spark, rows)).filter(
        "repetitive_movement"
    )
    assert column(flagged_df, "fix_id") == [21]
