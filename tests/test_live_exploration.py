"""Tests for the data shuffled by a micro-batch of the live exploration job."""

from tests.builders import DAY_START, column, fix, make_df
from trailmark.jobs.maps import PlayerMaps
from trailmark.operators.exploration import validate_fixes
from trailmark.operators.phone_rules import PhoneRules
from trailmark.schemas import ACTION_EVENT, EXPLORATION_EVENT, GPS_FIXES
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import staged


def test_only_fixes_awarded_a_tile_are_joined_with_evidence(cramped, tmp_path, capsys):
    fixes = make_df(
        cramped,
        GPS_FIXES,
        [fix(fix_id, DAY_START + 10_000 * fix_id) for fix_id in range(3)],
    )
    raw_store = RawEvents(cramped, str(tmp_path / "raw"))

    def publish(events):
        events.explain()
        raw_store.append(events)

    with staged(validate_fixes(fixes)) as validated_df:
        PlayerMaps(cramped, str(tmp_path / "maps")).award(
            validated_df, publish, PhoneRules()
        )
    # Fixes that were not awarded a tile are in the plan's last branch, which is printed without a leading colon.
    last_branch = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.lstrip().startswith("+-")
    ]
    assert last_branch and not any(
        "Exchange hashpartitioning" in line for line in last_branch
    )
    assert column(raw_store.read(), "event_type", "timestamp") == [
        EXPLORATION_EVENT,
        ACTION_EVENT,
        ACTION_EVENT,
    ]
