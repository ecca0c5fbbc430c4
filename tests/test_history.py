"""Tests for the per-device location history persisted between batches."""

from tests.builders import DAY_START, column, fix, make_df
from tests.shuffles import watch_shuffles
from trailmark.jobs.maps import LIVE_HISTORY, PlayerMaps
from trailmark.schemas import GPS_FIXES


def test_history_update_shuffles_packed_points_once_and_is_idempotent(
    cramped, tmp_path
):
    history = PlayerMaps(cramped, str(tmp_path)).history(LIVE_HISTORY)
    first_batch_df, second_batch_df = (
        make_df(cramped, GPS_FIXES, [fix(i, DAY_START + i)]) for i in range(2)
    )
    history.remember(first_batch_df, 0)
    with watch_shuffles() as shuffles:
        history.remember(second_batch_df, 1)
    history.remember(second_batch_df, 1)
    assert sum("points" in columns for columns in shuffles) == 1
    assert column(history.points(), "fix_id") == [0, 1]
