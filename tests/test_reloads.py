"""Tests that reloads and deletes do little work beyond the rows that change."""

import gzip

from tests.builders import DAY_START, column, event, make_df
from tests.compare import assert_same_rows
from tests.faults import list_data_files
from tests.shuffles import watch_shuffles
from trailmark.jobs import maps
from trailmark.operators.coverage import center_pyramid
from trailmark.schemas import GAME_EVENTS, LONG, SAVED_TILES, STRING, build_struct
from trailmark.sources.raw import RawEvents
from trailmark.sources.tables import UserTable


def test_insert_missing_shuffles_only_keys_and_writes_compressed_files(
    cramped, tmp_path
):
    raw_store = RawEvents(cramped, str(tmp_path))
    events = make_df(cramped, GAME_EVENTS, map(event, range(500))).coalesce(2)
    raw_store.insert_missing(events.filter("event_id % 3 = 0"), ["event_id"])
    with watch_shuffles() as shuffles:
        raw_store.insert_missing(events, ["event_id"])
    assert shuffles and not any("metadata" in columns for columns in shuffles)
    assert_same_rows(raw_store.read().select(events.columns), events)
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"\n")
            for path in list_data_files(tmp_path / "year=2024")
        )
        == 500
    )


def test_snapshot_merge_expands_only_new_centers(spark, tmp_path, monkeypatch):
    rows = [
        ("ann", tile_x, 1, 17, {"lat": 10.0 * tile_x, "lng": 20.0}, DAY_START)
        for tile_x in range(3)
    ]
    store = maps.PlayerMaps(spark, str(tmp_path))
    saved_tiles = make_df(spark, SAVED_TILES, rows)
    expanded_counts = []
    store.merge_snapshot(saved_tiles.filter("tile_x < 2"))
    monkeypatch.setattr(
        maps,
        "center_pyramid",
        lambda df: expanded_counts.append(df.count()) or center_pyramid(df),
    )
    store.merge_snapshot(saved_tiles)
    assert expanded_counts == [1] and column(store.tiles.read(), "tile_x") == [0, 1, 2]
    assert_same_rows(store.coverage.read().drop("fix_id"), center_pyramid(saved_tiles))


def test_deleting_rows_does_not_shuffle_remaining_rows(spark, tmp_path):
    df = make_df(
        spark,
        build_struct(user_id=STRING, value=LONG),
        [(f"user {i}", i) for i in range(100)],
    )
    table = UserTable(spark, str(tmp_path), df.schema)
    table.append(df)
    with watch_shuffles() as shuffles:
        table.rewrite(df, lambda existing_df: existing_df.filter("value >= 10"))
    assert shuffles == [] and column(table.read_users(df), "value") == list(
        range(10, 100)
    )
