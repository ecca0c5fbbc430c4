from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import column, fix, make_df
from tests.compare import assert_same_rows
from trailmark.operators import coverage, exploration
from trailmark.operators.admission import admit_fixes, exclude_blocked_regions
from trailmark.plans import tiles
from trailmark.schemas import BLOCKED_REGIONS, GPS_FIXES, PLAYERS, SAVED_TILES


def test_admit_fixes_checks_consent_and_region_bounds_and_defaults_accuracy(spark):
    players_df = make_df(
        spark,
        PLAYERS,
        [{"user_id": "off", "upload_enabled": False}, {"user_id": "unset"}],
    )
    regions_df = make_df(
        spark,
        BLOCKED_REGIONS,
        [(1, "wide", -25.0, -10.0, -1e9, 0.0), (2, "inner", -20.0, -15.0, -5.0, 0.0)],
    )
    fixes = [
        fix(0, 0, accuracy=0.0),
        fix(0, 0, accuracy=0.0),
        fix(1, 0, user_id="unset", accuracy=None),
        fix(2, 0, -9.999999, 0.0, accuracy=-1.0),
        fix(3, 0, user_id="off"),
        fix(4, 0, None),
        fix(5, 0, -10.0, 0.0),
        fix(6, 0, -17.0, -1.0),
        fix(7, 0, -25.0, -500.0),
    ]
    admitted_df = admit_fixes(make_df(spark, GPS_FIXES, fixes), players_df, regions_df)
    assert_same_rows(
        admitted_df.select("fix_id", "accuracy"), [(0, 50.0), (1, 50.0), (2, -1.0)]
    )


def test_exclude_blocked_regions_scales_to_many_regions(spark):
    regions_df = spark.range(18_000).selectExpr(
        "-90D AS min_lat",
        "90D AS max_lat",
        "id / 50 - 180 AS min_lng",
        "id / 50 - 179.99 AS max_lng",
    )
    fixes_df = make_df(
        spark, GPS_FIXES, [fix(0, 0, longitude=20.005), fix(1, 0, longitude=20.015)]
    )
    assert column(exclude_blocked_regions(fixes_df, regions_df), "fix_id") == [1]


@pytest.mark.parametrize(
    ("span_ms", "flagged"), [(0, [8]), (59_999, [8]), (60_000, [])]
)
def test_rapid_exploration_flags_ninth_tile_within_a_minute(spark, span_ms, flagged):
    fixes = [
        fix(step, span_ms if step else 0, longitude=step * 0.01) for step in range(9)
    ]
    visits_df = exploration.with_tiles(make_df(spark, GPS_FIXES, fixes))
    assert column(exploration.rapid_exploration(visits_df), "fix_id") == flagged
    assert (
        column(
            exploration.flag_rapid_exploration(visits_df).filter(
                "exploration_suspicious"
            ),
            "fix_id",
        )
        == flagged
    )


def test_rapid_exploration_spreads_burst_across_partitions_without_truncating_recent_tiles(
    spark,
):
    burst_df = spark.range(4000).selectExpr(
        "'ann' AS user_id",
        "'d1' AS device_id",
        "id * 20 AS timestamp",
        "id AS fix_id",
        "id AS tile_x",
        "0 AS tile_y",
    )
    flagged_rows = (
        exploration.rapid_exploration(burst_df)
        .selectExpr(
            "fix_id",
            "tiles_per_minute",
            "recent_tiles[0]",
            "element_at(recent_tiles, -1)",
            "spark_partition_id()",
        )
        .collect()
    )
    expected = [
        (i, min(i + 1, 3000), f"{max(i - 2999, 0)}-0-17", f"{i}-0-17")
        for i in range(8, 4000)
    ]
    assert_same_rows([row[:4] for row in flagged_rows], expected)
    assert max(Counter(row[4] for row in flagged_rows).values()) < 1200


def test_saved_tile_counts_as_visited_only_at_game_zoom(spark):
    fixes = [
        fix(2, 5, 0.0, 0.0),
        fix(1, 5, 0.0, 0.0, device_id="d2"),
        fix(3, 0, 0.0, 0.0, user_id="bob"),
    ]
    saved_tiles_df = make_df(
        spark, SAVED_TILES, [("ann", 65536, 65536, 15), ("bob", 65536, 65536, 17)]
    )
    visits_df = exploration.classify_tile_visits(
        exploration.with_tiles(make_df(spark, GPS_FIXES, fixes)),
        exploration.select_stored_tile_keys(saved_tiles_df),
    )
    assert column(visits_df, "visit", order="fix_id") == [
        "first_visit",
        "tile_revisited",
        "tile_revisited",
    ]


def test_out_of_bounds_tile_has_one_key_per_zoom(spark):
    tile = {
        "user_id": "ann",
        "tile_x": 2**31 - 1,
        "tile_y": -1,
        "tile_z": 17,
        "first_ms": -1,
    }
    pyramid_df = coverage.build_tile_pyramid(
        make_df(spark, coverage.EXPLORED_TILE_SCHEMA, [tile])
    )
    keys = column(pyramid_df, "level_xy", order="zoom")
    assert len(keys) == 20 and set(column(pyramid_df, "date")) == {-1}
    assert (keys[0], keys[16], keys[19]) == (
        "2-65535--1",
        "18-4294967294--1",
        "21-34359738352--8",
    )


def test_every_coverage_key_has_parent_with_same_or_earlier_date(spark, data_dir):
    x, y = (
        F.regexp_extract("level_xy", "-(-?[0-9]+)-(.*)", group).cast("long")
        for group in (1, 2)
    )
    pyramid_df = tiles.tile_pyramid(spark, data_dir).withColumns({"x": x, "y": y})
    parent_keys_df = pyramid_df.filter("zoom > 2").selectExpr(
        "user_id",
        "zoom - 1 AS zoom",
        "x >> 1 AS x",
        "y >> 1 AS y",
        "date AS child_date",
    )
    joined_df = parent_keys_df.join(pyramid_df, ["user_id", "zoom", "x", "y"], "left")
    assert joined_df.filter("date IS NULL OR date > child_date").isEmpty()


def test_center_pyramid_builds_distinct_keys_from_supplied_centers(spark):
    center = {"lat": 37.7749, "lng": -122.4194}
    saved_tiles = [
        ("ann", 0, 0, 17, center, 9000),
        ("ann", 0, 0, 17, center, 4000),
        ("ann", 1, 1, 17, None, 0),
    ]
    pyramid_df = coverage.center_pyramid(make_df(spark, SAVED_TILES, saved_tiles))
    assert column(pyramid_df, "zoom") == list(range(2, 22))
    assert_same_rows(
        pyramid_df.filter("zoom IN (2, 17)"),
        [("ann", "2-0-1", 2, 4), ("ann", "17-20964-50662", 17, 4)],
    )
