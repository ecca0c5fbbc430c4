"""Exploration plans: build each player's tile map from GPS fixes and derive territories and hotspots."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import SECOND_MS, epoch_ms
from trailmark.functions.columns import floor_div
from trailmark.functions.parsing import try_parse_int, try_parse_double
from trailmark.jobs import resets
from trailmark.jobs.experiments import ExperimentLedger
from trailmark.jobs.maps import PlayerMaps
from trailmark.operators import admission, areas, coverage, exploration
from trailmark.operators.events import meta
from trailmark.operators.experiments import build_user_attributes
from trailmark.plans.common import (
    AS_OF,
    RUN_BOUNDARY,
    create_temp_raw_events,
    read_fixes,
    read_locations,
    stack,
)
from trailmark.session import run_concurrently
from trailmark.sources.inputs import read_input, read_inputs
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import create_scratch_dir
from trailmark.sources.tables import UserTable

# Maps each table cleared by a reset to its timestamp column.
_RESET_TIMES = {
    "saved_tiles": "saved_ms",
    "gps_fixes": "timestamp",
    "stored_assignments": "assignment_timestamp",
}


def _read_admitted_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission.admit_fixes(
        *read_inputs(spark, data_dir, "gps_fixes", "players", "blocked_regions")
    )


def _read_saved_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "saved_tiles")


def _run_exploration(
    spark: SparkSession, data_dir: str
) -> tuple[PlayerMaps, RawEvents]:
    maps = PlayerMaps(spark, create_scratch_dir(spark, "maps"))
    event_store = create_temp_raw_events(spark)
    maps.explore(
        *read_inputs(
            spark, data_dir, "gps_fixes", "players", "blocked_regions", "saved_tiles"
        ),
        event_store,
    )
    return maps, event_store


def _read_awarded_tiles(maps: PlayerMaps) -> DataFrame:
    return maps.tiles.read().select(
        *exploration.USER_TILE_KEY,
        "fix_id",
        floor_div("first_ms", SECOND_MS).alias("date"),
        *("lat", "lng", "fraud_score", "exploration_suspicious"),
    )


def exclude_blocked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixes outside all blocked regions."""
    return admission.exclude_blocked_regions(
        read_fixes(spark, data_dir), read_input(spark, data_dir, "blocked_regions")
    )


def admit_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixes that have coordinates and user consent and are outside blocked regions."""
    return _read_admitted_fixes(spark, data_dir).drop(
        "session_id", "platform", "app_version"
    )


def reject_risky_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admitted fixes rejected as high risk, with the rejection reason and risk score."""
    rejected_df = exploration.validate_fixes(
        _read_admitted_fixes(spark, data_dir)
    ).filter("rejected")
    return rejected_df.select(
        "fix_id",
        "user_id",
        "timestamp",
        "latitude",
        "longitude",
        "reason",
        "risk_score",
    )


def tile_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor point of each tile that contains a fix."""
    return exploration.compute_tile_anchors(read_fixes(spark, data_dir))


def classify_tile_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fix as the user's first visit to the tile or a revisit."""
    tiled_fixes = exploration.with_tiles(read_fixes(spark, data_dir))
    visits = exploration.classify_tile_visits(
        tiled_fixes,
        exploration.select_stored_tile_keys(_read_saved_tiles(spark, data_dir)),
    )
    return visits.select("fix_id", "user_id", "timestamp", "tile_x", "tile_y", "visit")


def rapid_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first visits from devices that discover more than eight tiles in a minute."""
    tiled_fixes = exploration.with_tiles(read_fixes(spark, data_dir))
    first_visits = exploration.find_first_visits(
        tiled_fixes,
        exploration.select_stored_tile_keys(_read_saved_tiles(spark, data_dir)),
    )
    return exploration.rapid_exploration(first_visits).selectExpr(
        *("fix_id", "user_id", "timestamp", "latitude", "longitude"),
        *(
            "tiles_per_minute",
            "array_join(recent_tiles, ',') AS recent_tiles",
            "risk_score",
        ),
    )


def explore_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the awarded tiles."""
    maps, _ = _run_exploration(spark, data_dir)
    return _read_awarded_tiles(maps)


def incremental_explore_tiles(
    spark: SparkSession, data_dir: str, cut: datetime = RUN_BOUNDARY
) -> DataFrame:
    """Run the exploration job in two increments, split at ``cut``, and return the awarded tiles."""
    fixes, *static_inputs = read_inputs(
        spark, data_dir, "gps_fixes", "players", "blocked_regions", "saved_tiles"
    )
    maps = PlayerMaps(spark, create_scratch_dir(spark, "maps"))
    event_store = create_temp_raw_events(spark)
    is_before_cutoff = F.col("timestamp") < epoch_ms(cut)
    for run_id, condition in enumerate((is_before_cutoff, ~is_before_cutoff), start=1):
        maps.explore(fixes.filter(condition), *static_inputs, event_store, run=run_id)
    return _read_awarded_tiles(maps)


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the game events it wrote."""
    _, event_store = _run_exploration(spark, data_dir)
    return event_store.read().select(
        meta("fix_id").cast("long").alias("fix_id"),
        F.coalesce(
            meta("action_type"), meta("suspicious_type"), F.lit("new_tile")
        ).alias("subtype"),
        *("event_type", "user_id", "session_id", "device_info.platform", "timestamp"),
        try_parse_int(meta("tile_x")).alias("tile_x"),
        try_parse_int(meta("tile_y")).alias("tile_y"),
        try_parse_double(meta("movement_speed")).alias("movement_speed"),
        F.coalesce(
            meta("reason"), F.get_json_object(meta("details"), "$.primary_reason")
        ).alias("reason"),
        try_parse_double(meta("risk_score")).alias("risk_score"),
    )


def merge_tile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the server's saved tiles into the table of reported tiles and return the result."""
    maps = PlayerMaps(spark, create_scratch_dir(spark, "maps"))
    maps.tiles.append(coverage.reported_tiles(read_locations(spark, data_dir)))
    maps.merge_snapshot(_read_saved_tiles(spark, data_dir))
    return maps.tiles.read().select(
        *coverage.TILE_KEY, "origin", "first_ms", "lat", "lng"
    )


def tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's explored tiles at every zoom level from 2 to 21."""
    return coverage.build_tile_pyramid(
        coverage.reported_tiles(read_locations(spark, data_dir))
    )


def explored_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved, new and total tiles for each user."""
    saved_tiles, players = read_inputs(spark, data_dir, "saved_tiles", "players")
    return coverage.explored_tile_counts(
        read_locations(spark, data_dir), saved_tiles, players
    )


def explored_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's saved tiles into territories (connected components)."""
    return areas.compute_explored_territories(_read_saved_tiles(spark, data_dir))


def activity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of adjacent tiles visited by several users."""
    return areas.activity_hotspots(read_locations(spark, data_dir))


def reset_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reset requests to stored copies of three tables and count removed and remaining rows per user."""
    reset_requests = read_input(spark, data_dir, "reset_requests")
    scratch_dir = create_scratch_dir(spark, "resets")

    def reset_table(table_name: str) -> DataFrame:
        df = read_input(spark, data_dir, table_name)
        table = UserTable(spark, f"{scratch_dir}/{table_name}", df.schema)
        table.append(df)
        removed_counts = resets.reset_users(
            table, reset_requests, _RESET_TIMES[table_name]
        )
        return stack(
            [removed_counts, table.read().selectExpr("user_id", "1 AS kept")]
        ).withColumn("dataset", F.lit(table_name))

    return (
        stack(
            run_concurrently(
                spark,
                *[partial(reset_table, table_name) for table_name in _RESET_TIMES],
            )
        )
        .groupBy("dataset", "user_id")
        .agg(
            F.zeroifnull(F.sum("rows_removed")).alias("rows_removed"),
            F.count("kept").alias("rows_left"),
        )
    )


def progress_after_resets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's tiles and experiment assignments after an initial load, resets and a full reload."""
    scratch_dir = create_scratch_dir(spark, "progress")
    event_store = create_temp_raw_events(spark)
    maps = PlayerMaps(spark, f"{scratch_dir}/maps")
    experiment_store = ExperimentLedger(spark, f"{scratch_dir}/experiments")
    fixes, players, blocked_regions = read_inputs(
        spark, data_dir, "gps_fixes", "players", "blocked_regions"
    )
    reset_requests, experiments, stored_assignments = read_inputs(
        spark, data_dir, "reset_requests", "experiments", "stored_assignments"
    )
    saved_tiles = _read_saved_tiles(spark, data_dir)
    user_attributes = build_user_attributes(
        players, read_input(spark, data_dir, "devices")
    )

    def run_jobs(input_fixes: DataFrame, run_id: int) -> None:
        assign_experiments = partial(
            experiment_store.assign,
            user_attributes,
            experiments,
            stored_assignments,
            as_of,
            event_store,
        )
        run_concurrently(
            spark, partial(maps.merge_snapshot, saved_tiles), assign_experiments
        )
        maps.explore(
            input_fixes, players, blocked_regions, saved_tiles, event_store, run=run_id
        )

    pre_reset_fixes = (
        resets.with_cleared_flag(fixes, reset_requests, "timestamp")
        .filter("cleared")
        .drop("cleared")
    )
    run_jobs(
        fixes.join(reset_requests, "user_id", "left_anti").unionByName(pre_reset_fixes),
        1,
    )
    run_concurrently(
        spark,
        partial(maps.reset, reset_requests),
        partial(experiment_store.reset, reset_requests),
    )
    run_jobs(fixes, 2)

    tiles = maps.tiles.read().selectExpr(
        "user_id",
        "if(fix_id IS NULL, 'saved', 'discovered') AS kind",
        "concat_ws('-', tile_x, tile_y, tile_z) AS item",
        *("first_ms AS since_ms", "fraud_score", "history_count"),
    )
    assignments = experiment_store.assignments.read().selectExpr(
        "user_id",
        "'assignment' AS kind",
        "test_name AS item",
        "assignment_timestamp AS since_ms",
        "variant_id",
    )
    return stack([tiles, assignments])
