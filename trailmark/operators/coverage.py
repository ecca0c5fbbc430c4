"""Per-user map coverage: explored tiles and the coverage keys used to render the fog of war."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import SECOND_MS
from trailmark.functions.columns import all_not_null, floor_div
from trailmark.functions.geo import (
    GAME_ZOOM,
    MAX_ZOOM,
    MIN_ZOOM,
    TILE_COLUMNS,
    Point,
    coverage_key,
    point_to_tile,
)
from trailmark.operators.exploration import with_tile_anchors
from trailmark.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_struct

TILE_KEY = ["user_id", *TILE_COLUMNS]

# The source of a tile: the device, the server snapshot, or both.
ORIGIN_REPORTED = "reported"
ORIGIN_SAVED = "saved"
ORIGIN_BOTH = "both"

# ``center_ms`` is when the server saved the point in ``lat`` and ``lng``; it is null when that point is
# the tile's anchor. The last five columns describe the fix that discovered the tile, if known.
EXPLORED_TILE_SCHEMA = build_struct(
    user_id=STRING,
    tile_x=INT,
    tile_y=INT,
    tile_z=INT,
    origin=STRING,
    first_ms=LONG,
    lat=DOUBLE,
    lng=DOUBLE,
    center_ms=LONG,
    fix_id=LONG,
    device_id=STRING,
    fraud_score=DOUBLE,
    history_count=INT,
    exploration_suspicious=BOOLEAN,
)
# ``fix_id`` identifies the discovery that produced the key, if any.
COVERAGE_KEY_SCHEMA = build_struct(
    user_id=STRING, level_xy=STRING, zoom=INT, date=LONG, fix_id=LONG
)


def _to_explored_tile_schema(df: DataFrame, **columns: Column) -> DataFrame:
    columns |= {name: F.col(name) for name in df.columns if name not in columns}
    return df.select(
        *[
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in EXPLORED_TILE_SCHEMA
        ]
    )


def reported_tiles(locations: DataFrame) -> DataFrame:
    """Return the tiles reported in each user's events, conformed to ``EXPLORED_TILE_SCHEMA``."""
    valid_locations = locations.filter(all_not_null("timestamp", *TILE_KEY))
    return _to_explored_tile_schema(
        valid_locations.groupBy(TILE_KEY).agg(F.min("timestamp").alias("first_ms")),
        origin=F.lit(ORIGIN_REPORTED),
    )


def discovered_tiles(discoveries: DataFrame) -> DataFrame:
    """Convert the exploration job's discoveries to ``EXPLORED_TILE_SCHEMA``, adding each tile's anchor point."""
    tiles = with_tile_anchors(discoveries)
    return _to_explored_tile_schema(
        tiles,
        tile_z=F.lit(GAME_ZOOM),
        origin=F.lit(ORIGIN_REPORTED),
        first_ms=F.col("timestamp"),
    )


def snapshot_tiles(saved_tiles: DataFrame) -> DataFrame:
    """Convert server-saved tiles to ``EXPLORED_TILE_SCHEMA`` without deduplicating. Incomplete centres become null."""
    has_center = all_not_null("center_point.lat", "center_point.lng")
    return _to_explored_tile_schema(
        saved_tiles,
        origin=F.lit(ORIGIN_SAVED),
        first_ms=F.col("saved_ms"),
        lat=F.when(has_center, F.col("center_point.lat")),
        lng=F.when(has_center, F.col("center_point.lng")),
        center_ms=F.when(has_center, F.col("saved_ms")),
    )


def merge_tiles(tiles: DataFrame) -> DataFrame:
    """Merge explored tiles into one row per key, keeping the earliest timestamp and the earliest saved centre.

    The merge is order-independent and idempotent, so a snapshot can be merged any number of times.
    """
    return _merge_tile_rows(tiles)


def find_changed_tiles(
    existing_tiles: DataFrame, incoming_tiles: DataFrame
) -> DataFrame:
    """Return the rows inserted or updated by merging ``incoming_tiles`` into ``existing_tiles``, with no extra shuffle."""
    value_struct = F.struct(
        *[name for name in EXPLORED_TILE_SCHEMA.names if name not in TILE_KEY]
    )
    combined_tiles = existing_tiles.withColumn("before", value_struct).unionByName(
        incoming_tiles, allowMissingColumns=True
    )
    return (
        _merge_tile_rows(combined_tiles, "before")
        .filter(~value_struct.eqNullSafe(F.col("before")))
        .drop("before")
    )


def _merge_tile_rows(tiles: DataFrame, *extra_cols: str) -> DataFrame:
    point = F.when(
        F.isnotnull("lat"), F.struct(F.isnull("center_ms"), "center_ms", "lat", "lng")
    )
    discovery = F.when(
        F.isnotnull("fix_id"), F.struct(*EXPLORED_TILE_SCHEMA.names[-5:])
    )
    merged_tiles = tiles.groupBy(TILE_KEY).agg(
        F.when(F.min("origin") == F.max("origin"), F.min("origin"))
        .otherwise(ORIGIN_BOTH)
        .alias("origin"),
        F.min("first_ms").alias("first_ms"),
        F.min(point).alias("point"),
        F.min(discovery).alias("discovery"),
        *[F.min(name).alias(name) for name in extra_cols],
    )
    return merged_tiles.select(
        *TILE_KEY,
        "origin",
        "first_ms",
        "point.lat",
        "point.lng",
        "point.center_ms",
        "discovery.*",
        *extra_cols,
    )


def _build_coverage_keys(points: DataFrame) -> DataFrame:
    """Build coverage keys at every zoom level from ``x`` and ``y`` at ``MAX_ZOOM``, with the minimum ``first`` per key.

    Points are pre-aggregated per game tile so that fewer rows are exploded across the coarser zoom levels.
    """

    def aggregate_to_zooms(
        cells: DataFrame, source_zoom: int, target_zooms: range
    ) -> DataFrame:
        return (
            cells.withColumn("zoom", F.explode(F.lit(list(target_zooms))))
            .selectExpr(
                "user_id",
                "zoom",
                f"x >> ({source_zoom} - zoom) AS x",
                f"y >> ({source_zoom} - zoom) AS y",
                "first",
            )
            .groupBy("user_id", "zoom", "x", "y")
            .agg(F.min("first").alias("first"))
        )

    fine_cells = aggregate_to_zooms(points, MAX_ZOOM, range(GAME_ZOOM, MAX_ZOOM + 1))
    coarse_cells = aggregate_to_zooms(
        fine_cells.filter(F.col("zoom") == GAME_ZOOM),
        GAME_ZOOM,
        range(MIN_ZOOM, GAME_ZOOM),
    )
    return fine_cells.unionByName(coarse_cells).select(
        "user_id", coverage_key("zoom", "x", "y").alias("level_xy"), "zoom", "first"
    )


def _with_date(keys: DataFrame, epoch_ms_col: str = "first") -> DataFrame:
    return keys.withColumn("date", floor_div(epoch_ms_col, SECOND_MS)).drop("first")


def _build_anchor_keys(tiles: DataFrame, first_seen_expr: str) -> DataFrame:
    """Build coverage keys for tile anchors using integer arithmetic. At higher zoom levels an anchor lies
    exactly on a tile boundary, where floating-point rounding could place it on either side.
    """
    scale_factor = 1 << (MAX_ZOOM - GAME_ZOOM)
    anchors = tiles.filter(F.col("tile_z") == GAME_ZOOM).selectExpr(
        "user_id",
        f"tile_x * {scale_factor}L AS x",
        f"tile_y * {scale_factor}L + {scale_factor // 2} AS y",
        f"{first_seen_expr} AS first",
    )
    return _build_coverage_keys(anchors)


def build_tile_pyramid(tiles: DataFrame) -> DataFrame:
    """Build coverage keys from the anchors of explored tiles at ``GAME_ZOOM``, with ``date`` in epoch seconds."""
    return _with_date(_build_anchor_keys(tiles, "first_ms"))


def build_discovery_pyramid(tiles: DataFrame) -> DataFrame:
    """Build the same keys as ``build_tile_pyramid``, adding the ``fix_id`` of each key's earliest discovery."""
    keys = _build_anchor_keys(tiles, "struct(first_ms, fix_id)")
    return _with_date(
        keys.withColumn("fix_id", F.col("first.fix_id")), "first.first_ms"
    )


def center_pyramid(saved_tiles: DataFrame) -> DataFrame:
    """Build coverage keys from the centre points of the server's saved tiles."""
    max_zoom_tile = point_to_tile(
        Point.of("center_point.lat", "center_point.lng"), MAX_ZOOM
    )
    center_points = saved_tiles.withColumns(
        {
            "x": max_zoom_tile["tile_x"],
            "y": max_zoom_tile["tile_y"],
            "first": F.col("saved_ms"),
        }
    )
    return _with_date(
        _build_coverage_keys(center_points.filter(all_not_null("x", "y")))
    )


def explored_tile_counts(
    locations: DataFrame, saved_tiles: DataFrame, players: DataFrame
) -> DataFrame:
    """Count previously saved, newly reported and total tiles per user. Players with no tiles get zero counts."""
    reported_df = locations.filter(all_not_null(*TILE_KEY)).select(
        *TILE_KEY, F.lit(False).alias("saved")
    )
    tiles = (
        reported_df.unionByName(
            saved_tiles.select(*TILE_KEY, F.lit(True).alias("saved"))
        )
        .groupBy(TILE_KEY)
        .agg(F.bool_or("saved").alias("saved"))
    )
    return (
        tiles.unionByName(players.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count_if("saved").alias("saved_count"),
            F.count_if(~F.col("saved")).alias("new_count"),
            F.count("saved").alias("total_count"),
        )
    )
