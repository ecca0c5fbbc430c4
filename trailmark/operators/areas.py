"""Connected components of the tile grid: per-player territories and game-wide hotspots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import all_not_null
from trailmark.functions.geo import TILE_COLUMNS
from trailmark.operators.components import connected_components
from trailmark.operators.exploration import with_tiles
from trailmark.operators.joins import skew_join
from trailmark.sources.scratch import materialize

# Offsets to a tile's neighbours. Adjacency is symmetric, so opposite offsets are omitted.
EDGE_OFFSETS = ((1, 0), (0, 1))
EDGE_AND_CORNER_OFFSETS = (*EDGE_OFFSETS, (1, 1), (1, -1))

_TILE_XY_COLUMNS = ["tile_x", "tile_y"]


def with_area_ids(
    tiles: DataFrame, group_cols: Sequence[str], offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add an ``area`` ID to distinct tiles, shared by tiles in the same group that are connected via ``offsets``.

    ``group_cols`` must be non-null, and only the first may contain free text.
    """

    def node_id(dx: int, dy: int) -> Column:
        return F.concat_ws(
            ":",
            *group_cols,
            F.col("tile_x").cast("long") + dx,
            F.col("tile_y").cast("long") + dy,
        )

    nodes = tiles.withColumn("node", node_id(0, 0))
    candidate_edges = nodes.select(
        F.col("node").alias("a"),
        F.explode(F.array(*[node_id(*offset) for offset in offsets])).alias("b"),
    )
    edges = candidate_edges.join(
        nodes.select(F.col("node").alias("b")), "b", "left_semi"
    )
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    return labelled_nodes.select(
        *tiles.columns, F.coalesce("component", "node").alias("area")
    )


def _root_tile_columns() -> list[Column]:
    """Return aggregate expressions for an area's root tile, the minimum by ``tile_x``, then ``tile_y``."""
    root_tile = F.min(F.struct(*_TILE_XY_COLUMNS))
    return [root_tile["tile_x"].alias("root_x"), root_tile["tile_y"].alias("root_y")]


def compute_explored_territories(saved_tiles: DataFrame) -> DataFrame:
    """Group tiles into edge-connected territories per user and zoom level, with their size and bounds."""
    group_cols = ["user_id", "tile_z"]
    tiles = materialize(saved_tiles.select("user_id", *TILE_COLUMNS).distinct())
    territories = with_area_ids(tiles, group_cols, EDGE_OFFSETS).groupBy(
        *group_cols, "area"
    )
    return territories.agg(
        *_root_tile_columns(),
        F.count("*").alias("tiles"),
        F.max("tile_x").alias("max_x"),
        F.min("tile_y").alias("min_y"),
        F.max("tile_y").alias("max_y"),
    ).drop("area")


def activity_hotspots(locations: DataFrame, min_users: int = 3) -> DataFrame:
    """Cluster adjacent tiles that each have at least ``min_users`` visitors and aggregate their activity."""
    user_tile_stats = materialize(
        with_tiles(locations.filter(all_not_null("user_id", "latitude", "longitude")))
        .groupBy(*_TILE_XY_COLUMNS, "user_id")
        .agg(
            F.count("*").alias("visits"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lng_sum"),
        )
    )
    hotspot_tiles = (
        user_tile_stats.groupBy(_TILE_XY_COLUMNS)
        .count()
        .filter(F.col("count") >= min_users)
        .drop("count")
    )
    hotspots = skew_join(
        user_tile_stats,
        with_area_ids(hotspot_tiles, [], EDGE_AND_CORNER_OFFSETS),
        _TILE_XY_COLUMNS,
    ).groupBy("area")
    return hotspots.agg(
        *_root_tile_columns(),
        F.count_distinct(*_TILE_XY_COLUMNS).alias("tiles"),
        F.sum("visits").alias("events"),
        F.count_distinct("user_id").alias("users"),
        (F.sum("lat_sum") / F.sum("visits")).alias("center_lat"),
        (F.sum("lng_sum") / F.sum("visits")).alias("center_lng"),
    ).drop("area")
