"""Filters that determine which GPS fixes are eligible for ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from trailmark.operators.movement import select_located_fixes
from trailmark.session import estimate_size_bytes
from trailmark.sources.scratch import materialize

# The app's fallback when the device reports a null or zero accuracy.
DEFAULT_ACCURACY_METERS = 50.0

_CELL_DEGREES = 10
_MAX_CELLS = (360 // _CELL_DEGREES + 1) ** 2


def _grid_cell_index(degrees: str) -> Column:
    """Return the coarse grid index of a coordinate column, clamping its values to [-180, 180]."""
    return F.expr(
        f"int(floor(least(greatest({degrees}, -180), 180) / {_CELL_DEGREES}))"
    )


def exclude_blocked_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Drop points that fall inside or on the boundary of any region's bounding box.

    Each box is exploded into the grid cells it overlaps, so a point is compared only with the boxes
    in its own cell, using an equi-join that scales to any number of boxes.
    """
    region_cells = (
        regions.select("min_lat", "max_lat", "min_lng", "max_lng")
        .withColumn(
            "lat_cell",
            F.explode(
                F.sequence(_grid_cell_index("min_lat"), _grid_cell_index("max_lat"))
            ),
        )
        .withColumn(
            "lng_cell",
            F.explode(
                F.sequence(_grid_cell_index("min_lng"), _grid_cell_index("max_lng"))
            ),
        )
    )
    if estimate_size_bytes(regions) * _MAX_CELLS > MAX_BROADCAST_BYTES:
        # Spark's size estimate ignores the explode. Materialize so the join strategy is based on the actual size.
        region_cells = materialize(region_cells)
    same_cell = (_grid_cell_index("latitude") == F.col("lat_cell")) & (
        _grid_cell_index("longitude") == F.col("lng_cell")
    )
    in_bounds = F.expr(
        "latitude >= min_lat AND latitude <= max_lat AND longitude >= min_lng AND longitude <= max_lng"
    )
    return points.join(region_cells, same_cell & in_bounds, "left_anti")


def filter_by_consent(points: DataFrame, players: DataFrame) -> DataFrame:
    """Drop points from users who disabled uploads. A missing profile or setting counts as enabled."""
    return lookup_join(
        points,
        players.filter("NOT upload_enabled").select("user_id"),
        ["user_id"],
        "left_anti",
    )


def admit_fixes(fixes: DataFrame, players: DataFrame, regions: DataFrame) -> DataFrame:
    """Return deduplicated fixes that have coordinates and user consent and are outside the blocked regions."""
    deduplicated_df = select_located_fixes(
        fixes, "accuracy", "speed", "session_id", "platform", "app_version"
    )
    allowed_df = exclude_blocked_regions(
        filter_by_consent(deduplicated_df, players), regions
    )
    accuracy = F.when(F.col("accuracy") != 0, F.col("accuracy")).otherwise(
        DEFAULT_ACCURACY_METERS
    )
    return allowed_df.select(deduplicated_df.columns).withColumn("accuracy", accuracy)
