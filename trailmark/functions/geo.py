"""Great-circle distances and Web Mercator tile grid conversions."""

import math
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# Game grid settings: the zoom level at which tiles are awarded, the zoom range of the fog overlay, the
# clamp on sin(latitude) that keeps the projection finite at the poles, and the precision of stored anchor points.
GAME_ZOOM = 17
MIN_ZOOM = 2
MAX_ZOOM = 21
MAX_SINE = 0.9999
ANCHOR_DECIMALS = 10

TILE_COLUMNS = ("tile_x", "tile_y", "tile_z")


class Point(NamedTuple):
    """Latitude and longitude columns, in degrees."""

    lat: Column
    lng: Column

    @classmethod
    def of(
        cls, lat: ColumnOrName = "latitude", lng: ColumnOrName = "longitude"
    ) -> "Point":
        return cls(as_column(lat), as_column(lng))

    def earlier(self, window: WindowSpec, offset: int = 1) -> "Point":
        """Return this point lagged by ``offset`` rows over the window."""
        return Point(
            F.lag(self.lat, offset).over(window), F.lag(self.lng, offset).over(window)
        )


def distance_km(start: Point, end: Point) -> Column:
    """Compute the haversine great-circle distance. It is 0 for equal points and never NaN for antipodes."""
    lat_term = F.pow(F.sin(F.radians(end.lat - start.lat) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(end.lng - start.lng) / 2), 2)
    haversine = F.abs(
        lat_term + F.cos(F.radians(start.lat)) * F.cos(F.radians(end.lat)) * lng_term
    )
    half_angle = F.atan2(
        F.sqrt(haversine), F.sqrt(F.greatest(1 - haversine, F.lit(0.0)))
    )
    return half_angle * (2 * EARTH_RADIUS_KM)


def points_within_tolerance(point_a: Point, point_b: Point, degrees: float) -> Column:
    """Return true where the points differ by less than ``degrees`` on both axes."""
    return (F.abs(point_a.lat - point_b.lat) < degrees) & (
        F.abs(point_a.lng - point_b.lng) < degrees
    )


def _tiles_per_axis(zoom: int | Column) -> Column:
    return F.pow(F.lit(2.0), F.lit(zoom))


def point_to_tile(point: Point, zoom: int | Column = GAME_ZOOM) -> dict[str, Column]:
    """Return a point's ``tile_x`` and ``tile_y``. They are out of range near the poles and at 180 degrees east."""
    sin_lat = F.sin(F.radians(point.lat))
    sin_lat = F.signum(sin_lat) * F.least(F.abs(sin_lat), F.lit(MAX_SINE))
    tiles_per_axis = _tiles_per_axis(zoom)
    northing = F.log((1 + sin_lat) / (1 - sin_lat)) / (4 * math.pi)
    return {
        "tile_x": F.floor(tiles_per_axis * (0.5 + point.lng / 360)).try_cast("int"),
        "tile_y": F.floor(tiles_per_axis * (0.5 - northing)).try_cast("int"),
    }


def tile_to_anchor(
    x: ColumnOrName, y: ColumnOrName, zoom: int | Column = GAME_ZOOM
) -> Point:
    """Return the anchor point that the app stores for a tile: the midpoint of its west edge."""
    tiles_per_axis = _tiles_per_axis(zoom)
    lat = F.degrees(
        F.atan(F.sinh(math.pi * (1 - (2.0 * as_column(y) + 1) / tiles_per_axis)))
    )
    lng = 360.0 * as_column(x) / tiles_per_axis - 180
    return Point(F.round(lat, ANCHOR_DECIMALS), F.round(lng, ANCHOR_DECIMALS))


def tile_id(
    x: ColumnOrName = "tile_x", y: ColumnOrName = "tile_y", zoom: int = GAME_ZOOM
) -> Column:
    """Build the ``x-y-z`` tile ID used in fraud reports."""
    return F.concat_ws("-", x, y, F.lit(zoom))


def coverage_key(zoom: ColumnOrName, x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build the ``z-x-y`` lookup key that the map uses to check whether a tile is explored."""
    return F.concat_ws("-", zoom, x, y)
