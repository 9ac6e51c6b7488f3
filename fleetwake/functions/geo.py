"""Geospatial bounding boxes and distances.

A point is a struct with `latitude` and `longitude` in degrees; `position_col()` builds one from the
columns with those names.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


class Box(NamedTuple):
    """A latitude/longitude bounding box. Bounds are inclusive and can be numbers or columns."""

    min_lat: float | Column
    max_lat: float | Column
    min_lon: float | Column
    max_lon: float | Column

    @classmethod
    def of(cls, struct: Column | None = None) -> "Box":
        """Build a box from the fields of `struct`, or from the row's columns if it is omitted."""
        return cls(
            *(col(field) if struct is None else struct[field] for field in cls._fields)
        )

    def holds(self, point: Column) -> Column:
        """Test containment: false if either coordinate is outside, else null if either is null."""
        in_lat_range = point["latitude"].between(self.min_lat, self.max_lat)
        return in_lat_range & point["longitude"].between(self.min_lon, self.max_lon)


# Bounding box of the main yard, used for Gold's in_geofence flag.
MAIN_YARD = Box(min_lat=41.80, max_lat=41.90, min_lon=-87.70, max_lon=-87.60)


def position_col() -> Column:
    """Return the row's position as a point struct."""
    return F.struct("latitude", "longitude")


def make_point(latitude: Column, longitude: Column) -> Column:
    """Build a point struct from latitude and longitude expressions."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def in_main_yard() -> Column:
    """Return whether the row's position is in the main yard."""
    return MAIN_YARD.holds(position_col())


def distance_km(start: Column, end: Column) -> Column:
    """Compute the haversine great-circle distance; null if either point is null."""
    start_lat = start["latitude"]
    end_lat = end["latitude"]
    sin_half_dlat = sin(radians(end_lat - start_lat) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(start_lat)) * cos(radians(end_lat)) * sin_half_dlon**2
    )
    # Rounding can push the haversine of antipodal points just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def unit_vector(position: Column) -> dict[str, Column]:
    """Convert a point to Cartesian coordinates on the unit sphere, keyed by axis.

    Euclidean distance between these vectors has the same ordering as great-circle distance, with
    no special cases at the poles or the antimeridian.
    """
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def squared_degrees(start: Column, end: Column) -> Column:
    """Compute the squared Euclidean distance in the latitude/longitude plane."""
    return (end["latitude"] - start["latitude"]) ** 2 + (
        end["longitude"] - start["longitude"]
    ) ** 2


def plane_vector(position: Column) -> dict[str, Column]:
    """Convert a point to planar coordinates scaled to fit in the unit sphere, keyed by axis."""
    return {
        "x": position["longitude"] / 360,
        "y": position["latitude"] / 360,
        "z": lit(0.0),
    }


class DistanceMetric(NamedTuple):
    """A `distance` and a `vector` embedding within the unit sphere that preserves its ordering."""

    distance: Callable[[Column, Column], Column]
    vector: Callable[[Column], dict[str, Column]]


GLOBE = DistanceMetric(distance_km, unit_vector)
PLANE = DistanceMetric(squared_degrees, plane_vector)


def grid_cell(degrees: Column | str, cells_per_degree: Column | float) -> Column:
    """Return the index of the grid cell containing a coordinate; negative values round down."""
    degrees = col(degrees) if isinstance(degrees, str) else degrees
    return floor(degrees * cells_per_degree).cast("int")
