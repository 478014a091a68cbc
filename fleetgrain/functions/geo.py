"""Distances and grid cells for positions in decimal degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def planar_distance(delta_lon: Column, delta_lat: Column) -> Column:
    """Return the Euclidean distance in degrees, treating longitude and latitude as Cartesian coordinates."""
    return sqrt(delta_lon * delta_lon + delta_lat * delta_lat)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    # Rounding error can push the value outside [0, 1] for antipodal points and out-of-range latitudes.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    has_coordinates = (
        lon1.isNotNull() & lat1.isNotNull() & lon2.isNotNull() & lat2.isNotNull()
    )
    return when(has_coordinates, 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    return haversine_km(lon1, lat1, lon2, lat2) * 1000


def has_position() -> Column:
    """Check whether both longitude and latitude are non-null."""
    return col("longitude").isNotNull() & col("latitude").isNotNull()


def has_valid_position() -> Column:
    """Check whether the coordinates are in range and not (0, 0), which devices report when they have no GPS fix."""
    longitude = col("longitude")
    latitude = col("latitude")
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return has_position() & in_range & ((longitude != 0) | (latitude != 0))


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` grid indices for the row's position, which must be valid."""
    return [
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
    ]
