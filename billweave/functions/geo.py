"""Geospatial expressions over ``lat`` and ``lon`` columns in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def has_valid_location() -> Column:
    """Return true if both coordinates are in range and are not the placeholder (0, 0). NaN is out of range."""
    lat, lon = col("lat"), col("lon")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def valid_location() -> Column:
    """Return the location as a struct that sorts by lat, then lon, or null if it is invalid."""
    return when(has_valid_location(), struct("lat", "lon"))


def to_cartesian(radius: float = 1.0) -> dict[str, Column]:
    """Convert the location to ``x``, ``y`` and ``z``, avoiding special cases at the date line and poles."""
    lat, lon = radians("lat"), radians("lon")
    return {
        "x": radius * cos(lat) * cos(lon),
        "y": radius * cos(lat) * sin(lon),
        "z": radius * sin(lat),
    }


def z_order() -> Column:
    """Return the Z-order index of a valid location. Nearby indexes are usually geographically close."""

    def spread_bits(coordinate_col: str) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit next to each one, ready for interleaving.
        quantized = floor((col(coordinate_col) + 180) / 360 * 2**30)
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits("lat") * 2 + spread_bits("lon")


def chord_to_arc_metres(chord_metres: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance in metres."""
    return (
        2 * EARTH_RADIUS_M * asin(least(chord_metres / (2 * EARTH_RADIUS_M), lit(1.0)))
    )


def great_circle_metres(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_dlat = sin(radians(other_lat - lat) / 2)
    sin_dlon = sin(radians(other_lon - lon) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_dlon * sin_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
