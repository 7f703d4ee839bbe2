"""Distance functions for a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from georec.functions.columns import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
UNITS_PER_KM = {"km": 1.0, "m": 1000.0}


def haversine(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    unit: str = "km",
) -> Column:
    """Return the great-circle distance between two points given in degrees.

    The result is null unless all four coordinates are finite.
    """
    if unit not in UNITS_PER_KM:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_KM)}, not {unit!r}")
    phi1, lambda1, phi2, lambda2 = (
        F.radians(as_column(c)) for c in (lat1, lon1, lat2, lon2)
    )
    lat_term = F.sin((phi2 - phi1) / 2) ** 2
    lon_term = F.cos(phi1) * F.cos(phi2) * F.sin((lambda2 - lambda1) / 2) ** 2
    return (
        _half_chord_to_arc_km(F.nanvl(F.sqrt(lat_term + lon_term), F.lit(None)))
        * UNITS_PER_KM[unit]
    )


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in kilometres."""
    return _half_chord_to_arc_km(chord_km / (2 * EARTH_RADIUS_KM))


def is_valid_point(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Return whether both coordinates are within WGS84 bounds."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def _half_chord_to_arc_km(half_chord: Column) -> Column:
    # For antipodal points, rounding error can push the input just above 1, where asin is NaN.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)
