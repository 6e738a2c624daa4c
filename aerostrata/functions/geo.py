"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(start: Column, end: Column) -> Column:
    """Return the haversine distance in miles between two structs of ``latitude`` and ``longitude`` in degrees."""

    def haversine(coordinate: str) -> Column:
        return F.sin(F.radians(end[coordinate] - start[coordinate]) / 2) ** 2

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    # Clamp the half chord: floating-point error can push it just above 1 for antipodal points.
    return (
        2
        * EARTH_RADIUS_MILES
        * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
