"""Column expressions for coordinates, regions and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.numbers import parse_number, parse_rounded
from starwright.functions.text import split_item

EARTH_RADIUS_KM = 6371.0


def region_suffix(iso_region: Column) -> Column:
    """Extract the subdivision from an ISO region code, e.g. ``PA`` from ``US-PA``."""
    return F.substring(iso_region, 4, 5)


def split_coordinates(text: Column, scale: int = 2) -> tuple[Column, Column]:
    """Parse ``longitude, latitude`` into two rounded columns, each null if not numeric."""
    return parse_rounded(split_item(text, 0), scale), parse_rounded(
        split_item(text, 1), scale
    )


def signed_degrees(text: Column, positive: str) -> Column:
    """Parse degrees with a hemisphere suffix, negating the value unless the last character is ``positive``."""
    degrees = parse_number(F.left(text, F.length(text) - 1))
    return F.when(text.endswith(positive), degrees).otherwise(0.0 - degrees)


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )
