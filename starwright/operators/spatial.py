"""Geospatial nearest-neighbour search using equi-joins on grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.geo import EARTH_RADIUS_KM, haversine_km
from starwright.operators.joins import skew_join
from starwright.operators.reshape import union_all
from starwright.scratch import materialize

_CELL_COLUMNS = ["x", "y", "z"]
_REFINEMENT_FACTOR = 4
_MIN_RADIUS_KM = 0.001


def nearest_within(
    points: DataFrame, sites: DataFrame, radius_km: float, crowded: int = 64
) -> DataFrame:
    """Find the nearest site within ``radius_km`` of each distinct point, omitting unmatched points.

    Takes ``points (lat, lon)`` and ``sites (lat, lon, site)`` in degrees, and returns ``lat``, ``lon``, ``site``
    and ``distance_km``. Distances are compared at micrometre precision, with ties broken by the smallest ``site``.

    The 3D Cartesian grid needs no special handling at the poles or the antimeridian.
    If any cell has more than ``crowded`` sites, smaller radii are searched first. Points matched at a smaller
    radius are excluded from later passes, which avoids joining them to the many sites of a larger cell.
    """
    unmatched_points = points.toDF("lat", "lon").distinct()
    sites = (
        sites.toDF("site_lat", "site_lon", "site")
        .groupBy("site_lat", "site_lon")
        .agg(F.min("site").alias("site"))
    )
    sites = materialize(sites, "sites")

    radii = [radius_km]
    while radii[0] > _MIN_RADIUS_KM and _max_sites_per_cell(sites, radii[0]) > crowded:
        radii.insert(0, radii[0] / _REFINEMENT_FACTOR)
    matches = []
    for radius in radii[:-1]:
        matches.append(
            materialize(_find_nearest_sites(unmatched_points, sites, radius), "nearest")
        )
        unmatched_points = materialize(
            unmatched_points.join(matches[-1], ["lat", "lon"], "left_anti"), "points"
        )
    return union_all(
        [*matches, _find_nearest_sites(unmatched_points, sites, radius_km)]
    )


def _grid_position(lat_col: str, lon_col: str, radius_km: float) -> dict[str, Column]:
    """Return Cartesian coordinates in grid cell units. A cell's edge is slightly over twice the search radius."""
    scale = 1 / (2.001 * min(radius_km / EARTH_RADIUS_KM, math.pi))
    xy_radius = scale * F.cos(F.radians(lat_col))
    x = xy_radius * F.cos(F.radians(lon_col))
    y = xy_radius * F.sin(F.radians(lon_col))
    z = scale * F.sin(F.radians(lat_col))
    return dict(zip(_CELL_COLUMNS, (x, y, z)))


def _with_grid_cell(
    df: DataFrame, lat_col: str, lon_col: str, radius_km: float
) -> DataFrame:
    return df.withColumns(
        {
            axis: F.floor(coord)
            for axis, coord in _grid_position(lat_col, lon_col, radius_km).items()
        }
    )


def _max_sites_per_cell(sites: DataFrame, radius_km: float) -> int:
    counts = (
        _with_grid_cell(sites, "site_lat", "site_lon", radius_km)
        .groupBy(*_CELL_COLUMNS)
        .count()
    )
    return counts.agg(F.max("count")).first()[0] or 0


def _find_nearest_sites(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    # The search radius extends half a cell in each direction, so replicate each site to two cells per axis.
    for axis, coord in _grid_position("site_lat", "site_lon", radius_km).items():
        sites = sites.withColumn(
            axis, F.explode(F.array(F.floor(coord - 0.5), F.floor(coord - 0.5) + 1))
        )
    distance = haversine_km(*map(F.col, ("lat", "lon", "site_lat", "site_lon")))
    candidates = skew_join(
        _with_grid_cell(points, "lat", "lon", radius_km), sites, _CELL_COLUMNS
    ).withColumn("distance_km", distance)
    return (
        candidates.filter(F.col("distance_km") <= radius_km)
        .groupBy("lat", "lon")
        .agg(
            F.min(F.struct(F.round("distance_km", 9), "site", "distance_km")).alias(
                "best"
            )
        )
        .select("lat", "lon", "best.site", "best.distance_km")
    )
