"""Flat-earth distances, bounding boxes and grid cells.

Offsets are measured in metres with one scale per axis, which is accurate to
well under one percent across a city the size of Chicago:

    dx = |longitude - centre_longitude| * METRES_PER_DEGREE_LONGITUDE
    dy = |latitude  - centre_latitude|  * METRES_PER_DEGREE_LATITUDE
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per degree at latitude 41.9 (Chicago): longitude, then latitude.
METRES_PER_DEGREE_LONGITUDE = 82730.0
METRES_PER_DEGREE_LATITUDE = 111375.0

METRICS = ("l1", "l2")

# Padding of bounding boxes and cell ranges, so floating-point rounding can
# never push a point that is inside the area out of its box.
_BOX_PAD_DEGREES = 1e-9
_CELL_PAD_METRES = 1.0


def _col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def offsets(lat: Column, lon: Column, centre_lat, centre_lon) -> tuple[Column, Column]:
    """(dx, dy) in metres from the centre; null when either coordinate is null."""
    dx = F.abs(lon - _col(centre_lon)) * F.lit(METRES_PER_DEGREE_LONGITUDE)
    dy = F.abs(lat - _col(centre_lat)) * F.lit(METRES_PER_DEGREE_LATITUDE)
    return dx, dy


def l1_distance(lat: Column, lon: Column, centre_lat, centre_lon) -> Column:
    dx, dy = offsets(lat, lon, centre_lat, centre_lon)
    return dx + dy


def l2_distance(lat: Column, lon: Column, centre_lat, centre_lon) -> Column:
    dx, dy = offsets(lat, lon, centre_lat, centre_lon)
    return F.sqrt(dx * dx + dy * dy)


def distance(lat: Column, lon: Column, centre_lat, centre_lon, metric) -> Column:
    """Distance in metres under ``metric``: a Python string, or a column of them."""
    if isinstance(metric, str):
        check_metric(metric)
        fn = l1_distance if metric == "l1" else l2_distance
        return fn(lat, lon, centre_lat, centre_lon)
    return (
        F.when(metric == "l1", l1_distance(lat, lon, centre_lat, centre_lon))
        .when(metric == "l2", l2_distance(lat, lon, centre_lat, centre_lon))
        .otherwise(F.raise_error(F.concat(F.lit("unknown distance metric: "), metric)).cast("double"))
    )


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    return metric


def bounding_box(lat: Column, lon: Column, centre_lat: float, centre_lon: float, radius_m: float) -> Column:
    """Coordinate ranges that contain every point nearer than ``radius_m`` under either metric.

    Plain range predicates on the coordinate columns reach the Parquet scan of
    a typed table, so row groups far from the area are skipped.
    """
    half_lat = radius_m / METRES_PER_DEGREE_LATITUDE + _BOX_PAD_DEGREES
    half_lon = radius_m / METRES_PER_DEGREE_LONGITUDE + _BOX_PAD_DEGREES
    return lat.between(centre_lat - half_lat, centre_lat + half_lat) & lon.between(
        centre_lon - half_lon, centre_lon + half_lon
    )


def cell_index(coord: Column, origin, metres_per_degree: float, cell_m: float) -> Column:
    """Grid index ``floor((coord - origin) * metres_per_degree / cell_m)`` as bigint."""
    return F.floor((coord - _col(origin)) * F.lit(metres_per_degree) / F.lit(float(cell_m)))


def cell_range(centre: Column, radius_m: Column, metres_per_degree: float, cell_m: float | Column) -> tuple[Column, Column]:
    """First and last grid index (origin 0) a radius around ``centre`` can touch."""
    mid = centre * F.lit(metres_per_degree)
    lo = F.floor((mid - radius_m - F.lit(_CELL_PAD_METRES)) / _col(cell_m))
    hi = F.floor((mid + radius_m + F.lit(_CELL_PAD_METRES)) / _col(cell_m))
    return lo, hi
