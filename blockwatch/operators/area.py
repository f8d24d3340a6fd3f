"""Areas around a point and the incidents inside them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.functions.spatial import bounding_box, check_metric, distance, l1_distance, l2_distance
from blockwatch.functions.time import year_quarter
from blockwatch.sources.incident_table import tile_filter


@dataclass(frozen=True)
class Area:
    """A centre (latitude first, as map pins give it), a radius in metres and a metric.

    An incident is inside when its distance is strictly below the radius: a
    diamond for ``l1`` (Manhattan), a circle for ``l2`` (Euclidean).
    """

    latitude: float
    longitude: float
    radius_m: float = 500.0
    metric: str = "l1"

    def __post_init__(self) -> None:
        check_metric(self.metric)
        object.__setattr__(self, "latitude", float(self.latitude))
        object.__setattr__(self, "longitude", float(self.longitude))
        object.__setattr__(self, "radius_m", float(self.radius_m))

    def label(self, address: str | None = None) -> str:
        """The address when given, else ``coordinate (lon, lat)`` to three decimals."""
        if address is not None:
            return address
        return f"coordinate ({self.longitude:.3f}, {self.latitude:.3f})"

    def distance(self, lat: Column, lon: Column) -> Column:
        return distance(lat, lon, self.latitude, self.longitude, self.metric)

    def contains(self, lat: Column, lon: Column) -> Column:
        """Membership test; the box part is a plain range filter for scan pushdown."""
        if self.radius_m <= 0:
            return F.lit(False)
        box = bounding_box(lat, lon, self.latitude, self.longitude, self.radius_m)
        return box & (self.distance(lat, lon) < F.lit(self.radius_m))


# The downtown neighbourhood used by the examples and the standard reports.
STANDARD_AREA = Area(latitude=41.883243, longitude=-87.627946, radius_m=500.0, metric="l1")


def select_area(incidents: DataFrame, area: Area) -> DataFrame:
    """Incidents strictly inside the area, repeats kept, labelled with ``year_quarter``.

    Null longitude is never inside.  A narrow projection of ``incidents`` keeps
    the selection narrow: only the columns the caller reads are scanned.  On
    the stored, tiled incident table the tile predicate prunes partitions.
    """
    inside = incidents.where(area.contains(F.col("latitude"), F.col("longitude")))
    if area.radius_m > 0 and {"tile_x", "tile_y"} <= set(incidents.columns):
        inside = inside.where(tile_filter(area.latitude, area.longitude, area.radius_m))
    return inside.withColumn("year_quarter", year_quarter(F.col("ts")))


def with_distances(incidents: DataFrame, centre_lat: float, centre_lon: float) -> DataFrame:
    """Adds ``dist_l1`` and ``dist_l2`` in metres from the centre (null without longitude)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return incidents.withColumns(
        {
            "dist_l1": l1_distance(lat, lon, centre_lat, centre_lon),
            "dist_l2": l2_distance(lat, lon, centre_lat, centre_lon),
        }
    )
