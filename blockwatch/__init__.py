"""Neighbourhood analytics on geotagged police-incident records, built on Spark.

The library turns raw incident exports (text as city data portals publish it)
into a typed, decoded incident table, selects the incidents near a point, and
computes counts, rankings, time profiles, density curves, hotspot grids and
combined area reports.  Every job is a lazy Spark DataFrame built from built-in
expressions, so Catalyst plans it and the work scales out with the cluster.
"""

from blockwatch.operators.area import STANDARD_AREA, Area

__all__ = ["Area", "STANDARD_AREA"]
