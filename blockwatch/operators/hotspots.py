"""Citywide hotspot grids and distance rings.

Cells are squares on the flat-earth offsets from an origin point.  Grid
counts are bounded by the city's area divided by the cell size, so results
stay small however many incidents there are; the aggregates shuffle only
per-task partial counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.functions.spatial import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
    cell_index,
    l1_distance,
)
from blockwatch.operators.area import STANDARD_AREA, Area
from blockwatch.operators.summary import count_by, n_rows


def with_grid_cell(incidents: DataFrame, origin: Area = STANDARD_AREA, cell_m: float = 250.0) -> DataFrame:
    """Adds ``cell_x, cell_y``; rows without a longitude are dropped."""
    return incidents.where(F.col("longitude").isNotNull()).withColumns(
        {
            "cell_x": cell_index(F.col("longitude"), origin.longitude, METRES_PER_DEGREE_LONGITUDE, cell_m),
            "cell_y": cell_index(F.col("latitude"), origin.latitude, METRES_PER_DEGREE_LATITUDE, cell_m),
        }
    )


def hotspot_grid_counts(incidents: DataFrame, origin: Area = STANDARD_AREA, cell_m: float = 250.0) -> DataFrame:
    """``cell_x, cell_y, violent, n`` for every cell and class with incidents."""
    keys = ["cell_x", "cell_y", "violent"]
    return count_by(with_grid_cell(incidents, origin, cell_m), *keys)


def top_hotspot_cells(
    incidents: DataFrame, k: int = 20, origin: Area = STANDARD_AREA, cell_m: float = 250.0
) -> DataFrame:
    """``rank, cell_x, cell_y, n, n_violent``: the ``k`` busiest cells.

    Ties go to the lower ``cell_y``, then the lower ``cell_x``.  The global
    ranking window sees one row per cell, and Spark's window group limit keeps
    only the first ``k`` of each task before the single-partition step.
    """
    per_cell = (
        with_grid_cell(incidents, origin, cell_m)
        .groupBy("cell_x", "cell_y")
        .agg(n_rows(), F.count_if(F.col("violent") == "violent").alias("n_violent"))
    )
    order = Window.orderBy(F.desc("n"), F.asc("cell_y"), F.asc("cell_x"))
    return (
        per_cell.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("rank", "cell_x", "cell_y", "n", "n_violent")
        .orderBy("rank")
    )


def density_surface(
    incidents: DataFrame, origin: Area = STANDARD_AREA, cell_m: float = 250.0, bandwidth_m: float = 500.0
) -> DataFrame:
    """``cell_x, cell_y, violent, density``: smoothed incidents per square kilometre at the centre of each grid cell.

    Every incident spreads over the cells whose centre is nearer than ``bandwidth_m``, with the weight
    ``(1 - (d / bandwidth_m) ** 2) ** 2``, scaled so that it adds up to one incident. Cells that no incident reaches have no row.

    The weights are summed per cell of origin first, one column per neighbour, so the incidents are shuffled
    as one row per cell and task.
    """
    reach = math.ceil(bandwidth_m / cell_m - 0.5)
    steps = [(i, j) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)]
    x = (F.col("longitude") - origin.longitude) * METRES_PER_DEGREE_LONGITUDE
    y = (F.col("latitude") - origin.latitude) * METRES_PER_DEGREE_LATITUDE
    placed = with_grid_cell(incidents, origin, cell_m).select("cell_x", "cell_y", "violent", x.alias("x"), y.alias("y"))
    scale = 3 / (math.pi * (bandwidth_m / 1000) ** 2)

    def weight(i: int, j: int) -> Column:
        dx = (F.col("cell_x") + (i + 0.5)) * cell_m - F.col("x")
        dy = (F.col("cell_y") + (j + 0.5)) * cell_m - F.col("y")
        squared = (dx * dx + dy * dy) / bandwidth_m**2
        return F.when(squared < 1, (1 - squared) * (1 - squared) * scale)

    sums = placed.groupBy("cell_x", "cell_y", "violent").agg(*[F.sum(weight(i, j)).alias(f"w{n}") for n, (i, j) in enumerate(steps)])
    spread = F.array(*[
        F.struct((F.col("cell_x") + i).alias("cell_x"), (F.col("cell_y") + j).alias("cell_y"), F.col(f"w{n}").alias("w"))
        for n, (i, j) in enumerate(steps)
    ])
    reached = sums.select("violent", F.explode(spread).alias("to")).where("to.w is not null")
    return reached.groupBy("to.cell_x", "to.cell_y", "violent").agg(F.sum("to.w").alias("density"))


def distance_ring_counts(
    incidents: DataFrame, centre: Area = STANDARD_AREA, ring_m: float = 100.0, max_m: float = 2000.0
) -> DataFrame:
    """``ring, violent, n, per_km2``: incidents per Manhattan-distance ring around the centre.

    Ring ``r`` holds distances in ``[r * ring_m, (r + 1) * ring_m)``; ``per_km2``
    divides by the ring's area, the difference of two diamonds ``2 d^2``.
    """
    d = l1_distance(F.col("latitude"), F.col("longitude"), centre.latitude, centre.longitude)
    ring = F.floor(d / F.lit(ring_m)).cast("int")
    counts = count_by(incidents.where(d < F.lit(max_m)).withColumn("ring", ring), "ring", "violent")
    outer = F.lit(ring_m) * (F.col("ring") + 1)
    inner = F.lit(ring_m) * F.col("ring")
    area_km2 = F.lit(2.0) * (outer * outer - inner * inner) / F.lit(1e6)
    return counts.withColumn("per_km2", F.col("n") / area_km2).orderBy("ring", "violent")
