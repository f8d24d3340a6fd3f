"""The stored incident table, laid out for area queries.

The normalized incidents are written as Parquet partitioned by a coarse
spatial tile (``tile_x``, ``tile_y``: 5 km squares on the flat-earth grid with
origin 0, 0) and, inside each file, in the order of a Z-curve through the tile.
Rows near each other in both directions then share a row group.  An area query
prunes whole tile folders by their names and, inside the remaining files,
skips row groups by their latitude and longitude statistics.

Before the write, rows are rebalanced by tile: adaptive execution splits a hot
tile (one block can hold a tenth of all incidents) over several tasks and joins
small tiles into one, by their measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.columns import INCIDENT_COLUMNS
from blockwatch.functions.spatial import METRES_PER_DEGREE_LATITUDE, METRES_PER_DEGREE_LONGITUDE, cell_index

# Side of a storage tile in metres.
TILE_M = 5000.0
TILE_COLUMNS = ("tile_x", "tile_y")
# The Z-curve halves a tile this often in each direction, down to cells of about 20 m.
CURVE_BITS = 8


def with_tiles(incidents: DataFrame) -> DataFrame:
    """Adds ``tile_x, tile_y`` (null when the coordinate is null)."""
    return incidents.withColumns(
        {
            "tile_x": cell_index(F.col("longitude"), 0.0, METRES_PER_DEGREE_LONGITUDE, TILE_M),
            "tile_y": cell_index(F.col("latitude"), 0.0, METRES_PER_DEGREE_LATITUDE, TILE_M),
        }
    )


def curve_position(lat: Column, lon: Column) -> Column:
    """Place on the Z-curve through the point's tile: the bits of its two cell numbers in turn; null without coordinates."""
    cell_m = TILE_M / 2**CURVE_BITS
    x = F.pmod(cell_index(lon, 0.0, METRES_PER_DEGREE_LONGITUDE, cell_m), F.lit(2**CURVE_BITS))
    y = F.pmod(cell_index(lat, 0.0, METRES_PER_DEGREE_LATITUDE, cell_m), F.lit(2**CURVE_BITS))
    place = F.lit(0)
    for bit in range(CURVE_BITS):
        pair = x.bitwiseAND(1 << bit) + 2 * y.bitwiseAND(1 << bit)
        place = place + F.shiftleft(pair, bit)
    return place


def write_incident_table(incidents: DataFrame, path: str, row_group_bytes: int = 32 << 20) -> DataFrame:
    """Write the tiled incident table at ``path`` and return it read back.

    Smaller row groups skip more rows around a small area, but take more requests to read a large one.
    """
    tiled = with_tiles(incidents.select(*INCIDENT_COLUMNS))
    (
        tiled.hint("rebalance", *TILE_COLUMNS)
        .sortWithinPartitions("tile_x", "tile_y", curve_position(F.col("latitude"), F.col("longitude")))
        .write.mode("overwrite")
        .option("parquet.block.size", row_group_bytes)
        .partitionBy(*TILE_COLUMNS)
        .parquet(path)
    )
    return read_incident_table(incidents.sparkSession, path)


def read_incident_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored incidents with their tile columns (used for pruning)."""
    return spark.read.parquet(path)


def tile_filter(centre_lat: float, centre_lon: float, radius_m: float) -> Column:
    """Partition predicate: the tiles a radius around the centre can touch."""
    pad = 1.0

    def span(centre: float, scale: float) -> tuple[int, int]:
        mid = centre * scale
        return int((mid - radius_m - pad) // TILE_M), int((mid + radius_m + pad) // TILE_M)

    x_lo, x_hi = span(centre_lon, METRES_PER_DEGREE_LONGITUDE)
    y_lo, y_hi = span(centre_lat, METRES_PER_DEGREE_LATITUDE)
    return F.col("tile_x").between(x_lo, x_hi) & F.col("tile_y").between(y_lo, y_hi)
