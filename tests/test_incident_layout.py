"""The stored incident table lets a small area skip row groups in both directions."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blockwatch.columns import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blockwatch.functions.spatial import METRES_PER_DEGREE_LATITUDE, METRES_PER_DEGREE_LONGITUDE
from blockwatch.sources.incident_table import TILE_M, write_incident_table


def test_small_area_reads_few_row_groups(spark, tmp_path):
    draw = random.Random(5)
    # 40,000 made-up places in one tile, and one incident without a place.
    west, south = -1450 * TILE_M, 932 * TILE_M
    places = [((south + draw.random() * TILE_M) / METRES_PER_DEGREE_LATITUDE, (west + draw.random() * TILE_M) / METRES_PER_DEGREE_LONGITUDE)
              for _ in range(40_000)]
    kinds = dict(part.split() for part in INCIDENT_SCHEMA.split(", "))
    rows = spark.createDataFrame([*places, (None, None)], "latitude double, longitude double").select(
        *[F.col(c) if c in ("latitude", "longitude") else F.lit(None).cast(kinds[c]).alias(c) for c in INCIDENT_COLUMNS]
    )
    stored = write_incident_table(rows, str(tmp_path / "table"), row_group_bytes=16_384)
    assert stored.count() == 40_001

    lat = (south + TILE_M * 0.3) / METRES_PER_DEGREE_LATITUDE, (south + TILE_M * 0.35) / METRES_PER_DEGREE_LATITUDE
    lon = (west + TILE_M * 0.6) / METRES_PER_DEGREE_LONGITUDE, (west + TILE_M * 0.65) / METRES_PER_DEGREE_LONGITUDE
    groups, touched = 0, 0
    for path in (tmp_path / "table").rglob("tile_x=-1450/**/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        spots = [meta.schema.names.index(c) for c in ("latitude", "longitude")]
        for g in range(meta.num_row_groups):
            at = [meta.row_group(g).column(i).statistics for i in spots]
            groups += 1
            touched += all(s.min <= high and s.max >= low for s, (low, high) in zip(at, (lat, lon)))
    assert groups >= 20 and 1 <= touched <= groups / 5
