"""Approximate statistics stay within their stated error of the exact ones."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blockwatch.functions.spatial import METRES_PER_DEGREE_LATITUDE
from blockwatch.operators.approx import approx_distance_percentiles, approx_distinct_cases_by_quarter
from blockwatch.operators.area import Area


def test_distinct_cases_within_five_percent(spark):
    # 3,000 rows of 1,000 cases in one quarter, and one row without a time.
    rows = spark.range(3001).select(
        F.when(F.col("id") < 3000, F.lit(datetime(2022, 2, 1))).alias("ts"),
        F.lit("2022-Q1").alias("year_quarter"),
        (F.col("id") % 1000).cast("string").alias("caseid"),
    )
    (row,) = approx_distinct_cases_by_quarter(rows).collect()
    assert row.cases == pytest.approx(1000, rel=0.05)


def test_percentiles_are_distances_near_the_exact_rank(spark):
    # Incidents 1, 2, ... 1,000 m north of the centre.
    rows = spark.range(1, 1001).select(
        F.lit("violent").alias("violent"), F.lit(0.0).alias("longitude"), (F.col("id") / METRES_PER_DEGREE_LATITUDE).alias("latitude")
    )
    (row,) = approx_distance_percentiles(rows, Area(0.0, 0.0, 2000.0)).collect()
    assert (row.p25, row.p50, row.p75) == pytest.approx((250, 500, 750), abs=1.01)
