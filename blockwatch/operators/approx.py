"""Approximate statistics with bounded error: sketches instead of exact shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.functions.spatial import l1_distance
from blockwatch.operators.area import Area


def approx_distinct_cases_by_quarter(selected: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``year_quarter, cases``: estimated distinct case numbers per quarter.

    HyperLogLog++ with relative standard deviation ``rsd``; only fixed-size
    sketches are shuffled, never the case numbers themselves.
    """
    return (
        selected.where(F.col("ts").isNotNull())
        .groupBy("year_quarter")
        .agg(F.approx_count_distinct("caseid", rsd).cast("double").alias("cases"))
        .orderBy("year_quarter")
    )


def approx_distance_percentiles(selected: DataFrame, centre: Area, accuracy: int = 10000) -> DataFrame:
    """``violent, p25, p50, p75`` of the Manhattan distance from the centre.

    Each answer is the distance of an actual incident whose rank is within
    ``n / accuracy`` of the exact quantile rank (Greenwald-Khanna summaries,
    merged across tasks).
    """
    d = l1_distance(F.col("latitude"), F.col("longitude"), centre.latitude, centre.longitude)
    q = F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy)
    return (
        selected.groupBy("violent")
        .agg(q.alias("q"))
        .select("violent", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
        .orderBy("violent")
    )
