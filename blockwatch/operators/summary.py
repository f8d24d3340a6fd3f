"""Counts and rankings over a set of incidents.

Every count is a hash aggregate with a map-side partial step, so a hot key
(one block holding a large share of rows) collapses to one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def n_rows():
    return F.count(F.lit(1)).alias("n")


def count_by(df: DataFrame, *keys) -> DataFrame:
    """``keys..., n``: one row per key combination present."""
    return df.groupBy(*keys).agg(n_rows())


def count_by_violence(selected: DataFrame) -> DataFrame:
    """``violent, n``, largest first."""
    return count_by(selected, "violent").orderBy(F.desc("n"), "violent")


def count_by_category(selected: DataFrame) -> DataFrame:
    """``category, n``, largest first."""
    return count_by(selected, "category").orderBy(F.desc("n"), "category")


def total_count(selected: DataFrame) -> DataFrame:
    """Exactly one row ``n``, 0 for an empty selection."""
    return selected.agg(n_rows())


def top_counts(selected: DataFrame, key: str = "category", k: int = 5) -> DataFrame:
    """``rank, key, n``: the ``k`` most frequent values, ties broken by the key ascending."""
    ranked = Window.orderBy(F.desc("n"), F.asc(key))
    counts = count_by(selected, key)
    return (
        counts.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("rank", key, "n")
        .orderBy("rank")
    )


def police_beat_summary(incidents: DataFrame) -> DataFrame:
    """``district, beat, n, n_violent, n_arrest, n_domestic, top_category`` of every beat, for a beat map.

    A null district or beat is a value of its own; a null flag counts as not true. Ties of ``top_category`` go to the
    alphabetically first. Incidents are first counted per beat and category, so a hot beat is no hot key.
    """
    flags = {"n_violent": F.col("violent") == "violent", "n_arrest": F.col("arrest"), "n_domestic": F.col("domestic")}
    per_category = incidents.groupBy("district", "beat", "category").agg(n_rows(), *[F.count_if(f).alias(c) for c, f in flags.items()])
    commonest = F.min(F.struct((-F.col("n")).alias("n"), "category"))["category"]
    return per_category.groupBy("district", "beat").agg(
        *[F.sum(c).alias(c) for c in ("n", *flags)], commonest.alias("top_category")
    )


def counts_by_category_and_class(incidents: DataFrame) -> DataFrame:
    """``category, violent, n`` over all incidents (each category has one class)."""
    return count_by(incidents, "category", "violent").orderBy("category")
