"""Hour-of-day and calendar-quarter profiles.

Rows without an occurrence time count in totals but in no profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.functions.time import hour_of_day, quarter_index, quarter_label_from_index, year_quarter
from blockwatch.operators.summary import count_by, n_rows


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("ts").isNotNull())


def _with_quarter(df: DataFrame) -> DataFrame:
    if "year_quarter" in df.columns:
        return df
    return df.withColumn("year_quarter", year_quarter(F.col("ts")))


def hourly_counts(selected: DataFrame, by_violence: bool = False) -> DataFrame:
    """``hour, n`` or ``violent, hour, n``, sorted by the keys."""
    hour = hour_of_day(F.col("ts")).alias("hour")
    keys = ["violent", hour] if by_violence else [hour]
    out = count_by(_timed(selected), *keys)
    return out.orderBy(*(["violent", "hour"] if by_violence else ["hour"]))


def quarterly_counts(selected: DataFrame, by_violence: bool = False) -> DataFrame:
    """``year_quarter, n`` or ``year_quarter, violent, n``, sorted by the keys."""
    keys = ["year_quarter", "violent"] if by_violence else ["year_quarter"]
    return count_by(_with_quarter(_timed(selected)), *keys).orderBy(*keys)


def category_quarter_counts(selected: DataFrame) -> DataFrame:
    """``year_quarter, category, n`` for category trends."""
    keys = ["year_quarter", "category"]
    return count_by(_with_quarter(_timed(selected)), *keys).orderBy(*keys)


def violent_share_by_quarter(selected: DataFrame) -> DataFrame:
    """``year_quarter, n, n_violent, share``."""
    return (
        _with_quarter(_timed(selected))
        .groupBy("year_quarter")
        .agg(n_rows(), F.count_if(F.col("violent") == "violent").alias("n_violent"))
        .withColumn("share", F.col("n_violent") / F.col("n"))
        .orderBy("year_quarter")
    )


def quarterly_change(selected: DataFrame) -> DataFrame:
    """``year_quarter, n, prev_n, change`` over every quarter from the first to the last.

    Quarters without incidents between them appear with ``n = 0``.  After the
    aggregate there is one row per calendar quarter, a number bounded by the
    time span and not by the data volume, so the ordered window is cheap.
    """
    counts = (
        _timed(selected)
        .groupBy(quarter_index(F.col("ts")).alias("qi"))
        .agg(n_rows())
    )
    order = Window.orderBy("qi")
    upcoming = F.coalesce(F.lead("qi").over(order), F.col("qi") + 1)
    return (
        counts.withColumn("upcoming", upcoming)
        .select("n", F.posexplode(F.sequence(F.col("qi"), F.col("upcoming") - 1)).alias("gap", "qi"))
        .withColumn("n", F.when(F.col("gap") == 0, F.col("n")).otherwise(0))
        .withColumn("prev_n", F.lag("n").over(order))
        .select(
            quarter_label_from_index(F.col("qi")).alias("year_quarter"),
            "n",
            "prev_n",
            (F.col("n") - F.col("prev_n")).alias("change"),
        )
        .orderBy("year_quarter")
    )
