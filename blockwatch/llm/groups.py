"""Groups of rows: results joined back to rows when one group may hold much of the
table, and connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.sources.tables import new_output_dir, write_table

# The largest groups are broadcast: so many rows at most, whatever the data. Every
# other group then holds less than this fraction of all rows.
LARGEST = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with ``groups`` (one row per ``key``, ``size`` rows each).

    The largest groups reach their rows by broadcast, the others by a shuffle on
    ``key`` that gets no hot key: a row already answered is dealt by its own hash.
    ``key`` is a string or binary digest of 20 characters or more; rows with a null
    key get nulls.
    """
    values = [c for c in groups.columns if c != key]
    large = groups.orderBy(F.desc(size), key).limit(LARGEST)
    large = large.select(F.col(key).alias("_large"), F.struct(*values).alias("_from_large"))
    rest = groups.select(F.col(key).alias("_rest"), F.struct(*values).alias("_from_rest"))
    kind = dict(rows.dtypes)[key]
    own_hash = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("string").cast(kind)
    found = rows.join(F.broadcast(large), rows[key] == F.col("_large"), "left")
    found = found.withColumn(
        "_key", F.when(F.col("_large").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(own_hash)
    )
    joined = found.join(rest, F.col("_key") == F.col("_rest"), "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        *[F.coalesce(F.col("_from_large")[v], F.col("_from_rest")[v]).alias(v) for v in values],
    )


def broadcast_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``table`` marked for broadcast if it has few rows; otherwise a join shuffles.

    For written tables of narrow rows, whose rows are counted from file metadata.
    """
    return F.broadcast(table) if table.count() <= most_rows else table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``), root being its smallest reachable node.

    Alternates large-star and small-star steps: each node's neighbours are hung on the
    smallest of them until every component is a star, after a number of rounds that
    grows with the logarithm of its size. A round is written to the shared folder.
    A hub's neighbours are never gathered: minima are partial aggregates, and their
    joins can be split.
    """
    spark = links.sparkSession

    def kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
        table = write_table(edges.distinct(), new_output_dir(spark, "components"))
        mark = table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return table, tuple(mark)

    edges, mark = kept(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = hung.union(smallest.where("m < u").select("u", F.col("m").alias("v")))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, new_mark = kept(small.union(lowest.select("u", F.col("m").alias("v"))))
        if new_mark == mark:
            break
        mark = new_mark
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
