"""Shards for a corpus by jump consistent hashing of stable keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.llm.text import packed, unpacked

# A key jumps ln(shards) times on average. So many jumps are followed at most: with
# any number of shards, the chance that a key has more is below 1e-40.
MAX_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. ``shards`` - 1 of a 64-bit key, by jump consistent hashing.

    From shard b the key next moves when the number of shards reaches
    floor((b + 1) / r), with r drawn from (0, 1] by the key and b. The last jump below
    ``shards`` is its shard, so adding a shard moves 1 / (shards + 1) of the keys, all
    of them into the new shard, and no table of the ring is needed.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    if shards == 1:
        return F.lit(0)

    def follow(at: Column, _: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        jump = F.floor((at + 1) / drawn)
        return F.when(jump < shards, jump).otherwise(at)

    jumps = F.sequence(F.lit(1), F.lit(min(shards - 1, MAX_JUMPS)))
    return F.aggregate(jumps, F.lit(0).cast("long"), follow).cast("int")


def shard_rows(df: DataFrame, key_col: str, shards: int, parts: int = 1024) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the row's place 0, 1, ... within its shard.

    The key and the number of shards alone decide the shard; equal keys share one, and
    all null keys do. Slots are numbered in ``parts`` parts of each shard side by side,
    so no task sorts a whole shard; parts are placed by the counts of those before them.
    Rows that agree in every column share their slots in any order. Columns of ``df``
    named ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    key = F.xxhash64(F.col(key_col))
    place = [jump_shard(key, shards).alias("shard"), F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(parts)).alias("part")]
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.select(*place)
        .groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("shard", "part").orderBy("key", "tie")
    rows = df.select(
        packed(df).alias("row"),
        F.col(key_col).alias("key"),
        F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("tie"),
        *place,
    )
    numbered = rows.withColumn("number", F.row_number().over(inside) - 1)
    placed = numbered.join(offsets, ["shard", "part"])
    placed = placed.withColumn("slot", (F.col("offset") + F.col("number")).cast("long"))
    return unpacked(placed, "row", df.columns, ["shard", "slot"])
