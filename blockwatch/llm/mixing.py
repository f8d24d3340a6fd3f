"""Mixing sources to target weights with equal blocks of words, apportioned by Sainte-Laguë."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.llm.groups import broadcast_if_small
from blockwatch.llm.text import GAP, WORD, or_empty, packed, unpacked, word_count
from blockwatch.sources.tables import new_output_dir, write_table

# A power of two.
MOST_SHARDS = 1 << 16


def apportion(parties: DataFrame, group: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the ``seats`` of each group dealt by highest quotients.

    By Sainte-Laguë's rule a party's n-th seat has the quotient votes / (2n - 1), and the
    seats with the highest quotients are filled; ties go to the smaller ``key``. Rounding
    each party's exact share gives the seats above one common quotient, which is off
    by a few; only seats next to that line are ranked, so the work does not grow with
    the number of seats. Parties without votes get no seat.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.col(votes) * F.col(seats) / F.nullif(F.sum(votes).over(whole), F.lit(0)), F.lit(0.0))
    rounded = parties.withColumn("_share", share).withColumn("_first", F.floor(F.col("_share") + 0.5))
    rounded = rounded.withColumn("_gap", F.col(seats) - F.sum("_first").over(whole))
    near = rounded.withColumn("_step", F.explode(F.sequence(F.lit(0), F.abs("_gap").cast("int"))))
    more = F.col("_gap") > 0
    seat = F.when(more, F.col("_first") + F.col("_step")).otherwise(F.col("_first") - F.col("_step") + 1)
    open_seat = (F.col("_step") > 0) & (seat > 0) & (F.col("_share") > 0)
    quotient = F.when(open_seat, F.col("_share") / (2 * seat - 1))
    order = F.when(more, -quotient).otherwise(quotient)
    tie = [F.when(more, F.col(key)), F.when(~more, F.col(key)).desc()]
    ranked = near.withColumn("_open", open_seat).withColumn(
        "_rank", F.row_number().over(whole.orderBy(order.asc_nulls_last(), *tie))
    )
    change = F.when(F.col("_open") & (F.col("_rank") <= F.abs("_gap")), F.signum("_gap")).otherwise(0)
    return (
        ranked.groupBy(*parties.columns, "_first")
        .agg(F.sum(change).alias("_change"))
        .withColumn("quota", (F.col("_first") + F.col("_change")).cast("long"))
        .drop("_first", "_change")
    )


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float
) -> DataFrame:
    """``sources`` (``source_key, source, source_size``) with ``target``, in words.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times all words. A target stops at ``max_repeat`` times its source's size;
    what is above is shared again by weight, which ends at one level of words per
    weight for all sources that are not full. The table has one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = (F.col("source_size") * max_repeat).cast("double")
    weighed = sources.withColumn("weight", weight).withColumn("full", full)
    first_full = everything.orderBy(F.col("full") / F.col("weight"), "source_key")
    before = first_full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))
    level = F.max(fits).over(everything)
    target = F.coalesce(F.least(F.col("full"), level * F.col("weight")), F.col("full"))
    return levels.withColumn("target", target).select(*sources.columns, "target")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeat: int = 2,
    block_words: int = 16,
    shard_words: int = 1 << 16,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the words the mix takes of each.

    The mix is made of blocks of ``block_words`` words. Sources get whole blocks by their
    targets, then each source's shards get whole blocks by the words they hold, both by
    ``apportion``. A source has a shard for about every ``shard_words`` words, at most ``MOST_SHARDS``,
    so a block more or less hardly matters to any. A shard keeps its documents in an order drawn by ``seed`` and takes
    its blocks from the start of it, going round again when the quota exceeds the shard; no
    document is taken more than ``max_repeat`` times. One document per shard may be taken
    in part. The same table and seed give the same mix.

    Sizes are whole numbers of words; null counts as 0. Documents without words take
    nothing. A null source is a source of its own. Columns named like an added one are
    replaced. Equal rows are told apart only by the order in which they are taken.
    """
    id_hash = F.xxhash64(F.lit(seed), F.col(id_col))
    source_key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("none"))
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    spark = docs.sparkSession
    place = [source_key.alias("source_key"), F.pmod(id_hash, F.lit(MOST_SHARDS)).alias("cell"), size.alias("words")]
    cells = docs.select(F.col(source_col).alias("source"), *place).groupBy("source_key", "cell").agg(
        F.first("source").alias("source"), F.sum("words").alias("words")
    )
    cells = write_table(cells, new_output_dir(spark, "mix-cells"))
    sources = cells.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeat)
    whole = Window.partitionBy(F.lit(0))
    targets = targets.withColumn("all_blocks", F.round(F.sum("target").over(whole) / block_words).cast("long"))
    by_source = apportion(targets.withColumn("mix", F.lit(0)), ["mix"], "source_key", "target", "all_blocks")
    # A power of two, so that whole cells make up a shard.
    doublings = F.greatest(F.lit(0), F.least(F.round(F.log2(F.col("source_size") / shard_words)), F.log2(F.lit(MOST_SHARDS))))
    by_source = by_source.select(
        "source_key", "source_size", "target", F.col("quota").alias("source_blocks"), F.pow(F.lit(2), doublings).cast("long").alias("shards")
    )
    by_source = write_table(by_source, new_output_dir(spark, "mix-sources"))
    shard = (F.col("cell") % F.col("shards")).alias("shard")
    sizes = cells.drop("source").join(by_source, "source_key")
    sizes = sizes.groupBy("source_key", "source_size", "target", "source_blocks", shard).agg(F.sum("words").alias("shard_size"))
    quotas = apportion(sizes, ["source_key"], "shard", "shard_size", "source_blocks")
    quotas = quotas.withColumn(
        "to_take", F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeat)
    ).drop("source_blocks", "quota")

    drawn = Window.partitionBy("source_key", "shard").orderBy("drawn", "id", "tie")
    rows = docs.select(
        packed(docs).alias("row"),
        *place,
        F.xxhash64(id_hash, F.lit("order")).alias("drawn"),
        F.col(id_col).alias("id"),
        F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("tie"),
    )
    rows = rows.join(broadcast_if_small(by_source.select("source_key", "shards")), "source_key").withColumn("shard", shard)
    rows = rows.withColumn("before", F.sum("words").over(drawn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
    placed = rows.join(quotas, ["source_key", "shard"])
    rounds = F.coalesce(F.floor(F.col("to_take") / F.nullif(F.col("shard_size"), F.lit(0))), F.lit(0))
    rest = F.col("to_take") - rounds * F.col("shard_size")
    taken = rounds * F.col("words") + F.greatest(F.lit(0), F.least(F.col("words"), rest - F.col("before")))
    placed = placed.withColumn("taken", taken.cast("long"))
    return unpacked(placed, "row", docs.columns, ["source_size", "target", "taken"])


def mixed_texts(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as taken, with the same columns.

    A document taken twice comes as two rows. Where a block ends inside a document, the
    last row holds the words up to there, with the white space between them unchanged.
    Documents that the mix does not take have no row.
    """
    sized = docs.select(packed(docs).alias("doc"), *[F.col(docs_col).alias(name) for docs_col, name in
                        ((options.pop("id_col", "doc_id"), "id"), (options.pop("source_col", "source"), "source"))],
                        word_count(F.col(text_col)).alias("size"))
    mix = mix_sources(sized, id_col="id", **options)
    text = or_empty(F.col("doc")[text_col])
    whole = F.floor(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int")
    part = (F.col("taken") - whole * F.col("size")).cast("int")
    words = F.regexp_extract_all(text, F.lit(f"(?:{GAP})?{WORD}"), F.lit(0))
    start = F.when(part > 0, F.array(F.array_join(F.slice(words, 1, F.greatest(part, F.lit(1))), "")))
    texts = F.concat(F.array_repeat(text, whole), F.coalesce(start, F.array().cast("array<string>")))
    rows = mix.where(F.col("taken") > 0).select("doc", F.explode(texts).alias("text"))
    return rows.select(*[(F.col("text") if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
