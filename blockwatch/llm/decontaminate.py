"""Benchmark passages in a corpus, found by SimHash fingerprints of windows the size of an item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.llm.groups import broadcast_if_small
from blockwatch.llm.text import or_empty
from blockwatch.sources.tables import new_output_dir, write_table

SHINGLE = 5
BITS = 64


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and symbols only part words."""
    plain = F.trim(F.regexp_replace(F.lower(or_empty(text)), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order and with repeats."""
    last = F.size(words) - SHINGLE + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
    return F.when(last >= 1, runs).otherwise(F.array().cast("array<long>"))


def simhash(words: Column) -> Column:
    """64 bits; each is the majority of that bit over the hashes of the words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def majority(bit: Column) -> Column:
        ones = F.aggregate(
            hashes, F.lit(0).cast("long"), lambda n, h: n + F.call_function("shiftright", h, bit).bitwiseAND(F.lit(1))
        )
        return F.when(2 * ones > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda bits, b: bits.bitwiseOR(majority(b)))


def fingerprint_blocks(fingerprint: Column, radius: int) -> Column:
    """``radius`` + 1 pieces of the fingerprint: within the radius, one piece at least is equal."""
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    pieces = [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(cuts, cuts[1:])
    ]
    return F.array(*[F.struct(F.lit(i).alias("number"), p.alias("bits")) for i, p in enumerate(pieces)])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists, an element weighing as often as it occurs."""

    def times(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", similarity: float = 0.8, radius: int = 11,
) -> DataFrame:
    """Where documents hold benchmark items: ``id_col, item_col, first_word, n_words, similarity``.

    One row per document and item, with the most similar window; a window has as many words as
    its item. Similarity is that of five-word shingles, weighted by their counts.

    1. Every fifth run of five words of each text is looked up among the items' shingles. A window that is
       similar enough has five shingles in a row in common with its item, so one of its runs is
       among those looked up; it tells where the window starts.
    2. Windows and items get SimHash fingerprints. Those of equal length that agree in one of
       ``radius`` + 1 blocks are compared, which finds all within ``radius`` bits.
    3. The shingles of those pairs are compared exactly.

    Items of fewer than five words, and null texts or items, match nothing; equal items match alike.
    Rows that share an id are searched each, and reported as one document. Rows with a
    null id are not reported. Other columns are not read. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), plain_words(F.col(item_text_col)).alias("item_words"))
    items = items.where(F.size("item_words") >= SHINGLE).withColumn("n_words", F.size("item_words"))
    items = write_table(items.withColumn("item_bits", simhash(F.col("item_words"))), new_output_dir(spark, "items"))
    shortest = items.agg(F.min("n_words")).first()[0] or SHINGLE
    stride = min(SHINGLE, shortest - SHINGLE + 1)
    known = items.select("n_words", F.posexplode(shingles(F.col("item_words"))).alias("offset", "run")).distinct()
    known = write_table(known, new_output_dir(spark, "item-shingles"))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    runs = texts.select("id", plain_words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    steps = F.sequence(F.lit(0), F.floor((F.size("words") - SHINGLE) / stride).cast("int"))
    looked_up = F.transform(steps, lambda i: F.xxhash64(F.slice("words", i * stride + 1, SHINGLE)))
    runs = runs.select("id", F.size("words").alias("text_words"), F.posexplode(looked_up).alias("step", "run"))
    start = F.greatest(F.lit(0), F.least(F.col("step") * stride - F.col("offset"), F.col("text_words") - F.col("n_words")))
    windows = runs.join(broadcast_if_small(known), "run").select("id", F.struct(start.alias("start"), "n_words").alias("window"))
    windows = windows.groupBy("id").agg(F.collect_set("window").alias("windows"))
    windows = write_table(windows, new_output_dir(spark, "windows"))

    found = texts.join(broadcast_if_small(windows), "id").select("id", plain_words(F.col("text")).alias("words"), "windows")
    cut = F.transform(
        "windows", lambda w: F.struct(w.start.alias("start"), w.n_words.alias("n_words"), F.slice("words", w.start + 1, w.n_words).alias("words"))
    )
    found = found.select("id", F.explode(cut).alias("w")).select("id", "w.*")
    found = write_table(found.withColumn("bits", simhash(F.col("words"))), new_output_dir(spark, "fingerprints"))
    left = found.select("id", "start", "n_words", "words", "bits", F.explode(fingerprint_blocks(F.col("bits"), radius)).alias("block"))
    right = items.select("item", "n_words", "item_words", "item_bits", F.explode(fingerprint_blocks(F.col("item_bits"), radius)).alias("block"))
    near = left.join(right, ["n_words", "block"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= radius)
    near = near.dropDuplicates(["id", "start", "n_words", "bits", "item"])
    compared = near.withColumn("similarity", weighted_similarity(shingles(F.col("words")), shingles(F.col("item_words"))))
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return (
        compared.where(F.col("similarity") >= similarity)
        .groupBy("id", "item")
        .agg(best)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("best.start").alias("first_word"), "best.n_words", "best.similarity")
    )
