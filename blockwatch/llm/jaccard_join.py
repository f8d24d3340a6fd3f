"""Near-duplicate texts: an exact Jaccard join of word shingles through parity sketches.

A parity sketch is a row of bits in which every shingle of a text flips one. Two sketches
differ in no more bits than the texts have shingles of their own, so texts that are similar
enough differ in at most d bits. Cut into more than d blocks, their sketches agree in
whole blocks, and an equality join on blocks finds every pair; the shingles decide.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.llm.groups import broadcast_if_small, connected_components, join_groups
from blockwatch.sources.tables import new_output_dir, write_table

# Bits of a block. Sketches are stored folded, so long ones cost nothing, and in a short block
# unrelated shingles would flip the same bit.
BLOCK_BITS = 1 << 32
FILTER_WORDS = 32  # 64-bit words of the short sketch that is compared before whole sets are


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Only A-Z are lower-cased, and only ASCII white space parts words. A text with fewer
    words is one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    grams = zip(*(itertools.islice(tokens, i, None) for i in range(words))) if len(tokens) >= words else [tokens]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, map(b" ".join, grams)), np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    x = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def key_spaces(percent: int, largest: int = 1 << 31) -> list[tuple[int, int, int]]:
    """``low, high, most`` for groups of set sizes, so that all linked pairs share a group.

    ``most`` is the most shingles in which two linked sets of the group can differ. Sizes fall
    into bands of three times the largest ratio between linked sets; pairs across the end of a
    band have a narrow group of their own.
    """
    spaces, low = [], 1
    while low <= largest:
        high = max(low, int(low * (100 / percent) ** 3))
        across = high * 100 // percent
        spaces.append((low, high, 2 * high * (100 - percent) // (100 + percent)))
        spaces.append((-(-(high + 1) * percent // 100), across, (high + across) * (100 - percent) // (100 + percent)))
        low = high + 1
    return spaces


def spare_blocks(most: int) -> int:
    return most // 4


def block_keys(hashes: np.ndarray, spaces: list[tuple[int, int, int]]) -> np.ndarray:
    """Keys of a set's sketch blocks; the last ten bits are the number of the key space.

    Sets that differ in ``most`` shingles or fewer agree in at least ``spare_blocks(most)`` + 1
    of the ``most`` + 1 + ``spare_blocks(most)`` blocks.
    """
    keys = []
    for number, (low, high, most) in enumerate(spaces):
        if low > len(hashes):
            break
        if len(hashes) > high or most == 0:  # without a difference allowed, only equal sets link
            continue
        blocks = most + 1 + spare_blocks(most)
        bits = mixed(hashes) % np.uint64(blocks * BLOCK_BITS)
        # The exclusive or over a block's bits: a bit flipped twice cancels out in it too.
        order = np.argsort(bits)
        block = (bits[order] // np.uint64(BLOCK_BITS)).astype(np.int64)
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        own = mixed(np.array([number + 1]))
        parity = mixed(np.arange(blocks)) ^ own
        parity[block[starts]] ^= np.bitwise_xor.reduceat(mixed(bits[order] ^ own), starts)
        keys.append(parity & np.uint64(2**64 - 1024) | np.uint64(number))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _described(words: int):
    """Per text: size, digest and node number (64 bits of another digest) of its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), words)
                rows.append((len(hashes), *set_names(hashes)) if len(hashes) else (0, None, None))
            sizes, digests, nodes = zip(*rows) if rows else ((), (), ())
            arrays = [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(nodes, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "size", "digest", "node"])

    return describe


def set_names(hashes: np.ndarray) -> tuple[str, int]:
    return xxhash.xxh3_128_hexdigest(hashes.tobytes()), xxhash.xxh3_64_intdigest(hashes.tobytes(), 1) - 2**63


def _keyed(words: int, percent: int):
    """``key, node`` of every block; a task sends equal sets once."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces, sent = key_spaces(percent), set()
        for batch in batches:
            keys, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), words)
                node = set_names(hashes)[1]
                if len(hashes) and node not in sent:
                    sent.add(node)
                    keys.append(block_keys(hashes, spaces))
                    nodes.append(np.full(len(keys[-1]), node))
            arrays = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "node"])

    return keyed


def _shared_blocks(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``key, node, sharing`` of blocks that several sets share, without each set's commonest.

    A linked pair agrees in more than ``spare`` blocks. Each set may therefore leave out the
    ``spare`` blocks that most sets share: the rarest block in which a pair agrees is
    never among them. Texts that have only a common passage are not compared because of it.
    """
    block = Window.partitionBy("key")
    entries = texts.select("text").mapInArrow(_keyed(words, percent), "key long, node long")
    entries = entries.select(
        "key", "node", F.count("*").over(block).alias("sharing"), (F.min("node").over(block) < F.max("node").over(block)).alias("several")
    )
    entries = entries.where("several").select("key", "node", "sharing").distinct()
    space = F.col("key").bitwiseAND(F.lit(1023))
    spare = F.element_at(F.array(*[F.lit(spare_blocks(most)) for _, _, most in key_spaces(percent)]), (space + 1).cast("int"))
    commonest = Window.partitionBy("node", space).orderBy(F.desc("sharing"), "key")
    return entries.withColumn("place", F.row_number().over(commonest)).where(F.col("place") > spare).drop("place")


def _with_sets(words: int):
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, digest, text in zip(*(batch.column(c).to_pylist() for c in ("node", "digest", "text"))):
                hashes = shingle_hashes(text, words)
                if set_names(hashes)[0] != digest:
                    continue  # another text under the same id
                bits = np.zeros(FILTER_WORDS * 64, np.uint8)
                np.bitwise_xor.at(bits, (mixed(hashes) % np.uint64(len(bits))).astype(np.int64), 1)
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array([node], pa.int64()),
                    "size": pa.array([len(hashes)], pa.int64()),
                    "bits": pa.array([np.packbits(bits).view(np.int64)], pa.list_(pa.int64())),
                    "hashes": pa.array([hashes.view(np.int64)], pa.list_(pa.int64())),
                })

    return shingled


def _joined(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` and ``size`` of both sets."""
    for side in ("a", "b"):
        own = sets.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}"), F.col("size").alias(f"size_{side}"))
        pairs = pairs.join(own, side)
    return pairs


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose sets reach the similarity: short sketches first, then the sets."""
    most: Column = (F.col("size_a") + F.col("size_b")) * (100 - percent)
    flipped = F.aggregate(
        F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    near = _joined(pairs, sets, "bits").where(flipped * (100 + percent) <= most).select("a", "b")
    near = write_table(near, new_output_dir(pairs.sparkSession, "near-pairs"))
    shared = F.size(F.array_intersect("hashes_a", "hashes_b"))
    both = _joined(near, sets, "hashes").withColumn("shared", shared)
    return both.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def _pairs_apart(compared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may link although they did not through the centre of their block.

    ``compared`` has each set ``a`` with its centre ``b``; ``roots`` has the components so far. Two
    sets differ exactly where only one of them differs from the centre. If they link and one is apart from
    the centre, they therefore share a difference from it. Let them have x and y differences from the centre and at most d
    from each other: x has at most (x - y + d) / 2 that y lacks. With differences ordered by how few
    sets of the centre have them, the first one shared comes right after these at the latest.
    """
    placed = compared
    for side in ("a", "b"):
        own_root = roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        placed = placed.join(own_root, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    busy = placed.where("root_a <> root_b").select("b").distinct()
    both = _joined(placed.join(busy, "b"), sets, "hashes")
    own = F.array_union(F.array_except("hashes_a", "hashes_b"), F.array_except("hashes_b", "hashes_a"))
    each = both.select("a", "b", F.col("root_a").alias("root"), F.col("size_a").alias("size"), own.alias("own"))
    each = each.select("a", "b", "root", "size", F.size("own").alias("apart"), F.explode("own").alias("difference"))
    having = F.count("*").over(Window.partitionBy("b", "difference"))
    place = F.row_number().over(Window.partitionBy("b", "a").orderBy("having", "difference"))
    each = each.withColumn("having", having).withColumn("before", place - 1)
    most = F.floor(F.col("size") * (100 - percent) / percent)
    each = each.where((F.col("having") > 1) & (F.col("before") <= most)).drop("having")
    each = write_table(each, new_output_dir(compared.sparkSession, "differences"))

    far, near = each.alias("far"), each.where(F.col("before") <= F.floor(most / 2)).alias("near")
    between = F.floor((F.col("far.size") + F.col("near.size")) * (100 - percent) / (100 + percent))
    farther = F.col("far.apart") - F.col("near.apart")
    may_link = (
        (F.col("far.b") == F.col("near.b"))
        & (F.col("far.difference") == F.col("near.difference"))
        & (F.col("far.root") != F.col("near.root"))
        & (farther >= 0)
        & (2 * F.col("far.before") <= between + farther)
        & (2 * F.col("near.before") <= between - farther)
    )
    pairs = far.join(near, may_link)
    return pairs.select(F.least("far.a", "near.a").alias("a"), F.greatest("far.a", "near.a").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col, n_shingles, component_id`` per row: texts linked by similarity form a component.

    Texts link when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``percent`` per cent. ``component_id`` is the smallest id that links lead to. A text
    of fewer words counts as one shingle; null, empty and blank texts have none and stay alone.
    A row with a null id never names a component that has another id. Other columns are not
    read. An empty table gives an empty result.

    Equal sets are joined first and go on as one. Where many sets share a block, each is
    compared with the one that has most in common with the others; those that do not link
    with it are compared with others that differ from it in the same places. No link that could
    join two components is left out, and no group is expanded into all its pairs.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = write_table(
        texts.mapInArrow(_described(words), f"id {kind}, size long, digest string, node long"),
        new_output_dir(spark, "described"),
    )
    distinct = described.where("digest is not null").groupBy("digest", "node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = write_table(distinct, new_output_dir(spark, "sets"))

    block = Window.partitionBy("key")
    entries = write_table(_shared_blocks(texts, words, percent), new_output_dir(spark, "blocks"))
    common = write_table(entries.groupBy("node").agg(F.sum("sharing").alias("common")), new_output_dir(spark, "candidates"))
    wanted = common.join(distinct.select("node", "digest", "first_id"), "node")
    wanted = write_table(wanted.select("node", "digest", F.col("first_id").alias("id")), new_output_dir(spark, "wanted"))
    candidate_sets = write_table(
        texts.join(broadcast_if_small(wanted), "id")
        .select("node", "digest", "text")
        .mapInArrow(_with_sets(words), "node long, size long, bits array<long>, hashes array<long>")
        .dropDuplicates(["node"]),
        new_output_dir(spark, "candidate-sets"),
    )

    # Each set with the most connected one of its block.
    centre = F.max(F.struct("common", "node")).over(block)["node"]
    centred = write_table(entries.join(common, "node").select("key", "node", centre.alias("centre")), new_output_dir(spark, "centred"))
    first = centred.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = write_table(_linked(first, candidate_sets, percent), new_output_dir(spark, "links"))

    roots = connected_components(links)
    more = _linked(_pairs_apart(first, roots, candidate_sets, percent), candidate_sets, percent)

    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    named = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.select("digest", "copies", "root").join(smallest, "root").drop("root")
    groups = write_table(groups, new_output_dir(spark, "set-components"))
    rows = join_groups(described.select("id", "size", "digest"), groups, "digest", "copies")
    return rows.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
