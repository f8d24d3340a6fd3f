"""How far the sources of a language differ in their words, and by which words each stands out.

Comparing every pair of sources over a whole vocabulary is long but repetitive: most words have the same count, mostly
zero, in a source. The vocabulary is therefore put in an order that brings equal counts together, each source's counts
become runs, and a pair of sources is compared once per stretch in which neither changes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.llm.groups import broadcast_if_small
from blockwatch.llm.text import or_empty
from blockwatch.sources.tables import new_output_dir, write_table

# Bytes of a text made ready to split at blanks: terms are runs of letters and of anything outside ASCII.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
# Different terms of all groups that a task counts before it hands them on.
MOST_COUNTED = 200_000

COUNTS = "lang string, source string, term string, n long, docs long"
BLOCKS = "lang string, length long, columns array<struct<source: string, starts: array<long>, counts: array<long>>>"
PAIRS = "lang string, a string, b string, value long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and term, occurrences and documents; a group's null term says that the group occurs."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    counted_terms = 0

    def counted() -> pa.RecordBatch:
        rows = [(*group, None, 0, 0) for group in groups]
        for group, (n, docs) in groups.items():
            rows += [(*group, term.decode(), k, docs[term]) for term, k in n.items()]
        groups.clear()
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            n, docs = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = text.as_py().encode().translate(TERM_BYTES).split()
            counted_terms -= len(n)
            n.update(terms)
            docs.update(set(terms))
            counted_terms += len(n)
            if counted_terms > MOST_COUNTED:
                yield counted()
                counted_terms = 0
    if groups:
        yield counted()


def runs(row: np.ndarray, count: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and counts of one source's runs over a block, from the ``row`` and ``count`` of its entries.

    ``ends`` says how many terms the block has up to and with each row. Rows without an entry count 0.
    """
    full = np.zeros(len(ends), np.int64)
    full[row] = count
    first = np.flatnonzero(np.append(True, full[1:] != full[:-1]))
    return np.append(0, ends)[first].tolist(), full[first].tolist()


def run_columns(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of run-length columns from at most ``block_rows`` sorted rows ``lang, found, terms`` each."""
    schema = pa.schema([("lang", pa.string()), ("length", pa.int64()), ("columns", pa.list_(pa.struct(
        [("source", pa.string()), ("starts", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])))])
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        cuts = [i for i in range(len(langs)) if i == 0 or langs[i] != langs[i - 1]]
        cuts = sorted({*cuts, *range(0, len(langs), block_rows)}) + [len(langs)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            found, ends = batch.column("found").slice(a, b - a), np.cumsum(batch.column("terms").slice(a, b - a).to_numpy())
            entries = found.flatten()
            row = np.repeat(np.arange(b - a), found.value_lengths().to_numpy())
            names = entries.field("source").dictionary_encode()
            source, count = names.indices.to_numpy(), entries.field("n").to_numpy()
            columns = []
            for i, name in enumerate(names.dictionary.to_pylist()):
                starts, counts = runs(row[source == i], count[source == i], ends)
                columns.append({"source": name, "starts": starts, "counts": counts})
            yield pa.record_batch([[langs[a]], [int(ends[-1])], pa.array([columns], schema.field("columns").type)], schema)


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's part of the value of every pair of the language's sources."""
    schema = pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())])
    for batch in batches:
        for block in batch.to_pylist():
            columns = {c["source"]: (c["starts"], c["counts"]) for c in block["columns"]}
            shares = []
            for group in sorted(block["sources"], key=lambda g: g["source"]):
                starts, counts = columns.get(group["source"], ([0], [0]))
                whole = group["size"] + 2 * block["all_terms"]
                shares.append((group["source"], np.array(starts), np.array([1 + 10**9 * (c + 2) // whole for c in counts])))
            rows = []
            for (a, a_starts, p), (b, b_starts, q) in combinations(shares, 2):
                starts = np.union1d(a_starts, b_starts)
                lengths = np.diff(np.append(starts, block["length"]))
                p_run, q_run = (np.searchsorted(s, starts, "right") - 1 for s in (a_starts, b_starts))
                rows.append((block["lang"], a, b, int((difference(p[p_run], q[q_run]) * lengths).sum())))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)


def share(count: str, size: str) -> str:
    """SQL for the smoothed share of a term, in billionths; decimals keep large counts exact."""
    return f"1 + cast({count} + 2 as decimal(20, 0)) * 1000000000 div ({size} + 2 * all_terms)"


def vocabulary(docs: DataFrame, lang_col: str, source_col: str, text_col: str, least_docs: int) -> DataFrame:
    """``lang, term, n, found`` of every kept term, ``found`` having the count of each source with the term.

    One more row per language, with a null term, has all its sources.
    """
    texts = docs.select(*[or_empty(F.col(c)).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("found")
    )
    return terms.where((F.col("docs") >= least_docs) | F.col("term").isNull()).drop("docs")


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least_docs: int = 10,
    top_terms: int = 10,
    block_rows: int = 10_000,
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    A language keeps the terms that ``least_docs`` of its documents have. With p and q the smoothed shares of a term in
    two places, in billionths, the term adds (p - q)² / (p + q), rounded down. Part ``pair`` has the sum
    over all kept terms for every other source; part ``term`` has the ``top_terms`` terms that are more frequent in the source
    than in the language. Ranks go by falling value, then by item.

    ``block_rows`` bounds how many different rows of counts a task holds at once.

    Null texts, languages and sources count as empty ones. Repeated rows count each time. A source without terms takes part; a
    language with one source has no pairs; without kept terms all pairs are 0. Other columns are not read. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    terms = write_table(vocabulary(docs, lang_col, source_col, text_col, least_docs), new_output_dir(spark, "vocabulary"))
    kept = terms.where("term is not null")
    entries = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("found").alias("f")).select("lang", "term", "lang_n", "f.*")
    langs = terms.groupBy("lang").agg(F.count("term").alias("all_terms"), F.sum("n").alias("lang_size"))
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(langs, "lang")
    groups = broadcast_if_small(write_table(sizes, new_output_dir(spark, "source-sizes")))

    # The same counts in the same sources are one row; equal counts of the first sources stand together.
    alike = kept.groupBy("lang", "found").agg(F.count("*").alias("terms"))
    ordered = alike.repartitionByRange("lang", "found").sortWithinPartitions("lang", "found")
    sources = groups.groupBy("lang", "all_terms").agg(F.collect_list(F.struct("source", "size")).alias("sources"))
    blocks = ordered.mapInArrow(lambda batches: run_columns(batches, block_rows), BLOCKS)
    sums = blocks.join(sources, "lang").mapInArrow(pair_sums, PAIRS)
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    others = others.withColumns({"a": F.least("source", "item"), "b": F.greatest("source", "item")})
    pairs = others.join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")
    )

    shares = entries.where("n > 0").join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "'term' as part", "term as item", f"{share('n', 'size')} as p", f"{share('lang_n', 'lang_size')} as q"
    )
    standing_out = shares.where("p > q").selectExpr("lang", "source", "part", "item", "(p - q) * (p - q) div (p + q) as value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(standing_out.withColumn("rank", rank).where(F.col("rank") <= top_terms))
