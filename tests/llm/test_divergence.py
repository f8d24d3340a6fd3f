import random
import re
from collections import Counter, defaultdict

import pytest

from blockwatch.llm import divergence
from blockwatch.llm.divergence import source_divergence

SCHEMA = "lang string, source string, text string, term string, value int"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, least_docs, top_terms):
    """Every pair and every term, one by one."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang, in_docs in docs.items():
        kept = [t for t, n in in_docs.items() if n >= least_docs]
        places = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n):
            whole = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // whole for t in kept}

        whole = shares(sum(places.values(), Counter()))
        by_source = {source: shares(n) for source, n in places.items()}
        for source, p in by_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in by_source.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if places[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def made_up_rows(n):
    draw = random.Random(7)
    words = ["Éa", "éa", "Word", "word's", "日本", "x1y", "İ", "zeta", "ALPHA", "alpha", "😀", "beta"] + [f"w{'abcdefgh'[i % 8]}{'xyz' [i % 3]}" for i in range(24)]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["web", "web", "books", "", "news", None]), " ".join(draw.choices(words, k=draw.randrange(30))), "x", 1) for _ in range(n)]
    return rows + [("fr", "only", "seul", None, None), ("it", "a", None, None, None), ("it", "b", "12 34", None, None), ("en", "silent", "", None, None)]


@pytest.mark.parametrize("block_rows", [3, 10_000])
def test_equals_plain_python(spark, block_rows):
    rows = made_up_rows(400)
    rows += rows[:50] + [("en", "web", "word " * 50_000 + "zeta", None, None)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), least_docs=10, top_terms=4, block_rows=block_rows)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 10, 4)


def test_counts_beyond_64_bits_stay_exact(spark):
    # Shares are in billionths, so their numerators pass 64 bits once a term occurs ten billion times.
    row = spark.range(1).selectExpr("20000000000 as n", "30000000000 as size", "7 as all_terms")
    assert row.selectExpr(divergence.share("n", "size")).first()[0] == 1 + 10**9 * (20 * 10**9 + 2) // (30 * 10**9 + 14)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
