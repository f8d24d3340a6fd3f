import random
import re

import numpy as np
import pytest

from blockwatch.llm.groups import connected_components
from blockwatch.llm.jaccard_join import block_keys, key_spaces, near_duplicate_groups, spare_blocks


def shingles(text, k):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def roots_by_hand(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def brute_force(docs, k, percent):
    sets = {i: shingles(t, k) for i, t in docs}
    ids = sorted(sets)
    links = [
        (a, b)
        for n, a in enumerate(ids)
        for b in ids[n + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = roots_by_hand(ids, links)
    return {(i, len(sets[i]), roots[i]) for i in ids}


def edited_texts(seed):
    """Made-up families of texts: each a base and copies with more and more words changed."""
    draw = random.Random(seed)
    docs = []
    for size in [1, 2, 3, 4, 9, 12, 25, 40, 41, 60, 90, 150, 300, 700]:
        base = [f"w{draw.randrange(3000)}" for _ in range(size)]
        for _ in range(22):
            words = list(base)
            for _ in range(draw.randrange(0, 2 + size // 18)):
                place = draw.randrange(len(words))
                words[place : place + draw.randrange(2)] = [f"x{draw.randrange(9000)}"]
            docs.append("  ".join(words))
            base = words if draw.random() < 0.15 else base  # chains, linked only through others
    docs += [None, "", " \n\t", "Ä b c", "ä b c", "A b C", "a b c", "THE End", "the end"] + docs[:9]
    draw.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, words, percent):
    docs = edited_texts(words)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, digest string, size int")
    got = near_duplicate_groups(df.repartition(6), words=words, percent=percent).collect()
    assert len(got) == len(docs)
    assert {tuple(r) for r in got} == brute_force(docs, words, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_agree_in_more_than_the_spare_blocks(percent):
    draw, spaces = np.random.default_rng(percent), key_spaces(percent)
    for _ in range(600):
        size = int(draw.integers(1, 900))
        a = draw.integers(0, 2**63, size).astype(np.uint64)
        own = int(2 * size * (100 - percent) / (100 + percent))
        gone = int(draw.integers(0, own + 1))
        b = np.concatenate([a[min(gone, size - 1) :], draw.integers(0, 2**63, int(draw.integers(0, own - gone + 1))).astype(np.uint64)])
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= percent * (len(a) + len(b) - shared) and shared < max(len(a), len(b)):
            agreed = np.intersect1d(block_keys(a, spaces), block_keys(b, spaces)) % np.uint64(1024)
            assert any((agreed == k).sum() > spare_blocks(most) for k, (_, _, most) in enumerate(spaces) if most)


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)] + [(300, 300), (500, 90)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(df).collect()}
    assert got == roots_by_hand({n for e in links[:-2] + links[-1:] for n in e}, links[:-2] + links[-1:])
    assert connected_components(df.where("false")).count() == 0


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (4, "g h i"), (5, "g h i"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in near_duplicate_groups(docs).select("n_shingles", "component_id").fillna(-1).collect())
    assert got == [(0, -1), (1, 4), (1, 4), (2, 4), (2, 4), (2, 4)]
    assert near_duplicate_groups(docs.where("false")).count() == 0
