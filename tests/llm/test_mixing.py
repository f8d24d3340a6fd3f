from collections import defaultdict

import pytest

from blockwatch.llm.mixing import apportion, mix_sources, mixed_texts
from blockwatch.llm.text import word_count


def highest_quotients(votes, seats):
    seated = dict.fromkeys(votes, 0)
    for _ in range(seats):
        key = min(votes, key=lambda k: (-votes[k] / (2 * seated[k] + 1), k))
        seated[key] += 1
    return seated


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_apportion_equals_seat_by_seat(spark, seats):
    votes = {
        "even": {k: 10.0 for k in "abcdefg"},
        "one large": {"a": 960.0} | {f"b{i:02}": 0.4 for i in range(40)},
        "mixed": {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 1.5},
    }
    rows = [(g, k, v, seats) for g, own in votes.items() for k, v in own.items()]
    df = spark.createDataFrame(rows, "g string, k string, v double, seats long")
    got = defaultdict(dict)
    for r in apportion(df, ["g"], "k", "v", "seats").collect():
        got[r.g][r.k] = r.quota
    assert got == {g: highest_quotients(own, seats) for g, own in votes.items()}


def reshared(sizes, weights, total, most):
    """Targets by resharing the excess again and again."""
    targets, full = {}, set()
    while True:
        free = [s for s in sizes if s not in full]
        left = total - sum(sizes[s] * most for s in full)
        targets = {s: sizes[s] * most if s in full else left * weights[s] / sum(weights[f] for f in free) for s in sizes}
        over = {s for s in free if targets[s] > sizes[s] * most}
        if not over:
            return targets
        full |= over


def test_mix_meets_targets(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}", 20 + i * 37 % 900) for i in range(3000)]
    rows += [(5000 + i, None, 300) for i in range(40)] + [(6000, "none", 0), (6001, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(docs, shard_words=50_000).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size or 0
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * (r.size or 0) and r.source_size >= (r.size or 0)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    assert target == pytest.approx(reshared(sizes, weights, 1.5 * sum(sizes.values()), 2))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 16 for s in sizes)
    again = mix_sources(docs.repartition(9), shard_words=50_000).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}


def test_small_sources_of_short_texts_get_their_share(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('s', id % 6) AS source", "20L AS size")
    taken = defaultdict(int)
    for r in mix_sources(docs).collect():
        taken[r.source] += r.taken
        assert r.source_size == 1000 and r.taken <= 40
    # 9,000 words by weights 5, 2, 1, 5, 2, 1, of which the heavy sources can take 2,000 each.
    want = {"s0": 2000, "s3": 2000, "s1": 5000 / 3, "s4": 5000 / 3, "s2": 2500 / 3, "s5": 2500 / 3}
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] for s in want)


def test_mixed_texts_are_the_words_taken(spark):
    rows = [(i, "a" if i % 4 else "b", " one\t two\n" * (i % 50), "extra") for i in range(200)] + [(900, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    mix = mixed_texts(docs, shard_words=500)
    assert mix.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    words = defaultdict(int)
    for r in mix.collect():
        assert texts[r.doc_id].startswith(r.text)
        words[r.doc_id] += len(r.text.split())
    sized = docs.select("doc_id", "source", word_count(docs.text).alias("size"))
    assert dict(words) == {r.doc_id: r.taken for r in mix_sources(sized, shard_words=500).collect() if r.taken}


def test_empty_tables(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    assert mixed_texts(spark.createDataFrame([(1, "a", ""), (2, None, None)], "doc_id long, source string, text string")).count() == 0
