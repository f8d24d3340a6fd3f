import hashlib
from collections import defaultdict

import pytest

from blockwatch.llm.exact_dedup import exact_duplicates


def by_hand(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (i, choose(groups[t or ""]), len(groups[t or ""]), i == choose(groups[t or ""]),
         hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    )


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_equal_brute_force(spark, keep, choose):
    rows = [(i, ["same", "Same", "", None, f"own {i}", "ü" * 9000][i % 6]) for i in range(90)]
    # Columns whose names the operator uses itself must not disturb it.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, digest int, run string")
    got = exact_duplicates(docs.repartition(7), keep=keep).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, choose)


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (3, "a"), (3, "a")], "doc_id long, text string")
    got = sorted(map(tuple, exact_duplicates(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert got == [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
