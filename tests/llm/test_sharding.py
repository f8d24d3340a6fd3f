from collections import Counter, defaultdict

from pyspark.sql import functions as F

from blockwatch.llm.sharding import jump_shard, shard_rows


def test_growth_moves_only_into_the_new_shard(spark):
    n = 20_000
    keys = spark.range(n).select(*[jump_shard(F.xxhash64("id"), k).alias(str(k)) for k in range(1, 20)])
    for row in [keys.agg(*[F.sum((keys[str(k)] != keys[str(k + 1)]).cast("int")).alias(str(k)) for k in range(1, 19)]).first()]:
        for k in range(1, 19):
            assert abs(row[str(k)] - n / (k + 1)) < 6 * (n / (k + 1)) ** 0.5
    for k in range(1, 19):
        assert keys.where((keys[str(k)] != keys[str(k + 1)]) & (keys[str(k + 1)] != k)).count() == 0
    counts = Counter(r[0] for r in keys.select("19").collect())
    assert set(counts) == set(range(19)) and max(counts.values()) < 1.25 * n / 19


def test_slots_have_no_gaps(spark):
    # Null keys, a key repeated often, equal rows and clashing column names.
    rows = [(i if i % 3 else 7, f"t{i}", -1, "x") for i in range(600)] + [(None, None, None, None)] * 9
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int, part string")
    got = shard_rows(df.repartition(5), "doc_id", 4, parts=8)
    assert sorted(got.columns) == sorted(["doc_id", "text", "part", "shard", "slot"])
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got.collect():
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert sum(map(len, slots.values())) == 609
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id long"), "doc_id", 4).count() == 0
