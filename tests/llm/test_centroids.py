import math
import random

from blockwatch.llm.centroids import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, v int"


def made_up_vectors(n, dimensions):
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(dimensions)] for _ in range(5)]
    return [(i, [x + draw.gauss(0, 0.3) for x in draw.choice(centres)], "clashing name", 1) for i in range(n)]


def brute_force(rows, start, rounds, scale):
    """Clusters in plain Python, from the given first centroids."""
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    centroids = start
    for step in range(rounds + 1):
        found = []
        for i, p in points:
            distance, cluster = min((sum((x - y) ** 2 for x, y in zip(p, c)), k) for k, c in enumerate(centroids))
            found.append((i, cluster, distance))
        if step < rounds:
            members = [[p for (_, p), f in zip(points, found) if f[1] == k] for k in range(len(centroids))]
            centroids = [[sum(xs) // len(m) for xs in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted(found), centroids


def test_equals_plain_python(spark):
    rows = made_up_vectors(300, 6)
    vectors = spark.createDataFrame(rows + [(None, rows[0][1], None, None)], SCHEMA)
    stored = [(r.vec_id, list(r.embedding)) for r in vectors.collect()]
    options = {"dimensions": 6, "clusters": 4, "scale": 64}
    start = {r.cluster: r.centroid for r in centroid_clusters(vectors, rounds=0, **options).collect()}
    got = centroid_clusters(vectors, rounds=3, **options).collect()
    want, centroids = brute_force([(-1 if i is None else i, v) for i, v in stored], [start[k] for k in range(4)], 3, 64)
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in got) == want
    assert all(r.centroid == centroids[r.cluster] and r.inertia == sum(d for *_, d in want) for r in got)
    assert {r.cluster: r.cluster_inertia for r in got} == {k: sum(d for _, c, d in want if c == k) for k in {c for _, c, _ in want}}


def test_leaves_out_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0], [1.0, None], [nan, 1.0], [1.0, inf], [-inf, 0.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, None, None) for i, v in enumerate(odd)] + [(90, [0.5, -0.51], None, None)] * 2
    got = centroid_clusters(spark.createDataFrame(rows, SCHEMA), dimensions=2, clusters=16, scale=10).collect()
    # Two equal rows are two vectors and two equal centroids, of which the first takes both.
    assert [(r.vec_id, r.cluster, r.distance, r.centroid) for r in got] == [(90, 0, 0, [5, -6])] * 2
    assert centroid_clusters(spark.createDataFrame(rows[:8], SCHEMA), dimensions=2).count() == 0
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
