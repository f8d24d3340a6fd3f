"""Clusters of embedding vectors around centroids, in whole numbers and built-in expressions.

Components are scaled to integers first, so distances and sums are exact and every run gives the same clusters,
however the rows are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.sources.tables import new_output_dir, write_table


def whole_components(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless there are ``dimensions`` of them, all finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when((F.size(values) == dimensions) & finite, F.transform(values, lambda x: F.floor(x * scale)))


def dot_product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, product: total + product)


def nearest(vector: Column, squares: Column, centroids: list[list[int]]) -> Column:
    """``struct<distance, cluster>`` of the nearest centroid by squared distance; the smaller number wins a tie.

    ``squares`` is the vector's product with itself, so each centroid costs one multiplication per component.
    """
    distances = []
    for i, centroid in enumerate(centroids):
        # Folded into one array literal; a literal per component would slow down the planner.
        literal = F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<long>")
        distance = squares - 2 * dot_product(vector, literal) + sum(c * c for c in centroid)
        distances.append(F.struct(distance.alias("distance"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*distances))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 after the seed; null ids come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r.v for r in vectors.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).select("v").collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Floor of the mean of each cluster, by one sum column per component; empty clusters stay.

    One row of sums per cluster reaches the driver, whatever the number of vectors.
    """
    assigned = vectors.select(nearest(F.col("v"), F.col("squares"), centroids)["cluster"].alias("cluster"), "v")
    sums = [F.sum(F.get("v", F.lit(i))) for i in range(len(centroids[0]))]
    found = {row[0]: row[1:] for row in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect()}
    return [[s // found[i][0] for s in found[i][1:]] if i in found else c for i, c in enumerate(centroids)]


def centroid_clusters(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid`` of every usable vector.

    After ``rounds`` moves of the centroids each vector is given to the nearest one. ``distance`` is squared,
    ``cluster_inertia`` and ``inertia`` add it up over the vector's cluster and over all vectors,
    ``centroid`` is the cluster's final one. All are in scaled whole numbers.

    Vectors that are null, of another length, or hold a null or non-finite component are left out. Repeated rows count each
    time. With fewer vectors than ``clusters`` there are as many clusters as vectors; without any the result is empty. Other
    columns are not read. Components so large that a squared distance exceeds 64 bits end the job with an error.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(id_col).alias("id"), whole_components(F.col(vector_col), dimensions, scale).alias("v"))
    kept = whole.where("v is not null").withColumn("squares", dot_product(F.col("v"), F.col("v")))
    kept = write_table(kept, new_output_dir(spark, "whole-vectors"))
    centroids = first_centroids(kept, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved_centroids(kept, centroids)
    final = nearest(F.col("v"), F.col("squares"), centroids or [[0] * dimensions])
    assigned = write_table(kept.select("id", final.alias("n")).select("id", "n.*"), new_output_dir(spark, "clusters"))
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return assigned.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        of_cluster([sums.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.split(of_cluster([",".join(map(str, c)) for c in centroids]), ",").cast("array<long>").alias("centroid"),
    )
