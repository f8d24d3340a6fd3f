"""Licences of files, from notices in them or from licence files in the folders above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.llm.groups import broadcast_if_small, join_groups
from blockwatch.llm.license_texts import license_texts
from blockwatch.llm.text import or_empty
from blockwatch.sources.tables import new_output_dir, write_table

# A passage without any of these does not speak of a licence.
CUE = r'(?i)licen[cs]|copyright|redistribut|permission is|"as is"'
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][a-z0-9.-]+)?$"
# Line breaks around lines without letters or digits, such as empty comment lines.
PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*\n)+"


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(license_texts(), "license_id string, text string")


def terms(text: Column) -> Column:
    """Words of letters, digits, hyphens and inner dots, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def license_passages(text: Column) -> Column:
    """What a text says of licences: single lines, whole paragraphs, and all these paragraphs together."""
    lines, paragraphs = (F.filter(F.split(text, end), lambda part: part.rlike(CUE)) for end in ("\n", PARAGRAPH_END))
    return F.array_distinct(F.concat(lines, paragraphs, F.array(F.array_join(paragraphs, "\n"))))


def notice_similarity(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """``digest, license_id, similarity``: the template nearest to each of ``passages`` (``digest, passage``) that shares a term.

    Cosine of sparse TF-IDF vectors. Terms are weighed by how few of all passages and templates have
    them, counted over the whole table. Equal similarities go to the first ``license_id``.
    """
    spark = passages.sparkSession
    template = F.concat("license_id", F.lit("\n"), F.sha1("text")).alias("template")
    both = passages.select("digest", F.lit(None).cast("string").alias("template"), F.col("passage").alias("text")).union(
        templates.select(F.lit(None).cast("string"), template, "text")
    )
    counts = both.select("digest", "template", F.explode(terms(F.col("text"))).alias("term"))
    counts = write_table(counts.groupBy("digest", "template", "term").count(), new_output_dir(spark, "notice-terms"))
    rarity = counts.groupBy("term").agg(F.count("*").alias("having"))
    n = both.count()
    weighed = counts.join(rarity, "term").withColumn("weight", F.col("count") * F.log(F.lit(1.0) + n / F.col("having")))
    weighed = write_table(weighed.select("digest", "template", "term", "weight"), new_output_dir(spark, "notice-weights"))

    def unit(key: str) -> DataFrame:
        own = weighed.where(F.col(key).isNotNull())
        return own.join(own.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")), key).select(
            key, "term", (F.col("weight") / F.col("length")).alias("unit")
        )

    known = write_table(unit("template").withColumnRenamed("unit", "template_unit"), new_output_dir(spark, "templates"))
    products = unit("digest").join(broadcast_if_small(known), "term")
    cosines = products.groupBy("digest", "template").agg(F.sum(F.col("unit") * F.col("template_unit")).alias("similarity"))
    cosines = cosines.select("digest", F.substring_index("template", "\n", 1).alias("license_id"), "similarity")
    first = Window.partitionBy("digest").orderBy(F.desc(F.round("similarity", 9)), "license_id")
    return cosines.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")


def scan_licenses(
    files: DataFrame, templates: DataFrame, path_col: str = "path", text_col: str = "text", similarity: float = 0.6
) -> DataFrame:
    """``path_col, license_id, similarity, found_in``: the licence that holds for every file.

    Lines and paragraphs that speak of a licence, alone and together, are compared with the ``templates`` (``license_id,
    text``, several for a licence); the nearest at ``similarity`` or more is the file's own licence. A file without one gets the
    licence of the nearest folder above it (its own first) that has a licence file with one; ``found_in`` is
    the file or that folder. Without either, all three are null. Of several licences at
    the same distance the most similar counts, then the first by name.

    Null and empty texts have no licence of their own. A null path has no folder. Rows that
    repeat a path share what is found in any of them. Other columns are not read.
    """
    spark = files.sparkSession
    named = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    lines = named.where(F.col("text").rlike(CUE)).select("path", F.explode(license_passages(F.col("text"))).alias("line"))
    lines = lines.select("path", F.array_join(terms(F.col("line")), " ").alias("passage"))
    lines = lines.withColumn("digest", F.sha1("passage")).dropDuplicates(["path", "digest"])
    lines = write_table(lines, new_output_dir(spark, "notice-lines"))
    passages = lines.groupBy("digest").agg(F.first("passage").alias("passage"), F.count("*").alias("lines"))
    nearest = notice_similarity(passages, templates).where(F.col("similarity") >= similarity)
    nearest = write_table(passages.drop("passage").join(nearest, "digest"), new_output_dir(spark, "notices"))
    own = join_groups(lines.select("path", "digest"), nearest, "digest", "lines")
    best = F.min_by(F.struct("license_id", "similarity"), F.struct(-F.round("similarity", 9), "license_id")).alias("own")
    own = write_table(own.where("license_id is not null").groupBy("path").agg(best), new_output_dir(spark, "own-licenses"))

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    in_folder = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)).select(folder.alias("above"), "own")
    in_folder = in_folder.groupBy("above").agg(F.min_by("own", F.struct(-F.round("own.similarity", 9), "own.license_id")).alias("given"))
    folders = named.where("path is not null").groupBy(folder.alias("folder")).agg(F.count("*").alias("files"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = folders.select("folder", "files", F.explode(F.array_distinct(above)).alias("above")).join(
        broadcast_if_small(write_table(in_folder, new_output_dir(spark, "license-folders"))), "above"
    )
    inherited = inherited.groupBy("folder", "files").agg(F.max_by(F.struct("given", "above"), F.length("above")).alias("inherited"))
    inherited = write_table(inherited.select(F.sha1("folder").alias("key"), "files", "inherited"), new_output_dir(spark, "inherited"))

    rows = join_groups(named.select("path", F.sha1(folder).alias("key")), inherited, "key", "files")
    rows = rows.join(own, "path", "left")
    mine = F.col("own").isNotNull()
    return rows.select(
        F.col("path").alias(path_col),
        F.when(mine, F.col("own.license_id")).otherwise(F.col("inherited.given.license_id")).alias("license_id"),
        F.when(mine, F.col("own.similarity")).otherwise(F.col("inherited.given.similarity")).alias("similarity"),
        F.when(mine, F.col("path")).otherwise(F.col("inherited.above")).alias("found_in"),
    )
