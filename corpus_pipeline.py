"""The corpus pipeline: from raw documents to shards of a training mix.

``STAGES`` names the stages in order. Each is a function of the session, the documents that the stage before
kept, and the folder with the other tables (``labels``, ``benchmark``). It returns documents
with the same columns; the last one adds each document's place. ``run`` writes every stage's result as Parquet and starts
the next from the files, so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.decontaminate import benchmark_passages
from blockwatch.llm.groups import broadcast_if_small
from blockwatch.llm.jaccard_join import near_duplicate_groups
from blockwatch.llm.mixing import mixed_texts
from blockwatch.llm.sharding import shard_rows
from blockwatch.llm.toxicity import learn_toxicity, toxicity_score
from blockwatch.sources.tables import new_output_dir, read_table, write_table

TOXIC = 0.3
SHARDS = 16


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows with a null id stay."""
    return docs.join(broadcast_if_small(write_table(ids.distinct(), new_output_dir(docs.sparkSession, "dropped"))), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3; null and empty texts score like any text without known terms.

    Unless ``labels`` has both toxic and other documents, nothing can be learnt and all documents stay.
    """
    machine = learn_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    if not machine.informed:
        return docs
    return docs.where(toxicity_score(F.col("text"), machine) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group linked by 80 % similar five-word shingles.

    Documents without words are alone and stay. Rows that repeat an id are one document: all stay or go.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), words=5, percent=80)
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return without_ids(docs, benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their sources' weights ask, the last of each block in part."""
    mix = mixed_texts(docs)
    return mix.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mix


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with their ``shard`` and their ``slot`` in it."""
    return shard_rows(docs, "doc_id", SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_output_dir(spark, name.replace(" ", "-")))
    return docs
