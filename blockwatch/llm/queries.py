"""Corpus jobs over a folder of tables: each takes the session and the folder and applies
one operator to a whole table with production parameters."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from blockwatch.llm.centroids import centroid_clusters
from blockwatch.llm.decontaminate import benchmark_passages
from blockwatch.llm.divergence import source_divergence
from blockwatch.llm.exact_dedup import exact_duplicates
from blockwatch.llm.jaccard_join import near_duplicate_groups
from blockwatch.llm.labelled import held_out
from blockwatch.llm.line_quality import learn_quality, quality_score
from blockwatch.llm.mixing import mix_sources
from blockwatch.llm.pieces import piece_ids, piece_text
from blockwatch.llm.pseudonyms import with_pseudonyms
from blockwatch.llm.sharding import jump_shard, shard_rows
from blockwatch.llm.text import or_empty, word_count
from blockwatch.llm.toxicity import learn_toxicity, toxicity_score
from blockwatch.llm.warc import read_warc, write_warc
from blockwatch.sources.tables import new_output_dir, read_table, write_table


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and list the records."""
    path = new_output_dir(spark, "warc")
    write_warc(read_table(spark, root, "pages"), path)
    return read_warc(spark, path, keep_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which of each group stays (the largest id)."""
    return exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix of all sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = write_table(docs, new_output_dir(spark, "document-sizes"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The shard and place of every document, and its shard once there is one more."""
    text = or_empty(F.col("text"))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(docs, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(F.xxhash64("doc_id"), shards + 1).alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of 90 % similar three-word shingles."""
    return near_duplicate_groups(read_table(spark, root, "documents"), words=3, percent=90)


def _scored(docs: DataFrame, held: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside a held-out quarter."""
    docs, held = read_table(spark, root, "documents"), held_out("doc_id", 4, 2)
    machine = learn_toxicity(docs, read_table(spark, root, "labels").where(~held))
    return _scored(docs, held, toxicity_score(F.col("text"), machine))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents outside a held-out fifth."""
    docs, held = read_table(spark, root, "documents"), held_out("doc_id", 5, 0)
    field = learn_quality(docs, read_table(spark, root, "labels").where(~held))
    return _scored(docs, held, quality_score(F.col("text"), field))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and where."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def pseudonymous_documents(spark: SparkSession, root: str, secret: str = "change this key") -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, secret)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids for every usable embedding, with a digest of the centroid."""
    found = centroid_clusters(read_table(spark, root, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


@F.arrow_udf(BinaryType())
def _little_endian(ids: pa.Array) -> pa.Array:
    values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def piece_digests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the tokens and of the text they decode to.

    ``model_path`` is a SentencePiece model file on the driver; by default the 32k one in ``TOKENIZER_DIR``.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = read_table(spark, root, "documents").select("doc_id", piece_ids(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_little_endian("ids"), 256).alias("ids_sha256"),
        F.sha2(piece_text(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
    )


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(read_table(spark, root, "documents"))
