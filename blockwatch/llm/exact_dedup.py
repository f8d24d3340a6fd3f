"""Exact duplicates of texts, found by merging sorted runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.llm.groups import join_groups
from blockwatch.llm.text import or_empty
from blockwatch.sources.tables import new_output_dir, write_table


def merge_digest_runs(
    entries: DataFrame, keep: str = "smallest", runs: int = 256, fan_in: int = 16
) -> DataFrame:
    """One row per digest: ``digest, keep_id, group_size``.

    ``entries`` has ``digest, n_bytes, id``. Each input partition makes one run, sorted
    by digest, with one entry per digest. A round sends ``fan_in`` neighbouring runs
    (four rounds of a binomial tree at 16) to tasks that merge them and keep one
    identifier per digest; the last round leaves one run, spread over all tasks by
    digest. A text copied into a third of the rows shrinks to one entry per run before
    anything is shuffled.

    Every level checks that texts merged under one digest have one length in bytes;
    two texts that share a digest but not a length end the job with an error.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    choose = F.min if keep == "smallest" else F.max
    merged = entries.select(
        "digest",
        F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"),
        F.struct("id").alias("keeper"),
        F.col("n_bytes").alias("shortest"),
        F.col("n_bytes").alias("longest"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.groupBy("digest", F.floor(F.col("run") / fan_in).alias("run")).agg(
            choose("keeper").alias("keeper"),
            F.min("shortest").alias("shortest"),
            F.max("longest").alias("longest"),
            F.sum("group_size").alias("group_size"),
        )
    clash = F.raise_error(F.concat(F.lit("two texts share the digest "), F.hex("digest")))
    return merged.select(
        "digest",
        F.when(F.col("shortest") == F.col("longest"), F.col("keeper.id")).otherwise(clash).alias("keep_id"),
        "group_size",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The group of equal texts that each row belongs to, one row per input row.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``. Texts are compared as
    they are; null counts as the empty text, so all null and empty texts are one group.
    Of each group the row with the smallest (or largest) id stays; a null id comes
    before all others. Rows that repeat an id are all marked kept if that id is kept.
    Other columns are not read. An empty table gives an empty result.
    """
    text = or_empty(F.col(text_col))
    entries = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    spark = docs.sparkSession
    groups = write_table(merge_digest_runs(entries, keep), new_output_dir(spark, "digest-groups"))
    joined = join_groups(entries.select("id", "digest"), groups, "digest", "group_size")
    return joined.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
