"""Load audits: offence-code decoding and what the load keeps or drops per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch.functions.offences import decode_offence, is_known_code
from blockwatch.functions.text import null_if_token
from blockwatch.operators.normalize import coordinate


def decode_offence_codes(raw: DataFrame) -> DataFrame:
    """``fbi_code, category, violent, n``: every distinct code text as written.

    Counts all rows, before unlocated rows are dropped; texts differing in
    case or spaces are distinct codes, and null is one value.
    """
    counts = raw.groupBy("fbi_code").agg(F.count(F.lit(1)).alias("n"))
    decoded = decode_offence(null_if_token(F.col("fbi_code")))
    return counts.select(
        "fbi_code", decoded["category"].alias("category"), decoded["violent"].alias("violent"), "n"
    ).orderBy(F.desc("n"), "fbi_code")


def load_quality_counts(raw: DataFrame) -> DataFrame:
    """Per ``source_file``: ``rows, kept, dropped, no_longitude, no_time, uncoded, repeats``.

    Rows with equal ``record_id`` and ``updated_on`` are copies of each other. They are
    first grouped by those and their file, carrying only the flags, then the
    groups are summed per file, so ``repeats`` costs no second pass.
    """
    kept = coordinate(F.col("latitude")).isNotNull()
    flags = {
        "kept": kept,
        "no_longitude": kept & coordinate(F.col("longitude")).isNull(),
        "no_time": kept & null_if_token(F.col("date")).isNull(),
        "uncoded": kept & ~is_known_code(null_if_token(F.col("fbi_code"))),
    }
    flagged = raw.select("source_file", "record_id", "updated_on", *[c.alias(name) for name, c in flags.items()])
    records = flagged.groupBy("source_file", "record_id", "updated_on").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(name).alias(name) for name in flags]
    )

    def rows_where(flag: str):
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    per_file = records.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        rows_where("kept").alias("kept"),
        rows_where("no_longitude").alias("no_longitude"),
        rows_where("no_time").alias("no_time"),
        rows_where("uncoded").alias("uncoded"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
    )
    return per_file.select(
        "source_file",
        "rows",
        "kept",
        (F.col("rows") - F.col("kept")).alias("dropped"),
        "no_longitude",
        "no_time",
        "uncoded",
        "repeats",
    ).orderBy("source_file")
