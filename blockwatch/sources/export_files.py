"""Uploaded CSV export files, bound to columns by each file's own header.

Files differ in column order and in which columns they carry, so a single
positional CSV read would swap values.  Each file is therefore handled as
lines: line 1 is its header, and every data line takes the field under each
header name.  The lines come either from a table of (file, line number, text)
or from the files themselves, which several tasks can share.

Fields are split with a built-in regular expression (RFC 4180 quoting with
doubled quotes). Fields of real files may hold line breaks; a row of a line table is one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.columns import CSV_HEADERS, RAW_FIELDS, REQUIRED_FIELDS
from blockwatch.functions.text import split_csv_line
from blockwatch.sources.csv_records import csv_records, text_blocks

REQUIRED_HEADERS = tuple(CSV_HEADERS[f] for f in REQUIRED_FIELDS)
KNOWN_HEADERS = (*REQUIRED_HEADERS, CSV_HEADERS["block"])


def _with_places(headers: DataFrame) -> DataFrame:
    """Headers with the place of each raw field, found once per file and not again for every record."""
    return headers.withColumns({f"at_{f}": (F.array_position("header", F.lit(CSV_HEADERS[f])) - 1).cast("int") for f in RAW_FIELDS})


def _fields() -> list[Column]:
    """The raw fields of a record's ``values``; null when absent or empty."""
    return [F.nullif(F.get("values", F.col(f"at_{f}")), F.lit("")).alias(f) for f in RAW_FIELDS]


def line_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header`` from the first lines in a table of lines."""
    return lines.where(F.col("line_no") == 1).select("file_name", split_csv_line(F.col("line")).alias("header"))


def bind_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Raw text columns for every data line, bound by its file's header."""
    # Split before the join: a later filter on a field would otherwise split the line again inside the join.
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", split_csv_line(F.col("line")).alias("values"))
    return data.join(_with_places(headers), "file_name").select("file_name", "line_no", *_fields())


def read_export_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no`` and the 14 raw text fields for every data line.

    The header table has one row per file; the planner broadcasts it when it
    is small and otherwise shuffles both sides by file name, with skewed
    (very large) files split by adaptive execution.
    """
    return bind_lines(lines, line_headers(lines))


def header_check(lines: DataFrame) -> DataFrame:
    """``file_name, data_lines, missing_columns, extra_columns`` for every file.

    Headers are matched exactly; both lists are sorted.  Lines are only counted;
    the text is read for line 1 alone.
    """
    counts = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    per_file = counts.join(line_headers(lines), "file_name", "left")
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    known = F.array(*[F.lit(h) for h in KNOWN_HEADERS])
    return per_file.select(
        "file_name",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.array_sort(F.array_except(required, header)).alias("missing_columns"),
        F.array_sort(F.array_except(header, known)).alias("extra_columns"),
    ).orderBy("file_name")


def require_columns(headers: DataFrame) -> None:
    """Fail when a required column is missing from the ``header`` of every file.

    A one-row aggregate over the headers; only that row reaches the driver.
    """
    present = headers.agg(
        *[F.max(F.array_contains("header", h).cast("int")).alias(f"h{i}") for i, h in enumerate(REQUIRED_HEADERS)]
    ).first()
    missing = [h for i, h in enumerate(REQUIRED_HEADERS) if not present or not present[f"h{i}"]]
    if missing:
        raise ValueError(f"required columns missing from every file: {', '.join(missing)}")


def text_lines(files: DataFrame) -> DataFrame:
    """``line, file_name, block_start`` of a text source; a large file is read in several blocks."""
    return files.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def text_headers(blocks: DataFrame) -> DataFrame:
    """``file_name, header_line, header`` of every file in ``text_blocks`` rows: its first line."""
    first = blocks.where("block_start = 0").dropDuplicates(["file_name"])
    return first.select("file_name", F.col("first_line").alias("header_line"), split_csv_line(F.col("first_line")).alias("header"))


def bind_text_lines(lines: DataFrame, headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """``file_name`` and the raw text fields of every record in ``text_lines`` rows, given their ``text_blocks``.

    Fields go by the file's own header, its first line, and keep their line breaks. Empty lines are no records, nor
    are lines that repeat the header, as in files put together from several.
    """
    records = csv_records(lines, blocks).where(~F.col("line").isin("", "\r")).select("file_name", "line", split_csv_line(F.col("line")).alias("values"))
    return records.join(_with_places(headers), "file_name").where("line <> header_line").select("file_name", *_fields())


def extract_name(folder: str) -> Column:
    """The extract that a file below ``folder`` belongs to: itself, or the first folder on the way to it.

    A folder named like a partition, ``column=value``, stands for its value.
    """
    path = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    below = F.substring_index(path, f"/{name}/", -1)
    return F.regexp_replace(F.substring_index(below, "/", 1), "^[^=]*=", "")


def read_csv_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw text fields of every record of the CSV files or folders, bound by header name.

    A required column that no file has is an error.
    """
    paths = [paths] if isinstance(paths, str) else [str(p) for p in paths]
    if not paths:
        raise ValueError("no input files given")
    lines = text_lines(spark.read.option("lineSep", "\n").text(paths))
    blocks = text_blocks(lines)
    headers = text_headers(blocks)
    require_columns(headers)
    return bind_text_lines(lines, headers, blocks)
