"""CSV files with line breaks inside quoted fields, read in blocks of a few bytes."""

from __future__ import annotations

import csv
import io
import random

import pytest

from blockwatch.columns import CSV_HEADERS, REQUIRED_FIELDS
from blockwatch.sources.csv_records import ends_inside
from blockwatch.sources.export_files import read_csv_files

HEADERS = [CSV_HEADERS[f] for f in REQUIRED_FIELDS]
SCRAPS = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", "\n\n", '",', "\n\"", "x" * 30]


def written(rows, newline):
    """The rows as CSV text; every fourth field is quoted for no reason."""
    out = io.StringIO()
    csv.writer(out, lineterminator=newline).writerow(HEADERS)
    for i, row in enumerate(rows):
        csv.writer(out, lineterminator=newline, quoting=csv.QUOTE_ALL if i % 4 == 0 else csv.QUOTE_MINIMAL).writerow(row)
    return out.getvalue()


@pytest.mark.parametrize("block", ["37b", "200b", "128m"])
def test_quoted_line_breaks_survive_any_block_border(spark, tmp_path, block):
    draw = random.Random(3)
    rows = [["".join(draw.choices(SCRAPS, k=draw.randrange(6))) for _ in HEADERS] for _ in range(60)]
    # Made-up text over many blocks in one field, with and without quotes in it.
    rows += [["id", "long\n" * 100, *["z"] * (len(HEADERS) - 2)], ["id2", 'say "so"\n' * 40, *["z"] * (len(HEADERS) - 2)]]
    wanted = []
    for i, newline in enumerate(["\n", "\r\n"]):
        (tmp_path / f"{i}.csv").write_bytes(written(rows, newline).encode())
        wanted += [tuple(v or None for v in row) for row in rows if any(row)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = [tuple(r[f] for f in REQUIRED_FIELDS) for r in read_csv_files(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


@pytest.mark.parametrize("text, python", [("x", False), ("two\nlines", True)])
def test_records_come_from_one_more_scan_without_a_shuffle(spark, tmp_path, text, python):
    rows = [[text] * len(HEADERS), [""] * len(HEADERS), ["NA"] * len(HEADERS)] * 2
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(written(rows, "\n"))
    (tmp_path / "empty.csv").write_text("")
    records = read_csv_files(spark, str(tmp_path))
    assert sorted(r.ward or "" for r in records.collect()) == sorted(["", "NA", text] * 4)
    plan = records._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan text") == 1
    assert not any("Exchange hashpartitioning(file_name" in line for line in plan.splitlines() if "line" in line)
    assert ("MapInArrow" in plan) is python


def test_folder_without_lines_lacks_all_columns(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="Case Number"):
        read_csv_files(spark, str(tmp_path))


def test_where_lines_end():
    cases = [("a,b", False, False), ('a,"b', False, True), ('"', False, True), ('a "quote', False, False), ("", False, False), ("", True, True),
             ('b",c', True, False), ('b"",c', True, True), ('b""",c', True, False), ('b","c', True, True), ('"a""b"\r', False, False)]
    for line, start, end in cases:
        assert ends_inside(line, start) is end, line
