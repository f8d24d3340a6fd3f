"""Fields of CSV records are bound by places that are found once per file."""

from __future__ import annotations

from blockwatch.sources.export_files import read_export_lines


def test_headers_are_not_searched_for_every_record(spark):
    rows = [("a", 1, "Ward,Date"), ("a", 2, "7,x"), ("b", 1, "Date,Beat,Ward"), ("b", 2, "y,,9")]
    fields = read_export_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert sorted((r.file_name, r.date, r.ward, r.beat, r.district) for r in fields.collect()) == [("a", "x", "7", None, None), ("b", "y", "9", None, None)]
    plan = fields._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined = next(i for i, line in enumerate(plan) if "Join" in line)
    assert not any("array_position" in line for line in plan[:joined])
