import csv

import pytest
from pyspark.sql import functions as F

from blockwatch.functions.text import split_csv_line

LINES = [
    "a,b,c",
    "",
    ",",
    'a,"b, c",d',
    '"say ""yes""",,"",x',
    '"one two","three\u0085four","five\rsix",end',
    "last,field\r",
    'plain " quote,x',
    ",".join(["x"] * 40_000),
    '"' + "," * 40_000 + '",y',
    '"' + '""' * 50_000 + '",z',
]


@pytest.mark.parametrize("line", LINES, ids=range(len(LINES)))
def test_fields_equal_the_csv_module(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(split_csv_line(F.col("line"))).first()[0]
    csv.field_size_limit(1 << 30)
    body = line.removesuffix("\r")
    wanted = next(csv.reader([body.replace("\r", "\x01")])) or [""]
    assert got == [f.replace("\x01", "\r") for f in wanted]
