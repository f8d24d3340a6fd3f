"""Text cleaning and CSV field splitting as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the exports use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# A field and the comma after it (RFC 4180, quotes escaped by doubling). Possessive repeats
# never go back, so the time is linear in the line and its length has no limit.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def null_if_token(c: Column) -> Column:
    """Null for a missing-value token, the text unchanged otherwise."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted CSV field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """``array<string>`` of the fields of one CSV line, unquoted, text kept exactly.

    A trailing carriage return (CRLF files) is not part of the last field.
    """
    body = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    fields = F.regexp_extract_all(F.concat(body, F.lit(",")), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, unquote_field)
