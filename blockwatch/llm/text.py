"""Expressions on document text that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII space, tab, newline, vertical tab, form feed
# and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def or_empty(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(or_empty(text), F.lit(WORD)).cast("long")


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def unpacked(df: DataFrame, row: str, columns: list[str], added: list[str]) -> DataFrame:
    """The packed ``columns`` again, plus ``added``; an added column replaces one of its name."""
    kept = [F.col(row)[c].alias(c) for c in columns if c not in added]
    return df.select(*kept, *added)
