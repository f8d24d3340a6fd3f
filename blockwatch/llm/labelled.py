"""Labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for the fold of rows whose id, as text, has this CRC-32 remainder; null ids are not in it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def labelled_rows(
    docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, text, label`` of up to ``most_rows`` labelled documents, drawn by a hash of the id.

    The bound keeps the fit the same at every size. Rows without an id or a label are left out.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    drawn = usable.orderBy(F.xxhash64("id"), "id", "label").limit(most_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn), "id").select("id", "text", "label")


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int) -> list[tuple[str, int]]:
    """Text and label of ``labelled_rows``, on the driver."""
    rows = labelled_rows(docs, labels, label_col, most_rows).collect()
    return [(r.text or "", r.label) for r in sorted(rows, key=lambda r: (r.id, r.text or "", r.label))]
