"""Raw export text to the typed, decoded incident table.

One projection and one filter: no shuffle, and the latitude test is applied
in the same scan stage as the parse.  Works on any DataFrame carrying the raw
text fields (the export tables, parsed CSV lines, or a stream of either).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.columns import INCIDENT_COLUMNS
from blockwatch.functions.offences import decode_offence
from blockwatch.functions.text import null_if_token
from blockwatch.functions.time import EXPORT_TIME_FORMAT, parse_time


def coordinate(text: Column) -> Column:
    """Double from text; missing-value tokens, unreadable text and NaN become null."""
    x = text.try_cast("double")
    return F.when(~F.isnan(x), x)


def _integer(text: Column) -> Column:
    """Integer value of text such as ``0111`` or ``42.0``."""
    return text.try_cast("double").try_cast("int")


def _flag(text: Column) -> Column:
    """``true`` / ``false`` in any letter case; anything else is null."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def incident_columns(time_format: str | None = EXPORT_TIME_FORMAT) -> list[Column]:
    """Expressions for the 14 normalized columns, in table order, from raw text fields."""
    t = {
        name: null_if_token(F.col(name))
        for name in (
            "case_number",
            "date",
            "primary_type",
            "description",
            "location_description",
            "arrest",
            "domestic",
            "beat",
            "district",
            "ward",
            "fbi_code",
        )
    }
    offence = decode_offence(t["fbi_code"])
    return [
        t["case_number"].alias("caseid"),
        parse_time(t["date"], time_format).alias("ts"),
        t["primary_type"].alias("pdesp"),
        t["description"].alias("sdesp"),
        t["location_description"].alias("locdesp"),
        _flag(t["arrest"]).alias("arrest"),
        _flag(t["domestic"]).alias("domestic"),
        _integer(t["beat"]).alias("beat"),
        _integer(t["district"]).alias("district"),
        _integer(t["ward"]).alias("ward"),
        offence["category"].alias("category"),
        coordinate(F.col("latitude")).alias("latitude"),
        coordinate(F.col("longitude")).alias("longitude"),
        offence["violent"].alias("violent"),
    ]


def normalize_incidents(
    raw: DataFrame,
    *,
    keep: Sequence[str] = (),
    columns: Sequence[str] = INCIDENT_COLUMNS,
    drop_unlocated: bool = True,
    time_format: str | None = EXPORT_TIME_FORMAT,
) -> DataFrame:
    """Typed incidents from raw export rows; repeats and versions are kept.

    Missing-value tokens become null before any cast.  Rows without a latitude
    are dropped (a missing longitude alone is kept).  ``keep`` names raw columns
    to carry in front, such as ``record_id`` and ``updated_on``. With fewer
    ``columns``, only the raw fields behind those are needed; ``latitude`` must be one.
    ``drop_unlocated=False`` keeps unlocated rows, which a version snapshot
    needs so that an old located version cannot resurface.
    """
    wanted = [c for name, c in zip(INCIDENT_COLUMNS, incident_columns(time_format)) if name in columns]
    out = raw.select(*[F.col(k) for k in keep], *wanted)
    if drop_unlocated:
        out = out.where(F.col("latitude").isNotNull())
    return out


def located(incidents: DataFrame) -> DataFrame:
    """Only incidents with a latitude (the public view of a version snapshot)."""
    return incidents.where(F.col("latitude").isNotNull())


def incident_table(df: DataFrame) -> DataFrame:
    """The 14 incident columns in table order."""
    return df.select(*INCIDENT_COLUMNS)
