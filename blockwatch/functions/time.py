"""Occurrence-time parsing and calendar labels, all on wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text of the exports, e.g. "03/13/2022 02:30:00 AM".
EXPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_time(text: Column, fmt: str | None = EXPORT_TIME_FORMAT) -> Column:
    """Wall-clock ``timestamp_ntz`` from text; non-null text that does not parse fails.

    ``timestamp_ntz`` keeps the hour as written whatever the session time zone,
    so a time inside a daylight-saving gap is not shifted.  ``fmt=None`` reads
    ISO text.  Under ANSI mode the parser itself raises; otherwise the explicit
    check below does, so bad dates never turn silently into nulls.
    """
    parsed = F.to_timestamp_ntz(text) if fmt is None else F.to_timestamp_ntz(text, F.lit(fmt))
    bad = text.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable date text: "), text))).otherwise(parsed)


def year_quarter(ts: Column) -> Column:
    """Calendar quarter label such as ``2022Q3``; null when the time is null."""
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def quarter_index(ts: Column) -> Column:
    """Quarters since year 0 (``year * 4 + quarter - 1``), for gap-free quarter ranges."""
    return F.year(ts) * 4 + F.quarter(ts) - 1


def quarter_label_from_index(idx: Column) -> Column:
    return F.concat(F.floor(idx / 4).cast("int").cast("string"), F.lit("Q"), (idx % 4 + 1).cast("string"))


def hour_of_day(ts: Column) -> Column:
    """Wall-clock hour 0-23."""
    return F.hour(ts)
