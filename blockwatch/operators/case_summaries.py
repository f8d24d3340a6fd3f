"""Distinct case numbers of any area and period, from stored summaries.

A case can have incidents at several places and times, so its numbers per place do not simply add up. Most cases are found at
one place in one quarter only: these are stored as a count per place and quarter, and areas add up the counts. The others are
stored by name. Each of them is counted once per area and period, in groups of cases, whose numbers add up again. So no row is
made for an area and an incident.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.functions.spatial import METRES_PER_DEGREE_LATITUDE
from blockwatch.functions.time import year_quarter
from blockwatch.operators.cell_counts import SHAPE, area_counts
from blockwatch.operators.point_squares import is_inside
from blockwatch.operators.requests import distinct_areas, prepare_requests

PLACE = ("latitude", "longitude", "quarter")
# Cases found at several places are counted in so many groups, each with at most about so many areas at once.
CASE_GROUPS = 16
AREAS_AT_ONCE = 10_000


def case_places(incidents: DataFrame) -> DataFrame:
    """``latitude, longitude, quarter, case``: where and when each case was found, once; ``case`` is a 64-bit hash of its number."""
    located = incidents.where("ts is not null and longitude is not null")
    case = F.when(F.col("caseid").isNotNull(), F.xxhash64("caseid")).alias("case")
    return located.select("latitude", "longitude", year_quarter(F.col("ts")).alias("quarter"), case).distinct()


def case_summaries(places: DataFrame) -> DataFrame:
    """``latitude, longitude, quarter, shared_case, cases`` from ``case_places``.

    A place and quarter has one row with the number of its own cases, those found nowhere else (0 if there is none), and one
    for each ``shared_case``, found there and elsewhere.
    """
    known, place = places.where("case is not null"), F.struct(*PLACE)
    ends = known.groupBy("case").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    own = ends.where("first = last").select("first.*", F.lit(1).alias("cases"))
    every = places.select(*PLACE, F.lit(0).alias("cases"))
    counts = own.unionByName(every).groupBy(*PLACE).agg(F.sum("cases").alias("cases"))
    shared = known.join(ends.where("first <> last").select("case"), "case")
    return counts.select(*PLACE, F.lit(None).cast("long").alias("shared_case"), "cases").unionByName(
        shared.select(*PLACE, F.col("case").alias("shared_case"), F.lit(1).cast("long").alias("cases"))
    )


def periods(quarter: Column) -> Column:
    """The quarter, its year and the whole time."""
    return F.array(quarter, F.substring_index(quarter, "Q", 1), F.lit("all"))


def count_shared(areas: pa.Table, found: pa.Table) -> pa.Table:
    """``c_lat, c_lon, radius, metric, period, cases``: how many different cases of a group each area has per period."""
    found = found.sort_by("latitude")
    lat, lon = found["latitude"].to_numpy(), found["longitude"].to_numpy()
    _, case = np.unique(found["shared_case"].to_numpy(), return_inverse=True)
    period = found["periods"].combine_chunks().flatten().dictionary_encode()
    names, codes = period.dictionary, period.indices.to_numpy().reshape(-1, 3)
    # One number for each case and period.
    both = case[:, None] * len(names) + codes
    rows, values, numbers = [], [], []
    for i, area in enumerate(zip(*(areas[c].to_pylist() for c in SHAPE))):
        reach = area[2] / METRES_PER_DEGREE_LATITUDE + 1e-9
        here = slice(*np.searchsorted(lat, [area[0] - reach, area[0] + reach]))
        inside = is_inside(lat[here], lon[here], area)
        if inside.any():
            n = np.bincount(np.unique(both[here][inside]) % len(names))
            value = np.flatnonzero(n)
            rows.append(np.full(len(value), i))
            values.append(value)
            numbers.append(n[value])
    row, value, n = (np.concatenate(part or [np.zeros(0, dtype=np.int64)]) for part in (rows, values, numbers))
    table = areas.select(SHAPE).take(pa.array(row))
    return table.append_column("period", names.take(pa.array(value))).append_column("cases", pa.array(n))


def shared_counts(areas: DataFrame, shared: DataFrame) -> DataFrame:
    """``count_shared`` of all groups of cases; an area has a row for each group."""
    parts = areas.count() // AREAS_AT_ONCE + 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(CASE_GROUPS - 1)))
    asked = areas.where("radius > 0").withColumn("part", F.pmod(F.hash(*SHAPE), F.lit(parts))).withColumn("cases_in", numbers)
    found = shared.select("latitude", "longitude", "shared_case", periods(F.col("quarter")).alias("periods"))
    found = found.withColumn("cases_in", F.pmod("shared_case", F.lit(CASE_GROUPS)).cast("int"))
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def count(asked: pa.Table, found: pa.Table) -> pa.Table:
        return count_shared(asked if len(found) else asked.slice(0, 0), found)

    schema = "c_lat double, c_lon double, radius double, metric string, period string, cases long"
    return asked.groupBy("part", "cases_in").cogroup(found.groupBy("part", "cases_in")).applyInArrow(count, schema)


def distinct_cases(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """``request_id, period, cases``: how many different cases each requested area has per quarter, year and in all.

    ``summaries`` are the stored ``case_summaries``. Periods without incidents have no row; incidents without a case number
    count as none, those without a time are left out.
    """
    prepared = prepare_requests(requests).select("request_id", *SHAPE)
    areas = distinct_areas(prepared)

    # One row for each case that is found at one place only, and one for each place without any.
    own = summaries.where("shared_case is null").withColumn("known", F.col("cases") > 0)
    own = own.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest(F.col("cases"), F.lit(1)))))
    counts = area_counts(areas, own.select("latitude", "longitude", "quarter", "known"), ["quarter", "known"])
    cases = F.when(F.col("known"), F.col("n")).otherwise(0).alias("cases")
    counts = counts.select(*SHAPE, F.explode(periods(F.col("quarter"))).alias("period"), cases)

    shared = shared_counts(areas, summaries.where("shared_case is not null"))
    answers = counts.unionByName(shared).groupBy(*SHAPE, "period").agg(F.sum("cases").cast("double").alias("cases"))
    return prepared.join(answers, list(SHAPE)).select("request_id", "period", "cases")
