"""Stored case summaries: cases of one place are a number, and those of several are counted once per area and period."""

from __future__ import annotations

from blockwatch.operators.case_summaries import case_places, case_summaries, distinct_cases


def test_cases_found_at_several_places_count_once(spark):
    # Made-up incidents: 1,000 cases at one place, one case at two places and times, and one incident without a number.
    own = [(f"A{i}", "2022-02-01", 41.9, -87.6) for i in range(1000)]
    others = [("B", "2022-02-01", 41.9, -87.6), ("B", "2022-08-01", 41.901, -87.6), ("B", "2022-08-02", 41.901, -87.6), (None, "2023-01-01", 41.9, -87.6)]
    rows = spark.createDataFrame(own + others, "caseid string, day string, latitude double, longitude double")
    summaries = case_summaries(case_places(rows.withColumn("ts", rows.day.cast("timestamp_ntz"))))
    stored = sorted((r.latitude, r.quarter, r.shared_case is not None, r.cases) for r in summaries.collect())
    assert stored == [(41.9, "2022Q1", False, 1000), (41.9, "2022Q1", True, 1), (41.9, "2023Q1", False, 0), (41.901, "2022Q3", False, 0), (41.901, "2022Q3", True, 1)]

    asked = [(1, 41.9, -87.6, 500.0, "l1"), (2, 41.901, -87.6, 50.0, "l2"), (3, 41.9, -87.6, 0.0, "l1")]
    fields = "request_id long, latitude double, longitude double, radius_m double, metric string, by_violence boolean, address string"
    requests = spark.createDataFrame([(*row, True, None) for row in asked], fields)
    assert {(r.request_id, r.period): r.cases for r in distinct_cases(requests, summaries).collect()} == {
        (1, "2022Q1"): 1001, (1, "2022Q3"): 1, (1, "2022"): 1001, (1, "2023Q1"): 0, (1, "2023"): 0, (1, "all"): 1001,
        (2, "2022Q3"): 1, (2, "2022"): 1, (2, "all"): 1,
    }
