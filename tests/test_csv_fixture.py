"""Hand-made CSV exports with worked-out answers.

The two files below are made up for the tests.  They differ in column order,
only the first has ``Block``, and together they exercise duplicates, the
daylight-saving gap, doubled quotes, unmapped and missing codes, a missing
latitude, a missing longitude and points just inside and outside the area.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blockwatch.operators.area import STANDARD_AREA, Area, select_area
from blockwatch.operators.normalize import normalize_incidents
from blockwatch.operators.profiles import hourly_counts, quarterly_counts
from blockwatch.operators.summary import count_by_category, count_by_violence, top_counts, total_count
from blockwatch.sources.export_files import read_csv_files

PART_A = '''Case Number,Date,Block,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,FBI Code,Latitude,Longitude
A01,01/01/2022 12:00:00 AM,1 MAIN,THEFT,RETAIL,STORE,false,false,0111,001,42,06,41.883243,-87.627946
A02,03/13/2022 02:30:00 AM,2 MAIN,BATTERY,SIMPLE,STREET,true,true,0111,001,42,08B,41.884243,-87.627946
A03,03/31/2022 11:59:59 PM,3 MAIN,VEHICLE,"VAN, ""BLUE""",STREET,false,false,0111,001,42,07,41.883243,-87.625946
A04,04/01/2022 12:00:00 PM,4 MAIN,OTHER,UNMAPPED,,false,false,0112,001,,09,41.879243,-87.627946
A05,07/04/2022 09:15:00 PM,5 MAIN,ROBBERY,ARMED,STREET,true,false,0114,001,42,03,41.886243,-87.624946
A06,08/01/2022 01:00:00 AM,6 MAIN,HOMICIDE,FAR,STREET,true,false,1834,018,42,01A,41.893243,-87.627946
A07,09/01/2022 10:00:00 AM,7 MAIN,FRAUD,NO LAT,STORE,false,false,0111,001,42,11,,-87.627946
A08,10/01/2022 10:00:00 AM,8 MAIN,DAMAGE,NO LON,STORE,false,false,0111,001,42,14,41.883243,
'''

PART_B = """Longitude,Latitude,FBI Code,Case Number,Date,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward
-87.627946,41.883243,06,A01,01/01/2022 12:00:00 AM,THEFT,RETAIL,STORE,false,false,0111,001,42
-87.633946,41.883243,15,B02,12/31/2023 11:00:00 PM,WEAPONS,JUST INSIDE,STREET,true,false,0122,001,42
-87.627946,41.885243,17,B03,10/01/2023 12:30:00 PM,OFFENSE,OTHER,STREET,false,false,0111,001,42
-87.627946,41.883243,,B04,01/15/2023 08:00:00 AM,OTHER,NO CODE,STREET,false,false,0111,001,42
-87.627946,41.887743,05,B05,05/05/2023 05:00:00 PM,BURGLARY,JUST OUTSIDE,APARTMENT,false,false,1831,018,42
"""


@pytest.fixture(scope="module")
def csv_paths(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    a, b = folder / "part_a.csv", folder / "part_b.csv"
    a.write_text(PART_A)
    b.write_text(PART_B)
    return [str(a), str(b)]


@pytest.fixture(params=["UTC", "America/Chicago"])
def incidents(request, spark, csv_paths):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield normalize_incidents(read_csv_files(spark, csv_paths))
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_dict(df, key, value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_rows_read_loaded_and_selected(spark, csv_paths, incidents):
    assert read_csv_files(spark, csv_paths).count() == 13
    assert incidents.count() == 12
    assert select_area(incidents, STANDARD_AREA).count() == 8
    assert select_area(incidents, Area(41.883243, -87.627946, 500, "l2")).count() == 9


def test_fields_bound_by_header_name(spark, csv_paths):
    raw = read_csv_files(spark, csv_paths)
    a03 = raw.where(F.col("case_number") == "A03").first()
    assert a03.description == 'VAN, "BLUE"'
    b02 = raw.where(F.col("case_number") == "B02").first()
    assert (b02.fbi_code, b02.longitude, b02.block) == ("15", "-87.633946", None)


def test_counts(incidents):
    selected = select_area(incidents, STANDARD_AREA)
    assert as_dict(count_by_violence(selected), "violent") == {"nonviolent": 6, "violent": 2}
    assert as_dict(count_by_category(selected), "category") == {
        "theft": 2,
        "uncategorized": 2,
        "car_theft": 1,
        "sex_abuse": 1,
        "simple_battery": 1,
        "weapon_violation": 1,
    }
    top = [r.category for r in top_counts(selected, "category", 5).collect()]
    assert top == ["theft", "uncategorized", "car_theft", "sex_abuse", "simple_battery"]
    assert total_count(selected).first().n == 8


def test_profiles_keep_wall_clock(incidents):
    selected = select_area(incidents, STANDARD_AREA)
    assert as_dict(hourly_counts(selected), "hour") == {0: 2, 2: 1, 8: 1, 12: 2, 23: 2}
    violent_hours = {r.hour for r in hourly_counts(selected, True).collect() if r.violent == "violent"}
    assert violent_hours == {2, 23}
    assert as_dict(quarterly_counts(selected), "year_quarter") == {"2022Q1": 4, "2022Q2": 1, "2023Q1": 1, "2023Q4": 2}


def test_zero_or_negative_radius_selects_nothing(incidents):
    for radius in (0.0, -5.0):
        assert select_area(incidents, Area(41.883243, -87.627946, radius)).count() == 0


def test_exact_boundary_is_outside(spark):
    # 0.5 degrees of latitude is exactly 55687.5 m, equal to the radius.
    row = spark.createDataFrame(
        [("X", None, "06", "0.5", "0.0")], "case_number string, date string, fbi_code string, latitude string, longitude string"
    )
    raw = row.select(
        "case_number", "date", *[F.lit(None).cast("string").alias(c) for c in (
            "primary_type", "description", "location_description", "arrest", "domestic", "beat", "district", "ward")],
        "fbi_code", "latitude", "longitude",
    )
    incidents = normalize_incidents(raw)
    for metric in ("l1", "l2"):
        assert select_area(incidents, Area(0.0, 0.0, 55687.5, metric)).count() == 0


def _raw_rows(spark, rows):
    schema = ", ".join(
        f"{c} string"
        for c in (
            "case_number", "date", "primary_type", "description", "location_description", "arrest", "domestic",
            "beat", "district", "ward", "fbi_code", "latitude", "longitude",
        )
    )
    return spark.createDataFrame(rows, schema)


def test_null_tokens_codes_and_casts(spark):
    rows = [
        ("C1", "", "T", "D", "L", "TRUE", "False", "0111", "001", "42.0", "6", "41.9", "NA"),
        ("C2", "NA", "T", "D", "L", "true", "false", "0111", "001", "N/A", "08b", "NaN", "-87.6"),
        ("C3", None, "T", "D", "L", "x", None, "1", "2", "3", "01A", "nan", "-87.6"),
        ("C4", "02/29/2024 11:05:09 PM", "T", "D", "L", "FALSE", "TRUE", "0", "0", "0", "15", "41.8", "-87.6"),
    ]
    out = {r.caseid: r for r in normalize_incidents(_raw_rows(spark, rows)).collect()}
    assert set(out) == {"C1", "C4"}
    c1, c4 = out["C1"], out["C4"]
    assert (c1.ts, c1.arrest, c1.domestic, c1.beat, c1.ward, c1.longitude) == (None, True, False, 111, 42, None)
    assert (c1.category, c1.violent) == ("uncategorized", "nonviolent")
    assert (c4.ts.hour, c4.ts.minute, c4.category, c4.violent) == (23, 5, "weapon_violation", "violent")


def test_unparseable_date_fails(spark):
    rows = [("C1", "junk", "T", "D", "L", "true", "false", "1", "1", "1", "06", "41.9", "-87.6")]
    df = normalize_incidents(_raw_rows(spark, rows))
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception):
                df.collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")


def test_every_dictionary_code(spark):
    from blockwatch.functions.offences import OFFENCES

    rows = [(f"K{i}", None, "T", "D", "L", None, None, None, None, None, code, "41.9", "-87.6") for i, (code, _, _) in enumerate(OFFENCES)]
    out = {r.caseid: (r.category, r.violent) for r in normalize_incidents(_raw_rows(spark, rows)).collect()}
    assert out == {f"K{i}": (cat, cls) for i, (_, cat, cls) in enumerate(OFFENCES)}
    assert sum(1 for _, _, cls in OFFENCES if cls == "violent") == 9


def test_invalid_metric_and_paths(spark):
    with pytest.raises(ValueError):
        Area(41.9, -87.6, 500, "L1")
    with pytest.raises(ValueError):
        Area(41.9, -87.6, 500, "haversine")
    with pytest.raises(ValueError):
        read_csv_files(spark, [])
