"""Expected SQL for the named jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over views named like the tables
(``incident_export``, ``incident_update``, ``export_line``, ``area_request``),
what the job of the same name returns.  The test suite runs both and compares
them; the SQL is a specification, not an execution path.

Jobs with no exact answer (approximate sketches, sampling, lateness-dependent
streams) have no entry.
"""

from __future__ import annotations

from blockwatch.functions.offences import OFFENCES
from blockwatch.functions.text import NULL_TOKENS
from blockwatch.operators.area import STANDARD_AREA

_TOKENS = "(" + ", ".join(f"'{t}'" for t in NULL_TOKENS) + ")"
_LAT = f"'{STANDARD_AREA.latitude!r}'::DOUBLE"
_LON = f"'{STANDARD_AREA.longitude!r}'::DOUBLE"
_LABEL = "'coordinate (-87.628, 41.883)'"


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


def _num(c: str) -> str:
    x = f"TRY_CAST({_nt(c)} AS DOUBLE)"
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _int(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({_nt(c)} AS DOUBLE)) AS INTEGER)"


def _flag(c: str) -> str:
    return f"(CASE lower({_nt(c)}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def _decode(c: str, field: int, default: str) -> str:
    whens = " ".join(f"WHEN '{o[0]}' THEN '{o[field]}'" for o in OFFENCES)
    return f"(CASE {c} {whens} ELSE '{default}' END)"


def _normalized_columns(src: str = "") -> str:
    p = f"{src}." if src else ""
    return f"""
    {_nt(p + 'case_number')} AS caseid,
    strptime({_nt(p + 'date')}, '%m/%d/%Y %I:%M:%S %p') AS ts,
    {_nt(p + 'primary_type')} AS pdesp,
    {_nt(p + 'description')} AS sdesp,
    {_nt(p + 'location_description')} AS locdesp,
    {_flag(p + 'arrest')} AS arrest,
    {_flag(p + 'domestic')} AS domestic,
    {_int(p + 'beat')} AS beat,
    {_int(p + 'district')} AS district,
    {_int(p + 'ward')} AS ward,
    {_decode(_nt(p + 'fbi_code'), 1, 'uncategorized')} AS category,
    {_num(p + 'latitude')} AS latitude,
    {_num(p + 'longitude')} AS longitude,
    {_decode(_nt(p + 'fbi_code'), 2, 'nonviolent')} AS violent"""


def _normalized(table: str, keep: str = "", located: bool = True) -> str:
    where = f"WHERE {_num('latitude')} IS NOT NULL" if located else ""
    return f"SELECT {keep}{_normalized_columns()} FROM {table} {where}"


_COLS = "caseid, ts, pdesp, sdesp, locdesp, arrest, domestic, beat, district, ward, category, latitude, longitude, violent"
_L1 = f"(abs(longitude - {_LON}) * 82730 + abs(latitude - {_LAT}) * 111375)"
_L2 = f"sqrt((abs(longitude - {_LON}) * 82730) * (abs(longitude - {_LON}) * 82730) + (abs(latitude - {_LAT}) * 111375) * (abs(latitude - {_LAT}) * 111375))"
_YQ = "(CAST(year(ts) AS VARCHAR) || 'Q' || CAST(quarter(ts) AS VARCHAR))"

NORMALIZED_INCIDENTS_SQL = _normalized("incident_export")

_INC = f"incidents AS ({NORMALIZED_INCIDENTS_SQL})"
_SEL_L1 = f"{_INC}, sel AS (SELECT *, {_YQ} AS year_quarter FROM incidents WHERE {_L1} < 500)"
_SEL_L2 = f"{_INC}, sel AS (SELECT *, {_YQ} AS year_quarter FROM incidents WHERE {_L2} < 500)"

INCIDENT_DISTANCES_SQL = f"WITH {_INC} SELECT caseid, latitude, longitude, {_L1} AS dist_l1, {_L2} AS dist_l2 FROM incidents"
SELECT_AREA_L1_SQL = f"WITH {_SEL_L1} SELECT * FROM sel"
SELECT_AREA_L2_SQL = f"WITH {_SEL_L2} SELECT * FROM sel"
COUNT_BY_VIOLENCE_SQL = f"WITH {_SEL_L1} SELECT violent, count(*) AS n FROM sel GROUP BY violent"
COUNT_BY_CATEGORY_SQL = f"WITH {_SEL_L1} SELECT category, count(*) AS n FROM sel GROUP BY category"
TOTAL_COUNT_SQL = f"WITH {_SEL_L1} SELECT count(*) AS n FROM sel"
TOP_CATEGORIES_SQL = f"""WITH {_SEL_L1}, c AS (SELECT category, count(*) AS n FROM sel GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
FROM c QUALIFY rank <= 5"""
HOURLY_COUNTS_SQL = f"WITH {_SEL_L1} SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n FROM sel WHERE ts IS NOT NULL GROUP BY 1"
HOURLY_COUNTS_BY_VIOLENCE_SQL = f"WITH {_SEL_L1} SELECT violent, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n FROM sel WHERE ts IS NOT NULL GROUP BY 1, 2"
QUARTERLY_COUNTS_SQL = f"WITH {_SEL_L1} SELECT year_quarter, count(*) AS n FROM sel WHERE ts IS NOT NULL GROUP BY 1"
QUARTERLY_COUNTS_BY_VIOLENCE_SQL = f"WITH {_SEL_L1} SELECT year_quarter, violent, count(*) AS n FROM sel WHERE ts IS NOT NULL GROUP BY 1, 2"
CATEGORY_QUARTER_COUNTS_SQL = f"WITH {_SEL_L1} SELECT year_quarter, category, count(*) AS n FROM sel WHERE ts IS NOT NULL GROUP BY 1, 2"
VIOLENT_SHARE_BY_QUARTER_SQL = f"""WITH {_SEL_L1}
SELECT year_quarter, count(*) AS n, count(*) FILTER (WHERE violent = 'violent') AS n_violent,
       count(*) FILTER (WHERE violent = 'violent') / count(*) AS share
FROM sel WHERE ts IS NOT NULL GROUP BY 1"""
QUARTERLY_CHANGE_SQL = f"""WITH {_SEL_L1},
c AS (SELECT year(ts) * 4 + quarter(ts) - 1 AS qi, count(*) AS n FROM sel WHERE ts IS NOT NULL GROUP BY 1),
q AS (SELECT unnest(range(min(qi), max(qi) + 1)) AS qi FROM c),
f AS (SELECT q.qi, coalesce(c.n, 0) AS n FROM q LEFT JOIN c USING (qi))
SELECT CAST(qi // 4 AS VARCHAR) || 'Q' || CAST(qi % 4 + 1 AS VARCHAR) AS year_quarter, n,
       lag(n) OVER (ORDER BY qi) AS prev_n, n - lag(n) OVER (ORDER BY qi) AS change
FROM f"""
INCIDENT_POINTS_SQL = f"""WITH {_SEL_L1}
SELECT 'incident' AS kind, longitude, latitude, violent FROM sel
UNION ALL SELECT 'center', {_LON}, {_LAT}, NULL"""

MARGINAL_DENSITY_SQL = f"""WITH {_SEL_L1},
v AS (SELECT 'longitude' AS axis, violent, longitude AS x FROM sel
      UNION ALL SELECT 'latitude', violent, latitude FROM sel),
s AS (SELECT axis, violent, count(*) AS n, stddev_samp(x) AS sd, min(x) AS x_min, max(x) AS x_max FROM v GROUP BY 1, 2),
t AS (SELECT *, sum(n) OVER (PARTITION BY axis) AS total FROM s),
c AS (SELECT axis, violent, total, sd * pow(n::DOUBLE, -0.2) AS h, x_min, x_max FROM t WHERE n >= 2 AND sd > 0),
b AS (SELECT axis, violent, total, h, x_min - 3 * h AS lo, x_max + 3 * h AS hi FROM c),
g AS (SELECT b.*, i AS grid_index, lo + i * (hi - lo) / 199.0 AS position FROM b, range(200) r(i))
SELECT g.axis, g.violent, CAST(g.grid_index AS INTEGER) AS grid_index, g.position,
       sum(exp(-0.5 * ((g.position - v.x) / g.h) * ((g.position - v.x) / g.h))) / (g.total * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.axis = v.axis AND g.violent = v.violent
GROUP BY g.axis, g.violent, g.grid_index, g.position, g.total, g.h"""

DISTANCE_RING_COUNTS_SQL = f"""WITH {_INC},
d AS (SELECT violent, {_L1} AS dist FROM incidents)
SELECT CAST(floor(dist / 100) AS INTEGER) AS ring, violent, count(*) AS n,
       count(*) / (2 * ((100 * (floor(dist / 100) + 1)) ^ 2 - (100 * floor(dist / 100)) ^ 2) / 1e6) AS per_km2
FROM d WHERE dist < 2000 GROUP BY 1, 2, floor(dist / 100)"""


def _report(sel_cte: str, split: bool) -> str:
    if split:
        hours = "SELECT 'hour', CAST(CAST(hour(ts) AS INTEGER) AS VARCHAR), violent, count(*) FROM sel WHERE ts IS NOT NULL GROUP BY 2, 3"
        quarters = "SELECT 'quarter', year_quarter, violent, count(*) FROM sel WHERE ts IS NOT NULL GROUP BY 2, 3"
    else:
        hours = "SELECT 'hour', CAST(CAST(hour(ts) AS INTEGER) AS VARCHAR), NULL, count(*) FROM sel WHERE ts IS NOT NULL GROUP BY 2"
        quarters = "SELECT 'quarter', year_quarter, NULL, count(*) FROM sel WHERE ts IS NOT NULL GROUP BY 2"
    return f"""WITH {sel_cte},
cat AS (SELECT category, count(*) AS n FROM sel GROUP BY category QUALIFY row_number() OVER (ORDER BY count(*) DESC, category) <= 5),
r(section, bucket, violent, n) AS (
  SELECT 'total', NULL, NULL, count(*) FROM sel
  UNION ALL SELECT 'violence', violent, NULL, count(*) FROM sel GROUP BY 2
  UNION ALL SELECT 'category', category, NULL, n FROM cat
  UNION ALL {hours}
  UNION ALL {quarters})
SELECT {_LABEL} AS area, 500.0::DOUBLE AS radius_m, section, bucket, violent, n FROM r"""


AREA_REPORT_SQL = _report(_SEL_L1, True)
AREA_REPORT_L2_SQL = _report(_SEL_L2, True)
AREA_REPORT_UNSPLIT_SQL = _report(_SEL_L1, False)

CITYWIDE_COUNTS_BY_CATEGORY_SQL = f"WITH {_INC} SELECT category, violent, count(*) AS n FROM incidents GROUP BY 1, 2"
CITYWIDE_QUARTERLY_COUNTS_BY_VIOLENCE_SQL = (
    f"WITH {_INC} SELECT {_YQ} AS year_quarter, violent, count(*) AS n FROM incidents WHERE ts IS NOT NULL GROUP BY 1, 2"
)
CITYWIDE_HOURLY_COUNTS_BY_VIOLENCE_SQL = (
    f"WITH {_INC} SELECT violent, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n FROM incidents WHERE ts IS NOT NULL GROUP BY 1, 2"
)
_CELLS = f"""{_INC}, cells AS (
  SELECT CAST(floor((longitude - {_LON}) * 82730 / 250) AS BIGINT) AS cell_x,
         CAST(floor((latitude - {_LAT}) * 111375 / 250) AS BIGINT) AS cell_y, violent
  FROM incidents WHERE longitude IS NOT NULL)"""
HOTSPOT_GRID_COUNTS_SQL = f"WITH {_CELLS} SELECT cell_x, cell_y, violent, count(*) AS n FROM cells GROUP BY 1, 2, 3"
TOP_HOTSPOT_CELLS_SQL = f"""WITH {_CELLS},
c AS (SELECT cell_x, cell_y, count(*) AS n, count(*) FILTER (WHERE violent = 'violent') AS n_violent FROM cells GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, cell_y, cell_x) AS INTEGER) AS rank, cell_x, cell_y, n, n_violent
FROM c QUALIFY rank <= 20"""

DECODE_OFFENCE_CODES_SQL = f"""SELECT fbi_code, {_decode('fbi_code', 1, 'uncategorized')} AS category,
       {_decode('fbi_code', 2, 'nonviolent')} AS violent, count(*) AS n
FROM incident_export GROUP BY fbi_code"""

_CODES = "(" + ", ".join(f"'{o[0]}'" for o in OFFENCES) + ")"
LOAD_QUALITY_COUNTS_SQL = f"""WITH f AS (
  SELECT source_file, {_num('latitude')} IS NOT NULL AS kept, {_nt('longitude')} IS NULL AS no_lon,
         {_nt('date')} IS NULL AS no_date, coalesce({_nt('fbi_code')} IN {_CODES}, false) AS coded
  FROM incident_export),
d AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM incident_export) GROUP BY 1)
SELECT f.source_file, count(*) AS rows, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE NOT kept) AS dropped,
       count(*) FILTER (WHERE kept AND no_lon) AS no_longitude,
       count(*) FILTER (WHERE kept AND no_date) AS no_time,
       count(*) FILTER (WHERE kept AND NOT coded) AS uncoded,
       count(*) - any_value(d.n_distinct) AS repeats
FROM f JOIN d USING (source_file) GROUP BY f.source_file"""

REPEATED_RECORD_COUNTS_SQL = """SELECT record_id, count(*) AS n_rows, count(DISTINCT updated_on) AS n_versions,
       max(updated_on) AS last_updated
FROM incident_export GROUP BY record_id HAVING count(*) > 1"""


def _snapshot(table_sql: str) -> str:
    newest = f"""SELECT * FROM ({table_sql}) QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_on DESC) = 1"""
    return f"SELECT record_id, updated_on, {_normalized_columns()} FROM ({newest}) WHERE {_num('latitude')} IS NOT NULL"


CURRENT_INCIDENT_SNAPSHOT_SQL = _snapshot("SELECT * FROM incident_export")
MERGE_INCIDENT_UPDATES_SQL = _snapshot("SELECT * FROM incident_export UNION ALL SELECT * FROM incident_update")
_MERGED = f"incidents AS ({MERGE_INCIDENT_UPDATES_SQL})"
_SEL_MERGED = f"{_MERGED}, sel AS (SELECT *, {_YQ} AS year_quarter FROM incidents WHERE {_L1} < 500)"
SNAPSHOT_AREA_REPORT_SQL = _report(_SEL_MERGED, True)
SNAPSHOT_COUNT_BY_CATEGORY_SQL = f"WITH {_SEL_MERGED} SELECT category, count(*) AS n FROM sel GROUP BY category"

# Uploaded CSV lines.  A comma is prepended to each line so every field is
# "comma, then a quoted or unquoted field", which a regular expression without
# look-around can enumerate exactly.
_FIELDS = """list_transform(regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[length(f)] = '"'
              THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)"""
_HEADER_NAMES = [
    ("case_number", "Case Number"),
    ("date", "Date"),
    ("block", "Block"),
    ("primary_type", "Primary Type"),
    ("description", "Description"),
    ("location_description", "Location Description"),
    ("arrest", "Arrest"),
    ("domestic", "Domestic"),
    ("beat", "Beat"),
    ("district", "District"),
    ("ward", "Ward"),
    ("fbi_code", "FBI Code"),
    ("latitude", "Latitude"),
    ("longitude", "Longitude"),
]
_BOUND = ", ".join(
    f"nullif(CASE WHEN coalesce(list_position(h.header, '{h}'), 0) > 0 THEN d.vals[list_position(h.header, '{h}')] END, '') AS {c}"
    for c, h in _HEADER_NAMES
)
READ_EXPORT_FILES_SQL = f"""WITH h AS (SELECT file_name, {_FIELDS.format(line='line')} AS header FROM export_line WHERE line_no = 1),
d AS (SELECT file_name, line_no, {_FIELDS.format(line='line')} AS vals FROM export_line WHERE line_no > 1)
SELECT d.file_name, d.line_no, {_BOUND} FROM d JOIN h USING (file_name)"""
LOAD_EXPORT_FILES_SQL = f"WITH raw AS ({READ_EXPORT_FILES_SQL}) {_normalized('raw')}"

_REQUIRED = [h for c, h in _HEADER_NAMES if c != "block"]
_REQUIRED_LIST = "[" + ", ".join(f"'{h}'" for h in _REQUIRED) + "]"
_KNOWN_LIST = "[" + ", ".join(f"'{h}'" for h in [*_REQUIRED, "Block"]) + "]"
EXPORT_HEADER_CHECK_SQL = f"""WITH f AS (
  SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines,
         max(CASE WHEN line_no = 1 THEN line END) AS header_line FROM export_line GROUP BY 1),
h AS (SELECT file_name, data_lines, {_FIELDS.format(line='header_line')} AS header FROM f)
SELECT file_name, data_lines,
       list_sort(list_distinct(list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(header, x)))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({_KNOWN_LIST}, x)))) AS extra_columns
FROM h"""

# Requested areas: one row per request id, defaults applied, matched by a
# plain nested-loop join with the exact distance test.
_REQ = """req AS (
  SELECT DISTINCT ON (request_id) request_id, latitude AS c_lat, longitude AS c_lon,
         CASE WHEN radius_m IS NULL OR isnan(radius_m) THEN 500.0 ELSE radius_m END AS radius,
         coalesce(metric, 'l1') AS metric, coalesce(by_violence, true) AS by_violence, address
  FROM area_request ORDER BY request_id)"""
_PAIRS = f"""{_INC}, {_REQ},
pairs AS (
  SELECT r.request_id, r.radius, r.by_violence, r.address, r.c_lat, r.c_lon, i.*,
         CASE WHEN r.metric = 'l1' THEN abs(i.longitude - r.c_lon) * 82730 + abs(i.latitude - r.c_lat) * 111375
              ELSE sqrt((abs(i.longitude - r.c_lon) * 82730) * (abs(i.longitude - r.c_lon) * 82730)
                        + (abs(i.latitude - r.c_lat) * 111375) * (abs(i.latitude - r.c_lat) * 111375)) END AS distance_m
  FROM req r JOIN incidents i ON i.longitude IS NOT NULL),
inside AS (SELECT *, {_YQ} AS year_quarter FROM pairs WHERE distance_m < radius)"""

REQUEST_AREA_INCIDENTS_SQL = f"""WITH {_PAIRS}
SELECT request_id, caseid, ts, category, violent, latitude, longitude, distance_m FROM inside"""
REQUEST_AREA_TOTALS_SQL = f"""WITH {_PAIRS}
SELECT r.request_id, count(i.request_id) AS n_total,
       count(i.request_id) FILTER (WHERE i.violent = 'violent') AS n_violent,
       count(i.request_id) FILTER (WHERE i.violent = 'nonviolent') AS n_nonviolent
FROM req r LEFT JOIN inside i USING (request_id) GROUP BY r.request_id"""
REQUEST_TOP_CATEGORIES_SQL = f"""WITH {_PAIRS},
c AS (SELECT request_id, category, count(*) AS n FROM inside GROUP BY 1, 2)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
FROM c QUALIFY rank <= 5"""
REQUEST_QUARTERLY_PROFILES_SQL = f"""WITH {_PAIRS}
SELECT request_id, year_quarter, CASE WHEN by_violence THEN violent END AS violent, count(*) AS n
FROM inside WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""
REQUEST_HOURLY_PROFILES_SQL = f"""WITH {_PAIRS}
SELECT request_id, CAST(hour(ts) AS INTEGER) AS hour, CASE WHEN by_violence THEN violent END AS violent, count(*) AS n
FROM inside WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""
REQUEST_AREA_REPORTS_SQL = f"""WITH {_PAIRS},
lab AS (SELECT request_id, radius, by_violence,
               coalesce(address, printf('coordinate (%.3f, %.3f)', c_lon, c_lat)) AS area FROM req),
cat AS (SELECT request_id, category, count(*) AS n FROM inside GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, category) <= 5),
r(request_id, section, bucket, violent, n) AS (
  SELECT l.request_id, 'total', NULL, NULL, count(i.request_id) FROM lab l LEFT JOIN inside i USING (request_id) GROUP BY 1
  UNION ALL SELECT request_id, 'violence', violent, NULL, count(*) FROM inside GROUP BY 1, 3
  UNION ALL SELECT request_id, 'category', category, NULL, n FROM cat
  UNION ALL SELECT request_id, 'hour', CAST(CAST(hour(ts) AS INTEGER) AS VARCHAR),
                   CASE WHEN by_violence THEN violent END, count(*) FROM inside WHERE ts IS NOT NULL GROUP BY 1, 3, 4
  UNION ALL SELECT request_id, 'quarter', year_quarter, CASE WHEN by_violence THEN violent END, count(*)
            FROM inside WHERE ts IS NOT NULL GROUP BY 1, 3, 4)
SELECT r.request_id, l.area, l.radius AS radius_m, r.section, r.bucket, r.violent, r.n
FROM r JOIN lab l USING (request_id)"""
REQUEST_MARGINAL_DENSITY_SQL = f"""WITH {_PAIRS},
v AS (SELECT request_id, 'longitude' AS axis, violent, longitude AS x FROM inside
      UNION ALL SELECT request_id, 'latitude', violent, latitude FROM inside),
s AS (SELECT request_id, axis, violent, count(*) AS n, stddev_samp(x) AS sd, min(x) AS x_min, max(x) AS x_max
      FROM v GROUP BY 1, 2, 3),
t AS (SELECT *, sum(n) OVER (PARTITION BY request_id, axis) AS total FROM s),
c AS (SELECT request_id, axis, violent, total, sd * pow(n::DOUBLE, -0.2) AS h, x_min, x_max FROM t WHERE n >= 2 AND sd > 0),
b AS (SELECT request_id, axis, violent, total, h, x_min - 3 * h AS lo, x_max + 3 * h AS hi FROM c),
g AS (SELECT b.*, i AS grid_index, lo + i * (hi - lo) / 199.0 AS position FROM b, range(200) r(i))
SELECT g.request_id, g.axis, g.violent, CAST(g.grid_index AS INTEGER) AS grid_index, g.position,
       sum(exp(-0.5 * ((g.position - v.x) / g.h) * ((g.position - v.x) / g.h))) / (g.total * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.request_id = v.request_id AND g.axis = v.axis AND g.violent = v.violent
GROUP BY g.request_id, g.axis, g.violent, g.grid_index, g.position, g.total, g.h"""

# Exact numbers behind the estimates of the distinct-case job.
REQUEST_DISTINCT_CASES_EXACT_SQL = f"""WITH {_PAIRS}
SELECT request_id, period, count(DISTINCT caseid) AS cases
FROM (SELECT request_id, caseid, unnest([{_YQ}, CAST(year(ts) AS VARCHAR), 'all']) AS period FROM inside WHERE ts IS NOT NULL)
GROUP BY 1, 2"""

POLICE_BEAT_SUMMARY_SQL = f"""WITH {_INC}, c AS (SELECT district, beat, category, count(*) AS n FROM incidents GROUP BY ALL)
SELECT district, beat, count(*) AS n, count(*) FILTER (WHERE violent = 'violent') AS n_violent,
       count(*) FILTER (WHERE arrest) AS n_arrest, count(*) FILTER (WHERE domestic) AS n_domestic,
       (SELECT category FROM c WHERE c.district IS NOT DISTINCT FROM i.district AND c.beat IS NOT DISTINCT FROM i.beat
        ORDER BY c.n DESC, category LIMIT 1) AS top_category
FROM incidents i GROUP BY district, beat"""
REQUEST_CITY_COMPARISON_SQL = f"""WITH {_PAIRS},
c AS (SELECT request_id, category, count(*) AS n FROM inside GROUP BY 1, 2),
city AS (SELECT category, count(*) / (SELECT count(*) FROM incidents) AS city_share FROM incidents GROUP BY 1)
SELECT request_id, category, n, n / sum(n) OVER (PARTITION BY request_id) AS share, city_share,
       n / sum(n) OVER (PARTITION BY request_id) / city_share AS ratio
FROM c JOIN city USING (category)"""
CITYWIDE_DENSITY_SURFACE_SQL = f"""WITH {_INC},
p AS (SELECT violent, (longitude - {_LON}) * 82730 AS x, (latitude - {_LAT}) * 111375 AS y FROM incidents WHERE longitude IS NOT NULL),
near AS (SELECT violent, floor(x / 250)::BIGINT + i AS cell_x, floor(y / 250)::BIGINT + j AS cell_y, x, y
         FROM p, range(-3, 4) a(i), range(-3, 4) b(j)),
d AS (SELECT cell_x, cell_y, violent, sqrt(((cell_x + 0.5) * 250 - x) ** 2 + ((cell_y + 0.5) * 250 - y) ** 2) AS d FROM near)
SELECT cell_x, cell_y, violent, sum(3 / (pi() * 0.25) * (1 - (d / 500) ** 2) ** 2) AS density FROM d WHERE d < 500 GROUP BY ALL"""


def _in_area(side: str) -> str:
    dx, dy = f"abs({side}.longitude - c_lon) * 82730", f"abs({side}.latitude - c_lat) * 111375"
    return f"coalesce((CASE WHEN metric = 'l1' THEN {dx} + {dy} ELSE sqrt(({dx}) * ({dx}) + ({dy}) * ({dy})) END) < radius, false)"


_DIFFERS = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in ("ts", "category", "latitude", "longitude"))
STALE_AREA_REPORTS_SQL = f"""WITH {_REQ}, b AS ({CURRENT_INCIDENT_SNAPSHOT_SQL}), a AS ({MERGE_INCIDENT_UPDATES_SQL}),
j AS (SELECT request_id, {_in_area('b')} AS was, {_in_area('a')} AS now, {_DIFFERS} AS differs
      FROM (b FULL JOIN a USING (record_id)) CROSS JOIN req),
c AS (SELECT request_id, count(*) FILTER (WHERE was) AS n_before, count(*) FILTER (WHERE now) AS n_after,
             count(*) FILTER (WHERE now AND NOT was) AS entered, count(*) FILTER (WHERE was AND NOT now) AS gone,
             count(*) FILTER (WHERE was AND now AND differs) AS changed FROM j GROUP BY 1)
SELECT * FROM c WHERE entered + gone + changed > 0"""
REFRESH_AREA_REPORTS_SQL = f"""SELECT *, request_id IN (SELECT request_id FROM ({STALE_AREA_REPORTS_SQL})) AS refreshed
FROM ({REQUEST_AREA_REPORTS_SQL.replace(NORMALIZED_INCIDENTS_SQL, MERGE_INCIDENT_UPDATES_SQL)})"""

NORMALIZE_INCIDENT_EXPORT_SQL = f"SELECT {_COLS} FROM ({NORMALIZED_INCIDENTS_SQL})"
LOAD_CSV_EXTRACTS_SQL = f"SELECT source_file, {_COLS} FROM ({_normalized('incident_export', 'source_file, ')})"

# Job name -> the SQL stating its result.
EXPECTED_SQL = {
}
