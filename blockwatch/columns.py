"""Column names shared by the raw export tables and the normalized incident table."""

# Text fields of one export record, in the order the exports list them.
RAW_FIELDS = (
    "case_number",
    "date",
    "block",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "fbi_code",
    "latitude",
    "longitude",
)

# CSV header of each raw field, as the portals write it.
CSV_HEADERS = {
    "case_number": "Case Number",
    "date": "Date",
    "block": "Block",
    "primary_type": "Primary Type",
    "description": "Description",
    "location_description": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "beat": "Beat",
    "district": "District",
    "ward": "Ward",
    "fbi_code": "FBI Code",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

# Raw fields the normalized table needs; Block is optional.
REQUIRED_FIELDS = tuple(f for f in RAW_FIELDS if f != "block")
OPTIONAL_FIELDS = ("block",)

# The typed, decoded incident table every analysis reads.
INCIDENT_COLUMNS = (
    "caseid",
    "ts",
    "pdesp",
    "sdesp",
    "locdesp",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "category",
    "latitude",
    "longitude",
    "violent",
)

INCIDENT_SCHEMA = (
    "caseid string, ts timestamp_ntz, pdesp string, sdesp string, locdesp string, "
    "arrest boolean, domestic boolean, beat int, district int, ward int, "
    "category string, latitude double, longitude double, violent string"
)

# Version bookkeeping carried by the export and change-feed tables.
VERSION_COLUMNS = ("record_id", "updated_on")

RAW_EXPORT_SCHEMA = (
    "record_id bigint, "
    + ", ".join(f"{f} string" for f in RAW_FIELDS)
    + ", updated_on timestamp_ntz, source_file string"
)
