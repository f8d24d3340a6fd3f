"""Streaming jobs over incident exports, uploaded files, change feeds and area requests.

Each ``start_*`` function takes a streaming DataFrame (or a folder to watch),
an output folder and a checkpoint folder, and returns the running
``StreamingQuery``.  The matching ``read_*`` function returns the job's
current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockwatch.columns import INCIDENT_COLUMNS, INCIDENT_SCHEMA, RAW_EXPORT_SCHEMA
from blockwatch.operators.area import STANDARD_AREA, Area, select_area
from blockwatch.operators.hotspots import with_grid_cell
from blockwatch.operators.normalize import located, normalize_incidents
from blockwatch.operators.requests import request_area_totals
from blockwatch.operators.snapshot import SNAPSHOT_COLUMNS, latest_versions, snapshot_versions
from blockwatch.sources.csv_records import text_blocks
from blockwatch.sources.export_files import bind_text_lines, text_headers, text_lines
from blockwatch.streaming.sinks import EPOCH, latest_per_key, read_epochs, write_epoch

SNAPSHOT_SCHEMA = f"record_id bigint, updated_on timestamp_ntz, {INCIDENT_SCHEMA}"


def _start(writer, checkpoint_dir: str, trigger_once: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer


# -- sources -----------------------------------------------------------------


def export_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw export rows landing as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(RAW_EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    schema = (
        "request_id bigint, requested_at timestamp_ntz, latitude double, longitude double, "
        "radius_m double, metric string, by_violence boolean, address string"
    )
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def csv_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The lines of CSV files landing in ``folder``; a batch holds whole files."""
    reader = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger)
    return text_lines(reader.text(folder))


# -- appends -----------------------------------------------------------------


def start_incremental_load(
    raw: DataFrame, table_dir: str, checkpoint_dir: str, trigger_once: bool = False
) -> StreamingQuery:
    """Append each batch of raw export rows, normalized, to the incident table.

    Unparseable date text fails the batch, which is then retried from the
    same offsets after the cause is fixed; nothing is half-written.
    """
    normalized = normalize_incidents(raw).select(*INCIDENT_COLUMNS)
    writer = normalized.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint_dir, trigger_once).start(table_dir)


def start_file_load(files: DataFrame, table_dir: str, checkpoint_dir: str, trigger_once: bool = False) -> StreamingQuery:
    """Load each landing CSV file, bound by its own header, into the incident table."""

    def load(batch: DataFrame) -> DataFrame:
        blocks = text_blocks(batch)
        return normalize_incidents(bind_text_lines(batch, text_headers(blocks), blocks)).select(*INCIDENT_COLUMNS)

    writer = files.writeStream.foreachBatch(write_epoch(table_dir, load))
    return _start(writer, checkpoint_dir, trigger_once).start()


def read_incident_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a streamed incident table."""
    return spark.read.schema(INCIDENT_SCHEMA).parquet(table_dir).select(*INCIDENT_COLUMNS)


# -- running counts ----------------------------------------------------------


def _start_running_counts(counts: DataFrame, out_dir: str, checkpoint_dir: str, trigger_once: bool) -> StreamingQuery:
    writer = counts.writeStream.outputMode("update").foreachBatch(write_epoch(out_dir))
    return _start(writer, checkpoint_dir, trigger_once).start()


GRID_SCHEMA = "cell_x bigint, cell_y bigint, violent string, n bigint"
GRID_KEYS = ("cell_x", "cell_y", "violent")


def start_hotspot_grid_counts(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, cell_m: float = 250.0, trigger_once: bool = False
) -> StreamingQuery:
    """Running citywide grid counts; late rows are counted, none dropped.

    The state holds one count per cell and class, bounded by the city's size.
    Each batch writes only the counts it changed.
    """
    cells = with_grid_cell(normalize_incidents(raw), STANDARD_AREA, cell_m)
    counts = cells.groupBy(*GRID_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return _start_running_counts(counts, out_dir, checkpoint_dir, trigger_once)


def read_hotspot_grid_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, GRID_SCHEMA, GRID_KEYS)


QUARTER_SCHEMA = "year_quarter string, violent string, n bigint"
QUARTER_KEYS = ("year_quarter", "violent")


def start_area_quarter_counts(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, area: Area = STANDARD_AREA, trigger_once: bool = False
) -> StreamingQuery:
    """Running quarterly counts by class for one area; old occurrences still count."""
    selected = select_area(normalize_incidents(raw), area).where(F.col("ts").isNotNull())
    counts = selected.groupBy(*QUARTER_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return _start_running_counts(counts, out_dir, checkpoint_dir, trigger_once)


def read_area_quarter_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, QUARTER_SCHEMA, QUARTER_KEYS)


DAILY_SCHEMA = "day date, n bigint, late bigint, closes timestamp_ntz"


def start_watermarked_daily_counts(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, lateness_days: int = 30, trigger_once: bool = False
) -> StreamingQuery:
    """Incidents per occurrence day; a day closes ``lateness_days`` behind the latest occurrence of earlier batches.

    Incidents of a closed day are late: they no longer change its count and are counted apart. Each batch
    writes only the days that it has, and how far it moves the closing time. One incident dated far ahead closes all
    days before it.
    """

    def count(batch: DataFrame, epoch_id: int) -> None:
        closed = None
        if epoch_id > 0:
            earlier = read_epochs(batch.sparkSession, out_dir, DAILY_SCHEMA).where(F.col(EPOCH) < epoch_id)
            closed = earlier.agg(F.to_date(F.max("closes"))).first()[0]
        day = F.to_date("ts")
        late = F.coalesce(day < F.lit(closed).cast("date"), F.lit(False))
        timed = normalize_incidents(batch).where(F.col("ts").isNotNull())
        counts = timed.groupBy(day.alias("day")).agg(
            F.count_if(~late).alias("n"),
            F.count_if(late).alias("late"),
            (F.max("ts") - F.make_interval(days=F.lit(lateness_days))).alias("closes"),
        )
        write_epoch(out_dir)(counts, epoch_id)

    return _start(raw.writeStream.foreachBatch(count), checkpoint_dir, trigger_once).start()


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, n, late, closed``: every day seen so far, its incidents in time and too late, and whether it is closed."""
    days = read_epochs(spark, out_dir, DAILY_SCHEMA).groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("closes").alias("closes")
    )
    # One row per day, so the table is small.
    closed = F.col("day") < F.to_date(F.max("closes").over(Window.partitionBy(F.lit(0))))
    return days.select("day", "n", "late", closed.alias("closed"))


# -- requests ----------------------------------------------------------------


TOTALS_SCHEMA = "request_id bigint, n_total bigint, n_violent bigint, n_nonviolent bigint"


def start_request_totals(
    requests: DataFrame, incidents: DataFrame, out_dir: str, checkpoint_dir: str, trigger_once: bool = False
) -> StreamingQuery:
    """Answer each arriving request once with its total and per-class counts.

    A request logged twice is dropped by the stream's own deduplication state
    (keyed by ``request_id``, kept in the checkpoint), whether the copies
    arrive in one batch or in two.  ``incidents`` is the stored, tiled
    incident table, of which a batch reads only the tiles around its areas.
    """
    fresh = requests.dropDuplicates(["request_id"])
    writer = fresh.writeStream.foreachBatch(write_epoch(out_dir, lambda batch: request_area_totals(batch, incidents)))
    return _start(writer, checkpoint_dir, trigger_once).start()


def read_request_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, out_dir, TOTALS_SCHEMA).drop("epoch")


# -- record snapshot ---------------------------------------------------------


VERSION = "version"


def write_base_snapshot(export_raw: DataFrame, snapshot_dir: str) -> None:
    """Store the export's newest version of every record as snapshot version 0."""
    snapshot_versions(export_raw).write.mode("overwrite").parquet(f"{snapshot_dir}/{VERSION}=0")


def start_update_merge(
    updates: DataFrame, snapshot_dir: str, checkpoint_dir: str, trigger_once: bool = False
) -> StreamingQuery:
    """Upsert each batch of the change feed into the snapshot, newest version winning.

    Each batch stores the newest version per record it carries as snapshot
    version ``batch id + 1``; a re-run batch overwrites its own version.
    Reading resolves every record to its newest stored version, so stale and
    repeated updates change nothing, whatever the batch boundaries.  The
    write per batch is proportional to the batch, not to the snapshot.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        changes = snapshot_versions(batch)
        changes.write.mode("overwrite").parquet(f"{snapshot_dir}/{VERSION}={epoch_id + 1}")

    writer = updates.writeStream.foreachBatch(apply)
    return _start(writer, checkpoint_dir, trigger_once).start()


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Current located records: each record's newest version over all stored versions."""
    stored = spark.read.schema(f"{SNAPSHOT_SCHEMA}, {VERSION} bigint").parquet(snapshot_dir).drop(VERSION)
    return located(latest_versions(stored)).select(*SNAPSHOT_COLUMNS)


def compact_snapshot(spark: SparkSession, snapshot_dir: str, new_dir: str) -> DataFrame:
    """Rewrite the resolved snapshot as version 0 of a new folder (tombstones kept)."""
    stored = spark.read.schema(f"{SNAPSHOT_SCHEMA}, {VERSION} bigint").parquet(snapshot_dir).drop(VERSION)
    latest_versions(stored).select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(f"{new_dir}/{VERSION}=0")
    return read_snapshot(spark, new_dir)

