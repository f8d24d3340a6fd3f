"""Daily counts of a stream: open days, closed days and late incidents."""

from __future__ import annotations

from datetime import date

from blockwatch.columns import RAW_EXPORT_SCHEMA
from blockwatch.streaming.jobs import export_stream, read_daily_counts, start_watermarked_daily_counts

# Made-up arrivals, a batch each: days of 2023 as month/day.
ARRIVALS = [["01/01", "01/01", "01/20"], ["03/10", "01/01", None], ["01/20", "03/10", "02/20"], ["02/08", "02/07"]]


def test_days_close_and_late_incidents_are_counted_apart(spark, tmp_path):
    fields = [part.split()[0] for part in RAW_EXPORT_SCHEMA.split(", ")]
    folder, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for days in ARRIVALS:
        rows = [{"date": day and f"{day}/2023 11:30:00 PM", "latitude": "41.9", "longitude": "-87.6"} for day in days]
        raw = spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], RAW_EXPORT_SCHEMA)
        raw.coalesce(1).write.mode("append").parquet(folder)
        query = start_watermarked_daily_counts(export_stream(spark, folder), out, checkpoint, lateness_days=30)
        query.processAllAvailable()
        query.stop()
    got = {(r.day.month, r.day.day): (r.n, r.late, r.closed) for r in read_daily_counts(spark, out).collect()}
    # The latest incident is of 10 March, so days before 8 February are closed.
    assert (date(2023, 3, 10) - date(2023, 2, 8)).days == 30
    assert got == {
        (1, 1): (3, 0, True),
        (1, 20): (1, 1, True),
        (2, 7): (0, 1, True),
        (2, 8): (1, 0, False),
        (2, 20): (1, 0, False),
        (3, 10): (2, 0, False),
    }
