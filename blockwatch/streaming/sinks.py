"""Replay-safe batch sinks and readers for their output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


def write_epoch(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<out_dir>/epoch=<id>``.

    Overwrite mode makes a replayed batch replace its earlier, possibly
    partial, output instead of adding to it.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        result = transform(batch) if transform is not None else batch
        result.write.mode("overwrite").parquet(f"{out_dir}/{EPOCH}={epoch_id}")

    return write


def read_epochs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed batches with their ``epoch`` column."""
    return spark.read.schema(f"{schema}, {EPOCH} bigint").parquet(out_dir)


def latest_per_key(spark: SparkSession, out_dir: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """For an update-mode changelog: each key's row from the latest batch that touched it."""
    rows = read_epochs(spark, out_dir, schema)
    rest = [c for c in rows.columns if c not in keys and c != EPOCH]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col(EPOCH)).alias("_v"))
        .select(*keys, *[F.col("_v")[c].alias(c) for c in rest])
    )
