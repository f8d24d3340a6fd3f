"""Named Parquet tables in a folder, and the shared work folder for written results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``: column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context).
    Only a local session without one gets a fresh local folder; on a cluster
    a missing setting is an error, since executors need storage they share.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="blockwatch-")
    sc.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/blockwatch/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later jobs start from the written files,
    so a lost executor costs a re-read, not a recomputation.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
