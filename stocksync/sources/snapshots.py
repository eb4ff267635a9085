"""Timestamped Parquet snapshots of a table, and reading the newest complete one.

Layout: ``<table root>/snapshot=yyyyMMddTHHmmssSSSZ/part-*.parquet`` (UTC).
A folder is complete once Spark's job commit has written its ``_SUCCESS``
marker, after every data file.  Folders are never overwritten.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stocksync.sources import fs

SNAPSHOT_PREFIX = "snapshot="
COMPLETE_MARKER = "_SUCCESS"
# Rows per Parquet file in snapshots and exports.
MAX_ROWS_PER_FILE = 100_000


def snapshot_name(run_at: dt.datetime) -> str:
    """Folder name for a run instant: ``snapshot=yyyyMMddTHHmmssSSSZ`` in UTC."""
    if run_at.tzinfo is None:
        raise ValueError("run instant must be time-zone aware")
    utc = run_at.astimezone(dt.timezone.utc)
    return f"{SNAPSHOT_PREFIX}{utc:%Y%m%dT%H%M%S}{utc.microsecond // 1000:03d}Z"


class SnapshotResult(NamedTuple):
    path: str
    files: int


def write_snapshot(
    df: DataFrame, table_root: str, run_at: dt.datetime, max_rows_per_file: int | None = MAX_ROWS_PER_FILE
) -> SnapshotResult:
    """Write ``df`` as a new snapshot folder under ``table_root``; fail if it exists.

    ``max_rows_per_file`` of None leaves file sizes to Spark, which saves a shuffle of all rows.

    An empty DataFrame still gives a complete snapshot (schema-only file and marker).
    """
    spark = df.sparkSession
    target = f"{table_root.rstrip('/')}/{snapshot_name(run_at)}"
    if fs.exists(spark, target):
        raise FileExistsError(f"snapshot already exists: {target}")
    if max_rows_per_file:
        # Rebalance first so files have even sizes (adaptive execution's advisory
        # partition size), then cap each file's rows.
        df = df.hint("rebalance")
    df.write.option("maxRecordsPerFile", max_rows_per_file or 0).mode("errorifexists").parquet(target)
    return SnapshotResult(target, fs.count_files(spark, target) - 1)  # without the marker


def complete_snapshots(spark: SparkSession, table_root: str) -> list[str]:
    """Names of the complete snapshot folders under ``table_root``, oldest first."""
    names = sorted(d for d in fs.list_dirs(spark, table_root) if d.startswith(SNAPSHOT_PREFIX))
    return [n for n in names if fs.exists(spark, f"{table_root.rstrip('/')}/{n}/{COMPLETE_MARKER}")]


def read_latest_snapshot(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """All rows of the newest complete snapshot (every file in it); folders without a marker are ignored."""
    complete = complete_snapshots(spark, table_root)
    if not complete:
        raise FileNotFoundError(f"no complete snapshot under {table_root}")
    return spark.read.schema(schema).parquet(f"{table_root.rstrip('/')}/{complete[-1]}")
