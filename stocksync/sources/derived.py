"""Derived tables the jobs rebuild in full, kept under a warehouse folder.

A rebuild writes a new complete version (a timestamped snapshot folder) and
never deletes an earlier one; the table is its newest complete version, so
readers never see a half-written rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocksync.session import shared_dir
from stocksync.sources.snapshots import read_latest_snapshot, write_snapshot


def warehouse_dir(spark: SparkSession) -> str:
    """Default home of derived tables: ``<shared folder>/warehouse``."""
    return f"{shared_dir(spark)}/warehouse"


def replace_table(df: DataFrame, table_root: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Make ``df`` the new full content of the derived table at ``table_root``; return it read back."""
    write_snapshot(df, table_root, run_at or dt.datetime.now(dt.timezone.utc), max_rows_per_file=None)
    return read_table_version(df.sparkSession, table_root, df)


def read_table_version(spark: SparkSession, table_root: str, like: DataFrame) -> DataFrame:
    """The newest complete version of a derived table, with ``like``'s schema."""
    return read_latest_snapshot(spark, table_root, like.schema)
