"""Append-only tables: a base table plus numbered parts, one per load.

A load writes only its new rows, as part ``batch=<n>`` under the table's
folder (see :mod:`stocksync.streaming.batches`); the table is the base plus
the newest complete attempt of every part.  A retried load writes a new
attempt of the same part, so it never duplicates rows.  New ids are numbered
above every id in the base and the earlier parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksync.session import ensure_checkpoint_dir
from stocksync.streaming.batches import committed_batches, read_batches, write_batch


def next_part(spark: SparkSession, root: str) -> int:
    done = committed_batches(spark, root)
    return (max(done) + 1) if done else 0


def read_appended(
    spark: SparkSession, base: DataFrame, root: str, schema: T.StructType, chosen: dict[int, str] | None = None
) -> DataFrame:
    """The base table plus the complete parts under ``root`` (or the ``chosen`` attempts)."""
    parts = read_batches(spark, root, schema, chosen=chosen)
    return base.select(*schema.fieldNames()).unionByName(parts.select(*schema.fieldNames()))


def with_new_ids(rows: DataFrame, existing: DataFrame, key: str = "id") -> DataFrame:
    """Number ``rows`` above the highest ``key`` of ``existing``.

    The numbers have no gaps: rows are counted per partition, and each
    partition starts where the one before it ends.  The rows are checkpointed
    first, so that counting and numbering see the same partitions.
    """
    highest = existing.agg(F.max(key)).first()[0] or 0
    return rows.drop(key).transform(number_rows, key, int(highest) + 1)


def number_rows(rows: DataFrame, key: str, start: int) -> DataFrame:
    """``rows`` with ``key`` counting up from ``start``."""
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.checkpoint().withColumn("_part", F.spark_partition_id())
    placed = placed.withColumn("_at", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return placed.join(F.broadcast(parts), "_part").withColumn(key, F.lit(start) + F.col("_before") + F.col("_at")).drop(
        "_part", "_at", "_before"
    )


def append_part(df: DataFrame, root: str, part: int, attempt: str | None = None) -> str:
    """Write one attempt of a part; returns the attempt name."""
    return write_batch(df, root, part, attempt)
