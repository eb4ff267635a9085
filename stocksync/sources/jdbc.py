"""Relational tables over JDBC: parallel reads in key ranges, batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per INSERT batch when appending.
WRITE_BATCH_ROWS = 10_000


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel key ranges.

    The key's bounds come from one small ``min/max`` query; every row is read
    exactly once, because Spark's range predicates cover the whole key space
    (the first and last ranges are open-ended).
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=max(1, partitions), properties=props
    )


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    batch_rows: int = WRITE_BATCH_ROWS,
    properties: dict[str, str] | None = None,
) -> None:
    """Append ``df`` to a table in INSERT batches of ``batch_rows``; a failed batch fails the job."""
    df.write.option("batchsize", batch_rows).mode("append").jdbc(url, table, properties=dict(properties or {}))
