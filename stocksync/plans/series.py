"""Ordered scans over series that stay parallel when one series is huge.

Ranking a series, finding each row's older neighbour or a running maximum
needs the series' rows in order, which a window partitioned by the series
puts in one task.  Here a series with at least ``hot_rows`` rows is *hot*:
found by a map-side-combined count.  A hot series is cut into blocks that follow its sort order, each
block is windowed on its own, and a small per-block summary (one row per
block) carries what crosses block edges: the rows before, the neighbouring
row, the maximum so far.  Other series keep one block, so their plan is the
ordinary window.  Hot series are few (see :mod:`stocksync.plans.skew`) and are
broadcast, so the rows themselves are shuffled once, to their blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksync.plans.skew import largest_keys

# A series with at least this many rows is split into blocks.
HOT_ROWS = 1_000_000


def hot_series(df: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """``_series`` of the series with at least ``hot_rows`` rows (NULL keys included)."""
    return largest_keys(df, keys, hot_rows).select(series_key(keys).alias("_series"))


def series_key(keys: Sequence[str]) -> Column:
    """One struct column for the series keys: equal structs match in joins even with NULL fields."""
    return F.struct(*[F.col(k) for k in keys])


def mark_hot(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """``df`` with ``_series`` (the series key) and ``_hot``: whether its series is in ``hot``."""
    marked = df.withColumn("_series", series_key(keys)).join(
        F.broadcast(hot.withColumn("_hot", F.lit(True))), "_series", "left"
    )
    return marked.withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))


def with_blocks(df: DataFrame, blocks: dict[str, Column]) -> DataFrame:
    """Add block columns: the given expressions for hot rows, NULL (one block) for others."""
    for name, expr in blocks.items():
        df = df.withColumn(name, F.when(F.col("_hot"), expr))
    return df
