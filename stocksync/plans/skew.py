"""Hot-key handling for joins whose keys can be heavily skewed.

A single seller label can carry a large share of all listings, and a single
series a large share of all stock rows.  A plain shuffle join sends every row
of such a key to one task.  The helpers here find the hot keys with a
map-side-combined count and split each over salt buckets.  Keys that are not
hot keep one bucket, so results are exact whatever the threshold.

At most ``MAX_HOT_KEYS`` keys are split, those with the most rows: a key beyond
them holds less than that fraction of all rows, which is no more than a task's
fair share.  So the hot keys are always few enough to broadcast, and marking
their rows needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when one side holds at least this many rows for it.
HOT_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000


def largest_keys(df: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """``keys`` and ``_rows`` of the ``MAX_HOT_KEYS`` largest keys that have at least ``hot_rows`` rows."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= hot_rows)
    return counts.orderBy(F.col("_rows").desc(), *keys).limit(MAX_HOT_KEYS)


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Hot keys of ``df``, and ``_salts``: a bucket for each ``hot_rows`` rows of a key.

    NULL keys never match in a join, so they are not counted.
    """
    largest = largest_keys(df.where(F.col(key).isNotNull()), [key], hot_rows)
    return largest.select(key, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_salts"))


def _salt_of(cols: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols])


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_salt_cols: Sequence[str],
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """``left LEFT OUTER JOIN right USING (key)`` that survives hot keys on ``right``.

    ``left`` must hold few rows per key (here: one per supplier series).  For a
    hot key, the ``right`` rows are spread over ``_salts`` buckets by a hash of
    ``right_salt_cols`` and each ``left`` row is copied once per bucket, so no
    task receives more than about ``hot_rows`` right-side rows of one key.  A
    hot key always has right-side rows, so the unmatched copies that salting
    produces are dropped; unmatched left rows of other keys stay, as in an
    ordinary left join.
    """
    hot = F.broadcast(hot_keys(right, key, hot_rows))
    right_salted = (
        right.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(_salt_of(right_salt_cols), F.col("_salts")).cast("int")
            ),
        )
        .drop("_salts")
        .withColumn("_matched", F.lit(True))
    )
    left_salted = left.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - 1)
            )
        ),
    )
    joined = left_salted.join(right_salted, [key, "_salt"], "left")
    return joined.where(F.col("_salts").isNull() | F.col("_matched").isNotNull()).drop(
        "_salts", "_salt", "_matched"
    )
