"""Listings under retired seller labels, and the labels their parts have now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksync.functions.labels import normalize_label
from stocksync.operators.loaders import _norm_sql


def label_successors(stock: DataFrame) -> DataFrame:
    """Retired labels (``label``, normalised) with ``new_label``, which is NULL if their parts went different ways.

    A part's current label is the one whose first appearance with it (lowest
    id) is latest.  A label that parts once had is retired if it is no part's
    current one.  Rows without a label or part number don't count.
    """
    pairs = (
        stock.where("custom_label IS NOT NULL AND part_number IS NOT NULL")
        .groupBy("part_number", normalize_label("custom_label").alias("label")).agg(F.min("id").alias("first_id"))
    )
    current = pairs.groupBy("part_number").agg(F.max_by("label", "first_id").alias("current"))
    labels = pairs.join(current, "part_number").groupBy("label").agg(
        F.bool_or(F.col("label") == F.col("current")).alias("used"), F.min("current").alias("one"), F.max("current").alias("other")
    )
    return labels.where("NOT used").select("label", F.when(F.col("one") == F.col("other"), F.col("one")).alias("new_label"))


def with_successor(listings: DataFrame, successors: DataFrame) -> DataFrame:
    """Every listing with ``retired`` (whether its label is) and ``new_label``."""
    found = successors.withColumn("retired", F.lit(True))
    joined = listings.join(found, normalize_label("custom_label") == F.col("label"), "left")
    return joined.drop("label").withColumn("retired", F.coalesce("retired", F.lit(False)))


# Reference SQL (DuckDB dialect): the listings to move, with both labels.
RELABELLED_SQL = f"""
WITH pairs AS (
  SELECT part_number, {_norm_sql('custom_label')} AS label, min(id) AS first_id FROM supplier_stock
  WHERE custom_label IS NOT NULL AND part_number IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, first_value(label) OVER (PARTITION BY part_number ORDER BY first_id DESC) AS current FROM pairs),
retired AS (
  SELECT label, min(current) AS new_label FROM ranked
  WHERE label NOT IN (SELECT current FROM ranked) GROUP BY label HAVING count(DISTINCT current) = 1)
SELECT item_id, ebay_store, custom_label AS old_label, new_label
FROM listings JOIN retired ON label = {_norm_sql('custom_label')}
"""
