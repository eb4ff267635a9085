"""Price history of listings, from the catalogue as each load found it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_changes(loads: DataFrame) -> DataFrame:
    """Every change of a listing's price from one load to the next that states one.

    An item repeated within a load counts by its lowest ``id``; loads without
    the item or its price are passed over.  The repeats are folded before the
    shuffle, so a listing sends one row per load to its window.
    """
    states = loads.groupBy("item_id", "loaded_at").agg(
        F.min_by(F.struct("current_price", "custom_label", "ebay_store"), "id").alias("state")
    ).select("item_id", "loaded_at", "state.*").where("current_price IS NOT NULL AND NOT isnan(current_price)")
    before = Window.partitionBy("item_id").orderBy("loaded_at")
    return states.select(
        "item_id", "loaded_at", F.lag("loaded_at").over(before).alias("previous_loaded_at"), "custom_label", "ebay_store",
        F.lag("current_price").over(before).alias("old_price"), F.col("current_price").alias("new_price"),
    ).where("old_price <> new_price")


PRICE_CHANGES_SQL = """
WITH firsts AS (
  SELECT DISTINCT ON (item_id, loaded_at) * FROM listing_loads ORDER BY item_id, loaded_at, id),
priced AS (SELECT * FROM firsts WHERE current_price IS NOT NULL AND NOT isnan(current_price)),
paired AS (
  SELECT *, lag(loaded_at) OVER w AS previous_loaded_at, lag(current_price) OVER w AS old_price
  FROM priced WINDOW w AS (PARTITION BY item_id ORDER BY loaded_at))
SELECT item_id, loaded_at, previous_loaded_at, custom_label, ebay_store, old_price, current_price AS new_price
FROM paired WHERE old_price <> current_price
"""
