"""What each listing was, and from when to when, from the catalogue loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["custom_label", "title", "current_price", "supplier", "ebay_store"]


def listing_history(loads: DataFrame) -> DataFrame:
    """One row per listing and unbroken run of successive loads that hold it in the same state.

    ``valid_to`` is the first load after the run, NULL if the run reaches the
    newest one.  An item repeated within a load counts by its lowest ``id``;
    rows without a load time belong to no load.  Repeats are folded before the
    shuffle, so a listing sends one row per load to its window.
    """
    loads = loads.where("loaded_at IS NOT NULL")
    in_time = Window.orderBy("loaded_at")
    # One row per load.
    calendar = loads.select("loaded_at").distinct().select(
        "loaded_at", F.row_number().over(in_time).alias("load"), F.lead("loaded_at").over(in_time).alias("next_at")
    )
    states = loads.groupBy("item_id", "loaded_at").agg(F.min_by(F.struct(*STATE), "id").alias("state"))
    earlier = Window.partitionBy("item_id").orderBy("load")
    same = (F.lag("load").over(earlier) == F.col("load") - 1) & F.lag("state").over(earlier).eqNullSafe(F.col("state"))
    return (
        states.join(calendar, "loaded_at")
        .withColumn("begins", F.when(same, 0).otherwise(1))
        .withColumn("run", F.sum("begins").over(earlier))
        .groupBy("item_id", "run")
        .agg(
            F.min("loaded_at").alias("valid_from"),
            F.max_by(F.struct("next_at"), "load")["next_at"].alias("valid_to"),
            F.min_by("state", "load").alias("state"),
        )
        .select("item_id", "valid_from", "valid_to", "state.*")
    )


LISTING_HISTORY_SQL = """
WITH calendar AS (
  SELECT loaded_at, row_number() OVER w AS load, lead(loaded_at) OVER w AS next_at
  FROM (SELECT DISTINCT loaded_at FROM listing_loads WHERE loaded_at IS NOT NULL) WINDOW w AS (ORDER BY loaded_at)),
firsts AS (SELECT DISTINCT ON (item_id, loaded_at) * FROM listing_loads ORDER BY item_id, loaded_at, id),
placed AS (
  SELECT *, load - row_number() OVER (
    PARTITION BY item_id, custom_label, title, current_price, supplier, ebay_store ORDER BY load) AS island
  FROM firsts JOIN calendar USING (loaded_at))
SELECT item_id, min(loaded_at) AS valid_from,
       CASE WHEN max(load) < (SELECT max(load) FROM calendar) THEN max(next_at) END AS valid_to,
       custom_label, title, current_price, supplier, ebay_store
FROM placed GROUP BY item_id, custom_label, title, current_price, supplier, ebay_store, island
"""
