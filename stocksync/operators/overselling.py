"""When listings offered parts that their supplier had run out of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksync.operators.stock import SERIES_KEYS, observed_on

OFFER = ["supplier", "custom_label", "ebay_store"]


def levels_on(days: DataFrame, stock: DataFrame) -> DataFrame:
    """Each series and ``day`` of ``days`` with ``level``: its newest quantity up to that day.

    ``days`` holds distinct days of series.  A series has one level a day, taken
    before the shuffle, so no series brings more rows to its window than there
    are days.  Rows without a calendar date don't count.
    """
    daily = (
        stock.select(*SERIES_KEYS, "id", "quantity", observed_on().alias("day")).dropna(subset=[*SERIES_KEYS, "day"])
        .groupBy(*SERIES_KEYS, "day").agg(F.max_by(F.struct("quantity"), "id").alias("found"))
    )
    asked = days.select(*SERIES_KEYS, "day", F.lit(True).alias("asked"))
    # On one day the level comes first, so that the question sees it.
    in_time = Window.partitionBy(*SERIES_KEYS).orderBy("day", F.col("asked").asc_nulls_first())
    return (
        daily.unionByName(asked, allowMissingColumns=True)
        .withColumn("found", F.last("found", ignorenulls=True).over(in_time))
        .where("asked").select(*SERIES_KEYS, "day", F.col("found.quantity").alias("level"))
    )


def oversold_periods(loads: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per listing and unbroken run of successive loads that offer it while its supplier has none.

    The supplier's stock is the newest reported up to the load's day (UTC); an
    unknown one isn't counted as none.  An item repeated within a load counts by
    its lowest ``id``.  Supplier, label and store are those of the run's first load.
    """
    loads = loads.where("loaded_at IS NOT NULL")
    # One row per load.
    calendar = loads.select("loaded_at").distinct().select(
        "loaded_at", F.row_number().over(Window.orderBy("loaded_at")).alias("load")
    )
    offered = (
        loads.groupBy("item_id", "loaded_at")
        .agg(F.min_by(F.struct("current_quantity", *OFFER), "id").alias("state"))
        .where("state.current_quantity > 0")
        .select("item_id", "loaded_at", *[f"state.{name}" for name in OFFER])
        .dropna(subset=SERIES_KEYS)
        .withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")))
    )
    none_left = levels_on(offered.select(*SERIES_KEYS, "day").distinct(), stock).where("level <= 0").drop("level")
    of_item = Window.partitionBy("item_id").orderBy("load")
    return (
        offered.join(none_left, [*SERIES_KEYS, "day"]).join(calendar, "loaded_at")
        .withColumn("run", F.col("load") - F.row_number().over(of_item))
        .groupBy("item_id", "run")
        .agg(
            F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"), F.count("*").alias("loads"),
            F.min_by(F.struct(*OFFER), "load").alias("state"),
        )
        .select("item_id", "first_load", "last_load", "loads", "state.*")
    )


OVERSOLD_PERIODS_SQL = """
WITH calendar AS (
  SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS load FROM (SELECT DISTINCT loaded_at FROM listing_loads)),
offered AS (
  SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT DISTINCT ON (item_id, loaded_at) * FROM listing_loads ORDER BY item_id, loaded_at, id)
  WHERE current_quantity > 0),
reports AS (
  SELECT supplier, custom_label, id, quantity, CAST(try_strptime(updated_date, '%Y-%m-%d') AS DATE) AS day
  FROM supplier_stock WHERE try_strptime(updated_date, '%Y-%m-%d') IS NOT NULL),
newest AS (
  SELECT o.item_id, o.loaded_at, arg_max(struct_pack(q := r.quantity), (r.day, r.id)).q AS level
  FROM offered o JOIN reports r ON r.supplier = o.supplier AND r.custom_label = o.custom_label AND r.day <= o.day
  GROUP BY ALL),
oversold AS (
  SELECT o.*, load, load - row_number() OVER (PARTITION BY o.item_id ORDER BY load) AS run
  FROM offered o JOIN newest USING (item_id, loaded_at) JOIN calendar USING (loaded_at) WHERE level <= 0)
SELECT item_id, min(loaded_at), max(loaded_at), count(*), arg_min(struct_pack(v := supplier), load).v,
       arg_min(struct_pack(v := custom_label), load).v, arg_min(struct_pack(v := ebay_store), load).v
FROM oversold GROUP BY item_id, run
"""
