"""Listings whose shown quantity differs from their own supplier's stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksync.operators.stock import SUPPLIER_STOCK_RANKED_SQL


def with_own_stock(listings: DataFrame, ranked: DataFrame) -> DataFrame:
    """Every listing with ``new_quantity``: its own supplier's stock of its label, not below 0.

    It is NULL where that stock isn't known.  ``ranked`` has one row per
    supplier and label (:func:`stocksync.operators.stock.supplier_stock_ranked`).
    Read it from a written table: adaptive execution then splits the listings
    of a label that very many share.
    """
    own = ranked.where("quantity IS NOT NULL").select(
        "supplier", "custom_label", F.greatest("quantity", F.lit(0)).alias("new_quantity")
    )
    return listings.join(own, ["supplier", "custom_label"], "left").select(*listings.columns, "new_quantity")


def quantity_revisions(stocked: DataFrame) -> DataFrame:
    """The listings of :func:`with_own_stock` to revise, with both quantities."""
    differs = F.col("new_quantity").isNotNull() & ~F.col("new_quantity").eqNullSafe(F.col("current_quantity"))
    return stocked.where(differs).select(
        "item_id", "ebay_store", "custom_label", "supplier", F.col("current_quantity").alias("old_quantity"), "new_quantity"
    )


def with_revised_quantity(stocked: DataFrame) -> DataFrame:
    """The listings of :func:`with_own_stock` showing their stock where it is known."""
    return stocked.withColumn("current_quantity", F.coalesce("new_quantity", "current_quantity")).drop("new_quantity")


QUANTITY_REVISIONS_SQL = f"""
SELECT l.item_id, l.ebay_store, l.custom_label, l.supplier, l.current_quantity AS old_quantity,
       greatest(r.quantity, 0) AS new_quantity
FROM listings l JOIN ({SUPPLIER_STOCK_RANKED_SQL}) r ON r.supplier = l.supplier AND r.custom_label = l.custom_label
WHERE r.quantity IS NOT NULL AND l.current_quantity IS DISTINCT FROM greatest(r.quantity, 0)
"""
