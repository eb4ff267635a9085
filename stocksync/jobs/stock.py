"""Jobs over the stock history and the listing catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.operators import stock as ops
from stocksync.operators.history_repairs import repair_report, repaired_history
from stocksync.operators.listing_history import listing_history
from stocksync.operators.overselling import oversold_periods as find_oversold
from stocksync.operators.prices import price_changes
from stocksync.operators.relabelling import label_successors, with_successor
from stocksync.operators.revisions import quantity_revisions, with_own_stock, with_revised_quantity
from stocksync.operators.stockouts import stockout_forecast
from stocksync.session import new_run_dir
from stocksync.sources.current import change_current, read_current
from stocksync.sources.derived import replace_table, warehouse_dir
from stocksync.sources.tables import read_table

# Cut-off of the default as-of rebuild (a yyyy-MM-dd text).
AS_OF_CUTOFF = "2024-06-30"


def listing_updates(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current quantity and latest change of every series on every matching listing.

    With a ``warehouse``, stock and listings are as the jobs there left them.
    """
    stock, listings = (read_current(spark, root, name, warehouse) for name in ("supplier_stock", "listings"))
    return ops.listing_updates(stock, listings)


def listing_updates_as_of(spark: SparkSession, root: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Listing updates rebuilt from the observations dated on or before ``cutoff``."""
    return ops.listing_updates_as_of(
        read_table(spark, root, "supplier_stock"), read_table(spark, root, "listings"), cutoff
    )


def listing_updates_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """Listing updates with labels compared ignoring case and accents."""
    return ops.listing_updates_ignore_case(
        read_table(spark, root, "supplier_stock"), read_table(spark, root, "listings")
    )


def build_supplier_stock_ranked(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the derived table ``supplier_stock_ranked`` in full; return it read back."""
    target = f"{warehouse or warehouse_dir(spark)}/supplier_stock_ranked"
    return replace_table(ops.supplier_stock_ranked(read_table(spark, root, "supplier_stock")), target)


def build_store_filtered(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the derived table ``store_filtered`` in full; return it read back."""
    target = f"{warehouse or warehouse_dir(spark)}/store_filtered"
    return replace_table(ops.listing_keys(read_table(spark, root, "listings")), target)


def rank_stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Every history row numbered within its series, newest first."""
    return ops.rank_stock_history(read_table(spark, root, "supplier_stock"))


def stock_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every observation with its change against the previous one of its series."""
    return ops.stock_change_log(read_table(spark, root, "supplier_stock"))


def late_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations that arrived after a newer-dated observation of the same series."""
    return ops.late_observations(read_table(spark, root, "supplier_stock"))


def duplicate_feed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Observations recorded more than once with identical content."""
    return ops.duplicate_deliveries(read_table(spark, root, "supplier_stock"))


def listings_without_stock(spark: SparkSession, root: str) -> DataFrame:
    """Listings that no stock observation can ever update."""
    return ops.listings_without_stock(read_table(spark, root, "listings"), read_table(spark, root, "supplier_stock"))


def approx_series_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct labels per supplier."""
    return ops.approx_labels_per_supplier(read_table(spark, root, "supplier_stock"))


def stale_series(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Series more than ``days`` days behind their supplier's latest observation."""
    return ops.stale_series(read_table(spark, root, "supplier_stock"), days)


def monthly_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Month-end level, observations and change per series and month."""
    return ops.monthly_stock_levels(read_table(spark, root, "supplier_stock"))


def stock_outage_periods(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive zero-stock observations per series."""
    return ops.stock_outage_periods(read_table(spark, root, "supplier_stock"))


def supplier_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each supplier's series in stock at each month end."""
    return ops.supplier_fill_rate(read_table(spark, root, "supplier_stock"))


def listing_quantity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Listings still showing stock although all their supplier series are at zero."""
    return ops.listing_quantity_alerts(read_table(spark, root, "supplier_stock"), read_table(spark, root, "listings"))


def restock_events(spark: SparkSession, root: str) -> DataFrame:
    """Observations where a series came back in stock, with the outage they ended."""
    return ops.restock_events(read_table(spark, root, "supplier_stock"))


def series_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per series: observations, level changes and the mean absolute change."""
    return ops.series_volatility(read_table(spark, root, "supplier_stock"))


def listing_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Price quartiles per store, brand and stock status of the listings."""
    return ops.listing_price_bands(read_table(spark, root, "supplier_stock"), read_table(spark, root, "listings"))


def store_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per store, how many listings a stock series can update."""
    return ops.store_coverage(read_table(spark, root, "listings"), read_table(spark, root, "supplier_stock"))


def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of a listing between two catalogue loads."""
    return price_changes(read_table(spark, root, "listing_loads"))


def build_listing_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the derived table ``listing_history`` in full; return it read back."""
    target = f"{warehouse or warehouse_dir(spark)}/listing_history"
    return replace_table(listing_history(read_table(spark, root, "listing_loads")), target)


def revise_listing_quantities(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Listings whose shown quantity isn't their own supplier's stock, with both quantities.

    The listings with their new quantities become the current version on
    ``warehouse``, so a further run there finds none.  Without a warehouse the
    run has one of its own.
    """
    warehouse = warehouse or new_run_dir(spark, "revisions")
    stock = read_current(spark, root, "supplier_stock", warehouse)
    ranked = replace_table(ops.supplier_stock_ranked(stock), f"{warehouse}/supplier_stock_ranked")
    revisions = []

    def revise(listings: DataFrame, run_at: dt.datetime) -> DataFrame:
        stocked = with_own_stock(listings, ranked)
        revisions.append(replace_table(quantity_revisions(stocked), f"{warehouse}/quantity_revisions", run_at))
        return with_revised_quantity(stocked)

    change_current(spark, root, "listings", warehouse, revise)
    return revisions[-1]


def relabel_listings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Move listings whose seller label was retired to the label that their part has now; returns both labels.

    The listings with their new labels become the current version on
    ``warehouse``.  Those whose label has several possible successors keep it and
    go to ``ambiguous_labels``.  Without a warehouse the run has one of its own.
    """
    warehouse = warehouse or new_run_dir(spark, "relabelling")
    history = read_current(spark, root, "supplier_stock", warehouse)
    successors = replace_table(label_successors(history), f"{warehouse}/label_successors")
    moved = []

    def relabel(listings: DataFrame, run_at: dt.datetime) -> DataFrame:
        found = with_successor(listings, successors)
        old = found.where("retired").select("item_id", "ebay_store", F.col("custom_label").alias("old_label"), "new_label")
        replace_table(old.where("new_label IS NULL").drop("new_label"), f"{warehouse}/ambiguous_labels", run_at)
        moved.append(replace_table(old.where("new_label IS NOT NULL"), f"{warehouse}/relabelled", run_at))
        return found.withColumn("custom_label", F.coalesce("new_label", "custom_label"))

    change_current(spark, root, "listings", warehouse, relabel)
    return moved[-1]


def repair_stock_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Put dates, labels and repeats of the current stock history right; returns it as later jobs read it.

    Changed and removed rows go to ``stock_repairs`` with their old values.
    Without a warehouse the run has one of its own.
    """
    warehouse = warehouse or new_run_dir(spark, "history-repair")

    def repair(history: DataFrame, run_at: dt.datetime) -> DataFrame:
        repaired = replace_table(repaired_history(history), f"{warehouse}/repaired_history", run_at)
        replace_table(repair_report(repaired), f"{warehouse}/stock_repairs", run_at)
        return repaired.where("NOT repeated")

    return change_current(spark, root, "supplier_stock", warehouse, repair)


def oversold_periods(spark: SparkSession, root: str) -> DataFrame:
    """When listings offered parts that their supplier didn't have, to trace cancelled orders."""
    return find_oversold(read_table(spark, root, "listing_loads"), read_table(spark, root, "supplier_stock"))


def predict_stockouts(spark: SparkSession, root: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The chance of every part to be out of stock at its supplier's next report after ``cutoff``."""
    return stockout_forecast(read_table(spark, root, "supplier_stock"), cutoff)
