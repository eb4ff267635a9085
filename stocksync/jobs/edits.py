"""Jobs applying edit logs to the stock history and the listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.operators import edits as ops
from stocksync.session import new_run_dir
from stocksync.sources.current import change_current
from stocksync.sources.derived import replace_table
from stocksync.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "supplier_stock"), read_table(spark, root, "stock_edits")


def find_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Update and delete keys absent from the table, per batch."""
    return ops.find_missing_keys(*_inputs(spark, root))


def find_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Appended keys that exist already or repeat within their batch."""
    return ops.find_key_conflicts(*_inputs(spark, root))


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """The history with the rows of every valid append batch added.

    The batches and why any was rejected are written to a new folder
    ``append-report`` under the shared folder.
    """
    result = ops.append_rows(*_inputs(spark, root))
    result.batches.write.parquet(new_run_dir(spark, "append-report"))
    return result.table


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    """The history with every update applied field by field."""
    return ops.update_rows(*_inputs(spark, root))


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """The history without the rows named by delete items."""
    return ops.delete_rows(*_inputs(spark, root))


def edit_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Every edit batch in order of its first item: accepted or not, and the first reason if not."""
    stock, edits = _inputs(spark, root)
    first = edits.groupBy("request_id").agg(F.min("seq").alias("first_seq"))
    return ops.edit_items(stock, edits).batches.join(first, "request_id").orderBy("first_seq")


def edit_items(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply the edit log to the current stock history; the result is its new version.

    Later jobs on the same ``warehouse`` read it.  Which batches were accepted,
    and why others weren't, goes to a new folder below
    ``<warehouse>/supplier_stock_batches``.  Without a warehouse the run has one
    of its own.
    """
    return _edit_current(spark, root, "supplier_stock", "stock_edits", warehouse)


def edit_listings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply the edit requests on listings, as :func:`edit_items` does for the stock history.

    A batch holds one kind of operation, and appended listings bring their ``item_id``.
    """
    return _edit_current(
        spark, root, "listings", "listing_edits", warehouse, key="item_id", new_keys=False, one_operation=True
    )


def _edit_current(spark: SparkSession, root: str, name: str, edits: str, warehouse: str | None, **rules) -> DataFrame:
    warehouse, requests = warehouse or new_run_dir(spark, "edits"), read_table(spark, root, edits)

    def apply(table: DataFrame, run_at: dt.datetime) -> DataFrame:
        result = ops.edit_items(table, requests, **rules)
        replace_table(result.batches, f"{warehouse}/{name}_batches", run_at)
        return result.table

    return change_current(spark, root, name, warehouse, apply)
