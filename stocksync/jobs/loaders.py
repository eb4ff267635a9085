"""Jobs over the stock master and catalogue workbooks, and listing-field derivations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.functions.labels import normalize_label as normalize
from stocksync.functions.listing import derive_supplier as supplier_of
from stocksync.jobs.edits import edit_listings
from stocksync.operators import loaders as ops
from stocksync.session import new_run_dir
from stocksync.sources.appends import with_new_ids
from stocksync.sources.current import change_current, inputs_taken, read_current, record_inputs
from stocksync.sources.derived import replace_table
from stocksync.sources.tables import read_table


def _master(spark: SparkSession, root: str) -> DataFrame:
    return ops.coerce_master_cells(ops.scan_named_sheets(read_table(spark, root, "master_cells")))


def scan_named_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Direct and FPS sheet rows of every stock master workbook, with sheet priority."""
    return ops.scan_named_sheets(read_table(spark, root, "master_cells"))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Stock master part numbers as text and quantities truncated to integers."""
    return _master(spark, root).select("path", "sheet", "row_no", "part_number", "quantity")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stock master rows that carry a part number, supplier and quantity."""
    return ops.complete_master_rows(_master(spark, root)).select("path", "sheet", "row_no")


def dedupe_stock_master(spark: SparkSession, root: str) -> DataFrame:
    """One stock master row per workbook, part number and supplier."""
    rows = ops.complete_master_rows(_master(spark, root)).where(F.col("quantity").isNotNull())
    return ops.dedupe_stock_master(rows).select("path", "part_number", "supplier", "sheet", "row_no", "quantity")


def load_stock_master(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add the rows of the stock master workbooks to the current stock history; returns them without their ids.

    Later jobs on the same ``warehouse`` read them, and a further run there takes
    only new workbooks.  Without a warehouse the run has one of its own.
    """
    warehouse, cells = warehouse or new_run_dir(spark, "master-load"), read_table(spark, root, "master_cells")

    def load(history: DataFrame, run_at: dt.datetime) -> DataFrame:
        taken = inputs_taken(spark, warehouse).where("source = 'master_cells'").select(F.col("name").alias("path"))
        new = cells.join(taken, "path", "left_anti")
        record_inputs(new.select(F.lit("master_cells").alias("source"), F.col("path").alias("name")).distinct(), warehouse, run_at)
        return with_new_ids(ops.load_stock_master(new), history)

    return change_current(spark, root, "supplier_stock", warehouse, load, append=True).drop("id")


def scan_store_workbooks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Data rows of every catalogue workbook sheet, or of one store's workbook."""
    return ops.scan_store_workbooks(read_table(spark, root, "catalog_cells"), store)


def project_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with their first twelve cells named as listing fields."""
    return ops.project_by_position(ops.scan_store_workbooks(read_table(spark, root, "catalog_cells")))


def dedupe_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first catalogue row per item, label as given and store."""
    rows = ops.catalog_rows(ops.scan_store_workbooks(read_table(spark, root, "catalog_cells")))
    return ops.dedupe_listings(rows).select("item_id", "custom_label", "ebay_store", "path", "sheet", "row_no")


def load_store_catalog(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add the listings of the catalogue workbooks to the current ones; returns all rows loaded.

    Item ids that repeat in the load or are listed already aren't added; they go
    to ``catalogue_conflicts`` on the ``warehouse``.  Without one the run has a
    warehouse of its own.
    """
    _add_catalogue(spark, root, warehouse or new_run_dir(spark, "catalogue-load"))
    return ops.load_store_catalog(read_table(spark, root, "catalog_cells"))


def _add_catalogue(spark: SparkSession, root: str, warehouse: str, before: Callable[[], object] = lambda: None) -> None:
    """Add the catalogue's rows without clashes to the current listings; ``before`` runs once the listings are read."""

    def load(listings: DataFrame, run_at: dt.datetime) -> DataFrame:
        before()
        loaded = ops.load_store_catalog(read_table(spark, root, "catalog_cells"))
        conflicts = replace_table(ops.catalog_key_conflicts(loaded, listings), f"{warehouse}/catalogue_conflicts", run_at)
        return ops.rows_without_conflicts(loaded, conflicts)

    change_current(spark, root, "listings", warehouse, load, append=True)


def load_catalog_during_edits(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the catalogue while the edit requests on listings are applied; returns the listings after both.

    Both jobs start from the same version.  The edits are committed first, so
    the load finds its version outdated and is checked against the edited
    listings: what an edit deleted can be loaded again, what one added clashes.
    """
    warehouse = warehouse or new_run_dir(spark, "catalogue-load")
    reading, editing = Event(), ThreadPoolExecutor(1)

    def edit() -> None:
        reading.wait()
        edit_listings(spark, root, warehouse)

    def edits_committed() -> None:
        reading.set()
        edits.result()

    with editing:
        edits = editing.submit(edit)
        try:
            _add_catalogue(spark, root, warehouse, edits_committed)
        finally:
            reading.set()
    return read_current(spark, root, "listings", warehouse)


def refresh_listings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring the current listings up to date from the catalogue workbooks; returns all listings afterwards.

    Items already listed take every value of their newest catalogue row, others
    are added (:func:`stocksync.operators.loaders.refresh_listings`).
    """
    cells = read_table(spark, root, "catalog_cells")
    return change_current(
        spark, root, "listings", warehouse or new_run_dir(spark, "refresh"),
        lambda listings, run_at: ops.refresh_listings(listings, cells),
    )


def catalog_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """item_ids of the catalogue load that repeat or already exist in the listings."""
    loaded = ops.load_store_catalog(read_table(spark, root, "catalog_cells"))
    return ops.catalog_key_conflicts(loaded, read_table(spark, root, "listings"))


def derive_store_name(spark: SparkSession, root: str) -> DataFrame:
    """Store name of every catalogue sheet."""
    return ops.derive_store_names(read_table(spark, root, "catalog_cells"))


def derive_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Supplier of every listing, derived from its prefix."""
    return read_table(spark, root, "listings").select(
        "item_id", supplier_of("prefix", "uk_own").alias("derived_supplier")
    )


def normalize_label(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's seller label, normalised."""
    return read_table(spark, root, "listings").select("item_id", normalize("custom_label").alias("custom_label"))
