"""The whole stock cycle, from new workbooks and edits to listing updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.operators import edits, feeds, loaders, stock
from stocksync.schemas import STOCK_FIELDS
from stocksync.session import new_run_dir
from stocksync.sources.appends import with_new_ids
from stocksync.sources.current import change_current, inputs_taken, read_current, record_inputs
from stocksync.sources.derived import replace_table
from stocksync.sources.snapshots import write_snapshot
from stocksync.sources.tables import read_table

def run_stock_cycle(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load catalogue and stock master, apply edits, ingest feeds; returns the listing updates.

    Every step reads the tables as the one before left them.  On the same
    ``warehouse`` the next cycle goes on from there and takes each workbook and
    edit batch once; without one the run has a warehouse of its own.  There it
    writes new versions of ``listings`` and ``supplier_stock``, and snapshots of
    ``listing_updates``, ``catalogue_conflicts``, ``edit_batches``,
    ``part_mapping``, ``feed_rejects`` and ``feed_summary``.
    """
    warehouse = warehouse or new_run_dir(spark, "stock-cycle")

    def add_catalogue(listings: DataFrame, run_at: dt.datetime) -> DataFrame:
        catalogue = loaders.load_store_catalog(read_table(spark, root, "catalog_cells"))
        conflicts = replace_table(loaders.catalog_key_conflicts(catalogue, listings), f"{warehouse}/catalogue_conflicts", run_at)
        return loaders.rows_without_conflicts(catalogue, conflicts)

    change_current(spark, root, "listings", warehouse, add_catalogue, append=True)
    listings = read_current(spark, root, "listings", warehouse)

    def advance(history: DataFrame, run_at: dt.datetime) -> DataFrame:
        """The history after the stock master, the edits and the feeds that it hasn't taken in yet."""
        taken = inputs_taken(spark, warehouse)

        def new(table: str, name: str = "path") -> DataFrame:
            done = taken.where(F.col("source") == table).select(F.col("name").alias("_name"))
            rows = read_table(spark, root, table)
            return rows.join(done, F.col(name).cast("string") == F.col("_name"), "left_anti")

        def report(rows: DataFrame, name: str) -> DataFrame:
            return replace_table(rows, f"{warehouse}/{name}", run_at)

        requests = new("stock_edits", "request_id")
        used_ids = history.select("id").union(read_table(spark, root, "stock_edits").select("id"))
        master = loaders.load_stock_master(new("master_cells"), keep=["sheet", "row_no"]).orderBy("path", "sheet", "row_no")
        loaded = history.unionByName(with_new_ids(master, used_ids).select(*STOCK_FIELDS))
        edited = edits.edit_items(loaded, requests)
        report(edited.batches, "edit_batches")
        history = report(edited.table, "edited_stock")

        config = read_current(spark, root, "feed_config", warehouse)
        # Labels and ruled feed rows are read several times below, so each is written once.
        mapping, candidates = report(feeds.part_label_mapping(history), "part_mapping"), new_run_dir(spark, "feed-candidates")
        found = feeds.ingest_feeds(new("feed_cells"), config, history, listings, mapping=mapping, candidates_dir=candidates)
        report(found.rejects, "feed_rejects")
        report(found.summary, "feed_summary")
        rows = with_new_ids(found.rows.orderBy("path", "row_no", "part_number"), used_ids.union(history.select("id")))

        names = [
            new(table, name).select(F.lit(table).alias("source"), F.col(name).cast("string").alias("name")).distinct()
            for table, name in (("master_cells", "path"), ("stock_edits", "request_id"), ("feed_cells", "path"))
        ]
        record_inputs(names[0].union(names[1]).union(names[2]), warehouse, run_at)
        return history.unionByName(rows.select(*STOCK_FIELDS))

    history = change_current(spark, root, "supplier_stock", warehouse, advance)
    updates = stock.listing_updates(history, listings)
    written = write_snapshot(updates, f"{warehouse}/listing_updates", dt.datetime.now(dt.timezone.utc))
    return spark.read.schema(updates.schema).parquet(written.path)
