"""Streaming jobs run to completion over what has arrived (``availableNow``).

Each call keeps its checkpoint and outputs under a fresh run folder of the
shared folder unless one is given; calling again with the same folder resumes
where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksync.session import new_run_dir
from stocksync.sources.tables import read_table, table_path
from stocksync.streaming import feed_events, feed_ingest, listing_updates


def stream_listing_updates(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the stock history in, then return the current listing updates."""
    work = work_dir or new_run_dir(spark, "streams/listing_updates")
    query = listing_updates.start(spark, table_path(root, "supplier_stock"), f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    return listing_updates.current(spark, f"{work}/state", read_table(spark, root, "listings"))


def stream_feed_event_dedupe(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the upload notifications in, then return the distinct ones."""
    work = work_dir or new_run_dir(spark, "streams/feed_events")
    query = feed_events.start(spark, table_path(root, "feed_events"), f"{work}/output", f"{work}/checkpoint")
    query.awaitTermination()
    return feed_events.current(spark, f"{work}/output")


def stream_feed_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed workbook rows in, ingesting each file once; return the ingested rows."""
    work = work_dir or new_run_dir(spark, "streams/feed_ingest")
    query = feed_ingest.start(
        spark,
        table_path(root, "feed_cells"),
        read_table(spark, root, "feed_config"),
        read_table(spark, root, "supplier_stock"),
        read_table(spark, root, "listings"),
        f"{work}/out",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return feed_ingest.ingested(spark, f"{work}/out")
