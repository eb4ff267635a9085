"""Streams equal their batch counterparts, across stops, restarts and late files."""

import os
import tempfile

from pyspark.sql import functions as F

from stocksync.jobs import feeds as feed_jobs
from stocksync.operators import feeds as feed_ops
from stocksync.operators import stock as stock_ops
from stocksync.sources.tables import read_table
from stocksync.streaming import feed_events, feed_ingest, listing_updates
from tests.helpers import spark_rows, tables_dir


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` separate files, each a different slice, into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    slices = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    paths = []
    for i in range(parts):
        target = f"{folder}/part{i}"
        slices.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(target)
        paths.append(target)
    return paths


def _arrive(src_dirs, landing):
    """Move written files into the watched folder one by one (their arrival order)."""
    for i, d in enumerate(src_dirs):
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.replace(f"{d}/{name}", f"{landing}/f{i:03d}-{name}")


def test_listing_updates_stream_survives_restart(spark):
    root = tables_dir("odd")
    stock = read_table(spark, root, "supplier_stock")
    listings = read_table(spark, root, "listings")
    work = tempfile.mkdtemp(prefix="stream-lu-")
    # Arrival order unrelated to dates: slices by a hash of the id, newest slice first.
    parts = _split_into_files(stock, f"{work}/staging", 6, "id")[::-1]
    landing = f"{work}/landing"
    os.makedirs(landing)
    _arrive(parts[:3], landing)
    listing_updates.start(spark, landing, f"{work}/state", f"{work}/cp").awaitTermination()
    _arrive(parts[3:5], landing)
    # Restart with the same checkpoint: only the new files are read.
    listing_updates.start(spark, landing, f"{work}/state", f"{work}/cp", max_files_per_trigger=1).awaitTermination()
    assert listing_updates.compact(spark, f"{work}/state") is not None
    assert listing_updates.compact(spark, f"{work}/state") is None
    _arrive(parts[5:], landing)
    listing_updates.start(spark, landing, f"{work}/state", f"{work}/cp").awaitTermination()
    got = listing_updates.current(spark, f"{work}/state", listings)
    assert spark_rows(got) == spark_rows(stock_ops.listing_updates(stock, listings))


def test_event_dedupe_stream_emits_each_event_once(spark):
    root = tables_dir("odd")
    events = read_table(spark, root, "feed_events")
    work = tempfile.mkdtemp(prefix="stream-ev-")
    # Every delivery twice, in two files that arrive in separate runs.
    landing = f"{work}/landing"
    os.makedirs(landing)
    parts = _split_into_files(events.unionAll(events), f"{work}/staging", 2, "event_time")
    _arrive(parts[:1], landing)
    feed_events.start(spark, landing, f"{work}/out", f"{work}/cp").awaitTermination()
    _arrive(parts[1:], landing)
    feed_events.start(spark, landing, f"{work}/out", f"{work}/cp").awaitTermination()
    got = feed_events.current(spark, f"{work}/out")
    assert got.count() == events.select("event_id").distinct().count()
    assert spark_rows(got) == spark_rows(events.dropDuplicates(["event_id"]))


def test_feed_ingest_stream_matches_batch_ingestion(spark):
    root = tables_dir("odd")
    cells = read_table(spark, root, "feed_cells")
    config = read_table(spark, root, "feed_config")
    stock = read_table(spark, root, "supplier_stock")
    listings = read_table(spark, root, "listings")
    work = tempfile.mkdtemp(prefix="stream-fi-")
    # One arrival unit per group of workbooks: all rows of a path in the same file.
    parts = _split_into_files(cells, f"{work}/staging", 5, "path")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _arrive(parts[:2], landing)
    feed_ingest.start(spark, landing, config, stock, listings, f"{work}/out", f"{work}/cp").awaitTermination()
    _arrive(parts[2:], landing)
    feed_ingest.start(
        spark, landing, config, stock, listings, f"{work}/out", f"{work}/cp", max_files_per_trigger=1
    ).awaitTermination()
    # The same rows arriving again under a new file name are not ingested twice.
    cells.where(F.col("path").isin([r.path for r in cells.select("path").distinct().limit(2).collect()])).coalesce(
        1
    ).write.parquet(f"{work}/again")
    _arrive([f"{work}/again"], landing)
    feed_ingest.start(spark, landing, config, stock, listings, f"{work}/out", f"{work}/cp").awaitTermination()

    want = feed_ops.ingest_feeds(cells, config, stock, listings)
    assert spark_rows(feed_ingest.ingested(spark, f"{work}/out")) == spark_rows(want.rows)
    assert spark_rows(feed_ingest.rejects(spark, f"{work}/out")) == spark_rows(want.rejects)
    appended = feed_ingest.appended_rows(spark, feed_ingest.Layout(f"{work}/out"))
    highest = stock.agg(F.max("id")).first()[0]
    ids = [r.id for r in appended.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > highest
