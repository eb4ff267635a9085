"""Supplier feeds ingested continuously as workbook rows arrive.

Every micro-batch runs the batch ingestion (:func:`ingest_feeds`) on the files
it received that no earlier batch ingested.  The part mapping and the highest
id are computed from the history once per query start (base table plus the
rows of earlier batches) and then kept: ingested rows never change the
mapping, and each batch raises the highest id itself.  Its outputs go to
per-batch folders: new history rows (with ids above every existing id),
rejects, the load summary and, last, the list of files it ingested.  A batch
counts as done once that list is complete; a replayed batch rewrites all its
folders, so each file contributes exactly once across stops and restarts.
Late files (older feed dates) are ingested like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stocksync.operators.feeds import INGEST_COLUMNS, ingest_feeds, part_label_mapping
from stocksync.schemas import CELL_ROWS, STOCK_FIELDS, SUPPLIER_STOCK
from stocksync.session import ensure_checkpoint_dir
from stocksync.sources.appends import next_part
from stocksync.sources.appends import number_rows
from stocksync.streaming.batches import committed_batches, new_attempt, read_batches, stream_table, write_batch

ROW_SCHEMA = T.StructType(
    SUPPLIER_STOCK.fields + [T.StructField("path", T.StringType()), T.StructField("row_no", T.IntegerType())]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("part_number", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("updated_date", T.StringType()),
        T.StructField("number_of_items", T.LongType()),
    ]
)
FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


class Layout:
    """Folders of one ingestion stream's outputs, and the batches known to be complete.

    Completed batches are listed from storage once; after that a running
    query adds each batch it completes itself, so a long-running stream does
    not list every earlier batch again for each new one.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.rows = f"{self.root}/rows"
        self.rejects = f"{self.root}/rejects"
        self.summary = f"{self.root}/summary"
        self.files = f"{self.root}/files"
        self.completed: dict[int, str] | None = None
        # Highest id in the history so far, and the part mapping, kept by a
        # running query so a micro-batch does not rescan the whole history.
        self.highest_id: int | None = None
        self.mapping: DataFrame | None = None


def _done(spark: SparkSession, layout: Layout, before: int | None = None) -> dict[int, str]:
    """Completed batches (their file list is complete) -> the attempt that completed them."""
    if layout.completed is None:
        layout.completed = committed_batches(spark, layout.files)
    return {b: a for b, a in layout.completed.items() if before is None or b < before}


def appended_rows(spark: SparkSession, layout: Layout, before: int | None = None) -> DataFrame:
    """History rows appended by the completed batches."""
    return read_batches(spark, layout.rows, ROW_SCHEMA, chosen=_done(spark, layout, before))


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    config: DataFrame,
    base_stock: DataFrame,
    listings: DataFrame,
    layout: Layout,
) -> None:
    """Ingest one micro-batch of workbook rows (a replay writes a new attempt of the same batch)."""
    done = read_batches(spark, layout.files, FILES_SCHEMA, chosen=_done(spark, layout, batch_id))
    fresh = batch.join(done, "path", "left_anti").persist()
    try:
        if layout.mapping is None or layout.highest_id is None:
            earlier = appended_rows(spark, layout, batch_id).select(*STOCK_FIELDS)
            history = base_stock.select(*STOCK_FIELDS).unionByName(earlier)
            ensure_checkpoint_dir(spark)
            layout.mapping = part_label_mapping(history).checkpoint()
            layout.highest_id = int(history.agg(F.max("id")).first()[0] or 0)
        result = ingest_feeds(fresh, config, base_stock, listings, mapping=layout.mapping)
        # Rows, rejects and summary share the labelled candidates: compute them once.
        result.candidates.persist()
        try:
            rows = number_rows(result.rows, "id", layout.highest_id + 1).select(*ROW_SCHEMA.fieldNames())
            attempt = new_attempt()
            write_batch(rows, layout.rows, batch_id, attempt)
            written = read_batches(spark, layout.rows, ROW_SCHEMA, chosen={batch_id: attempt})
            batch_highest = written.agg(F.max("id")).first()[0]
            write_batch(result.rejects, layout.rejects, batch_id, attempt)
            write_batch(result.summary, layout.summary, batch_id, attempt)
            # Written last: its completion marks the whole batch as done.
            write_batch(fresh.select("path").distinct(), layout.files, batch_id, attempt)
            if layout.completed is not None:
                layout.completed[batch_id] = attempt
            if batch_highest is not None:
                layout.highest_id = max(layout.highest_id, int(batch_highest))
        finally:
            result.candidates.unpersist()
    finally:
        fresh.unpersist()


def start(
    spark: SparkSession,
    cells_location: str,
    config: DataFrame,
    base_stock: DataFrame,
    listings: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting workbook rows arriving at ``cells_location``."""
    layout = Layout(out_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, config, base_stock, listings, layout)

    writer = (
        stream_table(spark, cells_location, CELL_ROWS, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_once(
    spark: SparkSession,
    cells: DataFrame,
    config: DataFrame,
    base_stock: DataFrame,
    listings: DataFrame,
    out_root: str,
) -> DataFrame:
    """Batch ingestion with the stream's bookkeeping: one more batch over ``cells``.

    Files already ingested under ``out_root`` are skipped, so running it again
    over the same workbooks appends nothing.  Returns the rows this run added.
    """
    layout = Layout(out_root)
    batch_id = next_part(spark, layout.files)
    process_batch(spark, cells, batch_id, config, base_stock, listings, layout)
    done = _done(spark, layout)
    return read_batches(spark, layout.rows, ROW_SCHEMA, chosen={batch_id: done[batch_id]})


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The rows ingested so far, in the batch ingestion's columns."""
    return appended_rows(spark, Layout(out_root)).select(*INGEST_COLUMNS)


def rejects(spark: SparkSession, out_root: str) -> DataFrame:
    layout = Layout(out_root)
    return read_batches(spark, layout.rejects, REJECT_SCHEMA, chosen=_done(spark, layout))


def summary(spark: SparkSession, out_root: str) -> DataFrame:
    layout = Layout(out_root)
    return read_batches(spark, layout.summary, SUMMARY_SCHEMA, chosen=_done(spark, layout))
