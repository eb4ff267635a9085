"""Listing updates kept current while stock observations stream in.

Each micro-batch reduces its rows to the two newest observations per series
and writes that reduction to its own batch folder.  Because "two newest of a
union" equals "two newest of the per-batch two newest", the current answer is
the flagship aggregation over the union of the batch folders: late rows sort
into place by date, no row is dropped for lateness, and a replayed batch
writes a new attempt of its own folder, so restarts neither lose nor
double-count rows.  The state holds two rows per series per batch;
:func:`compact` folds the batches so far into two rows per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stocksync.operators.stock import (
    SERIES_KEYS,
    level_and_delta,
    join_stock_to_listings,
    listing_keys,
    series_window,
)
from stocksync.schemas import SUPPLIER_STOCK
from stocksync.sources import fs
from stocksync.streaming.batches import COMPLETE_MARKER, committed_batches, read_batches, stream_table, write_batch

COMPACTED = "compacted"
UPTO_PREFIX = "upto="

TOP2_SCHEMA = T.StructType(
    [
        T.StructField("supplier", T.StringType()),
        T.StructField("custom_label", T.StringType()),
        T.StructField("updated_date", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)


def newest_two(rows: DataFrame) -> DataFrame:
    """The two newest observations of every series in ``rows``."""
    return (
        rows.select(*TOP2_SCHEMA.fieldNames())
        .withColumn("_rn", F.row_number().over(series_window()))
        .where(F.col("_rn") <= 2)
        .drop("_rn")
    )


def start(
    spark: SparkSession,
    stock_location: str,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from the stock-history location into ``state_root``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(newest_two(batch), state_root, batch_id)

    writer = (
        stream_table(spark, stock_location, SUPPLIER_STOCK, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_compaction(spark: SparkSession, state_root: str) -> tuple[int, str] | None:
    folder = f"{state_root.rstrip('/')}/{COMPACTED}"
    names = sorted((d for d in fs.list_dirs(spark, folder) if d.startswith(UPTO_PREFIX)), reverse=True)
    for name in names:
        if fs.exists(spark, f"{folder}/{name}/{COMPLETE_MARKER}"):
            return int(name[len(UPTO_PREFIX):]), f"{folder}/{name}"
    return None


def state_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """The kept observations: the newest compaction plus the batches after it."""
    compacted = _latest_compaction(spark, state_root)
    if compacted is None:
        return read_batches(spark, state_root, TOP2_SCHEMA)
    upto, path = compacted
    later = committed_batches(spark, state_root, after=upto)
    return spark.read.schema(TOP2_SCHEMA).parquet(path).unionByName(
        read_batches(spark, state_root, TOP2_SCHEMA, chosen=later)
    )


def compact(spark: SparkSession, state_root: str) -> int | None:
    """Fold every committed batch into one folder of the two newest rows per series.

    The folder is named by the last batch it covers and earlier batches are
    left in place (readers skip them); returns that batch id, or None when
    there is nothing new to fold.
    """
    compacted = _latest_compaction(spark, state_root)
    done = committed_batches(spark, state_root, after=compacted[0] if compacted else None)
    if not done:
        return None
    upto = max(done)
    target = f"{state_root.rstrip('/')}/{COMPACTED}/{UPTO_PREFIX}{upto:012d}"
    newest_two(state_rows(spark, state_root)).write.mode("errorifexists").parquet(target)
    return upto


def current(spark: SparkSession, state_root: str, listings: DataFrame) -> DataFrame:
    """Listing updates as of the committed batches."""
    top2 = (
        state_rows(spark, state_root)
        .withColumn("rn", F.row_number().over(series_window()))
        .where(F.col("rn") <= 2)
    )
    ranked = level_and_delta(top2, SERIES_KEYS).select(
        "custom_label", "supplier", "quantity", "quantity_delta", "updated_date"
    )
    return join_stock_to_listings(ranked, listing_keys(listings))
