"""Upload notifications deduplicated as they stream in.

``dropDuplicates`` on the notification id keeps every id it has seen in the
state store (RocksDB in the recommended settings); there is deliberately no
watermark, so a late repeat is still recognised and no event is dropped for
lateness.  The Parquet sink is exactly-once: its commit log makes a restarted
query skip batches it already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stocksync.schemas import FEED_EVENTS
from stocksync.streaming.batches import stream_table


def start(
    spark: SparkSession, events_location: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    deduped = stream_table(spark, events_location, FEED_EVENTS).dropDuplicates(["event_id"])
    writer = deduped.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, output: str) -> DataFrame:
    """The distinct notifications written so far (committed files only)."""
    return spark.read.schema(FEED_EVENTS).parquet(output)
