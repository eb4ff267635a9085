"""Jobs writing timestamped exports and snapshots, and running users' SQL."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.functions.time import wall_clock_text
from stocksync.operators import stock as stock_ops
from stocksync.plans.sql import run_sql
from stocksync.schemas import TABLES
from stocksync.session import new_run_dir, shared_dir
from stocksync.sources.snapshots import write_snapshot as write_snapshot_folder
from stocksync.sources.tables import read_table

log = logging.getLogger(__name__)

# Default run instant of the listing export.
EXPORT_RUN_AT = dt.datetime(2024, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
# Default statement of the SQL runner: per supplier, observations, labels and latest feed date.
DEFAULT_STATEMENT = """
SELECT supplier, count(*) AS observations, count(DISTINCT custom_label) AS labels,
       max(updated_date) AS last_feed
FROM supplier_stock GROUP BY supplier
"""


def stamp_run(df: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Add ``last_updated_timestamp``: the run instant as London wall-clock text, the same on every row."""
    return df.withColumn("last_updated_timestamp", wall_clock_text(F.lit(run_at.astimezone(dt.timezone.utc))))


def export_listing_updates(
    spark: SparkSession,
    root: str,
    run_at: dt.datetime = EXPORT_RUN_AT,
    export_root: str | None = None,
) -> DataFrame:
    """Write the stamped listing updates as a new folder under ``export_root``; return it read back.

    The folder is ``snapshot=<run instant in UTC>`` and is never overwritten;
    each file holds at most 100,000 rows.  The number of files is logged.
    Without ``export_root`` each call writes below a fresh run folder.
    """
    updates = stock_ops.listing_updates(read_table(spark, root, "supplier_stock"), read_table(spark, root, "listings"))
    stamped = stamp_run(updates, run_at)
    target_root = export_root or new_run_dir(spark, "exports/listing_updates")
    written = write_snapshot_folder(stamped, target_root, run_at)
    log.info("listing updates exported to %s in %d files", written.path, written.files)
    return spark.read.schema(stamped.schema).parquet(written.path)


def write_snapshot(
    spark: SparkSession,
    root: str,
    table: str = "supplier_stock",
    run_at: dt.datetime | None = None,
    snapshot_root: str | None = None,
) -> DataFrame:
    """Snapshot a whole table into a new timestamped folder; return the snapshot read back.

    Snapshots go to ``<snapshot_root>/<table>/`` (default: the shared folder's
    ``snapshots``); the run instant defaults to now, so each run adds a folder.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    schema = TABLES[table]
    base = snapshot_root or f"{shared_dir(spark)}/snapshots"
    written = write_snapshot_folder(read_table(spark, root, table), f"{base}/{table}", run_at)
    log.info("snapshot of %s written to %s in %d files", table, written.path, written.files)
    return spark.read.schema(schema).parquet(written.path)


def run_sql_query(spark: SparkSession, root: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Run a SQL statement with the stock history and listings registered as views."""
    tables = {name: read_table(spark, root, name) for name in ("supplier_stock", "listings")}
    return run_sql(spark, statement, tables)
