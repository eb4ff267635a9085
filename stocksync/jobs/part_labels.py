"""The part mapping of the current stock history, kept up to date instead of computed anew.

What is kept is when each part first came with each label, one row per pair.
For a version that only added rows to an earlier one, the added rows are folded
into what was kept for that; a version that changed or removed rows starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.operators.feeds import first_appearances, latest_labels
from stocksync.schemas import SUPPLIER_STOCK
from stocksync.sources.current import versions
from stocksync.sources.derived import replace_table
from stocksync.sources.snapshots import complete_snapshots, read_latest_snapshot

PAIRS = "part_number string, custom_label string, first_id bigint"


def pairs_of_newest(spark: SparkSession, root: str, warehouse: str) -> tuple[str, DataFrame]:
    """Where the newest version's pairs belong, and the pairs from as little of the history as possible."""
    home, newest, added = f"{warehouse}/part_labels", None, []
    for version in versions(spark, root, "supplier_stock", warehouse):
        newest = newest or version
        place, size = f"{home}/{version.number}", len(version.folders)
        if version.folders == newest.folders[:size] and complete_snapshots(spark, place):
            kept = read_latest_snapshot(spark, place, PAIRS)
            added = newest.folders[size:]
            break
    else:
        kept, added = None, newest.folders
    if added:
        new = first_appearances(spark.read.schema(SUPPLIER_STOCK).parquet(*added))
        kept = new if kept is None else (
            kept.unionByName(new).groupBy("part_number", "custom_label").agg(F.min("first_id").alias("first_id"))
        )
    return f"{home}/{newest.number}", kept


def current_part_labels(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Part number -> seller label, from the stock history as the jobs on ``warehouse`` left it."""
    place, pairs = pairs_of_newest(spark, root, warehouse)
    return latest_labels(pairs if complete_snapshots(spark, place) else replace_table(pairs, place))
