"""The kept part mapping equals one computed anew, after added, changed and removed rows."""

from pyspark.sql import functions as F

from stocksync.jobs.feeds import ingest_feeds
from stocksync.jobs.part_labels import current_part_labels, pairs_of_newest
from stocksync.operators.feeds import part_label_mapping
from stocksync.session import new_run_dir
from stocksync.sources.current import change_current, read_current
from tests.helpers import spark_rows, tables_dir


def test_kept_mapping_equals_a_full_rebuild(spark):
    root, warehouse = tables_dir("odd"), new_run_dir(spark, "labels-test")

    def check(reads_given: bool):
        read = pairs_of_newest(spark, root, warehouse)[1].inputFiles()
        assert any(file.endswith("/supplier_stock.parquet") for file in read) == reads_given
        history = read_current(spark, root, "supplier_stock", warehouse)
        kept = spark_rows(current_part_labels(spark, root, warehouse))
        assert kept == spark_rows(part_label_mapping(history))
        return kept

    def change(rows, append=False):
        change_current(spark, root, "supplier_stock", warehouse, lambda history, run_at: rows(history), append)

    before = check(reads_given=True)
    ingest_feeds(spark, root, warehouse)
    assert check(reads_given=False) == before
    # Every part gets a new label, then loses it again.
    change(lambda history: history.withColumns({"id": F.col("id") + 10**9, "custom_label": F.lit("NEW")}), append=True)
    assert check(reads_given=False) != before
    change(lambda history: history.where("custom_label IS DISTINCT FROM 'NEW'"))
    assert check(reads_given=False) == before
