"""Jobs over supplier feed workbooks and upload notifications."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksync.functions.paths import supplier_from_path
from stocksync.functions.rules import written_rules
from stocksync.jobs.part_labels import current_part_labels
from stocksync.operators import feeds as ops
from stocksync.operators.code_repairs import suggest_code_repairs as code_repairs
from stocksync.schemas import FEED_CONFIG
from stocksync.session import new_run_dir
from stocksync.sources.appends import with_new_ids
from stocksync.sources.current import change_current, inputs_taken, read_current, record_inputs
from stocksync.sources.derived import replace_table
from stocksync.sources.tables import read_table

# Example user-written rule for ``apply_custom_rule``: the stated number of
# parts, negative stock counted as none, text and blanks as none.
DEFAULT_CUSTOM_RULE = "CASE WHEN x.kind IN ('number', 'bool') THEN greatest(round(x.num), 0) ELSE 0 END"
DEFAULT_CUSTOM_RULE_SUPPLIER = "QSL"

# Example entries for ``configure_suppliers``, in the columns of ``feed_config``.
# The first supplier states numbers of which three count, the second answers yes or no.
NEW_SUPPLIERS = (
    ("ZZT", 1, 2, 1, "CASE WHEN x.kind = 'number' AND x.num >= 3 THEN 3 ELSE 0 END"),
    ("NVT", 1, 2, 1, r"CASE WHEN x.kind = 'text' AND x.text RLIKE r'(?iU)^[\s\x1c-\x1f]*(y|yes)[\s\x1c-\x1f]*\z' THEN 10 ELSE 0 END"),
)

# Reference SQL (DuckDB dialect) for ``apply_custom_rule`` with the defaults above.
APPLY_CUSTOM_RULE_SQL = (
    "WITH "
    + ops.FEED_DATA_CTE
    + """
, ruled AS (
  SELECT path, row_no, supplier, cells[code_column_number].text AS part_number,
         CASE WHEN s.kind IN ('number', 'bool') THEN greatest(round(s.num), 0) ELSE 0 END AS v
  FROM (SELECT *, cells[stock_column_number] AS s FROM feed_data WHERE supplier = 'QSL'))
SELECT path, row_no, supplier, part_number, TRY_CAST(v AS INTEGER) AS quantity
FROM ruled WHERE v IS NULL OR TRY_CAST(v AS INTEGER) IS NOT NULL
"""
)


def _data_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.feed_data_rows(read_table(spark, root, "feed_cells"), read_table(spark, root, "feed_config"))


def scan_feed_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every configured feed: active sheet, below the header row, cells unchanged."""
    return ops.scan_feed_workbooks(read_table(spark, root, "feed_cells"), read_table(spark, root, "feed_config"))


def project_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's code and stock cells at its supplier's configured positions."""
    return ops.project_by_config(_data_rows(spark, root)).drop("process_func")


def quantity_clamped(spark: SparkSession, root: str) -> DataFrame:
    """Stock levels of the clamping suppliers."""
    return ops.rule_quantities(_data_rows(spark, root), "get_value_if_less_than_10_else_0")


def quantity_if_listed(spark: SparkSession, root: str) -> DataFrame:
    """Stock levels of the suppliers whose feed lists only stocked parts."""
    return ops.rule_quantities(_data_rows(spark, root), "set_value_to_10_if_product_in_list")


def quantity_if_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock levels from 'in stock' answers."""
    return ops.rule_quantities(_data_rows(spark, root), "set_value_to_10_if_labelled_in_stock")


def quantity_if_yes(spark: SparkSession, root: str) -> DataFrame:
    """Stock levels from yes/no answers."""
    return ops.rule_quantities(_data_rows(spark, root), "set_value_to_10_if_labelled_yes")


def quantity_passthrough(spark: SparkSession, root: str) -> DataFrame:
    """Stock levels as the supplier states them."""
    return ops.rule_quantities(_data_rows(spark, root), "return_value")


def apply_supplier_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every rule supplier's feed rows with the stock level its configured rule gives."""
    config = read_table(spark, root, "feed_config")
    rows = ops.feed_data_rows(read_table(spark, root, "feed_cells"), config)
    return ops.apply_supplier_rules(rows, written_rules(config)).where(~F.col("rejected")).drop("rejected")


def apply_custom_rule(
    spark: SparkSession,
    root: str,
    supplier: str = DEFAULT_CUSTOM_RULE_SUPPLIER,
    rule: str = DEFAULT_CUSTOM_RULE,
) -> DataFrame:
    """One supplier's feed rows under a rule written into its configuration entry."""
    config = read_table(spark, root, "feed_config").withColumn(
        "process_func", F.when(F.col("supplier") == supplier, F.lit(rule)).otherwise(F.col("process_func"))
    )
    rows = ops.feed_data_rows(read_table(spark, root, "feed_cells"), config).where(F.col("supplier") == supplier)
    return ops.apply_supplier_rules(rows, written_rules(config)).where(~F.col("rejected")).drop("rejected")


def drop_blank_codes(spark: SparkSession, root: str) -> DataFrame:
    """Usable codes of the own-brand out-of-stock lists."""
    return ops.drop_blank_codes(_data_rows(spark, root))


def part_label_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Part number -> seller label, from the stock history."""
    return ops.part_label_mapping(read_table(spark, root, "supplier_stock"))


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct seller labels of the catalogue."""
    return ops.distinct_labels(read_table(spark, root, "listings"))


def mark_out_of_stock(spark: SparkSession, root: str) -> DataFrame:
    """Each dated own-brand out-of-stock list against every catalogue label (0 listed, 20 not)."""
    cells = read_table(spark, root, "feed_cells")
    rows = ops.feed_data_rows(cells, read_table(spark, root, "feed_config")).join(
        ops.dated_files(cells).select("path"), "path"
    )
    return ops.mark_out_of_stock(ops.drop_blank_codes(rows), read_table(spark, root, "listings"))


def _ingest(spark: SparkSession, root: str) -> ops.IngestResult:
    return ops.ingest_feeds(
        read_table(spark, root, "feed_cells"),
        read_table(spark, root, "feed_config"),
        read_table(spark, root, "supplier_stock"),
        read_table(spark, root, "listings"),
    )


def _append_feeds(spark: SparkSession, root: str, warehouse: str, cells: DataFrame) -> DataFrame:
    """Add to the current stock history the rows of all workbooks in ``cells`` that it hasn't taken in yet."""

    def load(history: DataFrame, run_at: dt.datetime) -> DataFrame:
        taken = inputs_taken(spark, warehouse).where("source = 'feed_cells'").select(F.col("name").alias("path"))
        new = cells.join(taken, "path", "left_anti")
        config, listings = (read_current(spark, root, name, warehouse) for name in ("feed_config", "listings"))
        mapping, candidates = current_part_labels(spark, root, warehouse), new_run_dir(spark, "feed-candidates")
        result = ops.ingest_feeds(new, config, history, listings, mapping=mapping, candidates_dir=candidates)
        replace_table(result.rejects, f"{warehouse}/feed_rejects", run_at)
        replace_table(result.summary, f"{warehouse}/feed_summary", run_at)
        record_inputs(new.select(F.lit("feed_cells").alias("source"), F.col("path").alias("name")).distinct(), warehouse, run_at)
        return with_new_ids(result.rows, history)

    return change_current(spark, root, "supplier_stock", warehouse, load, append=True).select(*ops.INGEST_COLUMNS)


def ingest_feeds(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add the rows of all feed workbooks to the current stock history; returns them.

    Later jobs on the same ``warehouse`` read them, and a further run there takes
    only new workbooks.  What was refused and why goes to ``feed_rejects``, the
    rows per file to ``feed_summary``.  Without a warehouse the run has one of its own.
    """
    return _append_feeds(spark, root, warehouse or new_run_dir(spark, "feed-load"), read_table(spark, root, "feed_cells"))


def configure_suppliers(
    spark: SparkSession, root: str, entries: Sequence[tuple] = NEW_SUPPLIERS, warehouse: str | None = None
) -> DataFrame:
    """Put entries into the current feed configuration, and ingest their suppliers' feeds under it.

    An entry has the columns of ``feed_config`` and replaces its supplier's
    earlier one; its stock rule is a rule's name or a Spark SQL expression (see
    :func:`stocksync.functions.rules.written_rules`).  One that can't be read is
    refused before anything changes.  Workbooks that the stock history hasn't
    taken in yet are added to it.  Returns the rows of all workbooks of these
    suppliers, as the new configuration gives them.
    """
    warehouse, new = warehouse or new_run_dir(spark, "suppliers"), spark.createDataFrame(list(entries), FEED_CONFIG)
    written_rules(new)
    change_current(
        spark, root, "feed_config", warehouse, lambda config, run_at: config.join(new, "supplier", "left_anti").unionByName(new)
    )
    suppliers = [entry[0] for entry in entries]
    cells = read_table(spark, root, "feed_cells").where(supplier_from_path("path").isin(suppliers))
    config, stock, listings = (read_current(spark, root, name, warehouse) for name in ("feed_config", "supplier_stock", "listings"))
    rows = replace_table(ops.ingest_feeds(cells, config, stock, listings).rows, f"{warehouse}/configured_rows")
    _append_feeds(spark, root, warehouse, cells)
    return rows


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Everything feed ingestion refuses, with a reason."""
    return _ingest(spark, root).rejects


def feed_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows accepted per feed file, zero for files that yielded none."""
    return _ingest(spark, root).summary


def feed_path_fields(spark: SparkSession, root: str) -> DataFrame:
    """Supplier and feed date of every feed file."""
    return ops.feed_path_fields(read_table(spark, root, "feed_cells"))


def route_feed_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed files named by the upload notifications."""
    return ops.route_feed_events(read_table(spark, root, "feed_events"))


def stamp_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each notification's time as London wall-clock text."""
    return ops.stamp_events(read_table(spark, root, "feed_events"))


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: latest feed date, days behind the newest feed, median gap between feeds."""
    return ops.feed_freshness(read_table(spark, root, "feed_cells"))


def label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Part numbers carrying more than one seller label, with each label's first appearance."""
    return ops.label_drift(read_table(spark, root, "supplier_stock"))


def supplier_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per rule-supplier feed file: rows, rejects and the spread of quantities produced."""
    return ops.supplier_rule_audit(_data_rows(spark, root), written_rules(read_table(spark, root, "feed_config")))


def suggest_code_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Known parts that the feed codes refused as unknown probably mean."""
    mapping = ops.part_label_mapping(read_table(spark, root, "supplier_stock"))
    return code_repairs(_ingest(spark, root).rejects, mapping)
