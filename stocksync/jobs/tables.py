"""Jobs of the item-reading service, with its usual parameters as defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksync.operators import tables as ops
from stocksync.sources.tables import read_table

DEFAULT_FILTERS = {"supplier": ["BRX", "MRQ"], "quantity": [0, 10]}
DEFAULT_SELECTION = ["supplier", "nope", "supplier", "part_number"]
DEFAULT_LABEL = "UKD-BRX-HX2000"
DEFAULT_QUERY = {"filters": {"supplier": ["BRX"]}, "columns": ["custom_label", "part_number"]}


def filter_in_lists(spark: SparkSession, root: str, table: str = "supplier_stock", filters: dict | None = None) -> DataFrame:
    """A table's rows matching one value list per column."""
    return ops.filter_in_lists(read_table(spark, root, table), DEFAULT_FILTERS if filters is None else filters)


def select_columns(spark: SparkSession, root: str, table: str = "supplier_stock", columns: list | None = None) -> DataFrame:
    """A table projected to the requested columns."""
    return ops.select_columns(read_table(spark, root, table), DEFAULT_SELECTION if columns is None else columns)


def lookup_by_label(spark: SparkSession, root: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """The first history row with a seller label."""
    return ops.lookup_by_label(read_table(spark, root, "supplier_stock"), label)


def limit_rows(spark: SparkSession, root: str, table: str = "listings", limit: int = ops.DEFAULT_LIMIT) -> DataFrame:
    """The first rows of a table in key order."""
    df = read_table(spark, root, table)
    return ops.limit_rows(df, ops.key_of(table, df), limit)


def page_rows(
    spark: SparkSession, root: str, table: str = "supplier_stock", page_size: int = 1000, offset: int = 2000
) -> DataFrame:
    """One page of a table in key order."""
    df = read_table(spark, root, table)
    return ops.page_rows(df, ops.key_of(table, df), page_size, offset)


def next_page(
    spark: SparkSession, root: str, table: str = "supplier_stock", last: tuple | None = (2000,), page_size: int = 1000
) -> DataFrame:
    """The page of a table that follows the row with the key ``last``."""
    df = read_table(spark, root, table)
    return ops.rows_after(df, ops.key_of(table, df), last, page_size)


def count_rows(spark: SparkSession, root: str, tables: tuple[str, ...] = ("supplier_stock", "listings")) -> DataFrame:
    """Row counts of the base tables."""
    return ops.count_rows({name: read_table(spark, root, name) for name in tables})


def distinct_stores(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store names of the catalogue."""
    return ops.distinct_stores(read_table(spark, root, "listings"))


def query_items(
    spark: SparkSession,
    root: str,
    table: str = "supplier_stock",
    filters: dict | None = None,
    columns: list | None = None,
    limit: int = ops.DEFAULT_LIMIT,
) -> DataFrame:
    """Filtered, key-ordered, limited, projected read of a table."""
    return ops.query_items(
        read_table(spark, root, table),
        table,
        DEFAULT_QUERY["filters"] if filters is None else filters,
        DEFAULT_QUERY["columns"] if columns is None else columns,
        limit,
    )
