"""The item-reading service: filtered, ordered, limited and projected reads.

Reads are plain DataFrame plans, so filters reach the Parquet scan
(``PushedFilters``), only requested columns are read (``ReadSchema``), and a
limit in key order runs as a distributed top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksync.schemas import KEYS

DEFAULT_LIMIT = 5


def _collated(col: Column, collation: str | None) -> Column:
    return col if collation is None else F.collate(col, collation)


def filter_in_lists(
    df: DataFrame, filters: Mapping[str, Sequence] | None, collation: str | None = None
) -> DataFrame:
    """Keep rows whose value is in the list of every filtered column (lists ANDed).

    Exact match, or text compared under ``collation`` (e.g. ``UNICODE_CI_AI``
    to ignore case and accents); NULL never matches; an empty list matches
    nothing.  Every value must be a list, and every column must exist.
    """
    if not filters:
        return df
    condition = F.lit(True)
    for column, values in filters.items():
        if column not in df.columns:
            raise ValueError(f"unknown filter column: {column!r}")
        if not isinstance(values, (list, tuple)):
            raise ValueError(f"filter values for {column!r} must be a list")
        if len(values) == 0:
            condition = condition & F.lit(False)
        elif collation is not None and isinstance(df.schema[column].dataType, T.StringType):
            wanted = [_collated(F.lit(v), collation) for v in values]
            condition = condition & _collated(F.col(column), collation).isin(wanted)
        else:
            condition = condition & F.col(column).isin(list(values))
    return df.where(condition)


def known_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    """Requested names that are columns, in request order, repeats collapsed (all when None)."""
    if columns is None:
        return list(df.columns)
    seen: list[str] = []
    for name in columns:
        if name in df.columns and name not in seen:
            seen.append(name)
    return seen


def select_columns(df: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    """Project to the requested columns; unknown names are dropped (names are not trimmed)."""
    return df.select(*known_columns(df, columns))


def key_of(table: str, df: DataFrame) -> list[str]:
    """The table's key columns, or all columns for a table without a key."""
    return KEYS.get(table, list(df.columns))


def limit_rows(df: DataFrame, key: Sequence[str], limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``limit`` rows in key order."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    return df.orderBy(*key).limit(limit)


def page_rows(df: DataFrame, key: Sequence[str], page_size: int, offset: int) -> DataFrame:
    """Rows ``offset + 1`` .. ``offset + page_size`` in key order."""
    if page_size < 0 or offset < 0:
        raise ValueError("page size and offset must not be negative")
    return df.orderBy(*key).offset(offset).limit(page_size)


def rows_after(df: DataFrame, key: Sequence[str], last: Sequence | None, page_size: int) -> DataFrame:
    """The next ``page_size`` rows in key order after the key ``last`` (``None``: from the start).

    ``last`` is the key of the last row of the page before.  It becomes a
    filter that reaches the scan, so a late page costs no more than the first.
    Rows that share a key are never parted: a page grows by those that have the
    key of its last row.
    """
    if page_size < 0:
        raise ValueError("page size must not be negative")
    if last is not None and len(last) != len(key):
        raise ValueError(f"a key has {len(key)} values, not {len(last)}")
    if last is not None:
        beyond = F.lit(False)
        for name, value in reversed(list(zip(key, last))):  # NULLs come first, as in the key order
            greater = F.col(name).isNotNull() if value is None else F.col(name) > F.lit(value)
            same = F.col(name).isNull() if value is None else F.col(name) == F.lit(value)
            beyond = greater | (same & beyond)
        df = df.where(beyond)
    place = F.rank().over(Window.orderBy(*key))
    return df.withColumn("_place", place).where(F.col("_place") <= page_size).drop("_place").orderBy(*key)


def lookup_by_label(stock: DataFrame, label: str, collation: str | None = None) -> DataFrame:
    """The history row with this label (exact, or under ``collation``) and the lowest id, or no row."""
    match = _collated(F.col("custom_label"), collation) == _collated(F.lit(label), collation)
    return stock.where(match).orderBy("id").limit(1)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (repeated rows included)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def distinct_stores(listings: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct store names, exact text or one row per name equal under ``collation`` (NULL gives one row).

    Under a collation the smallest spelling of each group is shown.
    """
    if collation is None:
        return listings.select("ebay_store").distinct()
    return listings.groupBy(F.collate(F.col("ebay_store"), collation).alias("_k")).agg(
        F.min("ebay_store").alias("ebay_store")
    ).select("ebay_store")


def query_items(
    df: DataFrame,
    table: str,
    filters: Mapping[str, Sequence] | None = None,
    columns: Iterable[str] | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Filtered, key-ordered, limited, projected read of a table.

    The key columns come first so each row can be identified; requested
    columns follow in request order (unknown names dropped, repeats collapsed).
    """
    key = key_of(table, df)
    rows = limit_rows(filter_in_lists(df, filters), key, limit)
    wanted = [c for c in known_columns(df, columns) if c not in key]
    return rows.select(*key, *wanted)


# Reference SQL (DuckDB dialect) for the service's default calls.

FILTER_IN_LISTS_SQL = "SELECT * FROM supplier_stock WHERE supplier IN ('BRX', 'MRQ') AND quantity IN (0, 10)"
SELECT_COLUMNS_SQL = "SELECT supplier, part_number FROM supplier_stock"
LOOKUP_BY_LABEL_SQL = "SELECT * FROM supplier_stock WHERE custom_label = 'UKD-BRX-HX2000' ORDER BY id LIMIT 1"
LIMIT_ROWS_SQL = "SELECT * FROM listings ORDER BY item_id LIMIT 5"
PAGE_ROWS_SQL = "SELECT * FROM supplier_stock ORDER BY id LIMIT 1000 OFFSET 2000"
ROWS_AFTER_SQL = "SELECT * FROM supplier_stock WHERE id > 2000 QUALIFY rank() OVER (ORDER BY id) <= 1000 ORDER BY id"
COUNT_ROWS_SQL = """
SELECT 'supplier_stock' AS table_name, count(*) AS row_count FROM supplier_stock
UNION ALL SELECT 'listings', count(*) FROM listings
"""
DISTINCT_STORES_SQL = "SELECT DISTINCT ebay_store FROM listings"
QUERY_ITEMS_SQL = "SELECT id, custom_label, part_number FROM supplier_stock WHERE supplier IN ('BRX') ORDER BY id LIMIT 5"
