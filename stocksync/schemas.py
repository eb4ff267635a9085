"""Declared schemas and keys of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

SUPPLIER_STOCK = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("custom_label", T.StringType()),
        T.StructField("part_number", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("updated_date", T.StringType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("custom_label", T.StringType()),
        T.StructField("current_quantity", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("uk_own", T.StringType()),
        T.StructField("fps_wds_dir", T.StringType()),
        T.StructField("payment_profile_name", T.StringType()),
        T.StructField("shipping_profile_name", T.StringType()),
        T.StructField("return_profile_name", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("ebay_store", T.StringType()),
    ]
)

FEED_CONFIG = T.StructType(
    [
        T.StructField("supplier", T.StringType()),
        T.StructField("code_column_number", T.IntegerType()),
        T.StructField("stock_column_number", T.IntegerType()),
        T.StructField("header_row_number", T.IntegerType()),
        T.StructField("process_func", T.StringType()),
    ]
)

CELL = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("num", T.DoubleType()),
    ]
)

CELL_ROWS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("sheet_count", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

FEED_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("object_size", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

STOCK_EDITS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("custom_label", T.StringType()),
        T.StructField("part_number", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("updated_date", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Table name -> declared schema, for reads that must not infer types.
TABLES: dict[str, T.StructType] = {
    "supplier_stock": SUPPLIER_STOCK,
    "listings": LISTINGS,
    "feed_config": FEED_CONFIG,
    "feed_cells": CELL_ROWS,
    "master_cells": CELL_ROWS,
    "catalog_cells": CELL_ROWS,
    "feed_events": FEED_EVENTS,
    "stock_edits": STOCK_EDITS,
}

# Primary key of each base table; reads in "key order" sort by it.
KEYS: dict[str, list[str]] = {
    "supplier_stock": ["id"],
    "listings": ["item_id"],
    "feed_config": ["supplier"],
}

# Columns of the derived tables.
STORE_FILTERED_COLUMNS = ["item_id", "custom_label", "ebay_store"]
LISTING_UPDATE_COLUMNS = [
    "item_id",
    "custom_label",
    "quantity",
    "quantity_delta",
    "updated_date",
    "ebay_store",
    "supplier",
]
STOCK_FIELDS = [f.name for f in SUPPLIER_STOCK.fields]
EDITABLE_STOCK_FIELDS = [c for c in STOCK_FIELDS if c != "id"]
