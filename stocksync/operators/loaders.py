"""Bulk loaders: the stock master and the listing catalogue workbooks.

Both read decoded workbook rows (one row per sheet row, cells by position).
"Keep the first row" dedupes are aggregations of ``min(struct(order..., row))``
rather than windows: they combine map-side, so a key repeated millions of
times never lands whole in one task, and the kept row is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksync.functions.cells import cell_at, cell_text, integer_text, truncated_integer, whole_number
from stocksync.functions.labels import normalize_label
from stocksync.functions.listing import derive_supplier
from stocksync.functions.paths import file_name, is_workbook, master_load_date, store_name
from stocksync.schemas import LISTINGS

# Stock master sheets, in priority order: a part on both keeps the first sheet's row.
MASTER_SHEETS = ("Direct", "FPS")
# Catalogue columns by position: the first twelve listing fields.
CATALOG_FIELDS = [f.name for f in LISTINGS.fields[:12]]
# File name of one store's catalogue workbook.
STORE_WORKBOOK = "{store} Database SpeedSheet.xlsx"


def scan_named_sheets(cells: DataFrame, sheets: Sequence[str] = MASTER_SHEETS) -> DataFrame:
    """Rows below the header of the named sheets, with ``sheet_priority`` = position in ``sheets``."""
    names = list(sheets)
    return cells.where(F.col("sheet").isin(names) & (F.col("row_no") > 1)).select(
        "path",
        "sheet",
        F.array_position(F.array(*[F.lit(n) for n in names]), F.col("sheet")).cast("int").alias("sheet_priority"),
        "row_no",
        "cells",
    )


def coerce_master_cells(named: DataFrame) -> DataFrame:
    """Stock master fields by position: label, part number and supplier as text, quantity truncated.

    A number such as 12345678 keeps its text form ('12345678'); a quantity is a
    number or boolean truncated toward zero, or text holding an integer.
    """
    return named.select(
        "path",
        "sheet",
        "sheet_priority",
        "row_no",
        cell_text(cell_at("cells", 1)).alias("custom_label"),
        cell_text(cell_at("cells", 2)).alias("part_number"),
        cell_text(cell_at("cells", 3)).alias("supplier"),
        cell_at("cells", 4).alias("_qty_cell"),
        truncated_integer(cell_at("cells", 4)).alias("quantity"),
    )


def complete_master_rows(coerced: DataFrame) -> DataFrame:
    """Rows with part number, supplier and quantity cells present (a label may be blank)."""
    return coerced.where(
        F.col("part_number").isNotNull() & F.col("supplier").isNotNull() & F.col("_qty_cell").isNotNull()
    )


def dedupe_stock_master(rows: DataFrame) -> DataFrame:
    """First row per (workbook, part number, supplier): earlier sheet first, then lower row.

    ``rows`` are complete master rows with a valid quantity.
    """
    first = F.min(F.struct("sheet_priority", "row_no", "sheet", "custom_label", "quantity")).alias("_first")
    return rows.groupBy("path", "part_number", "supplier").agg(first).select(
        "path",
        "part_number",
        "supplier",
        "_first.sheet",
        "_first.row_no",
        "_first.custom_label",
        "_first.quantity",
    )


def load_stock_master(cells: DataFrame, sheets: Sequence[str] = MASTER_SHEETS, keep: Sequence[str] = ()) -> DataFrame:
    """Stock master workbooks -> history rows (before ids are given).

    Incomplete rows and rows whose quantity is not a number are dropped; one
    row per workbook, part number and supplier is kept; labels are normalised;
    the load date is the workbook's ``YYYY_MM_DD`` folder.  ``keep`` may name
    ``sheet`` and ``row_no`` to have each row's place too.
    """
    rows = complete_master_rows(coerce_master_cells(scan_named_sheets(cells, sheets)))
    kept = dedupe_stock_master(rows.where(F.col("quantity").isNotNull()))
    return kept.select(
        "path",
        normalize_label("custom_label").alias("custom_label"),
        "part_number",
        "supplier",
        "quantity",
        master_load_date("path").alias("updated_date"),
        *keep,
    )


def scan_store_workbooks(cells: DataFrame, store: str | None = None) -> DataFrame:
    """Rows below the header of every sheet of every catalogue workbook (no lock files).

    With ``store`` set, only that store's ``<store> Database SpeedSheet.xlsx``.
    """
    wanted = is_workbook("path") & (F.col("row_no") > 1)
    if store is not None:
        wanted = wanted & (file_name("path") == STORE_WORKBOOK.format(store=store))
    return cells.where(wanted).select("path", "sheet", "sheet_index", "sheet_count", "row_no", "cells")


def project_by_position(rows: DataFrame) -> DataFrame:
    """The first twelve cells of each catalogue row as text fields named like the listing columns."""
    return rows.select(
        "path",
        "sheet",
        "row_no",
        *[cell_text(cell_at("cells", i + 1)).alias(name) for i, name in enumerate(CATALOG_FIELDS)],
    )


def catalog_rows(rows: DataFrame) -> DataFrame:
    """Typed listing rows from catalogue sheet rows, with derived supplier and store.

    ``item_id`` is a whole number or the text of an integer, else the row is
    dropped; ``current_quantity`` a whole number, ``current_price`` a number,
    else NULL; the other fields are the cells' text.
    """
    item_cell = cell_at("cells", 1)
    qty_cell = cell_at("cells", 4)
    price_cell = cell_at("cells", 6)
    text_fields = {
        name: cell_text(cell_at("cells", i + 1)).alias(name)
        for i, name in enumerate(CATALOG_FIELDS)
        if name not in ("item_id", "current_quantity", "current_price")
    }
    typed = rows.select(
        "path",
        "sheet",
        "sheet_index",
        "row_no",
        F.coalesce(whole_number(item_cell), integer_text(item_cell)).alias("item_id"),
        text_fields["brand"],
        text_fields["custom_label"],
        whole_number(qty_cell).try_cast("int").alias("current_quantity"),
        text_fields["title"],
        F.when(price_cell["kind"] == "number", price_cell["num"]).alias("current_price"),
        *[text_fields[n] for n in CATALOG_FIELDS[6:]],
        store_name("path", "sheet", "sheet_count").alias("ebay_store"),
    )
    return typed.where(F.col("item_id").isNotNull()).withColumn(
        "supplier", derive_supplier("prefix", "uk_own")
    )


def dedupe_listings(rows: DataFrame) -> DataFrame:
    """First catalogue row per (item_id, label as given, store) by (path, sheet_index, row_no)."""
    keep = [c for c in LISTINGS.fieldNames() if c not in ("item_id", "custom_label", "ebay_store")]
    first = F.min(F.struct("path", "sheet_index", "row_no", "sheet", *keep)).alias("_first")
    return rows.groupBy("item_id", "custom_label", "ebay_store").agg(first).select(
        "item_id", "custom_label", "ebay_store", "_first.*"
    )


def load_store_catalog(cells: DataFrame, store: str | None = None) -> DataFrame:
    """Catalogue workbooks -> listing rows: typed, deduplicated, labels normalised."""
    deduped = dedupe_listings(catalog_rows(scan_store_workbooks(cells, store)))
    return deduped.withColumn("custom_label", normalize_label("custom_label")).select(*LISTINGS.fieldNames())


def refresh_listings(listings: DataFrame, cells: DataFrame) -> DataFrame:
    """The listings after every item in the catalogue workbooks has taken its newest row's values.

    The newest row of an item has the greatest path, then the lowest sheet and
    row.  All values are taken over, missing ones included; items not listed yet
    are added, and listings that no workbook names stay as they are.
    """
    values = [c for c in LISTINGS.fieldNames() if c != "item_id"]
    rows = catalog_rows(scan_store_workbooks(cells)).withColumn("custom_label", normalize_label("custom_label"))
    newest = rows.groupBy("item_id").agg(
        F.max_by(F.struct(*values), F.struct("path", -F.col("sheet_index"), -F.col("row_no"))).alias("_new")
    )
    merged = listings.withColumn("_old", F.struct(*values)).select("item_id", "_old").join(newest, "item_id", "full")
    return merged.select("item_id", F.coalesce("_new", "_old").alias("_row")).select("item_id", "_row.*").select(*LISTINGS.fieldNames())


def derive_store_names(cells: DataFrame) -> DataFrame:
    """Store name of every sheet of every catalogue workbook."""
    return (
        cells.where(is_workbook("path"))
        .select("path", "sheet", "sheet_count")
        .distinct()
        .select("path", "sheet", store_name("path", "sheet", "sheet_count").alias("ebay_store"))
    )


def catalog_key_conflicts(loaded: DataFrame, listings: DataFrame) -> DataFrame:
    """item_ids of a catalogue load that repeat within it or already exist in the listings.

    One row per (item_id, reason), reason 'repeated' or 'exists'.
    """
    repeated = (
        loaded.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select("item_id", F.lit("repeated").alias("reason"))
    )
    existing = (
        loaded.select("item_id").distinct().join(listings.select("item_id"), "item_id", "left_semi")
        .select("item_id", F.lit("exists").alias("reason"))
    )
    return repeated.unionByName(existing)


def rows_without_conflicts(loaded: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Loaded listing rows whose item_id has no conflict: the ones safe to append."""
    return loaded.join(conflicts.select("item_id").distinct(), "item_id", "left_anti").select(*LISTINGS.fieldNames())


# Reference SQL (DuckDB dialect, tables as views) for the loaders above.

_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _norm_sql(col: str) -> str:
    return f"regexp_replace(upper({col}), '^{_WS}+|{_WS}+$', '', 'g')"


_MASTER_CTE = """
named AS (
  SELECT path, sheet, CASE sheet WHEN 'Direct' THEN 1 ELSE 2 END AS sheet_priority, row_no, cells
  FROM master_cells WHERE sheet IN ('Direct', 'FPS') AND row_no > 1),
coerced AS (
  SELECT path, sheet, sheet_priority, row_no,
         cells[1].text AS custom_label, cells[2].text AS part_number, cells[3].text AS supplier, cells[4] AS q,
         CASE WHEN cells[4].kind IN ('number', 'bool') AND NOT isnan(cells[4].num)
                   THEN TRY_CAST(trunc(cells[4].num) AS INTEGER)
              WHEN cells[4].kind = 'text' AND regexp_full_match(trim(cells[4].text), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(cells[4].text) AS INTEGER) END AS quantity
  FROM named),
complete AS (SELECT * FROM coerced WHERE part_number IS NOT NULL AND supplier IS NOT NULL AND q IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, part_number, supplier ORDER BY sheet_priority, row_no) AS pos
  FROM complete WHERE quantity IS NOT NULL)
"""

SCAN_NAMED_SHEETS_SQL = "WITH " + _MASTER_CTE + " SELECT path, sheet, sheet_priority, row_no, cells FROM named"
COERCE_TYPES_SQL = "WITH " + _MASTER_CTE + " SELECT path, sheet, row_no, part_number, quantity FROM coerced"
DROP_INCOMPLETE_ROWS_SQL = "WITH " + _MASTER_CTE + " SELECT path, sheet, row_no FROM complete"
DEDUPE_STOCK_MASTER_SQL = (
    "WITH " + _MASTER_CTE + " SELECT path, part_number, supplier, sheet, row_no, quantity FROM ranked WHERE pos = 1"
)
LOAD_STOCK_MASTER_SQL = (
    "WITH "
    + _MASTER_CTE
    + f""" SELECT path, {_norm_sql('custom_label')} AS custom_label, part_number, supplier, quantity,
       regexp_extract(path, '(^|/)([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})/', 2) || '-'
       || regexp_extract(path, '(^|/)([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})/', 3) || '-'
       || regexp_extract(path, '(^|/)([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})/', 4) AS updated_date
FROM ranked WHERE pos = 1"""
)

_STEM = "split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.xlsx$', ''), ' ', 1)"

_CATALOG_CTE = f"""
wb AS (
  SELECT path, sheet, sheet_index, sheet_count, row_no, cells FROM catalog_cells
  WHERE ends_with(regexp_extract(path, '[^/]*$'), '.xlsx')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~$') AND row_no > 1),
typed AS (
  SELECT path, sheet, sheet_index, row_no,
    coalesce(
      CASE WHEN cells[1].kind = 'number' AND cells[1].num = floor(cells[1].num) THEN TRY_CAST(cells[1].num AS BIGINT) END,
      CASE WHEN cells[1].kind = 'text' AND regexp_full_match(trim(cells[1].text), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(cells[1].text) AS BIGINT) END) AS item_id,
    cells[2].text AS brand, cells[3].text AS custom_label,
    CASE WHEN cells[4].kind = 'number' AND cells[4].num = floor(cells[4].num)
         THEN TRY_CAST(cells[4].num AS INTEGER) END AS current_quantity,
    cells[5].text AS title,
    CASE WHEN cells[6].kind = 'number' THEN cells[6].num END AS current_price,
    cells[7].text AS prefix, cells[8].text AS uk_own, cells[9].text AS fps_wds_dir,
    cells[10].text AS payment_profile_name, cells[11].text AS shipping_profile_name,
    cells[12].text AS return_profile_name,
    CASE WHEN sheet_count > 1 THEN {_STEM} || '_' || sheet ELSE {_STEM} END AS ebay_store
  FROM wb),
valid AS (
  SELECT *, CASE WHEN uk_own = 'OWN' OR prefix IS NULL OR prefix = '' THEN 'OWN'
                 ELSE regexp_extract(prefix, '[^-]*$') END AS supplier
  FROM typed WHERE item_id IS NOT NULL),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, custom_label, ebay_store
                               ORDER BY path, sheet_index, row_no) AS pos FROM valid)
"""

SCAN_STORE_WORKBOOKS_SQL = "WITH " + _CATALOG_CTE + " SELECT path, sheet, sheet_index, sheet_count, row_no, cells FROM wb"
PROJECT_BY_POSITION_SQL = (
    "WITH " + _CATALOG_CTE + " SELECT path, sheet, row_no, "
    + ", ".join(f"cells[{i + 1}].text AS {n}" for i, n in enumerate(CATALOG_FIELDS))
    + " FROM wb"
)
DEDUPE_LISTINGS_SQL = (
    "WITH " + _CATALOG_CTE + " SELECT item_id, custom_label, ebay_store, path, sheet, row_no FROM firsts WHERE pos = 1"
)
LOAD_STORE_CATALOG_SQL = (
    "WITH "
    + _CATALOG_CTE
    + f""" SELECT item_id, brand, {_norm_sql('custom_label')} AS custom_label, current_quantity, title, current_price,
       prefix, uk_own, fps_wds_dir, payment_profile_name, shipping_profile_name, return_profile_name,
       supplier, ebay_store
FROM firsts WHERE pos = 1"""
)
DERIVE_STORE_NAME_SQL = f"""
SELECT DISTINCT path, sheet, CASE WHEN sheet_count > 1 THEN {_STEM} || '_' || sheet ELSE {_STEM} END AS ebay_store
FROM catalog_cells
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.xlsx') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~$')
"""
DERIVE_SUPPLIER_SQL = """
SELECT item_id, CASE WHEN uk_own = 'OWN' OR prefix IS NULL OR prefix = '' THEN 'OWN'
                     ELSE regexp_extract(prefix, '[^-]*$') END AS derived_supplier
FROM listings
"""
NORMALIZE_LABEL_SQL = f"SELECT item_id, {_norm_sql('custom_label')} AS custom_label FROM listings"

CATALOG_KEY_CONFLICTS_SQL = f"""
WITH loaded AS ({LOAD_STORE_CATALOG_SQL})
SELECT item_id, 'repeated' AS reason FROM loaded GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT item_id, 'exists' FROM loaded WHERE item_id IN (SELECT item_id FROM listings)
"""

REFRESH_LISTINGS_SQL = (
    "WITH rows AS (SELECT item_id, "
    + ", ".join(c for c in LISTINGS.fieldNames() if c not in ("item_id", "custom_label"))
    + f", {_norm_sql('custom_label')} AS custom_label, "
    "row_number() OVER (PARTITION BY item_id ORDER BY path DESC, sheet_index, row_no) AS pos FROM catalogue), "
    "newest AS (SELECT * FROM rows WHERE pos = 1) SELECT " + ", ".join(LISTINGS.fieldNames()) + " FROM newest UNION ALL SELECT "
    + ", ".join(LISTINGS.fieldNames()) + " FROM listings WHERE item_id NOT IN (SELECT item_id FROM newest)"
)
