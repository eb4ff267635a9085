"""Supplier feeds: from decoded workbook rows to new stock-history rows.

All feeds of all suppliers run as one plan.  The feed configuration (one row
per supplier) is broadcast; other inputs are joined with shuffles on their
keys, or broadcast by adaptive execution when their measured size is small.
Each refusal is kept as a reject row with a reason, so nothing is lost silently.

Reject reasons: ``bad_path`` (no year/month/day folders), ``unknown_supplier``
(file's supplier not configured), ``bad_stock_cell`` (the supplier's rule
refuses the stock cell), ``unmapped`` (no seller label for the part number).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksync.functions.cells import cell_at, cell_text
from stocksync.functions.labels import normalize_label
from stocksync.functions.listing import OWN_BRAND
from stocksync.functions.paths import decode_object_key, feed_date_from_path, supplier_from_path
from stocksync.functions.rules import apply_rules, written_rules
from stocksync.functions.time import wall_clock_text
from stocksync.session import ensure_checkpoint_dir
from stocksync.sources.appends import number_rows

# Stock levels given by an own-brand out-of-stock list.
OUT_OF_STOCK_LEVEL = 0
NOT_LISTED_LEVEL = 20
# Out-of-stock lists are marked in groups of as many as a BIGINT has bits.
LISTS_PER_GROUP = 64

INGEST_COLUMNS = ["path", "row_no", "custom_label", "part_number", "supplier", "quantity", "updated_date"]
REJECT_COLUMNS = ["path", "row_no", "part_number", "reason"]


def feed_path_fields(cells: DataFrame) -> DataFrame:
    """One row per feed file: path, supplier (file name up to '_') and feed date."""
    # The fields are computed from an aggregated value, not from the grouping
    # key: a filter on them then stays above the aggregation (once per file)
    # instead of being pushed down, and copied across joins, to every row.
    files = cells.groupBy("path").agg(F.any_value("path").alias("_file"))
    return files.select(
        "path", supplier_from_path("_file").alias("supplier"), feed_date_from_path("_file").alias("feed_date")
    )


def dated_files(cells: DataFrame) -> DataFrame:
    """Feed files with a valid feed date: path and ``updated_date``.

    Path fields are computed once per file, never per sheet row; the per-file
    table is small and is broadcast by adaptive execution once its size is known.
    """
    return (
        feed_path_fields(cells)
        .where(F.col("feed_date").isNotNull())
        .select("path", F.col("feed_date").alias("updated_date"))
    )


def feed_data_rows(cells: DataFrame, config: DataFrame) -> DataFrame:
    """Data rows of configured feeds: the active sheet, rows below the supplier's header row.

    The configuration holds one row per supplier and is broadcast.
    """
    return (
        cells.where(F.col("is_active"))
        .select("path", "row_no", "cells", supplier_from_path("path").alias("supplier"))
        .join(F.broadcast(config), "supplier")
        .where(F.col("row_no") > F.col("header_row_number"))
    )


def scan_feed_workbooks(cells: DataFrame, config: DataFrame) -> DataFrame:
    """Feed data rows with their cells unchanged."""
    return feed_data_rows(cells, config).select("path", "row_no", "cells")


def project_by_config(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each data row's code cell and stock cell at its supplier's 1-based positions."""
    return rows.select(
        *keep,
        "path",
        "row_no",
        "supplier",
        cell_at("cells", "code_column_number").alias("code"),
        cell_at("cells", "stock_column_number").alias("stock"),
        "process_func",
    )


def apply_supplier_rules(rows: DataFrame, custom_rules: dict | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stock level by each supplier's configured rule, all rule suppliers in one pass.

    Returns path, row_no, supplier, part_number (the code cell's text),
    quantity and ``rejected`` (plus the ``keep`` columns of ``rows``); rows of
    list suppliers (no rule) are left out.
    """
    projected = project_by_config(rows.where(F.col("process_func").isNotNull()), keep)
    result = apply_rules(F.col("process_func"), "stock", custom_rules)
    return projected.select(
        *keep,
        "path",
        "row_no",
        "supplier",
        cell_text(F.col("code")).alias("part_number"),
        result.quantity.alias("quantity"),
        result.rejected.alias("rejected"),
    )


def rule_quantities(rows: DataFrame, rule: str, custom_rules: dict | None = None) -> DataFrame:
    """path, row_no, quantity for the feeds whose rule is ``rule``; rejected rows left out."""
    return (
        apply_supplier_rules(rows.where(F.col("process_func") == rule), custom_rules)
        .where(~F.col("rejected"))
        .select("path", "row_no", "quantity")
    )


def drop_blank_codes(rows: DataFrame, own_code: str = OWN_BRAND, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable codes of out-of-stock lists: not blank, not '', not the number 0, not false.

    ``keep`` names extra columns of ``rows`` to carry along.
    """
    code = cell_at("cells", "code_column_number")
    unusable = (
        code.isNull()
        | ((code["kind"] == "text") & (code["text"] == ""))
        | (code["kind"].isin("number", "bool") & (code["num"] == 0))
    )
    return (
        rows.where(F.col("supplier") == own_code)
        .withColumn("_code", code)
        .where(~F.coalesce(unusable, F.lit(False)))
        .select("path", "row_no", F.col("_code.text").alias("code"), *keep)
    )


def distinct_labels(listings: DataFrame) -> DataFrame:
    """Distinct seller labels of the catalogue, exact text (NULL gives one row)."""
    return listings.select("custom_label").distinct()


def part_label_mapping(stock: DataFrame) -> DataFrame:
    """One seller label per part number: the label whose first appearance (lowest id) is latest.

    Suppliers are ignored and a NULL label counts as a value (such parts are
    later dropped).  Two map-side-combined aggregations, so a part with
    millions of rows costs no more than a small one.
    """
    return latest_labels(first_appearances(stock))


def first_appearances(stock: DataFrame) -> DataFrame:
    """part_number, custom_label and ``first_id``: the lowest id at which the part came with that label."""
    return (
        stock.where(F.col("part_number").isNotNull())
        .groupBy("part_number", "custom_label")
        .agg(F.min("id").alias("first_id"))
    )


def latest_labels(pairs: DataFrame) -> DataFrame:
    """The part mapping, from :func:`first_appearances`."""
    return pairs.groupBy("part_number").agg(
        F.max_by(F.struct("custom_label"), "first_id")["custom_label"].alias("custom_label")
    )


def supplier_rule_audit(rows: DataFrame, custom_rules: dict | None = None) -> DataFrame:
    """Per feed file of a rule supplier: rows, rejects and the spread of the quantities produced.

    ``rows`` are feed data rows (:func:`feed_data_rows`).  Returns path,
    supplier, process_func, data_rows, rejected, reject_share, and over the
    accepted rows: zero_quantities, min/avg/max quantity.  A sudden rise in
    rejects or zeros for one file usually means the supplier changed its
    layout.  One aggregation per file, combined map-side.
    """
    ruled = apply_supplier_rules(rows, custom_rules, keep=("process_func",))
    accepted = ~F.col("rejected")
    quantity = F.when(accepted, F.col("quantity"))
    return (
        ruled.groupBy("path", "supplier", "process_func")
        .agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejected"),
            F.count(F.when(accepted & (F.col("quantity") == 0), F.lit(1))).alias("zero_quantities"),
            F.min(quantity).alias("min_quantity"),
            F.avg(quantity).alias("avg_quantity"),
            F.max(quantity).alias("max_quantity"),
        )
        .withColumn("reject_share", F.col("rejected") / F.col("data_rows"))
    )


def label_drift(stock: DataFrame) -> DataFrame:
    """Part numbers that carry more than one seller label in the history.

    One row per (part_number, label) of such parts, a missing label included
    where the part once came without one: the label's first appearance (lowest id) with its date, and how many
    labels the part has.  ``current`` marks the label the mapping now
    chooses (the one whose first appearance is latest).  Aggregations only.
    """
    pairs = (
        stock.where(F.col("part_number").isNotNull())
        .groupBy("part_number", "custom_label")
        .agg(F.min_by(F.struct("id", "updated_date"), "id").alias("_first"))
    )
    parts = pairs.groupBy("part_number").agg(
        F.count("custom_label").alias("labels"), F.max("_first.id").alias("_latest_first")
    )
    return (
        pairs.join(parts.where(F.col("labels") > 1), "part_number")
        .select(
            "part_number",
            "custom_label",
            F.col("_first.id").alias("first_id"),
            F.col("_first.updated_date").alias("first_date"),
            "labels",
            (F.col("_first.id") == F.col("_latest_first")).alias("current"),
        )
    )


def mark_out_of_stock(codes: DataFrame, listings: DataFrame) -> DataFrame:
    """For each out-of-stock list, every catalogue label: 0 if listed, 20 if not.

    ``codes`` holds (path, code) of usable codes, plus any per-list columns
    (such as ``updated_date``) to carry along; a list's codes are normalised
    before matching, labels are compared as stored.  Codes naming no label
    give nothing, and a list without usable codes gives no rows.
    """
    ensure_checkpoint_dir(codes.sparkSession)
    return mark_labels(codes.checkpoint(), catalogue_parts(listings))


def catalogue_parts(listings: DataFrame) -> DataFrame:
    """The catalogue's labels as own-brand part numbers, which equal them."""
    labels = distinct_labels(listings).where(F.col("custom_label").isNotNull())
    return labels.withColumnRenamed("custom_label", "part_number")


def mark_labels(codes: DataFrame, parts: DataFrame) -> DataFrame:
    """:func:`mark_out_of_stock` for distinct ``parts``, whose other columns are carried along.

    The answer pairs every list with every label, so its size is lists x
    labels by definition.  Lists are numbered and taken 64 at a time: a label
    has one BIGINT per group of lists, with a bit for each list naming it.
    Only those are joined, and the pairs are unfolded afterwards.  The codes are
    read several times, so callers checkpoint them.
    """
    extra = [c for c in codes.columns if c not in ("path", "row_no", "code")]
    lists = number_rows(codes.select("path", *extra).distinct(), "_n", 0).select(
        "path", *extra,
        F.floor(F.col("_n") / LISTS_PER_GROUP).alias("_group"),
        (F.col("_n") % LISTS_PER_GROUP).cast("int").alias("_bit"),
    )
    listed = (
        codes.select("path", normalize_label("code").alias("part_number"))
        .join(lists.select("path", "_group", "_bit"), "path")
        .groupBy("part_number", "_group")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_listed"))
    )
    groups = lists.groupBy("_group").agg(F.collect_list(F.struct("_bit", "path", *extra)).alias("_lists"))
    paired = (
        parts.crossJoin(groups).join(listed, ["part_number", "_group"], "left")
        .select(*parts.columns, "_listed", F.inline("_lists"))
    )
    is_listed = F.getbit(F.coalesce("_listed", F.lit(0).cast("bigint")), F.col("_bit")) == 1
    quantity = F.when(is_listed, F.lit(OUT_OF_STOCK_LEVEL)).otherwise(F.lit(NOT_LISTED_LEVEL))
    return paired.select("path", *parts.columns, quantity.alias("quantity"), *extra)


class IngestResult(NamedTuple):
    rows: DataFrame  # new history rows, INGEST_COLUMNS
    rejects: DataFrame  # REJECT_COLUMNS
    summary: DataFrame  # path, supplier, updated_date, number_of_items
    # Every feed row with its mapped label (NULL when unmapped) and whether its
    # rule refused it: rows, their rejects and the summary all derive from it, so
    # a caller that writes several outputs can persist it once.
    candidates: DataFrame


def ingest_feeds(
    cells: DataFrame,
    config: DataFrame,
    stock: DataFrame,
    listings: DataFrame,
    custom_rules: dict | None = None,
    own_code: str = OWN_BRAND,
    mapping: DataFrame | None = None,
    candidates_dir: str | None = None,
) -> IngestResult:
    """Turn feed workbooks into new stock-history rows, labelled through the part mapping.

    Files need ``year=/month=/day=`` folders and a configured supplier.  Rule
    suppliers give one candidate per data row; the own-brand supplier's
    out-of-stock lists give one candidate per catalogue label.  Candidates
    take their label from :func:`part_label_mapping` by exact part number;
    own-brand ones before they are paired with the lists, as the label doesn't
    depend on the list.  Codes are not deduplicated, trimmed or case-folded.

    ``mapping`` may be given precomputed (:func:`part_label_mapping` of
    ``stock``); ingested rows never change it, because each carries a
    (part number, label) pair the mapping already holds with a lower id.

    With ``candidates_dir`` every feed row is ruled and labelled once, and written
    there; rows, rejects and summary are then read from it.
    ``custom_rules`` are by default those that the configuration writes out.
    """
    custom_rules = written_rules(config) if custom_rules is None else custom_rules
    files = feed_path_fields(cells)
    known = config.select("supplier", F.lit(True).alias("_known"))
    files = files.join(F.broadcast(known), "supplier", "left")
    usable = F.col("feed_date").isNotNull() & F.col("_known").isNotNull()
    bad_files = files.where(~usable).select(
        "path", F.lit(None).cast("int").alias("row_no"), F.lit(None).cast("string").alias("part_number"),
        F.when(F.col("feed_date").isNull(), "bad_path").otherwise("unknown_supplier").alias("reason"),
    )

    rows = feed_data_rows(cells, config).join(dated_files(cells), "path")
    mapping = part_label_mapping(stock) if mapping is None else mapping

    ruled = apply_supplier_rules(rows, custom_rules, keep=("updated_date",)).join(mapping, "part_number", "left")
    own_parts = catalogue_parts(listings).join(mapping, "part_number", "left")
    ensure_checkpoint_dir(cells.sparkSession)
    codes = drop_blank_codes(rows, own_code, keep=("updated_date",)).checkpoint()
    own = mark_labels(codes, own_parts).select(
        "*", F.lit(None).cast("int").alias("row_no"), F.lit(own_code).alias("supplier"), F.lit(False).alias("rejected")
    )
    candidates = ruled.unionByName(own)
    if candidates_dir is not None:
        candidates.write.parquet(candidates_dir)
        candidates = cells.sparkSession.read.schema(candidates.schema).parquet(candidates_dir)

    mapped = ~F.col("rejected") & F.col("custom_label").isNotNull()
    accepted = candidates.where(mapped).select(*INGEST_COLUMNS)
    bad_rows = candidates.where(F.col("rejected") | F.col("custom_label").isNull()).select(
        "path", "row_no", "part_number", F.when(F.col("rejected"), "bad_stock_cell").otherwise("unmapped").alias("reason")
    )

    # Every out-of-stock list yields the same number of rows, so its pairs need no counting.
    own_counts = codes.select("path").distinct().crossJoin(own_parts.agg(F.count("custom_label").alias("_n")))
    counts = (
        candidates.where(mapped & F.col("row_no").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
        .unionByName(own_counts).groupBy("path").agg(F.sum("_n").alias("_n"))
    )
    summary = files.where(usable).join(counts, "path", "left").select(
        "path",
        "supplier",
        F.col("feed_date").alias("updated_date"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("number_of_items"),
    )
    return IngestResult(accepted, bad_files.unionByName(bad_rows), summary, candidates)


def feed_freshness(cells: DataFrame) -> DataFrame:
    """Per supplier: latest feed date, days behind the newest feed of any supplier, median gap.

    Built on the per-file table (:func:`feed_path_fields`, files with a valid
    feed date), so the window over a supplier's feed dates handles one row
    per feed date, not per sheet row.  ``median_gap_days`` is NULL for a
    supplier with a single feed date.
    """
    dates = (
        feed_path_fields(cells)
        .where(F.col("feed_date").isNotNull())
        .select("supplier", F.col("feed_date").try_cast("date").alias("_d"))
        .where(F.col("_d").isNotNull())
        .distinct()
    )
    gaps = dates.withColumn(
        "_gap", F.datediff("_d", F.lag("_d").over(Window.partitionBy("supplier").orderBy("_d")))
    )
    per_supplier = gaps.groupBy("supplier").agg(
        F.max("_d").alias("_last"),
        F.count(F.lit(1)).alias("feed_dates"),
        F.median("_gap").alias("median_gap_days"),
    )
    # One value: the newest feed date of any supplier.
    newest = per_supplier.agg(F.max("_last")).first()[0]
    return per_supplier.select(
        "supplier",
        F.date_format("_last", "yyyy-MM-dd").alias("last_feed_date"),
        F.datediff(F.lit(newest), F.col("_last")).alias("days_behind"),
        "feed_dates",
        "median_gap_days",
    )


def route_feed_events(events: DataFrame) -> DataFrame:
    """Upload notifications -> the distinct feed files to ingest, with supplier and feed date.

    Keys are decoded ('+' is a space, then %XX), and only ``stock_feed/...xlsx``
    keys are kept.  ``deliveries`` counts repeated notifications.
    """
    decoded = events.select("bucket", decode_object_key("object_key").alias("object_key"), "event_time")
    feeds = decoded.where(F.col("object_key").startswith("stock_feed/") & F.col("object_key").endswith(".xlsx"))
    grouped = feeds.groupBy("bucket", "object_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("event_time").alias("first_event_time"),
    )
    return grouped.select(
        "bucket",
        "object_key",
        supplier_from_path("object_key").alias("supplier"),
        feed_date_from_path("object_key").alias("feed_date"),
        "deliveries",
        "first_event_time",
    )


def stamp_events(events: DataFrame) -> DataFrame:
    """One row per notification id with its time as London wall-clock text."""
    return events.groupBy("event_id").agg(F.min("event_time").alias("_t")).select(
        "event_id", wall_clock_text("_t").alias("london_time")
    )


# Reference SQL (DuckDB dialect, tables as views) for the operators above.
# Shared building blocks first; each query constant is complete SQL.

_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NORM_CODE = f"regexp_replace(upper(code), '^{_WS}+|{_WS}+$', '', 'g')"

FEED_FILES_CTE = """
feed_files AS (
  SELECT path, supplier,
         CASE WHEN y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
              THEN lpad(y, CAST(greatest(4, length(y)) AS INTEGER), '0') || '-' || lpad(m, CAST(greatest(2, length(m)) AS INTEGER), '0')
                   || '-' || lpad(d, CAST(greatest(2, length(d)) AS INTEGER), '0') END AS feed_date
  FROM (SELECT path,
               split_part(regexp_extract(path, '[^/]*$'), '_', 1) AS supplier,
               nullif(regexp_extract(dir, '(^|/)year=([0-9]+)(/|$)', 2), '') AS y,
               nullif(regexp_extract(dir, '(^|/)month=([0-9]+)(/|$)', 2), '') AS m,
               nullif(regexp_extract(dir, '(^|/)day=([0-9]+)(/|$)', 2), '') AS d
        FROM (SELECT DISTINCT path, regexp_replace(path, '/[^/]*$', '') AS dir FROM feed_cells)))
"""

FEED_DATA_CTE = FEED_FILES_CTE + """,
feed_data AS (
  SELECT c.path, c.row_no, c.cells, f.supplier, f.code_column_number, f.stock_column_number,
         f.header_row_number, f.process_func, ff.feed_date
  FROM feed_cells c
  JOIN feed_files ff ON ff.path = c.path
  JOIN feed_config f ON f.supplier = ff.supplier
  WHERE c.is_active AND c.row_no > f.header_row_number)
"""

_RULED_PART = """,
cells_at AS (
  SELECT path, row_no, supplier, process_func, feed_date,
         cells[code_column_number] AS code, cells[stock_column_number] AS s
  FROM feed_data WHERE process_func IS NOT NULL),
ruled AS (
  SELECT path, row_no, supplier, feed_date, code.text AS part_number, process_func,
    CASE process_func
      WHEN 'get_value_if_less_than_10_else_0' THEN
        CASE WHEN s.kind IN ('number', 'bool') AND NOT isnan(s.num) AND s.num > 0
             THEN CAST(round(least(s.num, 10.0)) AS INTEGER) ELSE 0 END
      WHEN 'set_value_to_10_if_product_in_list' THEN 10
      WHEN 'set_value_to_10_if_labelled_in_stock' THEN
        CASE WHEN s.kind = 'text' AND lower(s.text) = 'in stock' THEN 10 ELSE 0 END
      WHEN 'set_value_to_10_if_labelled_yes' THEN
        CASE WHEN contains(lower(s.text), 'y') THEN 10 ELSE 0 END
      WHEN 'return_value' THEN
        CASE WHEN s.kind IN ('number', 'bool') THEN TRY_CAST(round(s.num) AS INTEGER)
             WHEN s.kind = 'text' AND regexp_full_match(trim(s.text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(s.text) AS DECIMAL(38, 20))) AS INTEGER) END
    END AS quantity,
    CASE process_func
      WHEN 'set_value_to_10_if_labelled_in_stock' THEN s IS NOT NULL AND s.kind <> 'text'
      WHEN 'set_value_to_10_if_labelled_yes' THEN s IS NULL OR s.kind <> 'text'
      WHEN 'return_value' THEN s IS NOT NULL AND (
        CASE WHEN s.kind IN ('number', 'bool') THEN TRY_CAST(round(s.num) AS INTEGER)
             WHEN s.kind = 'text' AND regexp_full_match(trim(s.text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(s.text) AS DECIMAL(38, 20))) AS INTEGER) END) IS NULL
      ELSE false
    END AS rejected
  FROM cells_at)
"""

_OWN_PART = f""",
own_codes AS (
  SELECT path, row_no, c.text AS code FROM (
    SELECT path, row_no, cells[code_column_number] AS c FROM feed_data
    WHERE supplier = 'OWN' AND feed_date IS NOT NULL)
  WHERE c IS NOT NULL AND NOT (c.kind = 'text' AND c.text = '')
        AND NOT (c.kind IN ('number', 'bool') AND c.num = 0)),
own_norm AS (SELECT DISTINCT path, {_NORM_CODE} AS code FROM own_codes),
own_lists AS (SELECT DISTINCT path FROM own_codes),
catalogue_labels AS (SELECT DISTINCT custom_label FROM listings WHERE custom_label IS NOT NULL),
marked AS (
  SELECT l.path, b.custom_label AS part_number,
         CASE WHEN n.code IS NOT NULL THEN 0 ELSE 20 END AS quantity
  FROM own_lists l CROSS JOIN catalogue_labels b
  LEFT JOIN own_norm n ON n.path = l.path AND n.code = b.custom_label)
"""

_RULED_CTE = FEED_DATA_CTE + _RULED_PART
_OWN_CTE = FEED_DATA_CTE + _OWN_PART

PART_LABEL_MAPPING_SQL = """
WITH pairs AS (
  SELECT part_number, custom_label, min(id) AS first_id
  FROM supplier_stock WHERE part_number IS NOT NULL GROUP BY part_number, custom_label)
SELECT part_number, custom_label FROM pairs p
WHERE first_id = (SELECT max(first_id) FROM pairs q WHERE q.part_number = p.part_number)
"""

FEED_PATH_FIELDS_SQL = "WITH " + FEED_FILES_CTE + " SELECT path, supplier, feed_date FROM feed_files"

SCAN_FEED_WORKBOOKS_SQL = "WITH " + FEED_DATA_CTE + " SELECT path, row_no, cells FROM feed_data"

PROJECT_BY_CONFIG_SQL = (
    "WITH " + FEED_DATA_CTE
    + " SELECT path, row_no, supplier, cells[code_column_number] AS code, cells[stock_column_number] AS stock"
    " FROM feed_data"
)


def _rule_sql(rule: str) -> str:
    return "WITH " + _RULED_CTE + f" SELECT path, row_no, quantity FROM ruled WHERE process_func = '{rule}' AND NOT rejected"


QUANTITY_CLAMPED_SQL = _rule_sql("get_value_if_less_than_10_else_0")
QUANTITY_IF_LISTED_SQL = _rule_sql("set_value_to_10_if_product_in_list")
QUANTITY_IF_IN_STOCK_SQL = _rule_sql("set_value_to_10_if_labelled_in_stock")
QUANTITY_IF_YES_SQL = _rule_sql("set_value_to_10_if_labelled_yes")
QUANTITY_PASSTHROUGH_SQL = _rule_sql("return_value")

APPLY_SUPPLIER_RULES_SQL = (
    "WITH " + _RULED_CTE + " SELECT path, row_no, supplier, part_number, quantity FROM ruled WHERE NOT rejected"
)

DROP_BLANK_CODES_SQL = "WITH " + _OWN_CTE + " SELECT path, row_no, code FROM own_codes"

MARK_OUT_OF_STOCK_SQL = "WITH " + _OWN_CTE + " SELECT path, part_number, quantity FROM marked"

_INGEST_CTE = (
    FEED_DATA_CTE
    + _RULED_PART
    + _OWN_PART
    + """,
pairs AS (
  SELECT part_number, custom_label, min(id) AS first_id
  FROM supplier_stock WHERE part_number IS NOT NULL GROUP BY part_number, custom_label),
mapping AS (
  SELECT part_number, custom_label FROM pairs p
  WHERE first_id = (SELECT max(first_id) FROM pairs q WHERE q.part_number = p.part_number)),
candidates AS (
  SELECT path, row_no, part_number, supplier, quantity, feed_date AS updated_date
  FROM ruled WHERE feed_date IS NOT NULL AND NOT rejected
  UNION ALL
  SELECT m.path, CAST(NULL AS INTEGER), m.part_number, 'OWN', m.quantity, f.feed_date
  FROM marked m JOIN feed_files f ON f.path = m.path),
labelled AS (
  SELECT c.*, m.custom_label FROM candidates c LEFT JOIN mapping m ON m.part_number = c.part_number)
"""
)

INGEST_FEEDS_SQL = (
    "WITH " + _INGEST_CTE + " SELECT path, row_no, custom_label, part_number, supplier, quantity, updated_date"
    " FROM labelled WHERE custom_label IS NOT NULL"
)

FEED_REJECTS_SQL = (
    "WITH "
    + _INGEST_CTE
    + """
SELECT path, CAST(NULL AS INTEGER) AS row_no, CAST(NULL AS VARCHAR) AS part_number, 'bad_path' AS reason
FROM feed_files WHERE feed_date IS NULL
UNION ALL
SELECT path, NULL, NULL, 'unknown_supplier' FROM feed_files
WHERE feed_date IS NOT NULL AND supplier NOT IN (SELECT supplier FROM feed_config)
UNION ALL
SELECT path, row_no, part_number, 'bad_stock_cell' FROM ruled WHERE feed_date IS NOT NULL AND rejected
UNION ALL
SELECT path, row_no, part_number, 'unmapped' FROM labelled WHERE custom_label IS NULL
"""
)

FEED_LOAD_SUMMARY_SQL = (
    "WITH "
    + _INGEST_CTE
    + """
SELECT f.path, f.supplier, f.feed_date AS updated_date,
       (SELECT count(*) FROM labelled l WHERE l.path = f.path AND l.custom_label IS NOT NULL) AS number_of_items
FROM feed_files f
WHERE f.feed_date IS NOT NULL AND f.supplier IN (SELECT supplier FROM feed_config)
"""
)

DISTINCT_LABELS_SQL = "SELECT DISTINCT custom_label FROM listings"

ROUTE_FEED_EVENTS_SQL = """
WITH decoded AS (
  SELECT bucket, url_decode(replace(object_key, '+', ' ')) AS object_key, event_time FROM feed_events),
feeds AS (
  SELECT bucket, object_key, count(*) AS deliveries, min(event_time) AS first_event_time
  FROM decoded WHERE starts_with(object_key, 'stock_feed/') AND ends_with(object_key, '.xlsx')
  GROUP BY bucket, object_key),
parts AS (
  SELECT *, split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) AS supplier,
         regexp_replace(object_key, '/[^/]*$', '') AS dir FROM feeds),
fields AS (
  SELECT *, nullif(regexp_extract(dir, '(^|/)year=([0-9]+)(/|$)', 2), '') AS y,
            nullif(regexp_extract(dir, '(^|/)month=([0-9]+)(/|$)', 2), '') AS m,
            nullif(regexp_extract(dir, '(^|/)day=([0-9]+)(/|$)', 2), '') AS d FROM parts)
SELECT bucket, object_key, supplier,
       CASE WHEN y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
            THEN lpad(y, CAST(greatest(4, length(y)) AS INTEGER), '0') || '-' || lpad(m, CAST(greatest(2, length(m)) AS INTEGER), '0')
                 || '-' || lpad(d, CAST(greatest(2, length(d)) AS INTEGER), '0') END AS feed_date,
       deliveries, first_event_time
FROM fields
"""

STAMP_EVENTS_SQL = """
SELECT event_id, strftime(timezone('Europe/London', min(event_time)), '%Y-%m-%dT%H:%M:%S') AS london_time
FROM feed_events GROUP BY event_id
"""

FEED_FRESHNESS_SQL = "WITH " + FEED_FILES_CTE + """,
dates AS (SELECT DISTINCT supplier, TRY_CAST(feed_date AS DATE) AS d FROM feed_files WHERE TRY_CAST(feed_date AS DATE) IS NOT NULL),
gaps AS (SELECT supplier, d, d - lag(d) OVER (PARTITION BY supplier ORDER BY d) AS gap FROM dates),
per_supplier AS (
  SELECT supplier, max(d) AS last_d, count(*) AS feed_dates, median(gap) AS median_gap_days
  FROM gaps GROUP BY supplier)
SELECT supplier, strftime(last_d, '%Y-%m-%d') AS last_feed_date,
       CAST((SELECT max(last_d) FROM per_supplier) - last_d AS INTEGER) AS days_behind,
       feed_dates, CAST(median_gap_days AS DOUBLE) AS median_gap_days
FROM per_supplier
"""

LABEL_DRIFT_SQL = """
WITH pairs AS (
  SELECT part_number, custom_label, min(id) AS first_id
  FROM supplier_stock WHERE part_number IS NOT NULL
  GROUP BY part_number, custom_label),
parts AS (SELECT part_number, count(custom_label) AS labels, max(first_id) AS latest FROM pairs GROUP BY part_number)
SELECT p.part_number, p.custom_label, p.first_id, s.updated_date AS first_date, q.labels, p.first_id = q.latest AS current
FROM pairs p JOIN parts q ON q.part_number = p.part_number JOIN supplier_stock s ON s.id = p.first_id
WHERE q.labels > 1
"""

SUPPLIER_RULE_AUDIT_SQL = "WITH " + FEED_DATA_CTE + _RULED_PART + """
SELECT path, supplier, process_func, count(*) AS data_rows,
       count(CASE WHEN rejected THEN 1 END) AS rejected,
       count(CASE WHEN NOT rejected AND quantity = 0 THEN 1 END) AS zero_quantities,
       min(CASE WHEN NOT rejected THEN quantity END) AS min_quantity,
       avg(CASE WHEN NOT rejected THEN quantity END) AS avg_quantity,
       max(CASE WHEN NOT rejected THEN quantity END) AS max_quantity,
       count(CASE WHEN rejected THEN 1 END) / count(*) AS reject_share
FROM ruled GROUP BY path, supplier, process_func
"""
