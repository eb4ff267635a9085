"""The stock history with its dates, labels and repeats put right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksync.functions.labels import normalize_label
from stocksync.operators.loaders import _norm_sql
from stocksync.plans.series import HOT_ROWS, hot_series, mark_hot, series_key, with_blocks
from stocksync.session import new_run_dir

PART = ["supplier", "part_number"]
SAME_DAY = ["supplier", "custom_label", "updated_date"]
_BLOCK = ["_series", "_block"]


def padded_date(col: str) -> Column:
    """'2024-7-3' as '2024-07-03'; text that is no calendar date in either form stays."""
    parts = [F.regexp_extract(col, r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", n) for n in (1, 2, 3)]
    padded = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    return F.when(F.try_to_date(padded, "yyyy-MM-dd").isNotNull(), padded).otherwise(F.col(col))


def _in_id_blocks(rows: DataFrame, keys: list[str], value: Column, hot_rows: int, counted: list[str]) -> DataFrame:
    """``rows`` with their ``keys`` as one column ``_series``, and large groups cut into ranges of ids.

    Groups are cut where the ``counted`` keys, some or all of ``keys``, have
    ``hot_rows`` rows or more.  ``_before`` is the last ``value`` (not NULL) of the
    group's earlier blocks, ``_first`` the first of the whole group; both are
    NULL for groups left whole.
    """
    marked = mark_hot(rows, counted, hot_series(rows, counted, hot_rows))
    # Only the struct is shuffled, not the keys beside it.
    marked = marked.withColumn("_series", series_key(keys)).drop(*keys)
    rows = with_blocks(marked, {"_block": F.floor(F.col("id") / F.lit(hot_rows))})
    found_at = F.when(value.isNotNull(), F.col("id"))
    in_order = Window.partitionBy("_series").orderBy("_block")
    carried = (
        rows.where("_hot").groupBy(*_BLOCK)
        .agg(F.max_by(value, found_at).alias("_newest"), F.min_by(value, found_at).alias("_oldest"))
        .select(
            *_BLOCK,
            F.last("_newest", True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.first("_oldest", True)
            .over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first"),
        )
    )
    return rows.join(carried, _BLOCK, "left")


def repaired_history(stock: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every row as it should be, with ``old`` and ``repeated`` (whether it is to go).

    ``old`` has the label and date that the row had, and is NULL where both stay.
    Dates are padded and labels normalised.  A missing label is taken from the
    same supplier's part: from its last earlier row that had one, else from its
    first later one.  A row is repeated if the one before it in its series, by
    date and id, says the same; such rows share a date, so each day of a series
    is looked at by itself.
    """
    by_id = Window.partitionBy(*_BLOCK).orderBy("id")
    so_far = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    # Old values are kept only where they differ, so that few of them are shuffled and written.
    label, date = F.nullif(normalize_label("custom_label"), F.lit("")), padded_date("updated_date")
    was = F.struct("custom_label", "updated_date")
    stays = label.eqNullSafe(F.col("custom_label")) & date.eqNullSafe(F.col("updated_date"))
    clean = stock.withColumns({"custom_label": label, "updated_date": date, "old": F.when(~stays, was)})

    parts = _in_id_blocks(clean, PART, F.col("custom_label"), hot_rows, counted=PART)
    own_first = F.min_by("custom_label", F.when(F.col("custom_label").isNotNull(), F.col("id"))).over(whole)
    known = F.coalesce(F.last("custom_label", True).over(so_far), "_before", "_first", own_first)
    is_part = F.col("_series.supplier").isNotNull() & F.col("_series.part_number").isNotNull()
    labelled = parts.select("*", "_series.*", F.when(is_part, known).otherwise(F.col("custom_label")).alias("_known"))
    filled = F.when(~F.col("_known").eqNullSafe(F.col("custom_label")), was)
    labelled = labelled.withColumns({"old": F.coalesce("old", filled), "custom_label": F.col("_known")})
    labelled = labelled.select(*stock.columns, "old")

    # Read three times below, so written once.
    folder = new_run_dir(stock.sparkSession, "labelled-history")
    labelled.write.parquet(folder)
    labelled = stock.sparkSession.read.schema(labelled.schema).parquet(folder)

    says = F.struct("part_number", "quantity")
    # Days are counted by supplier: there are far fewer of them than days of series.
    days = _in_id_blocks(labelled, SAME_DAY, says, hot_rows, counted=["supplier", "updated_date"])
    before = F.coalesce(F.lag(says).over(by_id), "_before")
    repeated = before.isNotNull() & before.eqNullSafe(says)
    return days.select("*", "_series.*", repeated.alias("repeated")).select(*stock.columns, "old", "repeated")


def repair_report(repaired: DataFrame) -> DataFrame:
    """The rows that were changed or removed: their old values, ``removed``, and the new label and date."""
    was = {c: F.when(F.col("old").isNull(), F.col(c)).otherwise(F.col(f"old.{c}")) for c in ("custom_label", "updated_date")}
    return repaired.where(F.col("old").isNotNull() | F.col("repeated")).select(
        *[was.get(c, F.col(c)).alias(c) for c in repaired.columns if c not in ("old", "repeated")],
        F.col("repeated").alias("removed"), F.col("custom_label").alias("new_label"), F.col("updated_date").alias("new_date"),
    )


# Reference SQL (DuckDB dialect): the rows that stay.
REPAIRED_HISTORY_SQL = f"""
WITH clean AS (
  SELECT id, nullif({_norm_sql('custom_label')}, '') AS label, part_number, supplier, quantity,
         CASE WHEN regexp_full_match(updated_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN coalesce(strftime(try_strptime(updated_date, '%Y-%m-%d'), '%Y-%m-%d'), updated_date)
              ELSE updated_date END AS updated_date
  FROM supplier_stock),
labelled AS (
  SELECT id, CASE WHEN supplier IS NULL OR part_number IS NULL THEN label ELSE coalesce(
           last_value(label IGNORE NULLS) OVER (part ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(label IGNORE NULLS) OVER (part ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS custom_label,
         part_number, supplier, quantity, updated_date
  FROM clean WINDOW part AS (PARTITION BY supplier, part_number ORDER BY id))
SELECT * FROM labelled
WINDOW series AS (PARTITION BY supplier, custom_label ORDER BY updated_date NULLS FIRST, id)
QUALIFY row_number() OVER series = 1 OR NOT (
  part_number IS NOT DISTINCT FROM lag(part_number) OVER series AND quantity IS NOT DISTINCT FROM lag(quantity) OVER series
  AND updated_date IS NOT DISTINCT FROM lag(updated_date) OVER series)
"""
