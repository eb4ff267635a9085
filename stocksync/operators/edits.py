"""Batch edits of a table: append, update, delete, all or nothing per batch.

Edit items are rows ``(request_id, seq, operation, <key>, <columns>, fields)``;
a batch is one ``request_id`` and batches apply in order of their smallest
``seq``.  ``fields`` names the columns an item supplies: a named column with a
NULL value sets NULL.

Rejection reasons in the batch report, first applicable one: ``unknown_operation``
(not exactly append, update or delete), ``mixed_operations`` (where a batch may
hold only one kind), ``unknown_field`` (an item names a column the table lacks),
``no_key`` (an appended row has none, where keys aren't made), ``repeated_key``
(an appended key repeats in the batch), ``key_exists`` (an appended key is already
in the table at that moment), ``missing_key`` (an updated or deleted key is not).

Everything is set-based.  Validation touches only the edit log and the keys it
names; the table itself is rewritten once, by a join with the final state of
each touched key.  Whether a batch is accepted can depend on earlier batches
(an update of a key appended earlier), so acceptance is found by a fixpoint:
the first pass decides every batch as if all before it were accepted.  Later
passes look again only at batches that share a key with one whose decision has
just changed, so a long chain of batches costs the others nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksync.plans.series import HOT_ROWS, hot_series, mark_hot, with_blocks
from stocksync.schemas import EDITABLE_STOCK_FIELDS, STOCK_FIELDS
from stocksync.session import ensure_checkpoint_dir

OPERATIONS = ("append", "update", "delete")
KEY = "id"


def _unknown_field(columns: list[str]) -> Column:
    """Whether an item names a field that is none of ``columns``."""
    return F.size(F.array_except(F.col("fields"), F.array(*[F.lit(c) for c in columns]))) > 0


def find_missing_keys(stock: DataFrame, edits: DataFrame) -> DataFrame:
    """Update or delete keys that match no row of the table: distinct (request_id, id)."""
    keyed = edits.where(F.col("operation").isin("update", "delete") & F.col(KEY).isNotNull())
    return keyed.select("request_id", KEY).distinct().join(stock.select(KEY), KEY, "left_anti").select("request_id", KEY)


def find_key_conflicts(stock: DataFrame, edits: DataFrame) -> DataFrame:
    """Appended keys that already exist ('exists') or repeat within their batch ('repeated')."""
    appended = edits.where((F.col("operation") == "append") & F.col(KEY).isNotNull())
    exists = (
        appended.select("request_id", KEY).distinct().join(stock.select(KEY), KEY, "left_semi")
        .select("request_id", KEY, F.lit("exists").alias("reason"))
    )
    repeated = (
        appended.groupBy("request_id", KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select("request_id", KEY, F.lit("repeated").alias("reason"))
    )
    return exists.unionByName(repeated)


def _final_state(events: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Fold accepted events per key into its final state.

    ``events`` has key, ``_order`` (a total order), operation, the column
    values and ``fields``.  The last append or delete resets the row; later
    updates patch it field by field (the latest naming a field wins).
    Returns key, ``_reset`` ('append', 'delete' or NULL) and per column
    ``_set_<c>`` / ``_val_<c>``.
    """
    resets = events.where(F.col("operation").isin("append", "delete")).groupBy(key).agg(
        F.max_by("operation", "_order").alias("_reset"), F.max("_order").alias("_reset_at")
    )
    live = events.join(resets, key, "left").where(
        F.col("_reset_at").isNull() | (F.col("_order") >= F.col("_reset_at"))
    )
    aggs = [F.first("_reset", ignorenulls=True).alias("_reset")]
    for c in columns:
        # An append sets every column (unnamed ones to NULL); an update only the named ones.
        sets = (F.col("operation") == "append") | (
            (F.col("operation") == "update") & F.array_contains(F.col("fields"), c)
        )
        value = F.when(F.col("operation") == "append", F.when(F.array_contains(F.col("fields"), c), F.col(c))).otherwise(
            F.col(c)
        )
        aggs.append(F.max(F.when(sets, F.col("_order"))).alias(f"_at_{c}"))
        aggs.append(F.max_by(F.struct(value.alias("v")), F.when(sets, F.col("_order")))["v"].alias(f"_val_{c}"))
    state = live.groupBy(key).agg(*aggs)
    return state.select(
        key,
        "_reset",
        *[F.col(f"_at_{c}").isNotNull().alias(f"_set_{c}") for c in columns],
        *[f"_val_{c}" for c in columns],
    )


def _apply_state(table: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """The table after applying each touched key's final state."""
    columns = [c for c in table.columns if c != key]
    kept = table.join(state, key, "left").where(F.col("_reset").isNull()).select(
        key,
        *[
            F.when(F.coalesce(F.col(f"_set_{c}"), F.lit(False)), F.col(f"_val_{c}")).otherwise(F.col(c)).alias(c)
            for c in columns
        ],
    )
    appended = state.where(F.col("_reset") == "append").select(
        key, *[F.when(F.col(f"_set_{c}"), F.col(f"_val_{c}")).alias(c) for c in columns]
    )
    return kept.unionByName(appended).select(*table.columns)


def _with_generated_ids(edits: DataFrame, stock: DataFrame) -> DataFrame:
    """Give appended items without an id a new one: above every existing or supplied id.

    ``seq`` is unique per item, so counting on from the lowest one is unique without a global
    row numbering (no single-task window).
    """
    highest = stock.select(KEY).unionByName(edits.select(KEY)).agg(F.max(KEY)).first()[0]
    base = int(highest or 0) + 1 - int(edits.agg(F.min("seq")).first()[0] or 0)
    generated = (F.col("operation") == "append") & F.col(KEY).isNull()
    return edits.withColumn("_generated", generated).withColumn(
        KEY, F.when(generated, F.lit(base) + F.col("seq")).otherwise(F.col(KEY))
    )


def update_rows(stock: DataFrame, edits: DataFrame) -> DataFrame:
    """Patch rows by id: each column takes the latest-seq item naming it; others keep their value.

    Items without an id, ids not in the table and unknown field names are ignored.
    """
    events = edits.where((F.col("operation") == "update") & F.col(KEY).isNotNull()).withColumn("_order", F.col("seq"))
    return _apply_state(stock, _final_state(events, KEY, EDITABLE_STOCK_FIELDS), KEY)


def delete_rows(stock: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove rows whose id a delete item names (repeats allowed; items without id skipped)."""
    keys = edits.where((F.col("operation") == "delete") & F.col(KEY).isNotNull()).select(KEY).distinct()
    return stock.join(keys, KEY, "left_anti")


class EditResult(NamedTuple):
    table: DataFrame  # the table after all accepted batches
    batches: DataFrame  # request_id, accepted, reason (NULL when accepted)


def _batch_order(edits: DataFrame) -> DataFrame:
    return edits.groupBy("request_id").agg(F.min("seq").alias("_batch_at"))


def _static_reasons(edits: DataFrame, key: str, columns: list[str], one_operation: bool, new_keys: bool) -> DataFrame:
    """Per batch, the first reason that does not depend on other batches (or NULL)."""
    unknown_operation = ~F.coalesce(F.col("operation").isin(*OPERATIONS), F.lit(False))
    no_key = (F.col("operation") == "append") & F.col(key).isNull()
    repeats = (
        edits.where((F.col("operation") == "append") & F.col(key).isNotNull())
        .groupBy("request_id", key).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("request_id", F.lit(True).alias("_repeat")).distinct()
    )
    per_batch = edits.groupBy("request_id").agg(
        F.bool_or(unknown_operation).alias("_bad_op"),
        (F.lit(one_operation) & (F.min("operation") != F.max("operation"))).alias("_mixed"),
        F.bool_or(_unknown_field(columns)).alias("_bad_field"),
        (F.lit(not new_keys) & F.bool_or(no_key)).alias("_no_key"),
    )
    return per_batch.join(repeats, "request_id", "left").select(
        "request_id",
        F.when(F.col("_bad_op"), F.lit("unknown_operation"))
        .when(F.col("_mixed"), F.lit("mixed_operations"))
        .when(F.col("_bad_field"), F.lit("unknown_field"))
        .when(F.col("_no_key"), F.lit("no_key"))
        .when(F.col("_repeat"), F.lit("repeated_key"))
        .alias("_static_reason"),
    )


def batches_to_judge(keyed: DataFrame, changed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The batches that share a key with a ``changed`` one, and all that is known of their keys."""
    keys = keyed.join(changed, "request_id", "left_semi").select(key).distinct()
    again = keyed.join(keys, key, "left_semi").select("request_id").distinct()
    keys = keyed.join(again, "request_id", "left_semi").select(key).distinct()
    return again, keyed.join(keys, key, "left_semi")


def _key_reasons(keyed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per batch, the first reason that a key of it gives once the ``accepted`` batches before it have applied."""
    group = ["_series", "_b"]
    earlier = Window.partitionBy(*group).orderBy("_batch_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = keyed.join(accepted.select("request_id", F.lit(True).alias("_acc")), "request_id", "left")
    # The last accepted change of each earlier block of a hot key.
    carries = (
        marks.where(F.col("_hot") & F.col("_acc") & F.col("_effect").isNotNull())
        .groupBy(*group)
        .agg(F.max_by("_effect", "_batch_at").alias("_block_last"))
        .withColumn(
            "_carry",
            F.last("_block_last", ignorenulls=True).over(
                Window.partitionBy("_series").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_block_last")
    )
    in_block = F.last(F.when(F.col("_acc"), F.col("_effect")), ignorenulls=True).over(earlier)
    last_change = F.coalesce(in_block, F.col("_carry"))
    exists = F.when(last_change.isNull(), F.col("_present")).otherwise(last_change == "append")
    return (
        marks.join(carries, group, "left").withColumn("_exists", exists)
        .groupBy("request_id")
        .agg(
            F.min(
                F.when(F.col("_needs_present") & ~F.col("_exists"), F.lit("missing_key"))
                .when(F.col("_needs_absent") & F.col("_exists"), F.lit("key_exists"))
            ).alias("_reason")
        )
    )


def _decide(batches: DataFrame, reason: Column) -> DataFrame:
    """Take over each batch's ``reason`` from its keys, and mark those whose decision it changes."""
    ok = F.col("_static_reason").isNull() & F.col("_key_reason").isNull()
    return batches.withColumn("_key_reason", reason).select(
        "request_id", "_static_reason", "_key_reason", ok.alias("_ok"), (ok != F.col("_ok")).alias("_changed")
    )


def edit_items(
    table: DataFrame,
    edits: DataFrame,
    key: str = KEY,
    new_keys: bool = True,
    one_operation: bool = False,
    hot_rows: int = HOT_ROWS,
    block_batches: int | None = None,
) -> EditResult:
    """Apply all batches in order, each completely or not at all.

    A batch is rejected when an operation is not exactly append, update or
    delete; an item names a column the table lacks; an appended id repeats in
    the batch or already exists at that moment; or an update or delete id is
    absent at that moment.  Items without an id are skipped by update and
    delete; an append without an id gets a new unique id, or is a reason to
    reject its batch without ``new_keys``.  With ``one_operation`` a batch that
    mixes operations is rejected too; else its items apply in order of ``seq``.

    A key named by at least ``hot_rows`` batches is followed in blocks of batch order, each block starting
    from the last accepted change of the blocks before it, so no task holds
    all of its history.
    """
    order = _batch_order(edits)
    numbered = _with_generated_ids(edits, table) if new_keys else edits.withColumn("_generated", F.lit(False))
    items = numbered.join(order, "request_id")
    static = _static_reasons(edits, key, table.columns, one_operation, new_keys)

    # Per (key, batch): what the batch needs (the key present or absent) and
    # how it changes the key's existence if accepted.
    named = items.where(F.col(key).isNotNull() & ~F.col("_generated"))
    touches = named.groupBy(key, "request_id", "_batch_at").agg(
        F.bool_or(F.col("operation").isin("update", "delete")).alias("_needs_present"),
        F.bool_or(F.col("operation") == "append").alias("_needs_absent"),
        F.max_by(F.when(F.col("operation").isin("append", "delete"), F.col("operation")), "seq").alias("_effect"),
    )
    present = touches.select(key).distinct().join(table.select(key), key, "left_semi").select(
        key, F.lit(True).alias("_present")
    )
    ensure_checkpoint_dir(table.sparkSession)
    # The loop reads this edit-log-sized table each pass; checkpointing it
    # keeps the table scan out of the loop.  (The static reasons come from the
    # edit log alone and are cheap to recompute.)
    keyed = (
        touches.join(present, key, "left")
        .withColumn("_present", F.coalesce(F.col("_present"), F.lit(False)))
        .checkpoint()
    )
    hot = hot_series(keyed, [key], hot_rows)
    keyed = with_blocks(
        mark_hot(keyed, [key], hot), {"_b": F.floor(F.col("_batch_at") / F.lit(block_batches or hot_rows))}
    )

    # Unless a rule on the batch alone refuses it, a batch counts as accepted until a key of it says otherwise.
    decided = static.withColumn("_ok", F.col("_static_reason").isNull())
    reasons = _key_reasons(keyed, decided.where("_ok"))
    # When no key is named by two batches, a batch's decision depends only on
    # the table as it was, so the first pass is final.
    coupled = keyed.groupBy(key).agg(F.count_distinct("request_id").alias("_n")).where(F.col("_n") > 1)
    last = coupled.limit(1).count() == 0
    decided = _decide(decided.join(reasons, "request_id", "left"), F.col("_reason")).checkpoint()
    # Each pass settles at least the earliest batch whose decision changed,
    # so this ends within (number of batches + 1) passes.
    while not last:
        changed = decided.where("_changed").select("request_id")
        if changed.isEmpty():
            break
        again, touched = batches_to_judge(keyed, changed, key)
        reasons = _key_reasons(touched, decided.where("_ok")).join(again, "request_id", "left_semi")
        judged = reasons.withColumn("_judged", F.lit(True))
        decided = _decide(
            decided.drop("_changed").join(judged, "request_id", "left"),
            F.when(F.col("_judged"), F.col("_reason")).otherwise(F.col("_key_reason")),
        ).checkpoint()

    accepted = decided.where("_ok").select("request_id")
    batches = decided.select(
        "request_id", F.col("_ok").alias("accepted"), F.coalesce("_static_reason", "_key_reason").alias("reason")
    )
    events = (
        items.join(accepted, "request_id", "left_semi")
        .where(F.col(key).isNotNull())
        .withColumn("_order", F.struct("_batch_at", "seq"))
    )
    state = _final_state(events, key, [c for c in table.columns if c != key])
    return EditResult(_apply_state(table, state, key), batches)


def append_rows(stock: DataFrame, edits: DataFrame) -> EditResult:
    """Append the rows of every valid append batch (checked against the table as it is).

    A batch is rejected when an item names a column the table lacks, or gives
    an id that already exists or repeats in the batch.  Unnamed columns are
    NULL; a missing id gets a new unique id.
    """
    appends = edits.where(F.col("operation") == "append")
    conflicts = find_key_conflicts(stock, appends)
    unknown = appends.where(_unknown_field(STOCK_FIELDS)).select(
        "request_id", F.lit("unknown_field").alias("reason")
    )
    keyed = conflicts.select(
        "request_id", F.when(F.col("reason") == "exists", "key_exists").otherwise("repeated_key").alias("reason")
    )
    rejected = unknown.unionByName(keyed).groupBy("request_id").agg(F.min("reason").alias("reason"))
    good = _with_generated_ids(appends, stock).join(rejected, "request_id", "left_anti")
    rows = good.select(
        KEY, *[F.when(F.array_contains(F.col("fields"), c), F.col(c)).alias(c) for c in EDITABLE_STOCK_FIELDS]
    )
    batches = appends.select("request_id").distinct().join(rejected, "request_id", "left").select(
        "request_id", F.col("reason").isNull().alias("accepted"), "reason"
    )
    return EditResult(stock.select(*STOCK_FIELDS).unionByName(rows), batches)


# Reference SQL (DuckDB dialect) for the operators with a fixed result.

FIND_MISSING_KEYS_SQL = """
SELECT DISTINCT request_id, id FROM stock_edits e
WHERE operation IN ('update', 'delete') AND id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM supplier_stock s WHERE s.id = e.id)
"""

FIND_KEY_CONFLICTS_SQL = """
SELECT DISTINCT request_id, id, 'exists' AS reason FROM stock_edits e
WHERE operation = 'append' AND id IS NOT NULL AND EXISTS (SELECT 1 FROM supplier_stock s WHERE s.id = e.id)
UNION ALL
SELECT request_id, id, 'repeated' FROM stock_edits
WHERE operation = 'append' AND id IS NOT NULL GROUP BY request_id, id HAVING count(*) > 1
"""

DELETE_ROWS_SQL = """
SELECT * FROM supplier_stock s
WHERE id NOT IN (SELECT id FROM stock_edits WHERE operation = 'delete' AND id IS NOT NULL)
"""


def _patched(column: str) -> str:
    named = f"u.id = s.id AND list_contains(u.fields, '{column}')"
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM u WHERE {named}) "
        f"THEN (SELECT u.{column} FROM u WHERE {named} ORDER BY u.seq DESC LIMIT 1) ELSE s.{column} END AS {column}"
    )


UPDATE_ROWS_SQL = (
    "WITH u AS (SELECT * FROM stock_edits WHERE operation = 'update' AND id IS NOT NULL) SELECT s.id, "
    + ", ".join(_patched(c) for c in EDITABLE_STOCK_FIELDS)
    + " FROM supplier_stock s"
)
