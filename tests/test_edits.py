"""Batch edits against a brute-force, one-batch-at-a-time implementation."""

import pytest
from pyspark.sql import Row

from stocksync.operators import edits as ops
from stocksync.schemas import STOCK_EDITS, STOCK_FIELDS, SUPPLIER_STOCK
from stocksync.sources.tables import read_table
from tests.helpers import tables_dir

FIELDS = STOCK_FIELDS[1:]


def brute_force(stock_rows, edit_rows):
    """Apply batches in order of their smallest seq, exactly as the service specifies."""
    table = {r["id"]: dict(r) for r in stock_rows}
    batches = {}
    for e in edit_rows:
        batches.setdefault(e["request_id"], []).append(e)
    order = sorted(batches, key=lambda b: min(e["seq"] for e in batches[b]))
    accepted = {}
    generated = []
    for b in order:
        items = sorted(batches[b], key=lambda e: e["seq"])
        ok = all(e["operation"] in ("append", "update", "delete") for e in items)
        ok = ok and all(set(e["fields"]) <= set(STOCK_FIELDS) for e in items)
        ids = [e["id"] for e in items if e["operation"] == "append" and e["id"] is not None]
        ok = ok and len(ids) == len(set(ids))
        if ok:
            for e in items:
                if e["id"] is None:
                    continue
                if e["operation"] in ("update", "delete") and e["id"] not in table:
                    ok = False
                if e["operation"] == "append" and e["id"] in table:
                    ok = False
        accepted[b] = ok
        if not ok:
            continue
        for e in items:
            if e["operation"] == "append":
                row = {"id": e["id"], **{c: (e[c] if c in e["fields"] else None) for c in FIELDS}}
                if e["id"] is None:
                    generated.append(row)
                else:
                    table[e["id"]] = row
            elif e["operation"] == "update" and e["id"] is not None:
                for c in FIELDS:
                    if c in e["fields"]:
                        table[e["id"]][c] = e[c]
            elif e["operation"] == "delete" and e["id"] is not None:
                table.pop(e["id"], None)
    return list(table.values()), generated, accepted


def _key(row):
    return tuple(row[c] for c in FIELDS)


def check_against_brute_force(spark, stock, edits, **options):
    want_rows, want_generated, want_accepted = brute_force(
        [r.asDict() for r in stock.collect()], [r.asDict() for r in edits.collect()]
    )
    result = ops.edit_items(stock, edits, **options)
    got = [r.asDict() for r in result.table.collect()]
    supplied = {r["id"] for r in want_rows}
    got_known = sorted((r for r in got if r["id"] in supplied), key=lambda r: r["id"])
    got_generated = [r for r in got if r["id"] not in supplied]
    assert got_known == sorted(want_rows, key=lambda r: r["id"])
    assert sorted(map(_key, got_generated), key=repr) == sorted(map(_key, want_generated), key=repr)
    assert len({r["id"] for r in got}) == len(got)
    got_accepted = {r.request_id: r.accepted for r in result.batches.collect()}
    assert got_accepted == want_accepted
    return result


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_edit_items_matches_brute_force(spark, tables):
    root = tables_dir(tables)
    check_against_brute_force(spark, read_table(spark, root, "supplier_stock"), read_table(spark, root, "stock_edits"))


def _edit(request_id, seq, operation, id=None, fields=(), **values):
    row = {c: None for c in STOCK_EDITS.fieldNames()}
    row.update(request_id=request_id, seq=seq, operation=operation, id=id, fields=list(fields), **values)
    return Row(**row)


@pytest.mark.parametrize("split", [{}, {"hot_rows": 2, "block_batches": 3}], ids=["plain", "split"])
def test_batches_that_depend_on_earlier_batches(spark, split):
    stock = spark.createDataFrame(
        [(1, "A", "P1", "S", 5, "2024-01-01"), (2, "B", "P2", "S", 6, "2024-01-01")], SUPPLIER_STOCK
    )
    edits = spark.createDataFrame(
        [
            # batch 10 appends id 7; batch 20 updates it (valid only because 10 was accepted)
            _edit(10, 1, "append", 7, ["id", "custom_label", "quantity"], custom_label="N", quantity=1),
            _edit(20, 2, "update", 7, ["id", "quantity"], quantity=9),
            # batch 30 deletes id 1 and names an unknown field: rejected, so 40's update of 1 is valid
            _edit(30, 3, "delete", 1, ["id", "colour"]),
            _edit(40, 4, "update", 1, ["id", "quantity"], quantity=None),
            # batch 50 deletes 2 twice; batch 60 then updates 2: rejected
            _edit(50, 5, "delete", 2, ["id"]),
            _edit(50, 6, "delete", 2, ["id"]),
            _edit(60, 7, "update", 2, ["id", "supplier"], supplier="X"),
            # batch 70 appends 2 again (absent now), without a label; an unknown operation in 80
            _edit(70, 8, "append", 2, ["id", "part_number"], part_number="P9"),
            _edit(80, 9, "upsert", 1, ["id"]),
            # an append without id, and an update without id (skipped)
            _edit(90, 10, "append", None, ["custom_label"], custom_label="G"),
            _edit(90, 11, "append", None, ["custom_label"], custom_label="H"),
            _edit(95, 12, "update", None, ["quantity"], quantity=3),
        ],
        STOCK_EDITS,
    )
    result = check_against_brute_force(spark, stock, edits, **split)
    reasons = {r.request_id: r.reason for r in result.batches.collect()}
    assert reasons[30] == "unknown_field" and reasons[60] == "missing_key" and reasons[80] == "unknown_operation"


def test_update_rows_later_item_wins_field_by_field(spark):
    stock = spark.createDataFrame([(1, "A", "P1", "S", 5, "d")], SUPPLIER_STOCK)
    edits = spark.createDataFrame(
        [
            _edit(1, 1, "update", 1, ["id", "quantity"], quantity=5),
            _edit(2, 2, "update", 1, ["id", "supplier"], supplier="T"),
            _edit(3, 3, "update", 1, ["id", "custom_label"], custom_label=None),
            _edit(4, 4, "update", 9, ["id", "quantity"], quantity=1),
        ],
        STOCK_EDITS,
    )
    row = ops.update_rows(stock, edits).collect()[0]
    assert (row.custom_label, row.supplier, row.quantity) == (None, "T", 5)


def test_append_rows_rejects_whole_batches(spark):
    stock = spark.createDataFrame([(1, "A", "P1", "S", 5, "d")], SUPPLIER_STOCK)
    edits = spark.createDataFrame(
        [
            _edit(1, 1, "append", 1, ["id"]),
            _edit(1, 2, "append", None, ["custom_label"], custom_label="lost"),
            _edit(2, 3, "append", 5, ["id", "custom_label"], custom_label="kept"),
            _edit(2, 4, "append", None, ["quantity"], quantity=3),
            _edit(3, 5, "append", 6, ["id", "colour"]),
        ],
        STOCK_EDITS,
    )
    result = ops.append_rows(stock, edits)
    labels = sorted((r.custom_label or "", r.quantity or 0) for r in result.table.collect())
    assert labels == [("", 3), ("A", 5), ("kept", 0)]
    assert {r.request_id: r.reason for r in result.batches.collect()} == {1: "key_exists", 2: None, 3: "unknown_field"}


def test_batch_report_reasons_follow_batch_order(spark):
    from stocksync.jobs import edits as jobs

    root = tables_dir("odd")
    report = {r.request_id: (r.accepted, r.reason) for r in jobs.edit_batch_report(spark, root).collect()}
    _, _, want = brute_force(
        [r.asDict() for r in read_table(spark, root, "supplier_stock").collect()],
        [r.asDict() for r in read_table(spark, root, "stock_edits").collect()],
    )
    assert {k: v[0] for k, v in report.items()} == want
    assert all((reason is None) == accepted for accepted, reason in report.values())


def test_key_named_by_many_batches_split_into_blocks(spark):
    stock = spark.createDataFrame([(1, "A", "P1", "S", 5, "d")], SUPPLIER_STOCK)
    items = []
    # Made-up history of one hot key: alternating deletes and re-appends, with
    # invalid repeats in between, across 40 batches.
    for b in range(40):
        op = ["delete", "append", "update", "append", "delete"][b % 5]
        fields = ["id", "quantity"] if op != "delete" else ["id"]
        items.append(_edit(100 + b, b, op, 1, fields, quantity=b))
    edits = spark.createDataFrame(items, STOCK_EDITS)
    check_against_brute_force(spark, stock, edits, hot_rows=5, block_batches=4)
    check_against_brute_force(spark, stock, edits)


def test_a_chain_of_batches_does_not_repeat_the_others(spark):
    touches = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12)]
    others = [(request, request) for request in range(100, 150)]
    keyed = spark.createDataFrame(touches + others, "request_id bigint, id bigint")
    changed = spark.createDataFrame([(1,)], "request_id bigint")
    again, known = ops.batches_to_judge(keyed, changed, "id")
    assert sorted(r.request_id for r in again.collect()) == [1, 2]
    assert sorted(tuple(r) for r in known.select("request_id", "id").collect()) == [(1, 10), (2, 10), (2, 11), (3, 11)]


def test_long_chain_of_dependent_batches(spark):
    stock = spark.createDataFrame([(1, "A", "P1", "S", 5, "d")], SUPPLIER_STOCK)
    # Made-up chain: each batch appends a key and needs the one before it; the first fails, and so do all.
    items = [_edit(1, 1, "update", 50, ["quantity"]), _edit(1, 2, "append", 100, ["quantity"], quantity=0)]
    for k in range(1, 6):
        items += [_edit(k + 1, 10 * k, "update", 99 + k, ["quantity"]), _edit(k + 1, 10 * k + 1, "append", 100 + k, ["quantity"])]
    items.append(_edit(90, 900, "update", 1, ["quantity"], quantity=8))
    result = check_against_brute_force(spark, stock, spark.createDataFrame(items, STOCK_EDITS))
    assert [r.request_id for r in result.batches.where("accepted").collect()] == [90]
