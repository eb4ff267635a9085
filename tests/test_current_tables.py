"""Jobs that change tables which later jobs read."""

import pytest
from pyspark.sql import functions as F

from stocksync.jobs import edits, feeds, stock
from stocksync.jobs.cycle import run_stock_cycle
from stocksync.operators.code_repairs import CODE_REPAIRS_SQL
from stocksync.operators.feeds import part_label_mapping
from stocksync.operators.listing_history import LISTING_HISTORY_SQL, listing_history
from stocksync.operators.relabelling import RELABELLED_SQL, label_successors
from stocksync.operators.revisions import QUANTITY_REVISIONS_SQL
from stocksync.operators.stock import listing_updates
from stocksync.schemas import LISTINGS
from stocksync.session import new_run_dir
from stocksync.sources.current import read_current
from stocksync.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, spark_rows, tables_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (stock.build_listing_history, LISTING_HISTORY_SQL),
        (stock.revise_listing_quantities, QUANTITY_REVISIONS_SQL),
        (feeds.suggest_code_repairs, CODE_REPAIRS_SQL),
        (stock.relabel_listings, RELABELLED_SQL),
    ],
    ids=["history", "revisions", "repairs", "relabelling"],
)
def test_jobs_match_reference_sql(spark, job, sql, tables):
    assert_same_rows(job(spark, tables_dir(tables)), duck(tables_dir(tables)), sql)


def test_listing_history_worked_case(spark):
    # Listing 7: same in loads 1 and 2, absent from 3, back in 4, dearer in 5.  Listing 8 is in every load.
    rows = [(1, 1, 7, 5.0), (2, 2, 7, 5.0), (3, 4, 7, 5.0), (4, 5, 7, 6.0), (5, 5, 7, 9.0)] + [(10 + d, d, 8, None) for d in range(1, 6)]
    loads = spark.createDataFrame(rows, "id long, day int, item_id long, current_price double").selectExpr(
        "id", "make_timestamp(2024, 1, day, 0, 0, 0) AS loaded_at", "item_id", "current_price",
        "'L' AS custom_label", "'T' AS title", "'S' AS supplier", "'E' AS ebay_store",
    )
    got = {(r.item_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.current_price) for r in listing_history(loads).collect()}
    assert got == {(7, 1, 3, 5.0), (7, 4, 5, 5.0), (7, 5, None, 6.0), (8, 1, None, None)}


def test_revised_quantities_stay(spark):
    root, warehouse = tables_dir("sf0.001"), new_run_dir(spark, "test")
    assert stock.revise_listing_quantities(spark, root, warehouse).count() > 0
    assert stock.revise_listing_quantities(spark, root, warehouse).count() == 0


def test_relabelled_listings_stay(spark):
    root, warehouse = tables_dir("sf0.001"), new_run_dir(spark, "test")
    moved = stock.relabel_listings(spark, root, warehouse).count()
    labels = read_current(spark, root, "listings", warehouse)
    assert labels.count() == read_table(spark, root, "listings").count() and moved >= 0
    assert stock.relabel_listings(spark, root, warehouse).count() == 0


def test_label_successors_worked_case(spark):
    # Part p went from A over B to C; q from A to C; r from D to E and s from D to F; t keeps G, then u leaves it.
    rows = [(1, "a ", "p"), (2, "B", "p"), (3, "C", "p"), (4, "A", "p"), (5, "A", "q"), (6, "C", "q"), (7, "D", "r"), (8, "E", "r"),
            (9, "D", "s"), (10, "F", "s"), (11, "G", "t"), (12, "G", "u"), (13, "H", "u"), (14, None, "t"), (15, "Z", None)]
    history = spark.createDataFrame(rows, "id long, custom_label string, part_number string")
    assert {tuple(r) for r in label_successors(history).collect()} == {("A", "C"), ("B", "C"), ("D", None)}


def _edited_one_by_one(listings, requests):
    """The listings after applying one batch after another, and the batches accepted."""
    table, batches, accepted = {row["item_id"]: row for row in listings}, {}, set()
    for item in sorted(requests, key=lambda item: item["seq"]):
        batches.setdefault(item["request_id"], []).append(item)
    for request, items in batches.items():
        operation, keys = items[0]["operation"], [item["item_id"] for item in items]
        valid = operation in ("append", "update", "delete") and all(item["operation"] == operation for item in items)
        valid &= all(set(item["fields"] or []) <= set(LISTINGS.fieldNames()) for item in items)
        if operation == "append":
            valid &= None not in keys and len(set(keys)) == len(keys) and not any(key in table for key in keys)
        else:
            valid &= all(key in table for key in keys if key is not None)
        if not valid:
            continue
        accepted.add(request)
        for item in items:
            key, named = item["item_id"], {c: item[c] for c in item["fields"] or [] if c != "item_id"}
            if operation == "append":
                table[key] = dict.fromkeys(LISTINGS.fieldNames()) | {"item_id": key} | named
            elif key is not None and operation == "update":
                table[key] = table[key] | named
            elif key is not None:
                table.pop(key, None)
    return table, accepted


def test_edit_listings_matches_one_by_one(spark):
    root, warehouse = tables_dir("sf0.001"), new_run_dir(spark, "test")
    rows = [[row.asDict() for row in read_table(spark, root, name).collect()] for name in ("listings", "listing_edits")]
    table, accepted = _edited_one_by_one(*rows)
    edited = edits.edit_listings(spark, root, warehouse)
    assert {row.item_id: row.asDict() for row in edited.collect()} == table
    assert spark_rows(read_current(spark, root, "listings", warehouse)) == spark_rows(edited)
    batches = spark.read.parquet(f"{warehouse}/listings_batches").collect()
    assert {row.request_id for row in batches if row.accepted} == accepted
    assert all(row.accepted == (row.reason is None) for row in batches)


def test_stock_cycle_carries_changes_and_takes_inputs_once(spark):
    root, warehouse = tables_dir("sf0.001"), new_run_dir(spark, "test")
    updates = run_stock_cycle(spark, root, warehouse)
    history, listings = (read_current(spark, root, name, warehouse) for name in ("supplier_stock", "listings"))
    assert spark_rows(updates) == spark_rows(listing_updates(history, listings))
    assert spark_rows(updates) == spark_rows(stock.listing_updates(spark, root, warehouse))
    assert history.count() == history.select("id").distinct().count()
    assert listings.count() > read_table(spark, root, "listings").count()

    # New ids follow the steps: stock master, edits, feeds.
    given = read_table(spark, root, "supplier_stock").select("id").union(read_table(spark, root, "stock_edits").select("id"))
    highest = given.agg(F.max("id")).first()[0]
    edited = spark.read.parquet(f"{warehouse}/edited_stock")
    from_feeds = history.join(edited, "id", "left_anti")
    assert from_feeds.agg(F.min("id")).first()[0] > edited.agg(F.max("id")).first()[0] > highest
    assert from_feeds.count() == spark.read.parquet(f"{warehouse}/feed_summary").agg(F.sum("number_of_items")).first()[0]
    # The parts' labels are found once and kept for all that the feeds need them for.
    kept = spark.read.parquet(f"{warehouse}/part_mapping").select("part_number", "custom_label")
    assert spark_rows(kept) == spark_rows(part_label_mapping(edited))

    again = run_stock_cycle(spark, root, warehouse)
    assert spark_rows(again) == spark_rows(updates)
    assert read_current(spark, root, "supplier_stock", warehouse).count() == history.count()
