"""Small cases with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from stocksync.functions.rules import quantity_passthrough
from stocksync.operators import edits, feeds
from stocksync.schemas import TABLES
from stocksync.sources.appends import with_new_ids

STOCK = TABLES["supplier_stock"]


def _edits(spark, items):
    """Append items (request_id, seq, id) that each supply a label."""
    now = dt.datetime(2024, 1, 1)
    rows = [
        {"request_id": r, "seq": seq, "operation": "append", "id": key, "custom_label": f"L{seq}", "fields": ["custom_label"], "received_at": now}
        for r, seq, key in items
    ]
    names = TABLES["stock_edits"].fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], TABLES["stock_edits"])


def test_new_ids_never_meet_existing_ones(spark):
    stock = spark.createDataFrame([(7, "A", "P", "S", 1, "2024-01-01"), (9, "B", "P", "S", 1, "2024-01-01")], STOCK)
    for first in (0, -5, 3):
        log = _edits(spark, [(1, first, None), (2, first + 1, None), (2, first + 2, 20)])
        for table in (edits.append_rows(stock, log).table, edits.edit_items(stock, log).table):
            got = {r.custom_label: r.id for r in table.collect()}
            assert (got["A"], got["B"], got[f"L{first + 2}"]) == (7, 9, 20)
            assert len(set(got.values())) == len(got) == 5
            assert min(got[f"L{first}"], got[f"L{first + 1}"]) > 20


def test_loads_number_their_rows_without_gaps(spark):
    table = spark.createDataFrame([(i, "x") for i in range(41, 51)], "id long, v string")
    for _ in range(2):
        new = with_new_ids(spark.range(100).select(F.lit("y").alias("v")).repartition(7), table)
        table = table.unionByName(new).checkpoint()
    assert sorted(r.id for r in table.collect()) == list(range(41, 251))


def test_stated_quantities_are_rounded_once(spark):
    cases = {
        "2.4999999": 2, "0.49999996": 0, "2.5": 3, "-2.5": -3, "-2.4999999": -2, " 7 ": 7, ".5": 1, "-.4": 0, "3.": 3,
        "1.49999999999999999999999999999999999999999": 1, "99999999999": None, "n/a": None,
    }
    cells = spark.createDataFrame([(("text", t, None),) for t in cases], "cell struct<kind:string,text:string,num:double>")
    rule = quantity_passthrough(F.col("cell"))
    got = {r.text: (r.q, r.r) for r in cells.select("cell.text", rule.quantity.alias("q"), rule.rejected.alias("r")).collect()}
    assert got == {t: (q, q is None) for t, q in cases.items()}


def test_label_drift_shows_the_label_in_use(spark):
    rows = [(1, "A", "P"), (2, "B", "P"), (3, None, "P"), (4, "A", "P"), (5, "A", "Q"), (6, "B", "Q"), (7, "C", "R"), (8, None, "R")]
    stock = spark.createDataFrame([(i, label, part, "S", 1, "2024-01-01") for i, label, part in rows], STOCK)
    got = {(r.part_number, r.custom_label, r.labels, r.current) for r in feeds.label_drift(stock).collect()}
    assert got == {("P", "A", 2, False), ("P", "B", 2, False), ("P", None, 2, True), ("Q", "A", 2, False), ("Q", "B", 2, True)}


def test_feed_freshness_leaves_out_impossible_dates(spark):
    cells = [
        (f"file:/x/stock_feed/year=2024/month={month}/day={day}/AB_SF_{n}.xlsx", "S", 0, 1, True, 1, [])
        for n, (month, day) in enumerate([(1, 3), (1, 10), (13, 1), (2, 31)])
    ]
    row = feeds.feed_freshness(spark.createDataFrame(cells, TABLES["feed_cells"])).collect()
    assert [(r.supplier, r.last_feed_date, r.days_behind, r.feed_dates, r.median_gap_days) for r in row] == [("AB", "2024-01-10", 0, 2, 7.0)]
