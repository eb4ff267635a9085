"""Scalar functions on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stocksync.functions import rules
from stocksync.functions.labels import normalize_label
from stocksync.functions.listing import derive_supplier
from stocksync.functions.paths import decode_object_key, feed_date_from_path, store_name, supplier_from_path
from stocksync.functions.time import wall_clock_text
from stocksync.operators import stock as stock_ops
from stocksync.schemas import CELL, LISTINGS, SUPPLIER_STOCK


def num(x):
    return Row(kind="number", text=str(x), num=float(x))


def text(x):
    return Row(kind="text", text=x, num=None)


def boolean(b):
    return Row(kind="bool", text="TRUE" if b else "FALSE", num=1.0 if b else 0.0)


def apply(spark, rule, cells):
    df = spark.createDataFrame([(c,) for c in cells], f"c struct<{CELL.simpleString()[7:-1]}>")
    res = rule(F.col("c"))
    return [(r.q, r.rej) for r in df.select(res.quantity.alias("q"), res.rejected.alias("rej")).collect()]


def test_clamped(spark):
    cells = [num(7), num(10), num(11), num(0), num(-1), None, Row(kind="number", text="NaN", num=float("nan")),
             text("5"), boolean(True), num(2.5), num(0.4)]
    got = [q for q, _ in apply(spark, rules.quantity_clamped, cells)]
    assert got == [7, 10, 10, 0, 0, 0, 0, 0, 1, 3, 0]


def test_listed(spark):
    assert [q for q, _ in apply(spark, rules.quantity_if_listed, [None, text("x"), num(0)])] == [10, 10, 10]


def test_in_stock(spark):
    got = apply(spark, rules.quantity_if_in_stock, [text("In Stock"), text("in stock "), text("out of stock"), None, num(5)])
    assert got == [(10, False), (0, False), (0, False), (0, False), (0, True)]


def test_yes(spark):
    got = apply(spark, rules.quantity_if_yes, [text("Y"), text("yes"), text("Not yet"), text("No"), None, num(1), boolean(True)])
    assert [q for q, r in got if not r] == [10, 10, 10, 0]
    assert [r for _, r in got] == [False, False, False, False, True, True, True]


def test_passthrough(spark):
    got = apply(spark, rules.quantity_passthrough,
                [num(250), num(-3), None, text("7"), text(" 7.5 "), text("n/a"), boolean(False), num(2.5), num(-2.5), num(1e12)])
    assert got == [(250, False), (-3, False), (None, False), (7, False), (8, False), (None, True), (0, False),
                   (3, False), (-3, False), (None, True)]


def test_custom_rule_sql_and_callable(spark):
    df = spark.createDataFrame([(num(-4),), (num(6),), (text("x"),)], f"stock struct<{CELL.simpleString()[7:-1]}>")
    sql = rules.custom_rule("CASE WHEN x.kind = 'number' THEN greatest(round(x.num), 0) ELSE 0 END", "stock")
    assert [r.q for r in df.select(sql.quantity.alias("q")).collect()] == [0, 6, 0]
    def doubled(c):
        return F.when(c["kind"] == "text", c["text"]).otherwise(F.format_string("%d", (c["num"] * 2).cast("int")))

    fn = rules.custom_rule(doubled, "stock")
    assert [(r.q, r.rej) for r in df.select(fn.quantity.alias("q"), fn.rejected.alias("rej")).collect()] == [
        (-8, False), (12, False), (None, True)]


def test_rules_in_the_configuration(spark):
    schema = "supplier string, process_func string"
    good = [("A", "return_value"), ("B", None), ("C", "CASE WHEN x.num > 2 THEN 2 ELSE 0 END"), ("D", "least(x.num, 5)")]
    assert list(rules.written_rules(spark.createDataFrame(good, schema))) == [good[2][1], good[3][1]]
    for bad in ("lambda x: x", "no_such_rule", "x.colour", "CASE WHEN", "1) + (1", ""):
        with pytest.raises(ValueError, match="supplier BAD "):
            rules.written_rules(spark.createDataFrame([*good, ("BAD", bad)], schema))


def test_normalize_label(spark):
    df = spark.createDataFrame([(" ukd-a1\t",), (" x y ",), (None,), ("straße\x1c",)], "s string")
    got = [r.n for r in df.select(normalize_label("s").alias("n")).collect()]
    assert got == ["UKD-A1", "X Y", None, "STRASSE"]
    twice = df.select(normalize_label(normalize_label("s")).alias("n")).collect()
    assert [r.n for r in twice] == got


def test_paths(spark):
    df = spark.createDataFrame(
        [
            ("file:/l/stock_feed/year=2024/month=7/day=3/BRX_SF_1.xlsx",),
            ("file:/l/stock_feed/year=2024/month=11/OWN_SF.xlsx",),
            ("file:/l/stock_feed/year=2024/month=ab/day=01/KOR.xlsx",),
        ],
        "p string",
    )
    got = [(r.s, r.d) for r in df.select(supplier_from_path("p").alias("s"), feed_date_from_path("p").alias("d")).collect()]
    assert got == [("BRX", "2024-07-03"), ("OWN", None), ("KOR.xlsx", None)]
    key = spark.createDataFrame([("stock_feed/year%3D2024/month%3D11/day%3D29/OWN_Stock+Report%2Bv2.xlsx",)], "k string")
    assert key.select(decode_object_key("k")).first()[0] == "stock_feed/year=2024/month=11/day=29/OWN_Stock Report+v2.xlsx"


def test_store_name(spark):
    df = spark.createDataFrame(
        [("file:/c/North Database SpeedSheet.xlsx", "Sheet1", 1), ("file:/c/North Database SpeedSheet.xlsx", "A", 2)],
        "p string, s string, n int",
    )
    assert [r[0] for r in df.select(store_name("p", "s", "n")).collect()] == ["North", "North_A"]


def test_derive_supplier(spark):
    df = spark.createDataFrame(
        [("UKD-APE", "UK"), ("UKD-APE", "OWN"), (None, None), ("BGA", "own"), ("UKD-", "UK"), ("", "UK")],
        "prefix string, uk_own string",
    )
    got = [r[0] for r in df.select(derive_supplier("prefix", "uk_own")).collect()]
    assert got == ["APE", "OWN", "OWN", "BGA", "", "OWN"]


def test_wall_clock_text_is_session_zone_independent(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc),), (dt.datetime(2024, 12, 1, 12, tzinfo=dt.timezone.utc),)],
        "t timestamp",
    )
    want = ["2024-07-01T13:00:00", "2024-12-01T12:00:00"]
    assert [r[0] for r in df.select(wall_clock_text("t")).collect()] == want
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in df.select(wall_clock_text("t")).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _stock(spark, rows):
    return spark.createDataFrame([(i, lab, "P", sup, q, d) for i, lab, sup, q, d in rows], SUPPLIER_STOCK)


@pytest.mark.parametrize(
    "series,quantity,delta,day",
    [
        ([(1, "d1", 7)], 7, 7, "d1"),
        ([(1, "d1", 99), (2, "d2", 10), (3, "d3", 4)], 4, -6, "d3"),
        ([(1, "d1", 5), (2, "d2", 5)], 5, 0, "d2"),
        ([(1, "d1", None), (2, "d2", 5)], 5, 5, "d2"),
        ([(1, "d1", 5), (2, "d2", None)], None, None, "d2"),
        ([(1, "d1", 3), (2, "d1", 8)], 8, 5, "d1"),
        ([(1, "d3", 10), (2, "d2", 4)], 10, 6, "d3"),
    ],
    ids=["first", "last_two", "unchanged", "prev_null", "newest_null", "same_day", "late_file"],
)
def test_level_and_delta_golden(spark, series, quantity, delta, day):
    stock = _stock(spark, [(i, "L", "S", q, d) for i, d, q in series])
    row = stock_ops.supplier_stock_ranked(stock).collect()[0]
    assert (row.quantity, row.quantity_delta, row.updated_date) == (quantity, delta, day)


def test_listing_join_golden(spark):
    stock = _stock(spark, [(1, "A", "S1", 1, "d"), (2, "A", "S2", 2, "d"), (3, "B", "S1", 3, "d")])
    listings = spark.createDataFrame(
        [(10 + i, None, lab, None, None, None, None, None, None, None, None, None, None, f"st{i}")
         for i, lab in enumerate(["A", "A", "A", "C", None])],
        LISTINGS,
    )
    rows = stock_ops.listing_updates(stock, listings).collect()
    assert sum(1 for r in rows if r.custom_label == "A") == 6
    assert [(r.item_id, r.ebay_store) for r in rows if r.custom_label == "B"] == [(None, None)]
    assert not any(r.custom_label == "C" for r in rows)


def test_ignore_case_groups_and_joins_case_and_accent_variants(spark):
    stock = _stock(spark, [(1, "ukd-é1", "S", 4, "d1"), (2, "UKD-E1", "S", 9, "d2"), (3, "X", "S", 1, "d1")])
    listings = spark.createDataFrame(
        [(10, None, "Ukd-e1", None, None, None, None, None, None, None, None, None, None, "s")], LISTINGS
    )
    rows = {r.custom_label: r for r in stock_ops.listing_updates_ignore_case(stock, listings).collect()}
    assert rows["UKD-E1"].quantity == 9 and rows["UKD-E1"].quantity_delta == 5 and rows["UKD-E1"].item_id == 10
    assert rows["X"].item_id is None


def test_feed_config_from_json(spark, tmp_path):
    from stocksync.sources.config import read_feed_config_json

    path = tmp_path / "config.json"
    path.write_text(
        '{"BRX": {"code_column_number": 1, "stock_column_number": 2, "header_row_number": 1,'
        ' "process_func": "get_value_if_less_than_10_else_0"},\n'
        ' "OWN": {"code_column_number": 1, "header_row_number": 1}}'
    )
    rows = sorted(tuple(r) for r in read_feed_config_json(spark, str(path)).collect())
    assert rows == [("BRX", 1, 2, 1, "get_value_if_less_than_10_else_0"), ("OWN", 1, None, 1, None)]


def test_custom_rule_as_pandas_udf(spark):
    import pandas as pd

    @F.pandas_udf("long")
    def stated_or_zero(cells: pd.DataFrame) -> pd.Series:
        return cells["num"].fillna(0).clip(lower=0).round().astype("int64")

    df = spark.createDataFrame([(num(-4),), (num(6.5),), (text("x"),)], f"stock struct<{CELL.simpleString()[7:-1]}>")
    res = rules.custom_rule(lambda c: stated_or_zero(c), "stock")
    assert [r.q for r in df.select(res.quantity.alias("q")).collect()] == [0, 6, 0]
