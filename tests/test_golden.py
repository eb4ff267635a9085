"""Worked cases of the mapping, out-of-stock lists, master and catalogue loads, on built rows."""

from pyspark.sql import Row

from stocksync.operators import feeds, loaders
from stocksync.schemas import CELL_ROWS, FEED_CONFIG, LISTINGS, SUPPLIER_STOCK


def _stock(spark, rows):
    return spark.createDataFrame([(i, lab, part, "S", 1, "2024-01-01") for i, lab, part in rows], SUPPLIER_STOCK)


def _listings(spark, labels, item_ids=None, stores=None):
    n = len(labels)
    item_ids = item_ids or list(range(1, n + 1))
    stores = stores or ["st"] * n
    return spark.createDataFrame(
        [(item_ids[i], None, labels[i], None, None, None, None, None, None, None, None, None, None, stores[i])
         for i in range(n)],
        LISTINGS,
    )


def text(t):
    return Row(kind="text", text=t, num=None)


def num(x):
    return Row(kind="number", text=str(x).removesuffix(".0"), num=float(x))


def test_mapping_latest_first_appearance_wins(spark):
    stock = _stock(spark, [(1, "A", "P1"), (2, "B", "P1"), (3, "A", "P1"), (4, "C", "P2"), (5, None, "P2")])
    got = {r.part_number: r.custom_label for r in feeds.part_label_mapping(stock).collect()}
    assert got == {"P1": "B", "P2": None}


def _cells(spark, path, rows, sheet="S", active=True):
    return spark.createDataFrame(
        [(path, sheet, 0, 1, active, i + 1, cells) for i, cells in enumerate(rows)], CELL_ROWS
    )


CONFIG = [("OWN", 1, None, 1, None), ("BRX", 1, 2, 1, "get_value_if_less_than_10_else_0")]


def test_out_of_stock_list_marks_catalogue_labels(spark):
    path = "file:/l/stock_feed/year=2024/month=1/day=2/OWN_SF.xlsx"
    # Header row, then codes " a ", "a", a blank row, "Z", the number 0 and an empty text.
    cells = _cells(spark, path, [[text("Code")], [text(" a ")], [text("a")], [None], [text("Z")], [num(0)], [text("")]])
    config = spark.createDataFrame(CONFIG, FEED_CONFIG)
    rows = feeds.feed_data_rows(cells, config).join(feeds.dated_files(cells), "path")
    codes = feeds.drop_blank_codes(rows, keep=("updated_date",))
    assert sorted(r.code for r in codes.collect()) == [" a ", "Z", "a"]
    marked = feeds.mark_out_of_stock(codes, _listings(spark, ["A", "B", None]))
    assert sorted((r.part_number, r.quantity, r.updated_date) for r in marked.collect()) == [
        ("A", 0, "2024-01-02"), ("B", 20, "2024-01-02")]


def test_feed_codes_are_matched_exactly(spark):
    path = "file:/l/stock_feed/year=2024/month=01/day=02/BRX_SF.xlsx"
    cells = _cells(spark, path, [[text("Code"), text("Qty")], [text("p1"), num(4)], [text("P1"), num(12)],
                                 [text("P2"), num(3)]])
    config = spark.createDataFrame(CONFIG, FEED_CONFIG)
    stock = _stock(spark, [(1, "UKD-P1", "P1"), (2, "C", "P2"), (3, None, "P2")])
    result = feeds.ingest_feeds(cells, config, stock, _listings(spark, ["UKD-P1"]))
    assert [(r.part_number, r.custom_label, r.quantity) for r in result.rows.collect()] == [("P1", "UKD-P1", 10)]
    assert sorted((r.part_number, r.reason) for r in result.rejects.collect()) == [("P2", "unmapped"), ("p1", "unmapped")]
    assert [r.number_of_items for r in result.summary.collect()] == [1]


def test_master_direct_sheet_wins(spark):
    path = "file:/m/2024_03_04/Stock Feed Master.xlsx"
    header = [text("Custom Label"), text("Part Number"), text("Supplier"), text("Qty")]
    rows = [
        (path, "Direct", 0, 2, True, 1, header),
        (path, "Direct", 0, 2, True, 2, [text(" ukd-a\t"), text("P1"), text("BRX"), num(3)]),
        (path, "FPS", 1, 2, False, 1, header),
        (path, "FPS", 1, 2, False, 2, [text("x"), text("P1"), text("BRX"), num(9.7)]),
        (path, "FPS", 1, 2, False, 3, [None, num(12345678), text("FLN"), num(-2.9)]),
        (path, "FPS", 1, 2, False, 4, [text("y"), text("P3"), text("FLN"), text("n/a")]),
    ]
    loaded = loaders.load_stock_master(spark.createDataFrame(rows, CELL_ROWS)).drop("path")
    got = sorted((tuple(r) for r in loaded.collect()), key=repr)
    want = [(None, "12345678", "FLN", -2, "2024-03-04"), ("UKD-A", "P1", "BRX", 3, "2024-03-04")]
    assert got == sorted(want, key=repr)


def test_catalogue_keeps_case_variants_and_reports_the_clash(spark):
    path = "file:/c/drop/North Database SpeedSheet.xlsx"
    header = [text("Item ID")] + [text(f"h{i}") for i in range(11)]

    def row(item, label):
        return [text(str(item)), text("Brand"), text(label), num(2), text("T"), num(9.5), text("UKD-BRX"),
                text("UK"), None, None, None, None]

    cells = _cells(spark, path, [header, row(7, "a"), row(7, "A"), row(7, "a")], sheet="Sheet1")
    loaded = loaders.load_store_catalog(cells)
    assert sorted((r.item_id, r.custom_label, r.supplier, r.ebay_store) for r in loaded.collect()) == [
        (7, "A", "BRX", "North"), (7, "A", "BRX", "North")]
    clashes = loaders.catalog_key_conflicts(loaded, _listings(spark, ["Z"], item_ids=[99]))
    assert [(r.item_id, r.reason) for r in clashes.collect()] == [(7, "repeated")]
