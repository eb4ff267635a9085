import pytest

from stocksync.jobs import stock as jobs
from stocksync.operators.prices import PRICE_CHANGES_SQL, price_changes
from tests.helpers import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_price_changes_match_reference_sql(spark, tables):
    assert_same_rows(jobs.price_change_log(spark, tables_dir(tables)), duck(tables_dir(tables)), PRICE_CHANGES_SQL)


def test_price_changes_worked_case(spark):
    # (id, load, price): the load of day 2 was stored last, day 3 lacks a price, day 4 repeats the item.
    rows = [(1, 1, 5.0), (2, 3, None), (3, 4, 6.0), (4, 4, 9.0), (5, 5, 6.0), (6, 6, 5.0), (7, 2, 5.5)]
    loads = spark.createDataFrame(rows, "id long, day int, current_price double").selectExpr(
        "id", "make_timestamp(2024, 1, day, 0, 0, 0) AS loaded_at", "7L AS item_id", "current_price", "'L' AS custom_label", "'S' AS ebay_store"
    )
    got = [(r.previous_loaded_at.day, r.loaded_at.day, r.old_price, r.new_price) for r in price_changes(loads).orderBy("loaded_at").collect()]
    assert got == [(1, 2, 5.0, 5.5), (2, 4, 5.5, 6.0), (5, 6, 6.0, 5.0)]
