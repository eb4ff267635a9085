"""Hot-key plans give the same rows as the plain plans, with splitting forced on."""

import pytest

from stocksync.operators import stock as ops
from stocksync.plans.series import hot_series, mark_hot
from stocksync.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, spark_rows, tables_dir

# Thresholds low enough that many series (including the NULL-label ones) are split.
SPLIT = {"hot_rows": 20, "block_ids": 5000}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (ops.rank_stock_history, ops.RANK_STOCK_HISTORY_SQL),
        (ops.stock_change_log, ops.STOCK_CHANGE_LOG_SQL),
        (ops.late_observations, ops.LATE_OBSERVATIONS_SQL),
        (ops.stock_outage_periods, ops.STOCK_OUTAGE_PERIODS_SQL),
        (ops.restock_events, ops.RESTOCK_EVENTS_SQL),
        (ops.series_volatility, ops.SERIES_VOLATILITY_SQL),
    ],
    ids=["rank", "change_log", "late", "outages", "restocks", "volatility"],
)
def test_split_series_match_reference_sql(spark, tables, fn, sql):
    root = tables_dir(tables)
    stock = read_table(spark, root, "supplier_stock")
    assert_same_rows(fn(stock, **SPLIT), duck(root), sql)


def test_every_hot_series_is_split(spark):
    rows = spark.range(6000).selectExpr("id", "'S' AS supplier", "nullif(id % 1500, 0) AS custom_label")
    marked = mark_hot(rows, ["supplier", "custom_label"], hot_series(rows, ["supplier", "custom_label"], 4))
    assert marked.count() == marked.where("_hot").count() == 6000


@pytest.fixture
def no_broadcast(spark):
    """Turn broadcast joins off so the salted plan is used even on small tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_salted_listing_join_matches_plain(spark, tables, no_broadcast):
    root = tables_dir(tables)
    stock = read_table(spark, root, "supplier_stock")
    listings = read_table(spark, root, "listings")
    salted = ops.listing_updates(stock, listings, hot_rows=2)
    assert "xxhash64" in salted._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(salted, duck(root), ops.LISTING_UPDATES_SQL)
    assert spark_rows(salted) == spark_rows(ops.listing_updates(stock, listings))


def test_salted_ignore_case_join_matches_plain(spark, no_broadcast):
    root = tables_dir("odd")
    stock = read_table(spark, root, "supplier_stock")
    listings = read_table(spark, root, "listings")
    plain = ops.listing_updates_ignore_case(stock, listings)
    salted = ops.listing_updates_ignore_case(stock, listings, hot_rows=2)
    assert spark_rows(salted) == spark_rows(plain)
