"""Repair of the stock history, overselling and stock-out forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocksync.jobs import stock as jobs
from stocksync.operators.history_repairs import REPAIRED_HISTORY_SQL, repaired_history
from stocksync.operators.overselling import OVERSOLD_PERIODS_SQL
from stocksync.operators.stockouts import stockout_forecast
from stocksync.schemas import STOCK_FIELDS, SUPPLIER_STOCK
from stocksync.session import new_run_dir
from stocksync.sources.current import read_current
from stocksync.sources.snapshots import write_snapshot
from stocksync.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, spark_rows, tables_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repaired_history_is_what_later_jobs_read(spark, tables):
    root, warehouse = tables_dir(tables), new_run_dir(spark, "repair-test")
    given = read_table(spark, root, "supplier_stock")
    assert_same_rows(jobs.repair_stock_history(spark, root, warehouse), duck(root), REPAIRED_HISTORY_SQL, STOCK_FIELDS)
    current = read_current(spark, root, "supplier_stock", warehouse)
    report = spark.read.parquet(f"{warehouse}/stock_repairs/*")
    # The rows left alone and the old values of the others are the given table.
    untouched = current.join(report, "id", "left_anti").select(*STOCK_FIELDS)
    assert spark_rows(untouched.unionByName(report.select(*STOCK_FIELDS))) == spark_rows(given)
    assert report.where("removed").count() == given.count() - current.count()
    again = repaired_history(current)
    assert spark_rows(again.select(*STOCK_FIELDS)) == spark_rows(current) and again.where("repeated").isEmpty()


def test_long_series_are_repaired_in_blocks(spark):
    stock = read_table(spark, tables_dir("odd"), "supplier_stock")
    # Half of the labels taken away, and every row delivered twice.
    stock = stock.withColumn("custom_label", F.when(F.xxhash64("id") % 2 == 0, F.col("custom_label")))
    stock = stock.withColumn("id", F.explode(F.array(F.col("id") * 2, F.col("id") * 2 + 1)))
    whole, cut = repaired_history(stock), repaired_history(stock, hot_rows=5)
    assert spark_rows(whole) == spark_rows(cut) and not whole.where("repeated").isEmpty()


def test_repair_of_single_rows(spark):
    rows = [
        (1, None, "p", "S", 1, "2024-7-3"),  # label from the first later row
        (2, " ab\t", "p", "S", 1, "2024-02-30"),  # no calendar date
        (3, "", "p", "S", 1, "2024-07-03"),  # with the label of row 2 it repeats row 1
        (4, None, None, "S", 1, None),
        (5, None, None, "S", 1, None),
        (6, None, None, "S", None, None),
        (7, "X", "p", "S", 1, "2024-7-3\n"),
        (8, None, "p", "S", 2, "2024-7-4"),
    ]
    got = repaired_history(spark.createDataFrame(rows, SUPPLIER_STOCK))
    assert sorted((r.id, r.custom_label, r.updated_date, r.repeated) for r in got.collect()) == [
        (1, "AB", "2024-07-03", False), (2, "AB", "2024-02-30", False), (3, "AB", "2024-07-03", True),
        (4, None, None, False), (5, None, None, True), (6, None, None, False),
        (7, "X", "2024-7-3\n", False), (8, "X", "2024-07-04", False),
    ]


def test_repair_keeps_old_values_only_where_they_differ(spark):
    rows = [(1, "AB", "p", "S", 1, "2024-07-03"), (2, None, "p", "S", 1, "2024-07-04"), (3, "ab", "p", "S", 1, "2024-7-5")]
    got = repaired_history(spark.createDataFrame(rows, SUPPLIER_STOCK)).orderBy("id").select("old").collect()
    assert [old and tuple(old) for (old,) in got] == [None, (None, "2024-07-04"), ("ab", "2024-7-5")]


def test_whole_tables_are_written_without_another_shuffle(spark):
    rows = spark.range(0, 90, 1, numPartitions=3)
    written = write_snapshot(rows, new_run_dir(spark, "whole-table"), dt.datetime.now(dt.timezone.utc), max_rows_per_file=None)
    assert written.files == 3


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_oversold_periods(spark, tables):
    root = tables_dir(tables)
    columns = ["item_id", "first_load", "last_load", "loads", "supplier", "custom_label", "ebay_store"]
    found = jobs.oversold_periods(spark, root)
    assert_same_rows(found, duck(root), OVERSOLD_PERIODS_SQL, columns)
    assert not found.isEmpty()


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_stockout_forecast_beats_the_overall_share(spark, tables):
    root = tables_dir(tables)
    forecast = jobs.predict_stockouts(spark, root).toPandas()
    assert forecast.stockout_probability.between(0, 1).all()
    con = duck(root)
    con.register("forecast", forecast)
    error, plain, series = con.execute("""
        WITH seen AS (
          SELECT supplier, custom_label, id, CAST(quantity <= 0 AS INT) AS gone, CAST(try_strptime(updated_date, '%Y-%m-%d') AS DATE) AS day
          FROM supplier_stock WHERE quantity IS NOT NULL AND supplier IS NOT NULL AND custom_label IS NOT NULL),
        following AS (SELECT supplier, custom_label, arg_min(gone, (day, id)) AS gone FROM seen WHERE day > '2024-06-30' GROUP BY ALL)
        SELECT avg((gone - stockout_probability) ** 2), avg((gone - (SELECT avg(gone) FROM seen WHERE day <= '2024-06-30')) ** 2),
               (SELECT count(DISTINCT (supplier, custom_label)) FROM seen WHERE day <= '2024-06-30')
        FROM following JOIN forecast USING (supplier, custom_label)""").fetchone()
    assert error < plain and len(forecast) == series


def test_later_reports_do_not_change_the_forecast(spark):
    stock = read_table(spark, tables_dir("odd"), "supplier_stock")
    before = stock.where(F.try_to_date("updated_date", "yyyy-M-d") <= "2024-03-31")
    assert spark_rows(stockout_forecast(stock, "2024-03-31")) == spark_rows(stockout_forecast(before, "2024-03-31"))
    assert stockout_forecast(stock.limit(0), "2024-03-31").isEmpty()
