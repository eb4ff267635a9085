"""Loads add to the current tables: new ids above existing ones, each workbook once."""

import pytest
from pyspark.sql import functions as F

from stocksync.jobs import edits, loaders
from stocksync.jobs import feeds as feed_jobs
from stocksync.operators import loaders as ops
from stocksync.operators.feeds import PART_LABEL_MAPPING_SQL
from stocksync.schemas import STOCK_FIELDS
from stocksync.session import new_run_dir
from stocksync.sources.current import change_current, newest_version, read_current
from stocksync.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, spark_rows, tables_dir


@pytest.mark.parametrize("load", [loaders.load_stock_master, feed_jobs.ingest_feeds])
def test_loads_of_stock_add_each_workbook_once(spark, load):
    root, warehouse = tables_dir("odd"), new_run_dir(spark, "test")
    given = read_table(spark, root, "supplier_stock")
    columns = [c for c in STOCK_FIELDS if c != "id"]
    rows = load(spark, root, warehouse)
    table = read_current(spark, root, "supplier_stock", warehouse)
    added = table.join(given, "id", "left_anti")
    assert rows.count() > 0 and spark_rows(added.select(columns)) == spark_rows(rows.select(columns))
    assert added.agg(F.min("id")).first()[0] == given.agg(F.max("id")).first()[0] + 1
    assert table.count() == table.select("id").distinct().count() == given.count() + rows.count()
    assert load(spark, root, warehouse).count() == 0
    assert len(newest_version(spark, root, "supplier_stock", warehouse).folders) == 3


def test_a_job_never_replaces_a_newer_version(spark):
    root, warehouse, seen = tables_dir("odd"), new_run_dir(spark, "test"), []

    def slow(table, run_at):
        seen.append(table.count())
        if len(seen) == 1:
            change_current(spark, root, "listings", warehouse, lambda other, _: other.limit(7))
        return table.where("item_id IS NOT NULL")

    given = read_table(spark, root, "listings").count()
    assert change_current(spark, root, "listings", warehouse, slow).count() == 7
    assert seen == [given, 7] and newest_version(spark, root, "listings", warehouse).number == 2
    with pytest.raises(RuntimeError):
        change_current(spark, root, "listings", warehouse, slow_again(spark, root, warehouse), attempts=2)


def slow_again(spark, root, warehouse):
    """A change that another job always overtakes."""

    def change(table, run_at):
        change_current(spark, root, "listings", warehouse, lambda other, _: other)
        return table

    return change


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_catalogue_load_during_edits_equals_one_after_the_other(spark, tables):
    root, apart, together = tables_dir(tables), new_run_dir(spark, "test"), new_run_dir(spark, "test")
    edits.edit_listings(spark, root, apart)
    loaded = loaders.load_store_catalog(spark, root, apart)
    got = loaders.load_catalog_during_edits(spark, root, together)
    assert spark_rows(got) == spark_rows(read_current(spark, root, "listings", apart))
    assert got.count() == got.select("item_id").distinct().count()
    repeated = loaded.groupBy("item_id").count().where("count > 1")
    listed = read_table(spark, root, "listings")
    assert got.join(repeated, "item_id", "left_semi").join(listed, "item_id", "left_anti").count() <= repeated.count()
    assert spark.read.parquet(f"{together}/listings_batches").where("NOT accepted AND reason IS NULL").count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refreshed_listings(spark, tables, tmp_path):
    root, warehouse = tables_dir(tables), new_run_dir(spark, "test")
    rows = ops.catalog_rows(ops.scan_store_workbooks(read_table(spark, root, "catalog_cells")))
    rows.write.parquet(f"{tmp_path}/rows")
    con = duck(root)
    con.execute(f"CREATE VIEW catalogue AS SELECT * FROM read_parquet('{tmp_path}/rows/*.parquet')")
    refreshed = loaders.refresh_listings(spark, root, warehouse)
    assert_same_rows(refreshed, con, ops.REFRESH_LISTINGS_SQL)
    assert spark_rows(loaders.refresh_listings(spark, root, warehouse)) == spark_rows(refreshed)


def test_configured_suppliers(spark):
    root, warehouse = tables_dir("sf0.001"), new_run_dir(spark, "test")
    rows = feed_jobs.configure_suppliers(spark, root, warehouse=warehouse)
    con = duck(root)
    # The two rules in SQL of their own, applied to the stock cells.
    con.execute(f"CREATE TABLE mapping AS {PART_LABEL_MAPPING_SQL}")
    want = con.execute("""SELECT path, row_no, supplier, cells[1].text AS part_number,
        CASE WHEN supplier = 'ZZT' THEN CASE WHEN cells[2].kind = 'number' AND cells[2].num >= 3 THEN 3 ELSE 0 END
             ELSE CASE WHEN cells[2].kind = 'text' AND lower(trim(cells[2].text)) IN ('y', 'yes') THEN 10 ELSE 0 END END AS quantity
        FROM (SELECT *, regexp_extract(path, '([^/_]*)_[^/]*$', 1) AS supplier FROM feed_cells WHERE is_active AND row_no > 1)
        JOIN mapping ON mapping.part_number = cells[1].text WHERE mapping.custom_label IS NOT NULL AND supplier IN ('ZZT', 'NVT')
        AND regexp_matches(path, 'day=')""").fetchall()
    got = {(r.path, r.row_no, r.supplier, r.part_number, r.quantity) for r in rows.collect()}
    assert got == set(want)
    new = {entry[0]: entry for entry in feed_jobs.NEW_SUPPLIERS}
    before = {row.supplier: tuple(row) for row in read_table(spark, root, "feed_config").collect()}
    assert {row.supplier: tuple(row) for row in read_current(spark, root, "feed_config", warehouse).collect()} == before | new
    given = read_table(spark, root, "supplier_stock").count()
    assert read_current(spark, root, "supplier_stock", warehouse).count() == given + len(got)
    again = feed_jobs.configure_suppliers(spark, root, warehouse=warehouse)
    assert spark_rows(again) == spark_rows(rows)
    assert read_current(spark, root, "supplier_stock", warehouse).count() == given + len(got)
    with pytest.raises(ValueError, match="supplier ZZT "):
        feed_jobs.configure_suppliers(spark, root, [("ZZT", 1, 2, 1, "no_rule")], warehouse)
