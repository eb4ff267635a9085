"""Snapshots, exports and the SQL runner: round trips through fresh folders."""

import datetime as dt
import tempfile

import pytest

from stocksync.jobs import exports as jobs
from stocksync.operators import stock as stock_ops
from stocksync.schemas import SUPPLIER_STOCK
from stocksync.sources import snapshots
from stocksync.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, spark_rows, tables_dir

UTC = dt.timezone.utc


def test_snapshot_name_is_utc_with_millis():
    t = dt.datetime(2024, 7, 1, 13, 5, 6, 789000, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    assert snapshots.snapshot_name(t) == "snapshot=20240701T120506789Z"


def test_snapshot_round_trip_split_files_and_never_overwrite(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    stock = read_table(spark, tables_dir("sf0.001"), "supplier_stock")
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    written = snapshots.write_snapshot(stock, root, t, max_rows_per_file=1000)
    assert written.files >= 6
    back = snapshots.read_latest_snapshot(spark, root, SUPPLIER_STOCK)
    assert spark_rows(back) == spark_rows(stock)
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(stock, root, t)


def test_latest_complete_snapshot_wins_and_empty_counts(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    stock = read_table(spark, tables_dir("sf0.001"), "supplier_stock")
    snapshots.write_snapshot(stock, root, dt.datetime(2024, 1, 1, tzinfo=UTC))
    snapshots.write_snapshot(stock.limit(0), root, dt.datetime(2024, 2, 1, tzinfo=UTC))
    # A later folder without the completion marker (an interrupted export) is ignored.
    stock.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/snapshot=20240301T000000000Z"
    )
    assert snapshots.complete_snapshots(spark, root)[-1] == "snapshot=20240201T000000000Z"
    assert snapshots.read_latest_snapshot(spark, root, SUPPLIER_STOCK).count() == 0


@pytest.mark.parametrize(
    "run_at,stamp",
    [
        (dt.datetime(2024, 7, 1, 12, tzinfo=UTC), "2024-07-01T13:00:00"),
        (dt.datetime(2024, 12, 1, 12, tzinfo=UTC), "2024-12-01T12:00:00"),
    ],
)
def test_export_listing_updates(spark, run_at, stamp):
    root = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="export-")
    back = jobs.export_listing_updates(spark, root, run_at=run_at, export_root=out)
    assert {r.last_updated_timestamp for r in back.select("last_updated_timestamp").distinct().collect()} == {stamp}
    sql = f"SELECT *, '{stamp}' AS last_updated_timestamp FROM ({stock_ops.LISTING_UPDATES_SQL})"
    assert_same_rows(back, duck(root), sql)
    with pytest.raises(FileExistsError):
        jobs.export_listing_updates(spark, root, run_at=run_at, export_root=out)


def test_write_snapshot_job_adds_a_folder_per_run(spark):
    root = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="snapjob-")
    first = jobs.write_snapshot(spark, root, run_at=dt.datetime(2024, 1, 1, tzinfo=UTC), snapshot_root=out)
    jobs.write_snapshot(spark, root, run_at=dt.datetime(2024, 1, 2, tzinfo=UTC), snapshot_root=out)
    assert len(snapshots.complete_snapshots(spark, f"{out}/supplier_stock")) == 2
    assert_same_rows(first, duck(root), "SELECT * FROM supplier_stock")


def test_run_sql_query_modes(spark):
    root = tables_dir("sf0.001")
    assert_same_rows(jobs.run_sql_query(spark, root), duck(root), jobs.DEFAULT_STATEMENT)
    from stocksync.plans.sql import run_sql

    tables = {"listings": read_table(spark, root, "listings")}
    target = tempfile.mkdtemp(prefix="sql-") + "/stores"
    run_sql(spark, "SELECT ebay_store FROM listings LIMIT 1", tables, mode="replace", target=target)
    replaced = run_sql(spark, "SELECT DISTINCT ebay_store FROM listings", tables, mode="replace", target=target)
    assert replaced.count() == duck(root).execute("SELECT count(*) FROM (SELECT DISTINCT ebay_store FROM listings)").fetchall()[0][0]
    assert len(snapshots.complete_snapshots(spark, target)) == 2
    run_sql(spark, "SELECT item_id FROM listings", tables, mode="view", target="listing_ids")
    assert spark.table("listing_ids").count() == 250
    with pytest.raises(ValueError):
        run_sql(spark, "SELECT 1", tables, mode="view")
