"""Physical plans: shuffles, map-side limits, pruning, and no Python in the data path."""

import pytest

from stocksync.jobs import edits as edit_jobs
from stocksync.jobs import feeds as feed_jobs
from stocksync.jobs import loaders as loader_jobs
from stocksync.jobs import stock as stock_jobs
from stocksync.jobs import tables as table_jobs
from stocksync.operators import stock as ops
from stocksync.sources.tables import read_table
from tests.helpers import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranked_levels_use_one_shuffle_with_a_map_side_top2(spark):
    stock = read_table(spark, tables_dir("sf0.001"), "supplier_stock")
    plan = plan_text(ops.supplier_stock_ranked(stock))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    head, _, tail = plan.partition("Exchange")
    assert "Partial" in tail.split("\n", 1)[1], "the partial top-2 must run before the shuffle"


def test_ranking_shuffles_the_history_once(spark):
    """Rows move to their blocks; the search for long series reads and moves only its keys."""
    plan = plan_text(stock_jobs.rank_stock_history(spark, tables_dir("sf0.001")))
    rows, _, carried = plan.partition("\n               +- Sort")
    assert "part_number" in rows and "part_number" not in carried
    moved = [below for below in rows.split("Exchange hashpartitioning(")[1:] if "part_number" in below.split("\n")[1]]
    assert len(moved) == 1


def test_copies_are_counted_only_after_the_shuffle(spark):
    """Rows seldom have copies, so tasks that read them would hold them all to count them."""
    rows, _, scanned = plan_text(stock_jobs.duplicate_feed_deliveries(spark, tables_dir("sf0.001"))).partition("Exchange")
    assert "HashAggregate" in rows and "HashAggregate" not in scanned and "Exchange" not in scanned


def test_later_pages_filter_the_scan(spark):
    plan = plan_text(table_jobs.next_page(spark, tables_dir("sf0.001")))
    assert "GreaterThan(id,2000)" in plan and "Partial" in plan


def test_scans_read_only_the_needed_columns(spark):
    stock = read_table(spark, tables_dir("sf0.001"), "supplier_stock")
    plan = plan_text(ops.supplier_stock_ranked(stock))
    assert "part_number" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark):
    plan = plan_text(stock_jobs.listing_updates_as_of(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(updated_date), LessThanOrEqual(updated_date,2024-06-30)]" in plan
    plan = plan_text(table_jobs.query_items(spark, tables_dir("sf0.001")))
    assert "EqualTo(supplier,BRX)" in plan or "In(supplier, [BRX])" in plan


JOBS = [
    stock_jobs.listing_updates,
    stock_jobs.rank_stock_history,
    stock_jobs.stock_change_log,
    stock_jobs.late_observations,
    feed_jobs.ingest_feeds,
    feed_jobs.feed_rejects,
    feed_jobs.apply_supplier_rules,
    loader_jobs.load_stock_master,
    loader_jobs.load_store_catalog,
    edit_jobs.update_rows,
    table_jobs.query_items,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = plan_text(job(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan
