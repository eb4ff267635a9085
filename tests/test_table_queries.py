"""Item-reading service and key checks against their reference SQL."""

import pytest

from stocksync.jobs import edits as edit_jobs
from stocksync.jobs import tables as jobs
from stocksync.operators import edits as edit_ops
from stocksync.operators import tables as ops
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    ("filter_in_lists", jobs.filter_in_lists, ops.FILTER_IN_LISTS_SQL),
    ("select_columns", jobs.select_columns, ops.SELECT_COLUMNS_SQL),
    ("lookup_by_label", jobs.lookup_by_label, ops.LOOKUP_BY_LABEL_SQL),
    ("limit_rows", jobs.limit_rows, ops.LIMIT_ROWS_SQL),
    ("page_rows", jobs.page_rows, ops.PAGE_ROWS_SQL),
    ("next_page", jobs.next_page, ops.ROWS_AFTER_SQL),
    ("count_rows", jobs.count_rows, ops.COUNT_ROWS_SQL),
    ("distinct_stores", jobs.distinct_stores, ops.DISTINCT_STORES_SQL),
    ("query_items", jobs.query_items, ops.QUERY_ITEMS_SQL),
    ("find_missing_keys", edit_jobs.find_missing_keys, edit_ops.FIND_MISSING_KEYS_SQL),
    ("find_key_conflicts", edit_jobs.find_key_conflicts, edit_ops.FIND_KEY_CONFLICTS_SQL),
    ("delete_rows", edit_jobs.delete_rows, edit_ops.DELETE_ROWS_SQL),
    ("update_rows", edit_jobs.update_rows, edit_ops.UPDATE_ROWS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    root = tables_dir(tables)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_select_columns_order_and_repeats(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id long, supplier string, part_number string")
    out = ops.select_columns(df, ["supplier", "nope", "supplier", " part_number", "id"])
    assert out.columns == ["supplier", "id"]


def test_filter_rules(spark):
    df = spark.createDataFrame([(1, "A"), (2, None), (3, "a")], "id long, s string")
    assert [r.id for r in ops.filter_in_lists(df, {"s": ["A"]}).collect()] == [1]
    assert ops.filter_in_lists(df, {"s": []}).count() == 0
    with pytest.raises(ValueError):
        ops.filter_in_lists(df, {"s": "A"})
    with pytest.raises(ValueError):
        ops.filter_in_lists(df, {"nope": ["A"]})


def test_page_beyond_end_is_empty(spark):
    df = spark.range(10)
    assert ops.page_rows(df, ["id"], 5, 20).count() == 0
    assert [r.id for r in ops.page_rows(df, ["id"], 3, 8).collect()] == [8, 9]


def test_pages_by_key_hold_every_row_once(spark):
    """Walking from key to key gives the whole table, NULLs and repeated keys included."""
    keys = [(None, None), (None, 1), (1, None), (1, 2), (1, 2), (1, 3), (2, 0), (2, 0), (3, None)]
    df = spark.createDataFrame([(*k, i) for i, k in enumerate(keys)], "a int, b int, n int").repartition(3)
    seen, last = [], None
    while page := ops.rows_after(df, ["a", "b"], last, 2).collect():
        assert len(page) <= 3
        seen += [r.n for r in page]
        last = (page[-1].a, page[-1].b)
    assert sorted(seen) == list(range(len(keys)))
    with pytest.raises(ValueError):
        ops.rows_after(df, ["a", "b"], (1,), 2)


def test_collation_options(spark):
    df = spark.createDataFrame(
        [(1, "ukd-é1", "Kingsway"), (2, "UKD-E1", "kingsway"), (3, "X", None)],
        "id long, custom_label string, ebay_store string",
    )
    assert ops.filter_in_lists(df, {"custom_label": ["UKD-E1"]}).count() == 1
    assert ops.filter_in_lists(df, {"custom_label": ["Ukd-E1"]}, collation="UNICODE_CI_AI").count() == 2
    assert ops.filter_in_lists(df, {"id": [1, 3]}, collation="UNICODE_CI_AI").count() == 2
    assert ops.lookup_by_label(df, "UKD-E1", collation="UNICODE_CI_AI").first().id == 1
    assert ops.lookup_by_label(df, "ukd-e1").count() == 0
    assert sorted(r.ebay_store or "" for r in ops.distinct_stores(df, collation="UNICODE_CI").collect()) == [
        "", "Kingsway"]
