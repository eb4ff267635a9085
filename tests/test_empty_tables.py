"""Every job runs on empty tables and returns no rows (or zero counts)."""

import tempfile

import pytest

from stocksync.jobs import edits, exports, feeds, loaders, stock, streams, tables
from stocksync.schemas import TABLES

JOBS = [
    stock.listing_updates, stock.listing_updates_as_of, stock.listing_updates_ignore_case,
    stock.build_supplier_stock_ranked, stock.build_store_filtered, stock.rank_stock_history,
    stock.stock_change_log, stock.late_observations, stock.duplicate_feed_deliveries,
    stock.listings_without_stock, stock.approx_series_per_supplier, stock.stale_series,
    stock.monthly_stock_levels, stock.stock_outage_periods, stock.supplier_fill_rate,
    stock.listing_quantity_alerts, stock.restock_events, stock.series_volatility, feeds.feed_freshness,
    stock.listing_price_bands, feeds.label_drift, feeds.supplier_rule_audit,
    stock.store_coverage,
    feeds.feed_path_fields, feeds.scan_feed_workbooks, feeds.project_by_config, feeds.quantity_clamped,
    feeds.apply_supplier_rules, feeds.apply_custom_rule, feeds.drop_blank_codes, feeds.part_label_mapping,
    feeds.distinct_labels, feeds.mark_out_of_stock, feeds.ingest_feeds, feeds.feed_rejects,
    feeds.feed_load_summary, feeds.route_feed_events, feeds.stamp_rows,
    loaders.scan_named_sheets, loaders.coerce_types, loaders.drop_incomplete_rows, loaders.dedupe_stock_master,
    loaders.load_stock_master, loaders.scan_store_workbooks, loaders.project_by_position,
    loaders.dedupe_listings, loaders.load_store_catalog, loaders.derive_store_name, loaders.derive_supplier,
    loaders.normalize_label, loaders.catalog_key_conflicts,
    tables.filter_in_lists, tables.select_columns, tables.lookup_by_label, tables.limit_rows,
    tables.page_rows, tables.distinct_stores, tables.query_items,
    edits.find_missing_keys, edits.find_key_conflicts, edits.append_rows, edits.update_rows,
    edits.delete_rows, edits.edit_items, edits.edit_batch_report,
    exports.export_listing_updates, exports.write_snapshot, exports.run_sql_query,
    streams.stream_listing_updates, streams.stream_feed_event_dedupe, streams.stream_feed_ingest,
]


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j in JOBS])
def test_job_on_empty_tables(spark, empty_root, job):
    assert job(spark, empty_root).count() == 0


def test_counts_on_empty_tables(spark, empty_root):
    assert sorted(tuple(r) for r in tables.count_rows(spark, empty_root).collect()) == [
        ("listings", 0), ("supplier_stock", 0)
    ]
