"""Loader queries against their reference SQL on the given table sets."""

import pytest

from stocksync.jobs import loaders as jobs
from stocksync.operators import loaders as ops
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    ("scan_named_sheets", jobs.scan_named_sheets, ops.SCAN_NAMED_SHEETS_SQL),
    ("coerce_types", jobs.coerce_types, ops.COERCE_TYPES_SQL),
    ("drop_incomplete_rows", jobs.drop_incomplete_rows, ops.DROP_INCOMPLETE_ROWS_SQL),
    ("dedupe_stock_master", jobs.dedupe_stock_master, ops.DEDUPE_STOCK_MASTER_SQL),
    ("load_stock_master", jobs.load_stock_master, ops.LOAD_STOCK_MASTER_SQL),
    ("scan_store_workbooks", jobs.scan_store_workbooks, ops.SCAN_STORE_WORKBOOKS_SQL),
    ("project_by_position", jobs.project_by_position, ops.PROJECT_BY_POSITION_SQL),
    ("dedupe_listings", jobs.dedupe_listings, ops.DEDUPE_LISTINGS_SQL),
    ("load_store_catalog", jobs.load_store_catalog, ops.LOAD_STORE_CATALOG_SQL),
    ("derive_store_name", jobs.derive_store_name, ops.DERIVE_STORE_NAME_SQL),
    ("derive_supplier", jobs.derive_supplier, ops.DERIVE_SUPPLIER_SQL),
    ("normalize_label", jobs.normalize_label, ops.NORMALIZE_LABEL_SQL),
    ("catalog_key_conflicts", jobs.catalog_key_conflicts, ops.CATALOG_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    root = tables_dir(tables)
    assert_same_rows(job(spark, root), duck(root), sql)
