"""Feed queries against their reference SQL on the given table sets."""

import pytest

from stocksync.jobs import feeds as jobs
from stocksync.operators import feeds as ops
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    ("feed_path_fields", jobs.feed_path_fields, ops.FEED_PATH_FIELDS_SQL),
    ("scan_feed_workbooks", jobs.scan_feed_workbooks, ops.SCAN_FEED_WORKBOOKS_SQL),
    ("project_by_config", jobs.project_by_config, ops.PROJECT_BY_CONFIG_SQL),
    ("quantity_clamped", jobs.quantity_clamped, ops.QUANTITY_CLAMPED_SQL),
    ("quantity_if_listed", jobs.quantity_if_listed, ops.QUANTITY_IF_LISTED_SQL),
    ("quantity_if_in_stock", jobs.quantity_if_in_stock, ops.QUANTITY_IF_IN_STOCK_SQL),
    ("quantity_if_yes", jobs.quantity_if_yes, ops.QUANTITY_IF_YES_SQL),
    ("quantity_passthrough", jobs.quantity_passthrough, ops.QUANTITY_PASSTHROUGH_SQL),
    ("apply_supplier_rules", jobs.apply_supplier_rules, ops.APPLY_SUPPLIER_RULES_SQL),
    ("drop_blank_codes", jobs.drop_blank_codes, ops.DROP_BLANK_CODES_SQL),
    ("part_label_mapping", jobs.part_label_mapping, ops.PART_LABEL_MAPPING_SQL),
    ("distinct_labels", jobs.distinct_labels, ops.DISTINCT_LABELS_SQL),
    ("mark_out_of_stock", jobs.mark_out_of_stock, ops.MARK_OUT_OF_STOCK_SQL),
    ("ingest_feeds", jobs.ingest_feeds, ops.INGEST_FEEDS_SQL),
    ("feed_rejects", jobs.feed_rejects, ops.FEED_REJECTS_SQL),
    ("feed_load_summary", jobs.feed_load_summary, ops.FEED_LOAD_SUMMARY_SQL),
    ("route_feed_events", jobs.route_feed_events, ops.ROUTE_FEED_EVENTS_SQL),
    ("stamp_rows", jobs.stamp_rows, ops.STAMP_EVENTS_SQL),
    ("apply_custom_rule", jobs.apply_custom_rule, jobs.APPLY_CUSTOM_RULE_SQL),
    ("feed_freshness", jobs.feed_freshness, ops.FEED_FRESHNESS_SQL),
    ("label_drift", jobs.label_drift, ops.LABEL_DRIFT_SQL),
    ("supplier_rule_audit", jobs.supplier_rule_audit, ops.SUPPLIER_RULE_AUDIT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    root = tables_dir(tables)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_out_of_stock_lists_beyond_one_group(spark):
    # Made-up lists: list i names label L0 always, L1 if i is even, and one unknown label.
    lists = range(2 * ops.LISTS_PER_GROUP + 5)
    codes = [(f"f{i}", code) for i in lists for code in ["l0 ", "unknown"] + ["L1"] * (i % 2 == 0)]
    labels = spark.createDataFrame([("L0",), ("L1",), ("L2",), ("L2",), (None,)], "custom_label string")
    marked = ops.mark_out_of_stock(spark.createDataFrame(codes, "path string, code string"), labels)
    assert sorted(tuple(r) for r in marked.select("path", "part_number", "quantity").collect()) == sorted(
        (f"f{i}", label, quantity) for i in lists for label, quantity in [("L0", 0), ("L1", 20 * (i % 2)), ("L2", 20)]
    )


def test_feed_labels_are_found_before_pairing(spark):
    """The pairs of lists and labels pass no shuffle once they are unfolded."""
    plan = jobs._ingest(spark, tables_dir("sf0.001")).rows._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    unfolded = [i for i, line in enumerate(plan) if "Generate inline" in line]
    assert len(unfolded) == 1
    above, at = [], depth[unfolded[0]]
    for line, own in zip(plan[unfolded[0] :: -1], depth[unfolded[0] :: -1], strict=True):
        if own < at:
            above.append(line)
            at = own
    assert any("Union" in line for line in above) and not any("Exchange" in line for line in above)


def test_route_feed_events_on_odd_keys(spark):
    import datetime as dt

    from stocksync.schemas import FEED_EVENTS

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up notifications: good, repeated, malformed, upper-case suffix, elsewhere, missing day.
    keys = [
        ("e1", "stock_feed/year%3D2024/month%3D7/day%3D3/BRX_Stock+Report%2Bv2.xlsx"),
        ("e1", "stock_feed/year%3D2024/month%3D7/day%3D3/BRX_Stock+Report%2Bv2.xlsx"),
        ("e2", "stock_feed/year%3D2024/month%3D7/day%3D3/BRX_%ZZ.xlsx"),
        ("e3", "stock_feed/year%3D2024/month%3D07/day%3D03/KOR.XLSX"),
        ("e4", "tmp/upload_1.xlsx"),
        ("e5", "stock_feed/year%3D2024/month%3D07/OWN_SF.xlsx"),
        ("e6", "stock_feed/year%3D2024/month%3D07/day%3D05/QSL%"),
    ]
    events = spark.createDataFrame(
        [(e, "Object Created", "b", k, 1, t + dt.timedelta(minutes=i)) for i, (e, k) in enumerate(keys)], FEED_EVENTS
    )
    got = sorted(tuple(r)[:5] + (r.first_event_time.replace(tzinfo=None),) for r in ops.route_feed_events(events).collect())
    naive = t.replace(tzinfo=None)
    assert got == [
        ("b", "stock_feed/year=2024/month=07/OWN_SF.xlsx", "OWN", None, 1, naive + dt.timedelta(minutes=5)),
        ("b", "stock_feed/year=2024/month=7/day=3/BRX_Stock Report+v2.xlsx", "BRX", "2024-07-03", 2, naive),
    ]
