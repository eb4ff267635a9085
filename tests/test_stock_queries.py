"""Stock-history queries against their reference SQL on the given table sets."""

import pytest

from stocksync.jobs import stock as jobs
from stocksync.operators import stock as ops
from stocksync.schemas import LISTING_UPDATE_COLUMNS
from stocksync.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    ("listing_updates", jobs.listing_updates, ops.LISTING_UPDATES_SQL, LISTING_UPDATE_COLUMNS),
    ("listing_updates_as_of", jobs.listing_updates_as_of, ops.LISTING_UPDATES_AS_OF_SQL, LISTING_UPDATE_COLUMNS),
    ("supplier_stock_ranked", jobs.build_supplier_stock_ranked, ops.SUPPLIER_STOCK_RANKED_SQL, None),
    ("store_filtered", jobs.build_store_filtered, ops.STORE_FILTERED_SQL, None),
    ("rank_stock_history", jobs.rank_stock_history, ops.RANK_STOCK_HISTORY_SQL, None),
    ("stock_change_log", jobs.stock_change_log, ops.STOCK_CHANGE_LOG_SQL, None),
    ("late_observations", jobs.late_observations, ops.LATE_OBSERVATIONS_SQL, None),
    ("duplicate_deliveries", jobs.duplicate_feed_deliveries, ops.DUPLICATE_DELIVERIES_SQL, None),
    ("listings_without_stock", jobs.listings_without_stock, ops.LISTINGS_WITHOUT_STOCK_SQL, None),
    ("stale_series", jobs.stale_series, ops.STALE_SERIES_SQL, None),
    ("monthly_stock_levels", jobs.monthly_stock_levels, ops.MONTHLY_STOCK_LEVELS_SQL, None),
    ("stock_outage_periods", jobs.stock_outage_periods, ops.STOCK_OUTAGE_PERIODS_SQL, None),
    ("supplier_fill_rate", jobs.supplier_fill_rate, ops.SUPPLIER_FILL_RATE_SQL, None),
    ("listing_quantity_alerts", jobs.listing_quantity_alerts, ops.LISTING_QUANTITY_ALERTS_SQL, None),
    ("restock_events", jobs.restock_events, ops.RESTOCK_EVENTS_SQL, None),
    ("series_volatility", jobs.series_volatility, ops.SERIES_VOLATILITY_SQL, None),
    ("store_coverage", jobs.store_coverage, ops.STORE_COVERAGE_SQL, None),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql, columns):
    root = tables_dir(tables)
    assert_same_rows(job(spark, root), duck(root), sql, columns)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_labels_within_five_percent(spark, tables):
    root = tables_dir(tables)
    exact = dict(
        duck(root)
        .execute("SELECT supplier, count(DISTINCT custom_label) FROM supplier_stock WHERE supplier IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    got = {r.supplier: r.approx_labels for r in jobs.approx_series_per_supplier(spark, root).collect()}
    assert set(got) == set(exact)
    for supplier, n in exact.items():
        assert abs(got[supplier] - n) <= 0.05 * n, (supplier, got[supplier], n)


def _fold(label):
    """Case- and accent-insensitive key, as the collation compares labels."""
    import unicodedata

    if label is None:
        return None
    stripped = "".join(c for c in unicodedata.normalize("NFD", label) if not unicodedata.combining(c))
    return stripped.casefold()


def test_ignore_case_matches_brute_force(spark):
    root = tables_dir("odd")
    stock = [r.asDict() for r in read_table(spark, root, "supplier_stock").collect()]
    listings = [r.asDict() for r in read_table(spark, root, "listings").collect()]
    series = {}
    for r in stock:
        series.setdefault((r["supplier"], _fold(r["custom_label"])), []).append(r)
    by_key = {}
    for item in listings:
        by_key.setdefault(_fold(item["custom_label"]), []).append(item)
    want = []
    for (supplier, key), rows in series.items():
        rows.sort(key=lambda r: (r["updated_date"] is not None, r["updated_date"] or "", r["id"]), reverse=True)
        q1 = rows[0]["quantity"]
        q2 = rows[1]["quantity"] if len(rows) > 1 else None
        delta = None if q1 is None else (q1 - q2 if q2 is not None else q1)
        last = max((r["updated_date"] for r in rows if r["updated_date"] is not None), default=None)
        matches = by_key.get(key, []) if key is not None else []
        for m in matches or [None]:
            want.append((m and m["item_id"], rows[0]["custom_label"], q1, delta, last, m and m["ebay_store"], supplier))
    got = [tuple(r) for r in jobs.listing_updates_ignore_case(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_bands_close_to_exact_quartiles(spark, tables):
    root = tables_dir(tables)
    con = duck(root)
    exact_groups = con.execute(
        f"""
        WITH ranked AS ({ops.SUPPLIER_STOCK_RANKED_SQL}),
        labels AS (SELECT custom_label, max(CASE WHEN quantity > 0 THEN 1 ELSE 0 END) AS any_in,
                          bool_and(coalesce(quantity = 0, false)) AS all_zero
                   FROM ranked WHERE custom_label IS NOT NULL GROUP BY custom_label)
        SELECT l.ebay_store, l.brand,
               CASE WHEN b.any_in = 1 THEN 'in_stock' WHEN b.all_zero THEN 'out_of_stock' ELSE 'unknown' END,
               list(l.current_price ORDER BY l.current_price)
        FROM listings l LEFT JOIN labels b ON b.custom_label = l.custom_label
        WHERE l.current_price IS NOT NULL GROUP BY ALL
        """
    ).fetchall()
    exact = {(s, b, st): prices for s, b, st, prices in exact_groups}
    got = jobs.listing_price_bands(spark, root).collect()
    assert {(r.ebay_store, r.brand, r.stock_status) for r in got} == set(exact)
    for r in got:
        prices = exact[(r.ebay_store, r.brand, r.stock_status)]
        assert r.listings == len(prices)
        for q, value in ((0.25, r.price_p25), (0.5, r.price_median), (0.75, r.price_p75)):
            target = q * (len(prices) - 1)
            ranks = [i for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(i - target) for i in ranks) <= 1 + len(prices) / 10_000
