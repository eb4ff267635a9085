"""Properties that must hold for any input, checked on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from stocksync.functions import rules
from stocksync.operators import edits as edit_ops
from stocksync.operators import stock as stock_ops
from stocksync.schemas import CELL, STOCK_EDITS, SUPPLIER_STOCK
from stocksync.sources.tables import read_table
from tests.helpers import spark_rows, tables_dir

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

numbers = st.floats(allow_nan=True, allow_infinity=True, width=64)
cells = st.one_of(
    st.none(),
    numbers.map(lambda x: Row(kind="number", text=repr(x), num=x)),
    st.booleans().map(lambda b: Row(kind="bool", text=str(b).upper(), num=float(b))),
    st.text(max_size=8).map(lambda t: Row(kind="text", text=t, num=None)),
)


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=200))
def test_clamped_level_stays_within_bounds(spark, values):
    df = spark.createDataFrame([(c,) for c in values], f"c struct<{CELL.simpleString()[7:-1]}>")
    res = rules.quantity_clamped(F.col("c"))
    got = [r.q for r in df.select(res.quantity.alias("q")).collect()]
    assert all(q is not None and 0 <= q <= 10 for q in got)


@SETTINGS
@given(st.integers(min_value=1, max_value=24), st.integers(min_value=0, max_value=10_000))
def test_listing_updates_do_not_depend_on_partitioning(spark, partitions, seed):
    root = tables_dir("odd")
    stock = read_table(spark, root, "supplier_stock")
    listings = read_table(spark, root, "listings")
    shuffled = stock.repartition(partitions, F.rand(seed))
    assert spark_rows(stock_ops.listing_updates(shuffled, listings)) == spark_rows(
        stock_ops.listing_updates(stock, listings)
    )


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.text(max_size=6)),
        st.one_of(st.none(), st.sampled_from(["S1", "S2"])),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=30)),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows)
def test_append_then_delete_restores_the_table(spark, new_rows):
    stock = spark.createDataFrame(
        [(1, "A", "P1", "S1", 5, "2024-01-01"), (2, None, "P2", "S2", None, None)], SUPPLIER_STOCK
    )
    fields = ["id", "custom_label", "supplier", "quantity"]
    edits = []
    for i, (label, supplier, qty) in enumerate(new_rows):
        base = {c: None for c in STOCK_EDITS.fieldNames()}
        base.update(request_id=1, seq=i, operation="append", id=100 + i, fields=fields,
                    custom_label=label, supplier=supplier, quantity=qty)
        edits.append(Row(**base))
    for i in range(len(new_rows)):
        base = {c: None for c in STOCK_EDITS.fieldNames()}
        base.update(request_id=2, seq=1000 + i, operation="delete", id=100 + i, fields=["id"])
        edits.append(Row(**base))
    result = edit_ops.edit_items(stock, spark.createDataFrame(edits, STOCK_EDITS))
    assert spark_rows(result.table) == spark_rows(stock)
    assert all(r.accepted for r in result.batches.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=16), st.integers(min_value=0, max_value=10_000))
def test_ingestion_does_not_depend_on_partitioning(spark, partitions, seed):
    from stocksync.operators import feeds as feed_ops

    root = tables_dir("odd")
    cells = read_table(spark, root, "feed_cells")
    config = read_table(spark, root, "feed_config")
    stock = read_table(spark, root, "supplier_stock")
    listings = read_table(spark, root, "listings")
    plain = feed_ops.ingest_feeds(cells, config, stock, listings)
    shuffled = feed_ops.ingest_feeds(cells.repartition(partitions, F.rand(seed)), config, stock, listings)
    assert spark_rows(shuffled.rows) == spark_rows(plain.rows)
    assert spark_rows(shuffled.rejects) == spark_rows(plain.rejects)
