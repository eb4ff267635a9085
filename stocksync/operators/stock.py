"""Stock history: per-series ranking, current level and change, listing updates.

A *series* is all ``supplier_stock`` rows with the same ``(supplier,
custom_label)``, compared exactly (NULL labels of one supplier form one
series).  Within a series the newest observation is the one with the greatest
``updated_date`` compared as text, then the highest ``id``; rows of the same
day stay separate observations.

The flagship plan is scan -> partial top-2 per series (before the shuffle) ->
shuffle on the series -> final top-2 -> aggregate -> join to the listings on
the label.  Because ``row_number() <= 2`` lets Catalyst insert a partial
``WindowGroupLimit`` on the map side, a series with millions of rows sends at
most two rows per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksync.plans.series import HOT_ROWS as SERIES_HOT_ROWS
from stocksync.plans.series import hot_series, mark_hot, with_blocks
from stocksync.plans.skew import HOT_ROWS, skew_safe_left_join
from stocksync.schemas import LISTING_UPDATE_COLUMNS, STORE_FILTERED_COLUMNS

SERIES_KEYS = ["supplier", "custom_label"]


def newest_first() -> list[Column]:
    """Series order, newest observation first: date as text, then id."""
    return [F.col("updated_date").desc_nulls_last(), F.col("id").desc()]


def series_window(keys: list[Column] | list[str] | None = None) -> Window:
    keys = keys or SERIES_KEYS
    return Window.partitionBy(*keys).orderBy(*newest_first())


def _blocked_newest_first(stock: DataFrame, hot: DataFrame, block_ids: int) -> DataFrame:
    """Rows with ``_series`` and ``_b_date`` / ``_b_id``: blocks of hot series, newest first.

    A block is one date and one range of ``block_ids`` ids, so it holds at most
    ``block_ids`` rows and blocks sort like their rows.  Rows of other series
    have NULL blocks: their whole series is one block.
    """
    marked = mark_hot(stock, SERIES_KEYS, hot)
    # The date is wrapped in a struct so a NULL date still makes a non-NULL
    # block key that joins; struct(NULL) sorts last in descending order, as
    # NULL dates do in the series order.
    return with_blocks(
        marked, {"_b_date": F.struct(F.col("updated_date")), "_b_id": F.floor(F.col("id") / F.lit(block_ids))}
    )


_BLOCK_KEYS = ["_series", "_b_date", "_b_id"]


def _blocks_newest_first() -> list[Column]:
    return [F.col("_b_date").desc_nulls_last(), F.col("_b_id").desc()]


def rank_stock_history(
    stock: DataFrame,
    hot_rows: int = SERIES_HOT_ROWS,
    block_ids: int | None = None,
) -> DataFrame:
    """Every history row with ``rn``: its 1-based position in its series, newest first.

    Series with at least ``hot_rows`` rows are ranked block by block, each
    block's ranks offset by the number of rows in its newer blocks.
    """
    hot = hot_series(stock, SERIES_KEYS, hot_rows)
    rows = _blocked_newest_first(stock, hot, block_ids or hot_rows)
    sizes = (
        rows.where(F.col("_hot"))
        .groupBy(*_BLOCK_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_before",
            F.sum("_n").over(
                Window.partitionBy("_series").orderBy(*_blocks_newest_first()).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_n")
    )
    joined = rows.join(sizes, _BLOCK_KEYS, "left")
    local = F.row_number().over(Window.partitionBy(*_BLOCK_KEYS).orderBy(*newest_first()))
    return joined.select(
        *stock.columns, (local + F.coalesce(F.col("_before"), F.lit(0))).cast("int").alias("rn")
    )


def level_and_delta(top2: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate the two newest rows per series (``rn`` 1 and 2) into level and change."""
    newest = F.max(F.when(F.col("rn") == 1, F.col("quantity")))
    previous = F.max(F.when(F.col("rn") == 2, F.col("quantity")))
    newest_l = newest.cast("long")
    return top2.groupBy(*keys).agg(
        newest.alias("quantity"),
        F.coalesce(newest_l - previous.cast("long"), newest_l).alias("quantity_delta"),
        F.max("updated_date").alias("updated_date"),
    )


def supplier_stock_ranked(stock: DataFrame) -> DataFrame:
    """One row per series: current quantity, change since the previous observation, latest date.

    ``quantity`` is the newest row's quantity.  ``quantity_delta`` is newest
    minus second newest; with no second row, or a NULL one, it is the newest
    quantity itself, and it is NULL when the newest quantity is NULL.
    ``updated_date`` is the greatest date of the series.
    """
    top2 = (
        stock.select("supplier", "custom_label", "updated_date", "id", "quantity")
        .withColumn("rn", F.row_number().over(series_window()))
        .where(F.col("rn") <= 2)
    )
    return level_and_delta(top2, SERIES_KEYS).select(
        "custom_label", "supplier", "quantity", "quantity_delta", "updated_date"
    )


def listing_keys(listings: DataFrame) -> DataFrame:
    """The narrow listing table used for joining: every listing, three columns, as stored."""
    return listings.select(*STORE_FILTERED_COLUMNS)


def join_stock_to_listings(
    ranked: DataFrame,
    keys: DataFrame,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Attach each series to every listing with its label (left outer, label only).

    A series without listings keeps one row with NULL ``item_id`` and
    ``ebay_store``; listings whose label has no series do not appear.  Labels
    carried by very many listings are split over several tasks.
    """
    joined = skew_safe_left_join(
        ranked, keys, "custom_label", right_salt_cols=["item_id"], hot_rows=hot_rows
    )
    return joined.select(*LISTING_UPDATE_COLUMNS)


def listing_updates(
    stock: DataFrame,
    listings: DataFrame,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Flagship: each series' current quantity and latest change on every listing of its label."""
    return join_stock_to_listings(
        supplier_stock_ranked(stock), listing_keys(listings), hot_rows=hot_rows
    )


def listing_updates_as_of(stock: DataFrame, listings: DataFrame, cutoff: str, **kwargs) -> DataFrame:
    """Listing updates as they stood on ``cutoff`` (a ``yyyy-MM-dd`` text, compared as text).

    Only observations dated on or before the cutoff count; the filter reaches
    the Parquet scan.  Listings are taken as they are now.
    """
    return listing_updates(stock.where(F.col("updated_date") <= F.lit(cutoff)), listings, **kwargs)


def listing_updates_ignore_case(
    stock: DataFrame, listings: DataFrame, collation: str = "UNICODE_CI_AI", **join_options
) -> DataFrame:
    """Listing updates with labels grouped and joined under a collation.

    With the default ``UNICODE_CI_AI`` labels that differ only in case or
    accents form one series and match each other's listings.  The series
    label shown is the text of its newest observation.
    """
    keyed = stock.withColumn("_label_key", F.collate(F.col("custom_label"), collation))
    top2 = (
        keyed.select("supplier", "_label_key", "custom_label", "updated_date", "id", "quantity")
        .withColumn("rn", F.row_number().over(series_window(["supplier", "_label_key"])))
        .where(F.col("rn") <= 2)
    )
    newest = F.max(F.when(F.col("rn") == 1, F.col("quantity")))
    previous = F.max(F.when(F.col("rn") == 2, F.col("quantity")))
    ranked = top2.groupBy("supplier", "_label_key").agg(
        F.max(F.when(F.col("rn") == 1, F.col("custom_label"))).alias("custom_label"),
        newest.alias("quantity"),
        F.coalesce(newest.cast("long") - previous.cast("long"), newest.cast("long")).alias("quantity_delta"),
        F.max("updated_date").alias("updated_date"),
    )
    keys = listing_keys(listings).select(
        "item_id", "ebay_store", F.collate(F.col("custom_label"), collation).alias("_label_key")
    )
    joined = skew_safe_left_join(ranked, keys, "_label_key", right_salt_cols=["item_id"], **join_options)
    return joined.select(*LISTING_UPDATE_COLUMNS)


def _with_older_quantity(stock: DataFrame, hot_rows: int, block_ids: int | None) -> DataFrame:
    """Rows with ``_older``: the quantity of the next-older observation of their series.

    NULL when there is no older observation or its quantity is NULL.  Series
    with at least ``hot_rows`` rows are processed block by block; a block's
    oldest row compares with the newest row of the next older block.
    """
    hot = hot_series(stock, SERIES_KEYS, hot_rows)
    rows = _blocked_newest_first(stock, hot, block_ids or hot_rows)
    # Per block of a hot series: its newest quantity, and the newest
    # quantity of the next older block (what its oldest row compares with).
    heads = (
        rows.where(F.col("_hot"))
        .groupBy(*_BLOCK_KEYS)
        .agg(F.max_by(F.struct("quantity"), F.struct("updated_date", "id"))["quantity"].alias("_head"))
        .withColumn("_carry", F.lead("_head").over(Window.partitionBy("_series").orderBy(*_blocks_newest_first())))
        .drop("_head")
    )
    joined = rows.join(heads, _BLOCK_KEYS, "left")
    w = Window.partitionBy(*_BLOCK_KEYS).orderBy(*newest_first())
    has_older = F.lead(F.lit(True)).over(w).isNotNull()
    older = F.when(has_older, F.lead("quantity").over(w)).otherwise(F.col("_carry"))
    return joined.select(*stock.columns, older.alias("_older"))


def stock_change_log(
    stock: DataFrame,
    hot_rows: int = SERIES_HOT_ROWS,
    block_ids: int | None = None,
) -> DataFrame:
    """Every observation with its change against the next-older observation of its series.

    ``change`` is quantity minus the older quantity; with no older row, or a
    NULL older quantity, it is the quantity itself; NULL when the quantity is
    NULL.  The newest row's change equals the series' ``quantity_delta``.
    Series with at least ``hot_rows`` rows are processed block by block.
    """
    rows = _with_older_quantity(stock, hot_rows, block_ids)
    q = F.col("quantity").cast("long")
    return rows.select(
        "id",
        "supplier",
        "custom_label",
        "updated_date",
        "quantity",
        F.coalesce(q - F.col("_older").cast("long"), q).alias("change"),
    )


def series_volatility(
    stock: DataFrame,
    hot_rows: int = SERIES_HOT_ROWS,
    block_ids: int | None = None,
) -> DataFrame:
    """Per series: observations, level changes and the mean absolute change.

    Only consecutive observations with both quantities known count as a
    pair; ``level_changes`` counts pairs whose quantities differ and
    ``mean_abs_change`` averages their absolute difference (NULL without
    pairs).  The pairs come from the same block-wise scan as the change log.
    """
    rows = _with_older_quantity(stock, hot_rows, block_ids)
    pair = F.col("quantity").isNotNull() & F.col("_older").isNotNull()
    diff = F.abs(F.col("quantity").cast("long") - F.col("_older").cast("long"))
    return rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(pair & (diff > 0), F.lit(1))).alias("level_changes"),
        F.avg(F.when(pair, diff)).alias("mean_abs_change"),
    )


def late_observations(
    stock: DataFrame,
    hot_rows: int = SERIES_HOT_ROWS,
    block_ids: int | None = None,
) -> DataFrame:
    """Observations that arrived (higher id) after a newer-dated one of the same series.

    ``newest_before`` is the greatest date among the series' lower-id rows.
    Series with at least ``hot_rows`` rows are scanned in id blocks; each
    block starts from the greatest date of the blocks before it.
    """
    slim = stock.select("id", "supplier", "custom_label", "updated_date")
    hot = hot_series(slim, SERIES_KEYS, hot_rows)
    rows = with_blocks(mark_hot(slim, SERIES_KEYS, hot), {"_b_id": F.floor(F.col("id") / F.lit(block_ids or hot_rows))})
    keys = ["_series", "_b_id"]
    carries = (
        rows.where(F.col("_hot"))
        .groupBy(*keys)
        .agg(F.max("updated_date").alias("_max"))
        .withColumn(
            "_carry",
            F.max("_max").over(
                Window.partitionBy("_series").orderBy("_b_id").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_max")
    )
    joined = rows.join(carries, keys, "left")
    earlier = Window.partitionBy(*keys).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    newest_before = F.greatest(F.max("updated_date").over(earlier), F.col("_carry"))
    return (
        joined.select("id", "supplier", "custom_label", "updated_date", newest_before.alias("newest_before"))
        .where(F.col("newest_before") > F.col("updated_date"))
    )


def duplicate_deliveries(stock: DataFrame) -> DataFrame:
    """Observations recorded more than once with identical content (re-delivered feeds).

    Groups on the five content columns with NULLs equal to NULLs.  Most rows have
    no copy, so counting them before the shuffle would keep nearly all rows of a
    task in memory; they are shuffled first and counted once.
    """
    content = ["custom_label", "part_number", "supplier", "quantity", "updated_date"]
    return (
        stock.repartition(*content)
        .groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") > 1)
    )


def listings_without_stock(listings: DataFrame, stock: DataFrame) -> DataFrame:
    """Listings that no observation can update: NULL label, or a label absent from the history."""
    labels = stock.select("custom_label").where(F.col("custom_label").isNotNull()).distinct()
    return listing_keys(listings).join(labels, "custom_label", "left_anti").select(*STORE_FILTERED_COLUMNS)


def approx_labels_per_supplier(stock: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct labels per supplier (HyperLogLog++, relative error ``rsd``)."""
    return (
        stock.where(F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg(F.approx_count_distinct("custom_label", rsd).cast("double").alias("approx_labels"))
    )


DATE_TEXT_FORMAT = "yyyy-M-d"


def observed_on(col: str = "updated_date") -> Column:
    """The observation date as a DATE, reading padded and unpadded text; NULL when unreadable."""
    return F.try_to_date(F.col(col), DATE_TEXT_FORMAT)


def stale_series(stock: DataFrame, days: int = 30) -> DataFrame:
    """Series whose last observation is more than ``days`` days older than their supplier's latest one.

    Dates are read as dates (so '2024-7-3' is July 3rd); series without a
    readable date are left out.  Columns: supplier, custom_label, last_seen,
    supplier_last_seen, days_behind.  Two aggregations, both combined
    map-side; the per-supplier table is tiny.
    """
    series = (
        stock.select("supplier", "custom_label", observed_on().alias("_d"))
        .groupBy("supplier", "custom_label")
        .agg(F.max("_d").alias("_last"))
        .where(F.col("_last").isNotNull())
    )
    suppliers = series.groupBy("supplier").agg(F.max("_last").alias("_supplier_last")).withColumnRenamed(
        "supplier", "_s"
    )
    joined = series.join(suppliers, series["supplier"].eqNullSafe(suppliers["_s"]))
    behind = F.datediff(F.col("_supplier_last"), F.col("_last"))
    return joined.where(behind > days).select(
        "supplier",
        "custom_label",
        F.date_format("_last", "yyyy-MM-dd").alias("last_seen"),
        F.date_format("_supplier_last", "yyyy-MM-dd").alias("supplier_last_seen"),
        behind.alias("days_behind"),
    )


def monthly_stock_levels(stock: DataFrame) -> DataFrame:
    """Per series and calendar month: the level at month end, observations, and change on the month before.

    ``month_end_quantity`` is the quantity of the month's newest observation
    (by date, then id); ``net_change`` is it minus the previous observed
    month's, NULL for a series' first month.  Rows without a readable date
    are left out.  The per-month table is one row per series and month, so the
    window over months stays small even for a huge series.
    """
    dated = stock.select(
        "supplier", "custom_label", "id", "quantity", observed_on().alias("_d")
    ).where(F.col("_d").isNotNull())
    months = dated.groupBy("supplier", "custom_label", F.date_format("_d", "yyyy-MM").alias("month")).agg(
        F.max_by(F.struct("quantity"), F.struct("_d", "id"))["quantity"].alias("month_end_quantity"),
        F.count(F.lit(1)).alias("observations"),
    )
    previous = F.lag("month_end_quantity").over(Window.partitionBy("supplier", "custom_label").orderBy("month"))
    return months.withColumn(
        "net_change", F.col("month_end_quantity").cast("long") - previous.cast("long")
    )


def supplier_fill_rate(stock: DataFrame) -> DataFrame:
    """Per supplier and month: series observed, series in stock at month end, and their share.

    Built on :func:`monthly_stock_levels`: a series is in stock when its
    month-end quantity is above 0; ``fill_rate`` is in_stock / series.
    """
    months = monthly_stock_levels(stock)
    in_stock = F.when(F.col("month_end_quantity") > 0, F.lit(1)).otherwise(F.lit(0))
    return (
        months.groupBy("supplier", "month")
        .agg(F.count(F.lit(1)).alias("series"), F.sum(in_stock).cast("long").alias("in_stock"))
        .withColumn("fill_rate", F.col("in_stock") / F.col("series"))
    )


def listing_price_bands(stock: DataFrame, listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store, brand and stock status: listings and their price quartiles.

    A listing's status is 'in_stock' when any supplier series of its label
    currently holds more than 0, 'out_of_stock' when every series is at 0,
    and 'unknown' otherwise (no series, or only NULL levels).  Quartiles come
    from ``percentile_approx`` (a bounded sketch per group, rank error about
    1/``accuracy``), so a large group never has to be held whole in one task.
    """
    ranked = supplier_stock_ranked(stock).where(F.col("custom_label").isNotNull())
    labels = ranked.groupBy("custom_label").agg(
        F.max(F.when(F.col("quantity") > 0, F.lit(1)).otherwise(F.lit(0))).alias("_any_in"),
        F.bool_and(F.coalesce(F.col("quantity") == 0, F.lit(False))).alias("_all_zero"),
    )
    status = (
        F.when(F.col("_any_in") == 1, F.lit("in_stock"))
        .when(F.col("_all_zero"), F.lit("out_of_stock"))
        .otherwise(F.lit("unknown"))
    )
    priced = (
        listings.where(F.col("current_price").isNotNull())
        .select("ebay_store", "brand", "custom_label", "current_price")
        .join(labels, "custom_label", "left")
        .withColumn("stock_status", status)
    )
    quartiles = F.percentile_approx("current_price", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("ebay_store", "brand", "stock_status").agg(
        F.count(F.lit(1)).alias("listings"), quartiles.alias("_q")
    ).select(
        "ebay_store",
        "brand",
        "stock_status",
        "listings",
        F.col("_q")[0].alias("price_p25"),
        F.col("_q")[1].alias("price_median"),
        F.col("_q")[2].alias("price_p75"),
    )


def store_coverage(listings: DataFrame, stock: DataFrame) -> DataFrame:
    """Per store: listings, those whose label has stock history, their share, and labels without any.

    Labels compare exactly; a NULL label never has history.  The history side
    is reduced to its distinct labels first (combined map-side), so a label
    with millions of observations costs one row in the join.
    """
    known = stock.where(F.col("custom_label").isNotNull()).select("custom_label").distinct().withColumn(
        "_known", F.lit(True)
    )
    marked = listings.select("ebay_store", "custom_label").join(known, "custom_label", "left")
    covered = F.coalesce(F.col("_known"), F.lit(False))
    return (
        marked.groupBy("ebay_store")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(covered, F.lit(1))).alias("covered_listings"),
            F.count_distinct(F.when(~covered, F.col("custom_label"))).alias("labels_without_stock"),
        )
        .withColumn("coverage", F.col("covered_listings") / F.col("listings"))
    )


def listing_quantity_alerts(stock: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings still showing stock although every supplier series of their label is at zero.

    A label qualifies when each of its series' current quantity is exactly 0
    (a NULL current quantity does not count as zero).  Returns item_id,
    custom_label, ebay_store, current_quantity, the number of series and the
    latest update among them.  The per-label table has one row per label, so
    the join with the listings is an inner join that adaptive execution can
    split when a label has very many listings.
    """
    ranked = supplier_stock_ranked(stock).where(F.col("custom_label").isNotNull())
    labels = ranked.groupBy("custom_label").agg(
        F.count(F.lit(1)).alias("series"),
        F.bool_and(F.coalesce(F.col("quantity") == 0, F.lit(False))).alias("_all_zero"),
        F.max("updated_date").alias("last_update"),
    )
    showing = listings.where(F.col("current_quantity") > 0).select(
        "item_id", "custom_label", "ebay_store", "current_quantity"
    )
    return showing.join(labels.where("_all_zero").drop("_all_zero"), "custom_label").select(
        "item_id", "custom_label", "ebay_store", "current_quantity", "series", "last_update"
    )


def _with_runs(stock: DataFrame, hot_rows: int, block_ids: int | None) -> DataFrame:
    """Rows with ``_run``: the number of newer observations in their series that are not 0.

    Consecutive zero observations share a ``_run``; any other quantity (NULL
    included) is a break.  Counted block by block for series with at least
    ``hot_rows`` rows, like the ranking.
    """
    breaks = F.when(F.coalesce(F.col("quantity") != 0, F.lit(True)), F.lit(1)).otherwise(F.lit(0))
    hot = hot_series(stock, SERIES_KEYS, hot_rows)
    rows = _blocked_newest_first(stock, hot, block_ids or hot_rows).withColumn("_break", breaks)
    sizes = (
        rows.where(F.col("_hot"))
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sum("_break").alias("_n"))
        .withColumn(
            "_before",
            F.sum("_n").over(
                Window.partitionBy("_series")
                .orderBy(*_blocks_newest_first())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_n")
    )
    rows = rows.join(sizes, _BLOCK_KEYS, "left")
    w = Window.partitionBy(*_BLOCK_KEYS).orderBy(*newest_first()).rowsBetween(Window.unboundedPreceding, -1)
    newer_breaks = F.coalesce(F.sum("_break").over(w), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    return rows.withColumn("_run", newer_breaks).select(*stock.columns, "_run")


def _zero_runs(rows: DataFrame) -> DataFrame:
    oldest_first = F.struct(F.col("updated_date").isNotNull(), F.col("updated_date"), F.col("id"))
    return rows.where(F.col("quantity") == 0).groupBy("supplier", "custom_label", "_run").agg(
        F.min_by("updated_date", oldest_first).alias("first_zero_date"),
        F.max_by("updated_date", oldest_first).alias("last_zero_date"),
        F.count(F.lit(1)).alias("zero_observations"),
    )


def stock_outage_periods(
    stock: DataFrame,
    hot_rows: int = SERIES_HOT_ROWS,
    block_ids: int | None = None,
) -> DataFrame:
    """Runs of consecutive zero-stock observations per series, in series order.

    A run is a maximal stretch of observations with quantity 0; any other
    quantity, NULL included, ends it.  Each run gives first_zero_date and
    last_zero_date (its oldest and newest observation's date), zero_observations,
    and ``ongoing`` when no later observation ended it.
    """
    runs = _zero_runs(_with_runs(stock, hot_rows, block_ids))
    return runs.select(
        "supplier",
        "custom_label",
        "first_zero_date",
        "last_zero_date",
        "zero_observations",
        (F.col("_run") == 0).alias("ongoing"),
    )


def restock_events(
    stock: DataFrame,
    hot_rows: int = SERIES_HOT_ROWS,
    block_ids: int | None = None,
) -> DataFrame:
    """Observations where a series came back in stock: quantity above 0 right after a run of zeros.

    Returns the observation (id, supplier, custom_label, updated_date,
    quantity) with the run it ended: out_since (the run's first zero date),
    zero_observations, and days_out from out_since to the restock date (dates
    read as dates; NULL when either is unreadable).  The run just older than
    a break with run key ``r`` has key ``r + 1``, so the two meet by an
    equi-join on the series and that key.
    """
    rows = _with_runs(stock, hot_rows, block_ids)
    runs = _zero_runs(rows).select(
        "supplier", "custom_label", (F.col("_run") - 1).alias("_run"), "first_zero_date", "zero_observations"
    )
    restocks = rows.where(F.col("quantity") > 0)
    keys = ["supplier", "custom_label", "_run"]
    joined = restocks.join(runs, [restocks[k].eqNullSafe(runs[k]) for k in keys]).select(
        restocks["id"], restocks["supplier"], restocks["custom_label"], restocks["updated_date"],
        restocks["quantity"], runs["first_zero_date"], runs["zero_observations"],
    )
    return joined.select(
        "id",
        "supplier",
        "custom_label",
        "updated_date",
        "quantity",
        F.col("first_zero_date").alias("out_since"),
        "zero_observations",
        F.datediff(observed_on("updated_date"), observed_on("first_zero_date")).alias("days_out"),
    )

# Reference SQL (DuckDB dialect, tables as views) stating what the operators
# above return; the tests compare each operator with it.  They use lead() and
# whole-series windows instead of the top-2 ranking, as an independent check.

SUPPLIER_STOCK_RANKED_SQL = """
WITH ordered AS (
  SELECT supplier, custom_label, quantity,
         lead(quantity) OVER w AS older_quantity,
         row_number() OVER w AS pos,
         max(updated_date) OVER (PARTITION BY supplier, custom_label) AS last_date
  FROM supplier_stock
  WINDOW w AS (PARTITION BY supplier, custom_label ORDER BY updated_date DESC NULLS LAST, id DESC)
)
SELECT custom_label, supplier, quantity,
       CAST(coalesce(CAST(quantity AS BIGINT) - older_quantity, quantity) AS BIGINT) AS quantity_delta,
       last_date AS updated_date
FROM ordered WHERE pos = 1
"""

STORE_FILTERED_SQL = "SELECT item_id, custom_label, ebay_store FROM listings"

LISTING_UPDATES_SQL = f"""
WITH ranked AS ({SUPPLIER_STOCK_RANKED_SQL})
SELECT l.item_id, r.custom_label, r.quantity, r.quantity_delta, r.updated_date, l.ebay_store, r.supplier
FROM ranked r LEFT JOIN listings l ON l.custom_label = r.custom_label
"""

LISTING_UPDATES_AS_OF_SQL = LISTING_UPDATES_SQL.replace(
    "FROM supplier_stock", "FROM (SELECT * FROM supplier_stock WHERE updated_date <= '2024-06-30')"
)

RANK_STOCK_HISTORY_SQL = """
SELECT id, custom_label, part_number, supplier, quantity, updated_date,
       CAST(row_number() OVER (PARTITION BY supplier, custom_label
                               ORDER BY updated_date DESC NULLS LAST, id DESC) AS INTEGER) AS rn
FROM supplier_stock
"""

STOCK_CHANGE_LOG_SQL = """
SELECT id, supplier, custom_label, updated_date, quantity,
       CAST(coalesce(CAST(quantity AS BIGINT) - lag(quantity) OVER (
                PARTITION BY supplier, custom_label ORDER BY updated_date ASC NULLS FIRST, id ASC),
            quantity) AS BIGINT) AS change
FROM supplier_stock
"""

LATE_OBSERVATIONS_SQL = """
SELECT * FROM (
  SELECT id, supplier, custom_label, updated_date,
         max(updated_date) OVER (PARTITION BY supplier, custom_label ORDER BY id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM supplier_stock)
WHERE newest_before > updated_date
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT custom_label, part_number, supplier, quantity, updated_date,
       count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM supplier_stock
GROUP BY custom_label, part_number, supplier, quantity, updated_date
HAVING count(*) > 1
"""

LISTINGS_WITHOUT_STOCK_SQL = """
SELECT item_id, custom_label, ebay_store FROM listings l
WHERE custom_label IS NULL
   OR NOT EXISTS (SELECT 1 FROM supplier_stock s WHERE s.custom_label = l.custom_label)
"""

STALE_SERIES_SQL = """
WITH series AS (
  SELECT supplier, custom_label, max(try_strptime(updated_date, '%Y-%m-%d')::DATE) AS last_seen
  FROM supplier_stock GROUP BY supplier, custom_label HAVING last_seen IS NOT NULL),
suppliers AS (SELECT supplier, max(last_seen) AS supplier_last FROM series GROUP BY supplier)
SELECT s.supplier, s.custom_label, strftime(s.last_seen, '%Y-%m-%d') AS last_seen,
       strftime(p.supplier_last, '%Y-%m-%d') AS supplier_last_seen,
       CAST(p.supplier_last - s.last_seen AS INTEGER) AS days_behind
FROM series s JOIN suppliers p ON p.supplier IS NOT DISTINCT FROM s.supplier
WHERE p.supplier_last - s.last_seen > 30
"""

MONTHLY_STOCK_LEVELS_SQL = """
WITH dated AS (
  SELECT supplier, custom_label, id, quantity, try_strptime(updated_date, '%Y-%m-%d')::DATE AS d
  FROM supplier_stock),
ranked AS (
  SELECT *, strftime(d, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY supplier, custom_label, strftime(d, '%Y-%m') ORDER BY d DESC, id DESC) AS pos,
         count(*) OVER (PARTITION BY supplier, custom_label, strftime(d, '%Y-%m')) AS observations
  FROM dated WHERE d IS NOT NULL),
months AS (SELECT supplier, custom_label, month, quantity AS month_end_quantity, observations FROM ranked WHERE pos = 1)
SELECT *, CAST(month_end_quantity AS BIGINT) - lag(month_end_quantity) OVER (
            PARTITION BY supplier, custom_label ORDER BY month) AS net_change
FROM months
"""

STOCK_OUTAGE_PERIODS_SQL = """
WITH flagged AS (
  SELECT *, coalesce(sum(CASE WHEN quantity IS DISTINCT FROM 0 THEN 1 ELSE 0 END) OVER (
              PARTITION BY supplier, custom_label ORDER BY updated_date DESC NULLS LAST, id DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM supplier_stock),
zeros AS (
  SELECT *, row_number() OVER (PARTITION BY supplier, custom_label, run
                               ORDER BY updated_date ASC NULLS FIRST, id ASC) AS from_oldest,
            row_number() OVER (PARTITION BY supplier, custom_label, run
                               ORDER BY updated_date DESC NULLS LAST, id DESC) AS from_newest
  FROM flagged WHERE quantity = 0)
SELECT supplier, custom_label,
       max(CASE WHEN from_oldest = 1 THEN updated_date END) AS first_zero_date,
       max(CASE WHEN from_newest = 1 THEN updated_date END) AS last_zero_date,
       count(*) AS zero_observations, run = 0 AS ongoing
FROM zeros GROUP BY supplier, custom_label, run
"""

SUPPLIER_FILL_RATE_SQL = f"""
WITH levels AS ({MONTHLY_STOCK_LEVELS_SQL})
SELECT supplier, month, count(*) AS series,
       CAST(sum(CASE WHEN month_end_quantity > 0 THEN 1 ELSE 0 END) AS BIGINT) AS in_stock,
       sum(CASE WHEN month_end_quantity > 0 THEN 1 ELSE 0 END) / count(*) AS fill_rate
FROM levels GROUP BY supplier, month
"""

LISTING_QUANTITY_ALERTS_SQL = f"""
WITH ranked AS ({SUPPLIER_STOCK_RANKED_SQL}),
labels AS (
  SELECT custom_label, count(*) AS series, bool_and(coalesce(quantity = 0, false)) AS all_zero,
         max(updated_date) AS last_update
  FROM ranked WHERE custom_label IS NOT NULL GROUP BY custom_label)
SELECT l.item_id, l.custom_label, l.ebay_store, l.current_quantity, b.series, b.last_update
FROM listings l JOIN labels b ON b.custom_label = l.custom_label
WHERE b.all_zero AND l.current_quantity > 0
"""

RESTOCK_EVENTS_SQL = """
WITH flagged AS (
  SELECT *, coalesce(sum(CASE WHEN quantity IS DISTINCT FROM 0 THEN 1 ELSE 0 END) OVER (
              PARTITION BY supplier, custom_label ORDER BY updated_date DESC NULLS LAST, id DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run,
            lead(quantity) OVER (PARTITION BY supplier, custom_label
                                 ORDER BY updated_date DESC NULLS LAST, id DESC) AS older_quantity
  FROM supplier_stock),
zeros AS (
  SELECT *, row_number() OVER (PARTITION BY supplier, custom_label, run
                               ORDER BY updated_date ASC NULLS FIRST, id ASC) AS from_oldest
  FROM flagged WHERE quantity = 0),
runs AS (
  SELECT supplier, custom_label, run, count(*) AS zero_observations,
         max(CASE WHEN from_oldest = 1 THEN updated_date END) AS first_zero_date
  FROM zeros GROUP BY supplier, custom_label, run)
SELECT f.id, f.supplier, f.custom_label, f.updated_date, f.quantity, r.first_zero_date AS out_since,
       r.zero_observations,
       CAST(try_strptime(f.updated_date, '%Y-%m-%d')::DATE - try_strptime(r.first_zero_date, '%Y-%m-%d')::DATE
            AS INTEGER) AS days_out
FROM flagged f JOIN runs r
  ON r.supplier IS NOT DISTINCT FROM f.supplier AND r.custom_label IS NOT DISTINCT FROM f.custom_label
 AND r.run = f.run + 1
WHERE f.quantity > 0 AND f.older_quantity = 0
"""

SERIES_VOLATILITY_SQL = """
WITH paired AS (
  SELECT supplier, custom_label, quantity,
         lag(quantity) OVER (PARTITION BY supplier, custom_label ORDER BY updated_date ASC NULLS FIRST, id ASC) AS older
  FROM supplier_stock)
SELECT supplier, custom_label, count(*) AS observations,
       count(CASE WHEN quantity IS NOT NULL AND older IS NOT NULL AND quantity <> older THEN 1 END) AS level_changes,
       avg(CASE WHEN quantity IS NOT NULL AND older IS NOT NULL THEN abs(CAST(quantity AS BIGINT) - older) END)
         AS mean_abs_change
FROM paired GROUP BY supplier, custom_label
"""

STORE_COVERAGE_SQL = """
WITH known AS (SELECT DISTINCT custom_label FROM supplier_stock WHERE custom_label IS NOT NULL),
marked AS (
  SELECT l.ebay_store, l.custom_label, k.custom_label IS NOT NULL AS covered
  FROM listings l LEFT JOIN known k ON k.custom_label = l.custom_label)
SELECT ebay_store, count(*) AS listings, count(CASE WHEN covered THEN 1 END) AS covered_listings,
       count(DISTINCT CASE WHEN NOT covered THEN custom_label END) AS labels_without_stock,
       count(CASE WHEN covered THEN 1 END) / count(*) AS coverage
FROM marked GROUP BY ebay_store
"""
