"""How likely each part is to be out of stock at its supplier's next report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksync.operators.stock import SERIES_KEYS, observed_on


def _smoothed(hits: Column, total: Column, prior: Column, weight: int) -> Column:
    """A share that a small sample moves only a little from ``prior``."""
    return (F.coalesce(hits, F.lit(0)) + weight * prior) / (F.coalesce(total, F.lit(0)) + weight)


def stockout_forecast(stock: DataFrame, cutoff: str, weight: int = 100) -> DataFrame:
    """``stockout_probability`` of every series reported up to ``cutoff``, from those reports alone.

    A supplier's parts run out about as often as they did, and more often when
    they are out already.  So the probability is the share of the supplier's
    series that were out at their newest report, among those in the same state
    at the one before.  Where there are few, it leans on the supplier's share of
    all reports, and that on everyone's; ``weight`` is how many reports the wider
    share counts for.  A series sends two rows per task to the shuffle, however
    long it is.
    """
    seen = stock.select(
        *SERIES_KEYS, "id", observed_on().alias("day"), (F.col("quantity") <= 0).cast("int").alias("out")
    ).where(F.col("day") <= F.lit(cutoff).cast("date")).dropna()

    # One row per supplier.
    everyone = Window.partitionBy()
    suppliers = (
        seen.groupBy("supplier").agg(F.sum("out").alias("outs"), F.count("*").alias("reports"))
        .withColumn("share", F.sum("outs").over(everyone) / F.sum("reports").over(everyone))
        .select("supplier", _smoothed(F.col("outs"), F.col("reports"), F.col("share"), weight).alias("usual"))
    )
    newest_first = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("day"), F.desc("id"))
    series = (
        seen.withColumn("place", F.row_number().over(newest_first)).where("place <= 2")
        .groupBy(*SERIES_KEYS)
        .agg(F.max(F.expr("IF(place = 1, out, NULL)")).alias("state"), F.max(F.expr("IF(place = 2, out, NULL)")).alias("earlier"))
    )
    followed = (
        series.where("earlier IS NOT NULL").groupBy("supplier", F.col("earlier").alias("state"))
        .agg(F.sum("state").alias("outs"), F.count("*").alias("cases"))
    )
    return series.join(suppliers, "supplier").join(followed, ["supplier", "state"], "left").select(
        *SERIES_KEYS, _smoothed(F.col("outs"), F.col("cases"), F.col("usual"), weight).alias("stockout_probability")
    )
