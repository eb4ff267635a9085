"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksync.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) from edges ``a``, ``b``; roots have no row.

    Every round ties the larger neighbours of a node to its smallest one, then
    its smaller neighbours, until nothing changes; that takes about as many
    rounds as the logarithm of the longest path.  Rounds are written to the
    shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder, turn, before = new_run_dir(spark, "components"), 0, None
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.schema("u bigint, v bigint").parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, turn = now, turn + 1
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.union(least).distinct()
