"""The feed configuration kept as a JSON object: supplier -> layout and rule.

Example: ``{"BRX": {"code_column_number": 1, "stock_column_number": 2,
"header_row_number": 1, "process_func": "get_value_if_less_than_10_else_0"}}``.
Missing fields are NULL (the own-brand supplier has no stock column or rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksync.schemas import FEED_CONFIG

_ENTRY = T.StructType([f for f in FEED_CONFIG.fields if f.name != "supplier"])


def read_feed_config_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per supplier, in the ``feed_config`` table's columns."""
    doc = spark.read.text(path, wholetext=True)
    parsed = doc.select(F.explode(F.from_json("value", T.MapType(T.StringType(), _ENTRY))).alias("supplier", "c"))
    return parsed.select("supplier", *[F.col(f"c.{f.name}").alias(f.name) for f in _ENTRY.fields])
