"""Known parts that refused feed codes probably mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksync.functions.paths import supplier_from_path
from stocksync.operators.feeds import FEED_REJECTS_SQL, PART_LABEL_MAPPING_SQL


def _letters_and_digits(code: str) -> Column:
    return F.lower(F.regexp_replace(code, "[^A-Za-z0-9]", ""))


def suggest_code_repairs(rejects: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parts with a label whose number equals an unmapped code but for case, blanks and punctuation.

    ``rejects`` are those of feed ingestion, ``mapping`` gives each part's
    label.  One row per supplier, code as sent and part, with the number of
    feed rows concerned; they are counted before the join.
    """
    refused = (
        rejects.where("reason = 'unmapped' AND row_no IS NOT NULL AND part_number IS NOT NULL")
        .groupBy(supplier_from_path("path").alias("supplier"), "part_number")
        .agg(F.count(F.lit(1)).alias("feed_rows"))
        .withColumn("plain", _letters_and_digits("part_number"))
        .where("plain <> ''")
    )
    known = mapping.where("custom_label IS NOT NULL").select(
        _letters_and_digits("part_number").alias("plain"), F.col("part_number").alias("known_part_number"), "custom_label"
    )
    return refused.join(known, "plain").select("supplier", "part_number", "known_part_number", "custom_label", "feed_rows")


CODE_REPAIRS_SQL = f"""
WITH refused AS (
  SELECT split_part(regexp_extract(path, '[^/]*$'), '_', 1) AS supplier, part_number, count(*) AS feed_rows,
         lower(regexp_replace(part_number, '[^A-Za-z0-9]', '', 'g')) AS plain
  FROM ({FEED_REJECTS_SQL}) WHERE reason = 'unmapped' AND row_no IS NOT NULL AND part_number IS NOT NULL
  GROUP BY ALL)
SELECT supplier, r.part_number, m.part_number AS known_part_number, custom_label, feed_rows
FROM refused r JOIN ({PART_LABEL_MAPPING_SQL}) m ON plain = lower(regexp_replace(m.part_number, '[^A-Za-z0-9]', '', 'g'))
WHERE plain <> '' AND custom_label IS NOT NULL
"""
