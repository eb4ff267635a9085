"""Running a user's SQL statement over the tables.

The statement runs in Spark SQL with each table registered as a temporary
view, so Catalyst plans it like any DataFrame query.  The result can be
returned, saved as a new full version of a derived table, or kept as a
session view for later statements.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stocksync.sources.derived import replace_table

MODES = ("rows", "replace", "view")


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    mode: str = "rows",
    target: str | None = None,
) -> DataFrame:
    """Run one statement; ``mode`` is 'rows', 'replace' (``target`` a table folder) or 'view' (``target`` a name).

    'replace' writes a new complete version of the table at ``target`` (see
    :mod:`stocksync.sources.derived`) and returns it read back.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode != "rows" and not target:
        raise ValueError(f"mode {mode!r} needs a target")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(statement)
    if mode == "replace":
        return replace_table(result, target)
    if mode == "view":
        result.createOrReplaceTempView(target)
    return result
