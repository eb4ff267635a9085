"""stocksync: keep marketplace listings in step with supplier stock, on Spark.

The package is a library of DataFrame -> DataFrame functions and Column
expressions.  Input and output happen only at the edges (``sources`` and the
job functions); everything in between is a lazy Spark plan that Catalyst
optimises as a whole.

Subpackages
-----------
functions   scalar Column expressions (stock rules, label clean-up, paths, time)
sources     base tables, snapshots, derived tables, appended parts, JSON config, JDBC
operators   the stock, feed, loader, table-service and edit operators
plans       planning helpers: skew-safe joins, ordered scans over huge series, SQL runner
streaming   Structured Streaming jobs for feed arrival and live listing updates
jobs        one function per job, ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
