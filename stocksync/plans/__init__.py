"""Planning helpers: skew-safe joins, ordered scans over huge series, SQL statements."""
