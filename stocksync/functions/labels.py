"""Seller-label clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace of every kind: Unicode white space (tabs,
# no-break spaces, ideographic space, ...) plus the separators U+001C-U+001F,
# which Python's str.strip also removes.  Spark's trim() only removes blanks.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, STRIP_PATTERN, "")


def normalize_label(col: Column | str) -> Column:
    """Upper-case (Unicode full mapping, so 'ß' gives 'SS'), then strip surrounding whitespace.

    NULL stays NULL; applying it twice changes nothing.
    """
    if isinstance(col, str):
        col = F.col(col)
    return strip_whitespace(F.upper(col))
