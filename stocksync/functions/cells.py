"""Access to workbook cells.

A decoded sheet row is ``cells ARRAY<STRUCT<kind, text, num>>`` indexed by
1-based column position.  A blank cell is a NULL element and trailing blanks
may be missing, so a position beyond the list is blank too.  ``kind`` is
``text``, ``number`` or ``bool``; ``text`` is always set (numbers without a
trailing ``.0``), ``num`` only for numbers and booleans (1 or 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole or decimal number written as text, after trimming blanks.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An integer written as text, after trimming blanks.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def cell_at(cells: Column | str, position: Column | str | int) -> Column:
    """The cell at a 1-based position; NULL when blank, beyond the row, or position NULL/<1."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    position = F.lit(position) if isinstance(position, int) else (F.col(position) if isinstance(position, str) else position)
    return F.when(position >= 1, F.try_element_at(cells, position))


def is_number(cell: Column) -> Column:
    return cell["kind"] == "number"


def is_bool(cell: Column) -> Column:
    return cell["kind"] == "bool"


def is_text(cell: Column) -> Column:
    return cell["kind"] == "text"


def is_numeric(cell: Column) -> Column:
    """A number or a boolean (booleans count as 1 or 0)."""
    return cell["kind"].isin("number", "bool") & cell["num"].isNotNull() & ~F.isnan(cell["num"])


def cell_text(cell: Column) -> Column:
    """The cell's text as received (NULL when blank)."""
    return cell["text"]


def whole_number(cell: Column) -> Column:
    """A number cell with an integral value, as BIGINT; NULL otherwise."""
    num = cell["num"]
    return F.when(is_number(cell) & ~F.isnan(num) & (num == F.floor(num)), num.try_cast("bigint"))


def integer_text(cell: Column) -> Column:
    """A text cell holding an integer (blanks trimmed), as BIGINT; NULL otherwise."""
    t = F.trim(cell["text"])
    return F.when(is_text(cell) & t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def truncated_integer(cell: Column) -> Column:
    """Number or boolean truncated toward zero, or text holding an integer; NULL otherwise."""
    return F.when(is_numeric(cell), cell["num"].try_cast("int")).when(
        is_text(cell), integer_text(cell).try_cast("int")
    )


def round_half_away(value: Column) -> Column:
    """Round to a whole number, halves away from zero (2.5 gives 3, -2.5 gives -3)."""
    return F.round(value, 0)
