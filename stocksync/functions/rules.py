"""Supplier stock rules: turn a feed's stock cell into a stock level.

Each rule returns a :class:`RuleResult`: the quantity and whether the cell is
rejected (a rejected row is quarantined, never silently lost).  A blank cell
is a NULL struct.  The rule names are the ones used in the feed
configuration's ``process_func`` column.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksync.functions.cells import DECIMAL_TEXT, is_numeric, is_text, round_half_away

# Stock level given for "in stock" answers and listed parts.
IN_STOCK_LEVEL = 10
# Upper bound of clamped stock levels.
CLAMP_LEVEL = 10


class RuleResult(NamedTuple):
    quantity: Column
    rejected: Column


def _int(value: Column) -> Column:
    return value.try_cast("int")


def quantity_clamped(cell: Column, cap: int = CLAMP_LEVEL) -> RuleResult:
    """A positive number or boolean capped at ``cap``, rounded half away from zero; anything else 0.

    Text cells give 0 even when they hold a number ('5'); blanks give 0.  No rejects.
    """
    positive = is_numeric(cell) & (cell["num"] > 0)
    quantity = F.when(positive, _int(round_half_away(F.least(cell["num"], F.lit(float(cap)))))).otherwise(0)
    return RuleResult(quantity, F.lit(False))


def quantity_if_listed(cell: Column, level: int = IN_STOCK_LEVEL) -> RuleResult:
    """Every listed row is in stock, whatever its cell holds, blank included."""
    return RuleResult(F.lit(level), F.lit(False))


def quantity_if_in_stock(cell: Column, level: int = IN_STOCK_LEVEL) -> RuleResult:
    """``level`` when the lower-cased text equals 'in stock' exactly (no trimming), else 0.

    Blanks give 0; number and boolean cells are rejected.
    """
    quantity = F.when(is_text(cell) & (F.lower(cell["text"]) == "in stock"), F.lit(level)).otherwise(0)
    return RuleResult(quantity, cell.isNotNull() & ~is_text(cell))


def quantity_if_yes(cell: Column, level: int = IN_STOCK_LEVEL) -> RuleResult:
    """``level`` when the lower-cased text contains 'y' ('Not yet' counts), else 0.

    Blank, number and boolean cells are rejected.
    """
    quantity = F.when(F.lower(cell["text"]).contains("y"), F.lit(level)).otherwise(0)
    return RuleResult(quantity, cell.isNull() | ~is_text(cell))


def quantity_passthrough(cell: Column) -> RuleResult:
    """The stated value, rounded half away from zero; may be negative; blank gives NULL.

    Booleans give 1 or 0.  Text that reads as a decimal number once blanks are
    trimmed gives that number; other text ('n/a'), and values beyond the
    integer range, are rejected.
    """
    trimmed = F.trim(cell["text"])
    # The first decimal alone decides, however many follow.
    whole = F.regexp_extract(trimmed, r"^[+-]?([0-9]*)", 1)
    size = F.when(whole == "", 0).otherwise(whole.try_cast("decimal(37,0)")) + (F.regexp_extract(trimmed, r"[.]([5-9])", 1) != "").cast("int")
    from_text = F.when(trimmed.rlike(DECIMAL_TEXT), F.when(trimmed.startswith("-"), -size).otherwise(size))
    value = F.when(is_numeric(cell), round_half_away(cell["num"])).when(is_text(cell), from_text)
    quantity = _int(value)
    return RuleResult(quantity, cell.isNotNull() & quantity.isNull())


# Rule name (as written in the feed configuration) -> rule.
RULES: dict[str, Callable[[Column], RuleResult]] = {
    "get_value_if_less_than_10_else_0": quantity_clamped,
    "set_value_to_10_if_product_in_list": quantity_if_listed,
    "set_value_to_10_if_labelled_in_stock": quantity_if_in_stock,
    "set_value_to_10_if_labelled_yes": quantity_if_yes,
    "return_value": quantity_passthrough,
}


def custom_rule(rule: str | Callable[[Column], Column], cell_name: str) -> RuleResult:
    """A user-written one-argument rule.

    ``rule`` is either a Spark SQL expression in which ``x`` is the stock cell
    (``x.kind``, ``x.text``, ``x.num``), for example
    ``"CASE WHEN x.kind = 'number' THEN greatest(round(x.num), 0) ELSE 0 END"``,
    or a Python function from the cell Column to a Column (which may itself be
    a pandas UDF).  ``cell_name`` is the column holding the cell.  A value
    that cannot be read as an integer is rejected.
    """
    if callable(rule):
        value = rule(F.col(cell_name))
    else:
        value = F.expr(f"transform(array(`{cell_name}`), x -> {rule})[0]")
    quantity = _int(value)
    return RuleResult(quantity, value.isNotNull() & quantity.isNull())


def apply_rules(
    rule_name: Column,
    cell_name: str,
    custom: dict[str, str | Callable[[Column], Column]] | None = None,
) -> RuleResult:
    """Apply to each row the rule its ``rule_name`` names, for all suppliers in one pass.

    ``custom`` adds user-written rules by name (see :func:`custom_rule`).  A
    row whose name matches no rule gets NULL and is rejected; callers check
    the configuration up front (:func:`written_rules`).
    """
    results = {name: fn(F.col(cell_name)) for name, fn in RULES.items()}
    for name, rule in (custom or {}).items():
        results[name] = custom_rule(rule, cell_name)
    quantity = None
    rejected = None
    for name, res in results.items():
        cond = rule_name == name
        quantity = F.when(cond, res.quantity) if quantity is None else quantity.when(cond, res.quantity)
        rejected = F.when(cond, res.rejected) if rejected is None else rejected.when(cond, res.rejected)
    return RuleResult(quantity, rejected.otherwise(True))


def written_rules(config: DataFrame) -> dict[str, str]:
    """The rules that a feed configuration writes out itself, by their text.

    A ``process_func`` that is no rule's name is a Spark SQL expression of the
    stock cell ``x`` (see :func:`custom_rule`).  Each is checked here; one that
    can't be read fails with its supplier's name.
    """
    rules, cell = {}, "struct<kind:string,text:string,num:double>"
    cells = config.sparkSession.range(0).select(F.lit(None).cast(cell).alias("cell"))
    # One row per supplier.
    for row in config.where(F.col("process_func").isNotNull()).select("supplier", "process_func").collect():
        if row.process_func not in RULES:
            try:
                F.expr(row.process_func)
                cells.select(custom_rule(row.process_func, "cell").quantity).schema  # analysed here
            except (AnalysisException, ParseException) as error:
                raise ValueError(f"the stock rule of supplier {row.supplier} can't be read: {row.process_func}") from error
            rules[row.process_func] = row.process_func
    return rules
