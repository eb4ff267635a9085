"""Listing fields derived from the catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supplier code of own-brand listings.
OWN_BRAND = "OWN"


def derive_supplier(prefix: Column | str, uk_own: Column | str, own_code: str = OWN_BRAND) -> Column:
    """``own_code`` when ``uk_own`` is exactly the own-brand code or the prefix is NULL or empty;
    otherwise the prefix after its last '-' ('UKD-BRX' gives 'BRX', 'UKD-' gives '')."""
    prefix = F.col(prefix) if isinstance(prefix, str) else prefix
    uk_own = F.col(uk_own) if isinstance(uk_own, str) else uk_own
    own = (uk_own == own_code) | prefix.isNull() | (prefix == "")
    return F.when(own, F.lit(own_code)).otherwise(F.substring_index(prefix, "-", -1))
