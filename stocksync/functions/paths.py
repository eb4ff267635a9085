"""Fields read from file locations and upload notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_name(path: Column | str) -> Column:
    """The part after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def folder(path: Column | str) -> Column:
    """Everything before the last '/'."""
    return F.regexp_replace(_c(path), "/[^/]*$", "")


def supplier_from_path(path: Column | str) -> Column:
    """Supplier code: the file name up to its first '_' (the whole name if it has none)."""
    return F.substring_index(file_name(path), "_", 1)


def _folder_value(path: Column | str, name: str) -> Column:
    """The value of a ``name=value`` folder, NULL if missing or not all digits."""
    raw = F.regexp_extract(folder(path), rf"(?:^|/){name}=([^/]*)", 1)
    return F.when(raw.rlike("^[0-9]+$"), raw)


def _pad(value: Column, width: int) -> Column:
    return F.when(F.length(value) < width, F.lpad(value, width, "0")).otherwise(value)


def feed_date_from_path(path: Column | str) -> Column:
    """``yyyy-MM-dd`` from the ``year=``, ``month=`` and ``day=`` folders, zero-padded.

    NULL when any of the three is missing or not a number ('month=7' gives '07').
    """
    year = _folder_value(path, "year")
    month = _folder_value(path, "month")
    day = _folder_value(path, "day")
    return F.when(
        year.isNotNull() & month.isNotNull() & day.isNotNull(),
        F.concat_ws("-", _pad(year, 4), _pad(month, 2), _pad(day, 2)),
    )


def decode_object_key(key: Column | str) -> Column:
    """Decode an upload notification's object key: '+' is a space, then %XX escapes.

    Malformed escapes give NULL.
    """
    return F.try_url_decode(_c(key))


def master_load_date(path: Column | str) -> Column:
    """``yyyy-MM-dd`` from a stock master's ``YYYY_MM_DD`` folder; NULL without one."""
    m = r"(?:^|/)([0-9]{4})_([0-9]{2})_([0-9]{2})/"
    p = _c(path)
    return F.when(
        p.rlike(m),
        F.concat_ws("-", F.regexp_extract(p, m, 1), F.regexp_extract(p, m, 2), F.regexp_extract(p, m, 3)),
    )


def is_workbook(path: Column | str) -> Column:
    """A '.xlsx' file that is not an editor's '~$' lock file."""
    name = file_name(path)
    return name.endswith(".xlsx") & ~name.startswith("~$")


def store_name(path: Column | str, sheet: Column | str, sheet_count: Column | str) -> Column:
    """Store of a catalogue sheet: file stem up to its first space, plus '_<sheet>' when
    the workbook has more than one sheet ('North Database SpeedSheet.xlsx' gives 'North'
    or 'North_A')."""
    stem = F.regexp_replace(file_name(path), r"\.xlsx$", "")
    base = F.substring_index(stem, " ", 1)
    return F.when(_c(sheet_count) > 1, F.concat_ws("_", base, _c(sheet))).otherwise(base)
