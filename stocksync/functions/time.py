"""Run-time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def wall_clock_text(ts: Column | str, zone: str = LONDON, fmt: str = STAMP_FORMAT) -> Column:
    """An instant shown as local time in ``zone`` (daylight saving included), without offset.

    Independent of the session time zone: the instant is first read as the
    session's wall clock, then converted from the session zone to ``zone``.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.date_format(local, fmt)
