"""Time expressions for zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000.0


def to_day(c: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double; independent of the session time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(_MICROS_PER_HOUR)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal; built from text so no time zone is applied."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
