"""Calendar expressions over TIMESTAMP_NTZ and DATE columns.

All of them work on wall-clock values and never consult the session time
zone, so results do not depend on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def calendar_date(ts) -> Column:
    """The calendar date of a timestamp (or a date unchanged)."""
    return F.to_date(_c(ts))


def week_start(ts) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(F.to_date(_c(ts)), "week")


def week_end(ts) -> Column:
    """Sunday of the ISO week holding the date."""
    return F.date_add(week_start(ts), 6)


def iso_week(ts) -> Column:
    """ISO week number, 1..53 (2024-12-30 is week 1 of 2025)."""
    return F.weekofyear(F.to_date(_c(ts)))


def month_start(ts) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def month_name(ts) -> Column:
    """English month name, capitalised and blank-padded to 9 characters."""
    return F.rpad(F.date_format(F.to_date(_c(ts)), "MMMM"), 9, " ")


def day_key(ts) -> Column:
    """The date as 'yyyy-MM-dd' text."""
    return F.date_format(F.to_date(_c(ts)), "yyyy-MM-dd")


def iso_weekday(ts) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(F.to_date(_c(ts))) + 1


def _origin() -> Column:
    """Fixed origin for turning a wall-clock timestamp into a comparable interval."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _origin(), _c(ts))


def newest_first(ts) -> Column:
    """Interval that grows as the timestamp gets older (NULL for NULL).

    Sorting ascending by it puts the latest timestamp first, which lets a
    single ``min`` over a struct pick "latest visit, then smallest tag".
    """
    return _origin() - _c(ts)
