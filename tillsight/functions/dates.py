"""Date arithmetic on naive (time-zone free) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def naive_literal(moment) -> Column:
    """A date or date-time (or its ISO text) as a constant naive timestamp.

    As text it means the same in every time zone; a Python datetime would be
    read in the zone of the machine and shown in that of the session."""
    return moment if isinstance(moment, Column) else F.lit(str(moment)).cast("timestamp_ntz")


def elapsed_days(start, end) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, floored.

    Unlike ``datediff`` this does not count midnights: 23:00 to 00:00 two days
    later is one day, and a reversed span of the same length is -2.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def fractional_weeks(start, end) -> Column:
    """Whole days divided by seven, as a double."""
    return elapsed_days(start, end) / F.lit(7.0)


def whole_weeks(start, end) -> Column:
    """Whole days divided by seven, floored."""
    return F.floor(elapsed_days(start, end) / F.lit(7)).cast("long")


def days_after_midnight(ts, days: int = 2) -> Column:
    """00:00 of the calendar day ``days`` after the day of ``ts`` (naive)."""
    return F.date_add(F.to_date(_col(ts)), days).cast("timestamp_ntz")


def parse_iso_date(text) -> Column:
    """'YYYY-MM-DD' text to a naive timestamp at 00:00; null if not valid."""
    c = _col(text)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    ts = F.try_make_timestamp_ntz(
        F.substring(c, 1, 4).try_cast("int"), F.substring(c, 6, 2).try_cast("int"),
        F.substring(c, 9, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts)
