"""Time arithmetic on epoch milliseconds.

Everything is integer arithmetic on epoch milliseconds, so results never
depend on the session time zone: a UTC date is ``floor(ms / 86,400,000)``
days after the epoch, an hour of day is that value's remainder, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (truncated, as Spark stores micros)."""
    return F.unix_millis(_col(ts))


def floor_ms(ms: Column | str, unit_ms: int) -> Column:
    """``ms`` floored to a multiple of ``unit_ms`` (exact, negatives too)."""
    m = _col(ms)
    return (m - F.pmod(m, F.lit(unit_ms).cast("bigint"))).cast("bigint")


def unit_index(ms: Column | str, unit_ms: int) -> Column:
    """``floor(ms / unit_ms)`` as bigint, e.g. the arrival second."""
    return (floor_ms(ms, unit_ms) / F.lit(unit_ms)).cast("bigint")


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds; null outside the years 1 to 9999."""
    day = unit_index(ms, MS_PER_DAY)
    return F.when(day.between(-719_162, 2_932_896), F.date_from_unix_date(day.try_cast("int")))


def utc_hour_of_day(ms: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(unit_index(ms, MS_PER_HOUR), F.lit(24)).cast("int")


def ms_timestamp(ms: Column | str) -> Column:
    """Timestamp (an instant) from epoch milliseconds."""
    return F.timestamp_millis(_col(ms))


def calendar_timestamp(ms: Column | str) -> Column:
    """As :func:`ms_timestamp`, with times outside the years 1 to 9999 moved to
    the nearest of these."""
    return F.timestamp_millis(F.least(F.greatest(_col(ms), F.lit(-62_135_596_800_000)), F.lit(253_402_300_799_999)))
