"""Calendar fields, rounding, working days and durations on wall-clock times.

All arithmetic is on timestamps without a zone, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def micros_since_epoch(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), ts)


def from_epoch_micros(m: Column) -> Column:
    return F.timestamp_add("MICROSECOND", m, epoch())


def as_instant(ts: Column) -> Column:
    """A UTC wall-clock time as a zone-aware timestamp, independent of the session zone."""
    return F.timestamp_micros(micros_since_epoch(ts))


def as_wall_time(instant: Column) -> Column:
    """The UTC wall-clock time of a zone-aware timestamp."""
    return from_epoch_micros(F.unix_micros(instant))


def floor_to(ts: Column, unit_micros: int) -> Column:
    m = micros_since_epoch(ts)
    return from_epoch_micros(m - F.pmod(m, F.lit(unit_micros)))


def ceil_to(ts: Column, unit_micros: int) -> Column:
    m = micros_since_epoch(ts)
    r = F.pmod(m, F.lit(unit_micros))
    return from_epoch_micros(F.when(r == 0, m).otherwise(m - r + unit_micros))


def round_half_even_to(ts: Column, unit_micros: int) -> Column:
    """Nearest multiple of the unit from the epoch; exact halves go to the even one."""
    m = micros_since_epoch(ts)
    r = F.pmod(m, F.lit(unit_micros))
    base = m - r
    k = F.floor(base / F.lit(unit_micros)).cast("bigint")
    up = (r * 2 > unit_micros) | ((r * 2 == unit_micros) & (F.pmod(k, F.lit(2)) == 1))
    return from_epoch_micros(F.when(up, base + unit_micros).otherwise(base))


def is_leap_year(year: Column) -> Column:
    return (F.pmod(year, F.lit(4)) == 0) & (
        (F.pmod(year, F.lit(100)) != 0) | (F.pmod(year, F.lit(400)) == 0)
    )


WORKING_DAYS = (0, 1, 2, 3, 4)


def weekdays_between(start: Column, end: Column, days=WORKING_DAYS, holidays=()) -> Column:
    """Working dates d with start <= d < end.

    ``days`` are the working days of the week (Monday is 0) and ``holidays``
    the dates that are not worked; both are short lists. When end is before
    start the count is negative and covers end < d <= start, as a business-day
    count that excludes its end day does. Each day of the week is counted in
    closed form, so no calendar table or per-day rows are needed.
    """
    backwards = end < start
    a = F.when(backwards, F.date_add(end, 1)).otherwise(start)
    b = F.when(backwards, F.date_add(start, 1)).otherwise(end)
    span, first = F.datediff(b, a), F.weekday(a)
    count = F.lit(0).cast("bigint")
    for day in sorted(set(days)):
        count = count + F.floor((span + 6 - F.pmod(F.lit(day) - first, F.lit(7))) / 7)
    for holiday in sorted({h for h in holidays if h.weekday() in days}):
        count = count - F.when((F.lit(holiday) >= a) & (F.lit(holiday) < b), 1).otherwise(0)
    return F.when(backwards, -count).otherwise(count).cast("bigint")


def yearly_days_between(start: Column, end: Column, month_days, days=WORKING_DAYS) -> Column:
    """Dates d with start <= d < end that fall on one of the ``(month, day)`` pairs and a working day.

    29 February counts in the years that have it.
    """
    count = F.lit(0)
    years = F.sequence(F.year(start), F.greatest(F.year(start), F.year(end)))
    for month, day in sorted(set(month_days)):
        exists = lambda y: is_leap_year(y) if (month, day) == (2, 29) else F.lit(True)
        hits = F.filter(F.transform(years, lambda y: F.when(exists(y), F.make_date(y, F.lit(month), F.lit(day)))),
                        lambda d: (d >= start) & (d < end) & F.weekday(d).isin(list(days)))
        count = count + F.size(hits)
    return count.cast("bigint")


def duration_parts(start: Column, end: Column) -> dict[str, Column]:
    """Elapsed seconds and its day/hour/minute/second/microsecond parts.

    Parts are null for negative spans.
    """
    us = F.timestamp_diff("MICROSECOND", start, end)
    ok = us >= 0
    return {
        "total_seconds": us / F.lit(1_000_000.0),
        "days": F.when(ok, F.floor(us / MICROS["day"]).cast("bigint")),
        "hours": F.when(ok, F.floor(F.pmod(us, F.lit(MICROS["day"])) / MICROS["hour"]).cast("int")),
        "minutes": F.when(ok, F.floor(F.pmod(us, F.lit(MICROS["hour"])) / MICROS["minute"]).cast("int")),
        "seconds": F.when(ok, F.floor(F.pmod(us, F.lit(MICROS["minute"])) / MICROS["second"]).cast("int")),
        "micros": F.when(ok, F.pmod(us, F.lit(MICROS["second"])).cast("int")),
    }


def week_ending_sunday(ts: Column) -> Column:
    """The Sunday (at 00:00) closing the Monday-to-Sunday week of ``ts``."""
    day = F.to_date(ts)
    return F.next_day(F.date_sub(day, 1), "Sun").cast("timestamp_ntz")


def time_of_day_text(ts: Column) -> Column:
    """``HH:mm:ss.SSSSSS``; sorts like the time of day it names."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS")


def add_weekdays(day: Column, k: int) -> Column:
    """The date ``k`` (>= 0) Monday-to-Friday days after ``day``.

    A weekend day first rolls forward to Monday, as a business-day offset
    with forward rolling does.
    """
    w0 = F.weekday(day)
    rolled = F.when(w0 == 5, F.date_add(day, 2)).when(w0 == 6, F.date_add(day, 1)).otherwise(day)
    w = F.weekday(rolled)
    weeks, rem = divmod(k, 5)
    extra = F.when(w + rem >= 5, F.lit(2)).otherwise(F.lit(0))
    return F.date_add(rolled, F.lit(weeks * 7 + rem) + extra)
