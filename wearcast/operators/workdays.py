"""Working days by number: look up a date's number, count on or back, look up the date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.temporal import WORKING_DAYS


def is_worked(day: dt.date, days=WORKING_DAYS, holidays=()) -> bool:
    """``holidays`` are dates, or ``(month, day)`` pairs for every year that has them."""
    return day.weekday() in days and day not in holidays and (day.month, day.day) not in holidays


def numbered_days(first: dt.date, last: dt.date, n: int, days=WORKING_DAYS, holidays=()) -> list[tuple[dt.date, int, bool]]:
    """Every date with the working days before it, reaching ``n`` working days beyond ``first`` and ``last``.

    The list is as long as the time between the dates, however many rows ask for it.
    """
    holidays = frozenset(holidays)
    yearly = {h for h in holidays if isinstance(h, tuple)}
    if not any(is_worked(dt.date(2023, 1, 1) + dt.timedelta(i), days, yearly) for i in range(28 * 366)):
        raise ValueError("no day is ever worked")

    def beyond(day: dt.date, step: int) -> dt.date:
        left = n
        while left:
            day += dt.timedelta(step)
            left -= is_worked(day, days, holidays)
        return day

    day, last, number, table = beyond(first, -1), beyond(last, 1), 0, []
    while day <= last:
        worked = is_worked(day, days, holidays)
        table.append((day, number, worked))
        number += worked
        day += dt.timedelta(1)
    return table


def add_working_days(df: DataFrame, date: str, n: int, name: str, days=WORKING_DAYS, holidays=()) -> DataFrame:
    """The ``n``-th working day after ``date`` (before it if negative), the date itself not counted.

    With 0, the date itself if it is worked, else the next working day. A null date gives null.
    """
    first, last = df.agg(F.min(date), F.max(date)).first()
    if first is None:
        return df.withColumn(name, F.lit(None).cast("date"))
    table = df.sparkSession.createDataFrame(
        numbered_days(first, last, abs(n) + 1, days, holidays), "_day date, _number long, _worked boolean")
    # One row per date of the calendar: small whatever the size of the data.
    numbers = F.broadcast(table)
    dates = F.broadcast(table.where("_worked").select(F.col("_number").alias("_target"), F.col("_day").alias(name)))
    own = F.col("_worked").cast("long") if n > 0 else F.lit(0)
    target = F.col("_number") + own + (n - 1 if n > 0 else n)
    return (
        df.drop(name).join(numbers, F.col(date) == F.col("_day"), "left").withColumn("_target", target)
        .join(dates, "_target", "left").drop("_target", "_day", "_number", "_worked"))
