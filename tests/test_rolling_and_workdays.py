"""Sliding quantiles, working days and rank correlation against plain counts."""

import datetime as dt
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.functions import temporal
from wearcast.operators.correlation import inversions, kendall
from wearcast.operators.rolling import rolling_quantiles, sorted_windows, spikes
from wearcast.operators.workdays import add_working_days, is_worked, numbered_days


def test_windows_are_sorted_at_every_place():
    rng = random.Random(1)
    values = [rng.choice([None, float("nan"), *range(9)]) for _ in range(300)]
    for before, after in ((0, 0), (4, 0), (3, 5), (400, 400)):
        for place, window in enumerate(sorted_windows(values, before, after)):
            held = values[max(0, place - before):place + after + 1]
            assert window == sorted(v for v in held if v is not None and v == v)


def test_quantiles_of_a_long_series():
    """40,000 readings with windows of 5,000, where sorting every window anew would take minutes."""
    values = np.random.default_rng(2).normal(size=40_000)
    began = time.monotonic()
    median, high = rolling_quantiles(values.tolist(), 5000, (0.5, 0.9))
    assert time.monotonic() - began < 20
    for place in (0, 17, 4999, 5000, 23_456, 39_999):
        window = values[max(0, place - 4999):place + 1]
        assert median[place] == pytest.approx(np.quantile(window, 0.5))
        assert high[place] == pytest.approx(np.quantile(window, 0.9))
    assert rolling_quantiles([None, 1.0, 2.0], 2, (0.5,), min_count=2) == [[None, None, 1.5]]


def test_single_wrong_readings_are_replaced():
    middle, spike, cleaned = spikes([1.0, 1.1, 9.0, 1.2, None, 1.3, float("inf"), 1.4], 2, 3.0)
    assert spike == [False, False, True, False, False, False, False, False]
    assert cleaned == [1.0, 1.1, middle[2], 1.2, None, 1.3, None, 1.4]
    assert spikes([], 2, 3.0) == ([], [], [])


HOLIDAYS = [dt.date(2024, 3, 29), dt.date(2024, 3, 30), (2, 29), (12, 25)]


@pytest.mark.parametrize("n", [-12, -1, 0, 1, 7])
@pytest.mark.parametrize("days", [(0, 1, 2, 3, 4), (6,), (0, 5)])
def test_working_days_forward_and_back_equal_a_count_by_day(spark, n, days):
    def count(day):
        left, step = abs(n), 1 if n >= 0 else -1
        while left or not is_worked(day, days, HOLIDAYS):
            day += dt.timedelta(step)
            left -= is_worked(day, days, HOLIDAYS) and left > 0
        return day

    dates = [dt.date(2024, 2, 20) + dt.timedelta(i) for i in range(60)] + [dt.date(2023, 12, 24)]
    rows = spark.createDataFrame([(d, 1) for d in [*dates, None, dates[0]]], "d date, due int")
    found = add_working_days(rows, "d", n, "due", days, HOLIDAYS).collect()
    assert len(found) == len(dates) + 2
    assert {r.d: r.due for r in found} == {None: None, **{d: count(d) for d in dates}}


def test_calendars_without_work_and_tables_without_dates(spark):
    with pytest.raises(ValueError):
        numbered_days(dt.date(2024, 1, 1), dt.date(2024, 1, 2), 1, days=())
    none = spark.createDataFrame([(None,)], "d date")
    assert add_working_days(none, "d", 3, "due").collect() == [(None, None)]


def test_a_holiday_on_29_february(spark):
    rows = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2029, 1, 1))], "a date, b date")
    count = temporal.yearly_days_between(F.col("a"), F.col("b"), ((2, 29),))
    assert rows.select(count).first()[0] == 2  # Thursday in 2024, Tuesday in 2028


def plain_tau(pairs):
    sign = lambda a, b: (a > b) - (a < b)
    both = [(sign(a[0], b[0]), sign(a[1], b[1])) for i, a in enumerate(pairs) for b in pairs[:i]]
    x, y = sum(s != 0 for s, _ in both), sum(s != 0 for _, s in both)
    return sum(a * b for a, b in both) / (x * y)**0.5 if x and y else None


@pytest.mark.parametrize("slice_rows", [None, 7])
def test_kendall_equals_all_pairs(spark, slice_rows):
    """With many ties, null groups, equal values, and slices far smaller than a group."""
    rng = random.Random(5)
    rows = [("a", x := rng.randrange(12), float(x + rng.randrange(9))) for _ in range(200)]
    rows += [(None, rng.random(), rng.random()) for _ in range(60)]
    rows = [(g, float(x), y) for g, x, y in rows] + [("flat", 1.0, float(i)) for i in range(5)] + [("one", 1.0, 2.0)]
    frame = spark.createDataFrame([*rows, ("a", None, 1.0), ("a", 1.0, None)], "g string, x double, y double").repartition(5)
    found = {r.g: (r.n, r.tau) for r in kendall(frame, ["g"], "x", "y", slice_rows).collect()}
    assert set(found) == {"a", None, "flat", "one"}
    for group, (n, tau) in found.items():
        pairs = [(x, y) for g, x, y in rows if g == group]
        assert n == len(pairs) and (tau == pytest.approx(plain_tau(pairs)) if plain_tau(pairs) is not None else tau is None)


def test_inversions():
    rng = random.Random(6)
    for n in (0, 1, 2, 3, 8, 77):
        values = rng.sample(range(1000), n)
        assert inversions(np.array(values)) == sum(a > b for i, b in enumerate(values) for a in values[:i])
