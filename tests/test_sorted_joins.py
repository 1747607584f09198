"""As-of and interval joins over sorted ranges against plain loops."""

import datetime as dt
import random

import pytest

from wearcast.operators.joins import asof_join, interval_join_sorted
from wearcast.operators.ordering import carry_forward


def nearest(rows, key, t, direction, exact, tolerance):
    """The matching right row of a left row, by looking at all of them."""
    if t is None:
        return None
    same = [r for r in rows if r[0] == key and r[1] is not None and (exact or r[1] != t)]
    back = max((r for r in same if r[1] <= t), key=lambda r: (r[1], r[2]), default=None)
    ahead = min((r for r in same if r[1] >= t), key=lambda r: (r[1], r[2]), default=None)
    found = {"backward": back, "forward": ahead}.get(direction)
    if direction == "nearest":
        found = min((r for r in (back, ahead) if r), key=lambda r: (abs(r[1] - t), r is ahead), default=None)
    return found[2] if found and (tolerance is None or abs(found[1] - t) <= tolerance) else None


@pytest.mark.parametrize("by", [[], ["k"]])
@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
@pytest.mark.parametrize("exact, tolerance", [(True, None), (False, 2.5)])
def test_asof_join_of_any_size_equals_a_loop(spark, by, direction, exact, tolerance):
    rng = random.Random(7)
    number = lambda: rng.choice([None, *[i / 2 for i in range(60)]])
    key = lambda: rng.choice(["a", "a", "a", "b", None]) if by else "a"
    left = [(key(), number(), i) for i in range(150)]
    right = [(key(), number(), i) for i in range(60)]
    joined = asof_join(spark.createDataFrame(left, "k string, t double, n int").repartition(5),
                       spark.createDataFrame(right, "k string, s double, m int").repartition(3),
                       by, "t", "s", ["m"], direction, exact, tolerance, bounded=False)
    assert {r.n: r.m for r in joined.collect()} == {
        n: nearest(right, k, t, direction, exact, tolerance) for k, t, n in left}


def test_asof_join_over_times_and_empty_sides(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    left = spark.createDataFrame([(at(3),), (at(9),)], "t timestamp_ntz")
    right = spark.createDataFrame([(at(2), "x"), (at(5), "y")], "s timestamp_ntz, m string")
    found = lambda r, **how: [x.m for x in asof_join(left, r, [], "t", "s", ["m"], **how).orderBy("t").collect()]
    assert found(right) == ["x", "y"]
    assert found(right, tolerance=7200) == ["x", None]
    assert found(right.limit(0)) == [None, None]
    assert asof_join(left.limit(0), right, [], "t", "s", ["m"]).count() == 0


@pytest.mark.parametrize("by", [[], ["k"]])
def test_points_find_all_intervals_that_hold_them(spark, by):
    """Long intervals, single points, repeats and intervals that hold nothing."""
    rng = random.Random(8)
    number = lambda: rng.choice([None, *range(400)])
    key = lambda: rng.choice(["a", "a", "b", None]) if by else "a"
    points = [(key(), number(), i) for i in range(600)]
    intervals = [(key(), 0, 400, -1), (key(), 7, 7, -2), (key(), 500, 900, -3), (key(), 9, 5, -4)]
    intervals += [(key(), low, low + rng.randrange(30) if low is not None else 5, i) for i, low in
                  enumerate(number() for _ in range(200))]
    pairs = interval_join_sorted(
        spark.createDataFrame(points, "k string, x int, n int").repartition(4),
        spark.createDataFrame(intervals, "k string, low int, high int, m int").select(*by, "low", "high", "m"),
        "x", "low", "high", by)
    assert pairs.columns == ["k", "x", "n", "low", "high", "m"]
    expected = sorted((n, m) for k, x, n in points for i, low, high, m in intervals
                      if k == i and k is not None and None not in (x, low) and low <= x <= high)
    assert sorted((r.n, r.m) for r in pairs.collect()) == expected


def test_values_are_carried_over_ranges(spark):
    values = [None, 3, None, None, 5, None, 7, None] + [None] * 50
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v int").repartition(6)
    carried, last, own = {}, None, {}
    for i, v in enumerate(values):
        carried[i] = last
        last = v if v is not None else last
        own[i] = last
    result = carry_forward(rows, [rows["i"]], {"before": rows["v"]}, own=False).collect()
    assert {r.i: r.before for r in result} == carried
    assert {r.i: r.last for r in carry_forward(rows, [rows["i"]], {"last": rows["v"]}).collect()} == own
