"""Long series, rare values and late or failing rows (all made up for the tests)."""

import datetime as dt
import io
import json
import os
from contextlib import redirect_stdout

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fleet_case import document, ts, write_fleet
from wearcast import schemas
from wearcast.functions import temporal
from wearcast.operators import aggregates, joins, ordering, windows
from wearcast.plans import collections, jobs, lookups, projections, readings, scoring, series_stats
from wearcast.sources import tables
from wearcast.streaming import submissions


def plan_of(df) -> str:
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_every_damage_type_is_reported(spark, workdir):
    docs = [document("d1", 11, [7], [0.0, 100.0]), document("d2", 12, [1, 12], [0.0, 50.0])]
    root = write_fleet(spark, workdir, documents=docs)
    long = {(r.damage_id, r.damage_type_id): r.last_damage for r in series_stats.last_damage_long(spark, root).collect()}
    assert long == pytest.approx({("d1", 7): 0.07, ("d2", 1): 0.005, ("d2", 12): 0.06})
    grid = {(r.component_type_id, r.damage_type_id): r.series for r in series_stats.type_grid_counts(spark, root).collect()}
    assert grid == {(1, 1): 1, (1, 7): 1, (1, 12): 1}


def test_a_series_of_forty_thousand_readings(spark, workdir):
    n = 40_000
    rng = np.random.default_rng(3)
    damage = rng.random(n).round(3)
    known = rng.random(n) > 0.4
    values = [float(d) if k else None for d, k in zip(damage, known)]
    miles = [float(i * 3) for i in range(n)]
    root = write_fleet(spark, workdir, documents=[document("d1", 11, [1], miles, {"1": (values, values, values)})])
    line = pd.Series(values, dtype="float64")

    def column(df, name):
        return df.orderBy("pos").toPandas()[name].astype("float64")

    filled = readings.fill_missing_damage(spark, root)
    np.testing.assert_array_equal(column(filled, "damage_ffill"), line.ffill())
    np.testing.assert_array_equal(column(filled, "damage_bfill"), line.bfill())
    np.testing.assert_allclose(column(readings.interpolate_damage(spark, root), "damage"),
                               line.interpolate(limit_area="inside"))
    np.testing.assert_allclose(column(readings.ewm_damage(spark, root), "ewm"),
                               line.ewm(span=5, ignore_na=False).mean())


def test_readings_are_not_shuffled_one_by_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (readings.cumulative_wear, readings.interpolate_damage, readings.rolling_damage_mean):
        assert plan_of(job(spark, root)).count("Exchange") == 1
    assert "rangepartitioning" not in plan_of(scoring.projection_run(spark, root))


def test_an_empty_history_keeps_the_threshold(spark, workdir):
    docs = [document("near", 11, [1], [0.0, 900.0]), document("far", 11, [1], [0.0, 1100.0])]
    root = write_fleet(spark, workdir, documents=docs, outlooks=[])
    due = lambda **how: sorted(r.damage_id for r in projections.due_projections(spark, root, **how).collect())
    assert due() == ["far"]
    assert due(cold_start=True) == ["far", "near"]


def test_histogram_counts_values_on_edges_to_their_right(spark):
    rng = np.random.default_rng(1)
    for lo, hi in ((185.0, 54557.6), (0.1, 0.7), (-3.3, 9.9)):
        edges = lo + np.arange(21) * ((hi - lo) / 20)
        edges[-1] = hi
        x = np.concatenate([edges, rng.uniform(lo, hi, 200)])
        got = aggregates.equal_width_histogram(spark.createDataFrame(pd.DataFrame({"x": x})), "x", 20).toPandas()
        want = [((x >= a) & ((x < b) | (b == hi))).sum() for a, b in zip(edges, edges[1:])]
        assert got["count"].tolist() == want


def test_asof_join_on_wall_clock_times(spark):
    at = lambda text: ts(f"2024-01-01 {text}")
    left = spark.createDataFrame([(1, at("10:00:00")), (1, at("12:00:00")), (1, None)], "k int, t timestamp_ntz")
    right = spark.createDataFrame([(1, at("09:00:00"), "a"), (1, at("10:20:00"), "b")], "k int, t timestamp_ntz, v string")
    found = lambda **how: [r.v for r in joins.asof_join(left, right, ["k"], "t", "t", ["v"], **how)
                           .orderBy(F.col("t").asc_nulls_last()).collect()]
    assert found(direction="nearest") == ["b", "b", None]
    assert found(direction="backward", tolerance=3600) == ["a", None, None]
    assert found(direction="forward") == ["b", None, None]


def test_ordered_merge_carries_values_forward(spark):
    left = spark.createDataFrame([("a", 1, 10), ("a", 4, 40), ("b", 2, 5)], "k string, t int, x int")
    right = spark.createDataFrame([("a", 2, "p"), ("a", 4, "q"), ("b", 1, "r")], "k string, t int, y string")
    rows = joins.merge_ordered(left, right, ["k"], "t", ["x", "y"]).orderBy("k", "t").collect()
    assert [tuple(r) for r in rows] == [
        ("a", 1, 10, None), ("a", 2, 10, "p"), ("a", 4, 40, "q"), ("b", 1, None, "r"), ("b", 2, 5, "r")]


def test_a_late_callback_does_not_take_a_job_back(spark, workdir):
    request = (1, "j", "Pending", False, False, 5, ts("2024-05-01 02:00:00"), "damage-outlook", "d1", 1, "s")
    fields = [f.name for f in schemas.TASK_EVENTS.fields]

    def event(status, when):
        known = {"job_id": "j", "status": status, "event_time": ts(when), "received_at": ts(when)}
        return tuple(known.get(name) for name in fields)

    events = [event("Finished", "2024-05-01 03:00:00"), event("In Progress", "2024-05-01 04:00:00")]
    root = write_fleet(spark, workdir, requests=[request], events=events)
    rows = lookups.job_timeline(spark, root).orderBy("t").collect()
    assert [(r.status, r.status_so_far) for r in rows] == [
        ("Submitted", "Submitted"), ("Finished", "Finished"), ("In Progress", "Finished")]


def picky(distance, damage):
    if len(distance) == 2:
        raise ValueError("too short")
    return distance, damage


def test_one_failing_series_does_not_end_the_run(spark, workdir):
    root = write_fleet(spark, workdir)
    rows = scoring.custom_model_scoring(spark, root, "picky", picky).collect()
    errors = {r.damage_id: r.error for r in rows}
    assert errors == {"d1": None, "d3": "ValueError: too short", "d4": "ValueError: too short"}
    assert all((r.results_damage is None) == (r.error is not None) for r in rows)
    ledger = os.path.join(workdir, "ledger")
    assert scoring.projection_run(spark, root, model_name="picky", ledger_dir=ledger).count() == 3
    assert spark.read.parquet(ledger).count() == 1


def export_line(doc_id, when):
    return json.dumps({"_id": {"$oid": doc_id}, "component_type_vehicle_id": 7, "damages_types": [1],
                       "mileages": [1.0], "damages": {}, "updated_at": {"$date": when}})


def test_export_batches_build_on_each_other(spark, workdir):
    collection = os.path.join(workdir, "collection")
    for i, doc_id in enumerate(["aa01", "aa02"]):
        root = write_fleet(spark, os.path.join(workdir, f"batch{i}"))
        line = (1, ts("2024-12-01 00:00:00"), export_line(doc_id, "2024-01-02T03:04:05.678Z"))
        spark.createDataFrame([line], schemas.DAMAGE_EXPORTS).write.mode("overwrite").parquet(
            os.path.join(root, "damage_exports.parquet"))
        merged = collections.upsert_damage_exports(spark, root, collection)
    assert {"aa01", "aa02", "d1"} <= {r["_id"] for r in merged.collect()}


def test_late_submissions_correct_published_hours(spark, workdir):
    source, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")

    def arrive(*times):
        rows = [(i, None, "Pending", False, False, 5, ts(t), "damage-outlook", "d", 1, None) for i, t in enumerate(times)]
        spark.createDataFrame(rows, schemas.REQUESTS).coalesce(1).write.mode("append").parquet(source)
        submissions.run_submission_stream(spark, source, out)

    arrive("2024-05-01 02:10:00", "2024-05-01 03:30:00")
    arrive("2024-05-09 02:10:00")
    arrive("2024-05-01 02:59:59")
    hour = lambda r: r.window_start.strftime("%d %H")
    assert sorted((hour(r), r.submissions) for r in submissions.streamed_hourly(spark, out).collect()) == [
        ("01 02", 2), ("01 03", 1), ("09 02", 1)]
    published = submissions.published_hourly(spark, out).orderBy("batch", "window_start").collect()
    assert [(hour(r), r.submissions) for r in published] == [("01 02", 1), ("01 03", 1), ("01 02", 2)]


def test_working_days_with_holidays_and_other_weeks(spark):
    holidays = [dt.date(2024, 1, 1), dt.date(2024, 3, 29), dt.date(2024, 3, 30)]
    days = [dt.date(2023, 12, 20) + dt.timedelta(days=i) for i in range(0, 120, 7)]
    pairs = [(a, b) for a in days for b in (a, a + dt.timedelta(days=1), dt.date(2024, 2, 3), dt.date(2024, 4, 7))]
    table = spark.createDataFrame(pairs, "a date, b date")
    for mask in ((0, 1, 2, 3, 4), (6, 0, 1, 2, 3)):
        got = [r.n for r in table.select(temporal.weekdays_between(F.col("a"), F.col("b"), mask, holidays).alias("n")).collect()]
        text = "".join("1" if d in mask else "0" for d in range(7))
        assert got == [int(np.busday_count(a, b, weekmask=text, holidays=holidays)) for a, b in pairs]


def test_error_messages_are_split_by_code(spark, workdir):
    texts = {"a": "404 no such model 500 worker 1404 gone", "b": "timed out  503 busy", "c": None, "d": "  ", "e": "400 401 x"}
    failed = spark.createDataFrame(list(texts.items()), "job_id string, error string")
    got = {}
    for r in jobs.job_errors(failed).orderBy("job_id", "pos").collect():
        got.setdefault(r.job_id, []).append((r.pos, r.code, r.kind, r.message))
    assert got == {
        "a": [(1, 404, "client", "no such model"), (2, 500, "server", "worker 1404 gone")],
        "b": [(1, None, "unknown", "timed out"), (2, 503, "server", "busy")],
        "c": [(1, None, "unknown", None)], "d": [(1, None, "unknown", None)],
        "e": [(1, 400, "client", ""), (2, 401, "client", "x")]}


def test_faults_go_to_tables_by_kind(spark, data_dir, workdir):
    out = os.path.join(workdir, "errors")
    errors = jobs.route_job_errors(spark, os.path.join(data_dir, "sf0.01"), out)
    for kind in ("client", "server"):
        stored = spark.read.parquet(f"{out}/{kind}")
        assert stored.count() == errors.where(F.col("kind") == kind).count() > 0


def test_a_second_backfill_finds_nothing(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.01")
    first = jobs.backfill_series_keys(spark, root)
    assert first.where("filled").count() > 0
    again = os.path.join(workdir, "again")
    first.drop("filled").write.parquet(f"{again}/requests.parquet")
    tables.read_table(spark, root, "task_events").write.parquet(f"{again}/task_events.parquet")
    assert jobs.backfill_series_keys(spark, again).where("filled").count() == 0


def test_holidays_of_every_year_shorten_the_wait(spark):
    rows = spark.createDataFrame([(dt.date(2023, 12, 20), dt.date(2025, 1, 3))], "a date, b date")
    got = rows.select(temporal.yearly_days_between(F.col("a"), F.col("b"), ((1, 1), (12, 25), (12, 28)))).first()[0]
    assert got == 5


def test_nth_rows_and_limited_fills(spark):
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate([1.0, None, None, None, 5.0])] + [("b", 0, 9.0)],
                                 "g string, i int, v double")
    nth = lambda n: sorted((r.g, r.i) for r in ordering.nth_row_per_group(rows, ["g"], ["i"], n).collect())
    assert nth(0) == [("a", 0), ("b", 0)] and nth(1) == [("a", 1)] and nth(-1) == [("a", 4), ("b", 0)]
    w, back = windows.spec(["g"], ["i"]), windows.backwards(["g"], ["i"])
    filled = rows.select("g", "i", windows.forward_fill(F.col("v"), w, 2).alias("f"),
                         windows.backward_fill(F.col("v"), back, 1).alias("b")).where("g = 'a'").orderBy("i").collect()
    assert [(r.f, r.b) for r in filled] == [(1.0, 1.0), (1.0, None), (1.0, None), (None, 5.0), (5.0, 5.0)]
