"""The due rule on a hand-checked fleet (all rows made up for the test)."""

from tests.fleet_case import HAND_DOCUMENTS, document, outlook, HAND_OUTLOOKS, write_fleet
from wearcast.plans import projections, series


def keys(df):
    return [(r.damage_id, r.damage_type_id) for r in df.collect()]


def test_all_tenants_in_order(spark, workdir):
    root = write_fleet(spark, workdir)
    assert keys(projections.due_projections(spark, root)) == [("d4", 1), ("d1", 1), ("d3", 2)]


def test_one_tenant(spark, workdir):
    root = write_fleet(spark, workdir)
    assert keys(projections.due_projections(spark, root, user=5)) == [("d1", 1), ("d3", 2)]


def test_latest_history_only(spark, workdir):
    root = write_fleet(spark, workdir)
    got = projections.due_projections(spark, root, history="latest")
    assert keys(got) == [("d1", 1), ("d3", 2)]


def test_cold_start_makes_every_valid_series_due(spark, workdir):
    root = write_fleet(spark, workdir, outlooks=[])
    assert keys(projections.due_projections(spark, root, cold_start=True)) == [
        ("d4", 1), ("d1", 1), ("d1", 2), ("d2", 1), ("d3", 1), ("d3", 2)]


def test_bad_rows_are_rejected_alone(spark, workdir):
    docs = HAND_DOCUMENTS + [
        document("e1", 11, [1], []),
        document("e2", 11, [], [0.0, 5000.0]),
        document("e3", 11, [3], [0.0, 5000.0], damages={"1": ([0.0, 1.0], None, None)}),
        document("e4", 11, [1], [0.0, 5000.0], damages={"1": ([0.0], None, None)}),
        document("e5", 11, [1], [0.0, float("nan")]),
        document("e6", 11, [1], [0.0, 5000.0], damages={"1": ([0.0, None], None, None)}),
    ]
    root = write_fleet(spark, workdir, documents=docs)
    rejected = {r.damage_id: r.reason
                for r in series.rejected_series(series.prepare_series(spark, root)).collect()}
    assert rejected == {"e1": "no_readings", "e2": "null_type", "e3": "type_missing",
                        "e4": "length_mismatch", "e5": "null_value", "e6": "null_value"}
    due = keys(projections.due_projections(spark, root))
    assert due == [("d4", 1), ("d1", 1), ("d3", 2)]


def test_unreadable_stamp_counts_as_never_stamped(spark, workdir):
    # Made-up history rows whose stamps cannot be read.
    extra = [outlook("o6", "d3", 2, [0.0, 9000.0], "not a date"),
             outlook("o7", "d2", 1, [0.0, 9000.0], " None\n")]
    root = write_fleet(spark, workdir, outlooks=HAND_OUTLOOKS + extra)
    due = keys(projections.due_projections(spark, root))
    assert due == [("d4", 1), ("d1", 1), ("d3", 2)]


def test_upper_case_history_id_still_matches(spark, workdir):
    docs = [document("ab12", 31, [1], [0.0, 4000.0])]
    hist = [outlook("o1", "AB12", 1, [3500.0, 9000.0], '"2020-02-11 00:00:00"')]
    root = write_fleet(spark, workdir, documents=docs, outlooks=hist)
    assert keys(projections.due_projections(spark, root)) == []


def test_tenant_filter_reaches_the_scan(spark, data_dir):
    plan = projections.due_projections(spark, f"{data_dir}/sf0.001", user=5)._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "EqualTo(user_id,5)" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
