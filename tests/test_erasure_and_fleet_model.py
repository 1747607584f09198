"""Owners' data is erased everywhere, and the fleet-trained model beats each series' own line."""

import json
import os

import numpy as np
import pytest

from tests.compare import assert_same, data_root
from tests.fleet_case import component, document, outlook, ts, vehicle, write_fleet
from wearcast import schemas
from wearcast.plans import erasure, fleet_model
from wearcast.sources.versions import latest_version


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_erasure_equals_the_sql_and_leaves_nothing(spark, workdir, scale):
    if not os.path.isdir(data_root(scale)):
        pytest.skip(f"no {scale} tables")
    report = erasure.erase_owner(spark, data_root(scale), versions=workdir)
    assert_same(report, erasure.ERASE_OWNER_SQL, data_root(scale))
    again = erasure.erase_owner(spark, latest_version(spark, workdir), versions=f"{workdir}/second").collect()
    assert {r.table_name: r.removed for r in again} == dict.fromkeys(erasure.OWNER_TABLES, 0)
    assert {r.table_name: r.kept for r in again} == {r.table_name: r.kept for r in report.collect()}


def test_erasure_follows_ids_through_broken_lines_and_other_letter_case(spark, workdir):
    stored, exported, other = "a" * 23 + "1", "b" * 23 + "2", "c" * 23 + "3"

    def request(i, job, user, doc):
        return (i, job, "Pending", False, False, user, ts("2024-05-01"), "damage-outlook", doc, 1, None)

    def event(job, doc):
        param = doc if doc is None or doc == "not JSON" else json.dumps({"damage_id": doc})
        return (job, "Pending", None, None, False, None, None, param, ts("2024-05-02"), ts("2024-05-02"))

    # Made-up rows of two owners.
    root = write_fleet(
        spark, f"{workdir}/fleet", vehicles=[vehicle(1, 5, None), vehicle(2, 7, None), vehicle(3, None, None)],
        components=[component(11, 1), component(12, 1), component(21, 2), component(22, None)],
        documents=[document(stored, 11, [1], [1.0]), document(other, 21, [1], [1.0])],
        outlooks=[outlook("o1", stored.upper(), 1, [1.0], None), outlook("o2", other, 1, [1.0], None), outlook("o3", None, 1, None, None)],
        requests=[request(1, "j1", 5, None), request(2, "j2", None, exported), request(3, "j3", 7, other), request(4, None, 5, other), request(5, None, None, None)],
        events=[event("j1", None), event("j2", "not JSON"), event("late", stored.upper()), event("j3", other), event(None, None)])
    lines = ['{"_id": {"$oid": "%s"}, "component_type_vehicle_id": 12}' % exported, '{"_id": {"$oid": "%s' % stored.upper(),
             '{"note": "f%s9"}' % exported, '{"_id": {"$oid": "%s"}, "component_type_vehicle_id": 21}' % other, "", None]
    spark.createDataFrame([(i, ts("2024-06-01"), line) for i, line in enumerate(lines)], schemas.DAMAGE_EXPORTS).write.mode(
        "overwrite").parquet(f"{root}/damage_exports.parquet")
    report = erasure.erase_owner(spark, root, versions=f"{workdir}/versions").collect()
    assert {r.table_name: (r.removed, r.kept) for r in report} == {
        "vehicles": (1, 2), "component_type_vehicle": (2, 2), "component_damages": (1, 1), "damage_outlooks": (1, 2),
        "requests": (3, 2), "task_events": (3, 2), "damage_exports": (3, 3)}
    kept = spark.read.parquet(f"{latest_version(spark, f'{workdir}/versions')}/requests.parquet")
    before = spark.read.parquet(f"{root}/requests.parquet")
    assert sorted(map(str, kept.collect())) == sorted(map(str, before.where("request_id in (3, 5)").collect()))


def test_fleet_model_beats_the_line(spark):
    rows = fleet_model.fleet_trained_projection(spark, data_root("sf0.1")).toPandas()
    assert len(rows) > 5000 and not rows.duplicated(["damage_id", "damage_type_id"]).any()
    assert np.isfinite(rows["projected"]).all()
    error = {c: np.sqrt(np.mean((rows[c] - rows["actual"]) ** 2)) for c in ("line", "projected")}
    assert error["projected"] <= 0.8 * error["line"]


def test_fleet_model_sees_no_later_readings_of_its_own_series(spark, workdir):
    rng = np.random.default_rng(3)

    def fleet(last):
        made = np.random.default_rng(4)
        docs = []
        for i in range(60):
            x = np.sort(made.uniform(0, 20000, 8)).tolist()
            y = (0.05 + made.uniform(0.5, 1.5) * np.array(x) / 10000 + made.normal(0, 0.02, 8)).tolist()
            if i == 0:
                y[4:] = last
            docs.append(document(f"d{i}", i, [1], x, {"1": (y, y, y)}))
        return docs

    results = [
        {r.damage_id: r for r in fleet_model.fleet_trained_projection(
            spark, write_fleet(spark, f"{workdir}/{name}", documents=fleet(last))).collect()}
        for name, last in (("low", [0.0] * 4), ("high", rng.uniform(50, 90, 4).tolist()))]
    assert len(results[0]) == 60
    assert results[0]["d0"].projected == pytest.approx(results[1]["d0"].projected, rel=1e-9)
    assert results[0]["d0"].actual != results[1]["d0"].actual


def test_fleet_model_on_odd_series(spark, workdir):
    nan, inf = float("nan"), float("inf")

    def one(name, t, x, y):
        return document(name, 1, [t], x, {str(t): (y, y, y)})

    root = write_fleet(spark, workdir, documents=[
        one("alone", 1, [0.0, 1000.0, 2000.0, 3000.0, 4000.0, 5000.0], [0.0, 0.1, 0.2, 0.3, 0.4, 0.6]),
        one("same place", 2, [5.0, 5.0, 5.0, 6.0, 7.0, 8.0], [0.0] * 6),
        one("falls back", 2, [0.0, 10.0, 90.0, 95.0, 96.0, 80.0], [0.0] * 6),
        one("few", 2, [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, None, inf], [0.0, 1.0, 2.0, 3.0, 4.0, nan, 1.0, 1.0]),
        document("none", 1, None, None, None)])
    rows = fleet_model.fleet_trained_projection(spark, root).collect()
    assert [(r.damage_id, r.mileage, r.actual) for r in rows] == [("alone", 5000.0, 0.6)]
    assert rows[0].line == pytest.approx(0.5) and rows[0].projected == pytest.approx(0.5)
    empty = write_fleet(spark, f"{workdir}/empty", documents=[])
    assert fleet_model.fleet_trained_projection(spark, empty).count() == 0
