"""Jobs without reference SQL, checked against brute-force versions."""

import os

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
import pytest

from wearcast.operators.joins import asof_join, interval_join
from wearcast.plans import ledger, lookups, readings, scoring, series, series_stats, tasks, vehicles
from wearcast.streaming import due as due_stream
from wearcast.plans import projections
from wearcast.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_asof_directions_match_brute_force(spark):
    left = pd.DataFrame({"k": [1, 1, 1, 2, 2, 3], "t": [1, 5, 10, 3, 7, 4], "id": range(6)})
    right = pd.DataFrame({"k": [1, 1, 2, 2, 2], "t": [2, 5, 1, 7, 9], "v": [10, 11, 12, 13, 14]})
    L, R = spark.createDataFrame(left), spark.createDataFrame(right)
    for direction in ("backward", "forward", "nearest"):
        for exact in (True, False):
            got = {r.id: r.v for r in asof_join(L, R, ["k"], "t", "t", ["v"], direction, exact).collect()}
            want = {}
            for row in left.itertuples():
                cand = right[right.k == row.k]
                back = cand[(cand.t <= row.t) if exact else (cand.t < row.t)].sort_values("t").tail(1)
                fwd = cand[(cand.t >= row.t) if exact else (cand.t > row.t)].sort_values("t").head(1)
                if direction == "backward":
                    pick = back
                elif direction == "forward":
                    pick = fwd
                else:
                    opts = [(row.t - b.t, 0, b.v) for b in back.itertuples()] + \
                           [(f.t - row.t, 1, f.v) for f in fwd.itertuples()]
                    pick = pd.DataFrame({"v": [min(opts)[2]]}) if opts else back
                want[row.id] = int(pick.v.iloc[0]) if len(pick) else None
            assert got == want, (direction, exact)


def test_interval_join_finds_every_pair_once(spark):
    rng = np.random.default_rng(5)
    pts = pd.DataFrame({"k": rng.integers(0, 3, 200), "x": rng.uniform(0, 100, 200).round(1),
                        "pid": range(200)})
    lo = rng.uniform(0, 90, 40).round(1)
    ivs = pd.DataFrame({"k": rng.integers(0, 3, 40), "lo": lo, "hi": (lo + rng.uniform(0, 30, 40)).round(1),
                        "iid": range(40)})
    got = interval_join(spark.createDataFrame(pts), spark.createDataFrame(ivs), ["k"], "x", "lo", "hi")
    got = sorted((r.pid, r.iid) for r in got.collect())
    m = pts.merge(ivs, on="k")
    want = sorted(zip(*m[(m.x >= m.lo) & (m.x <= m.hi)][["pid", "iid"]].to_numpy().T))
    assert got == want


def test_projection_ranges_match_brute_force(spark, root):
    got = lookups.readings_in_projection_range(spark, root).count()
    r = series.series_readings(spark, root).where("mileage IS NOT NULL").toPandas()
    h = projections.load_projection_history(spark, root).select(
        "damage_id", "damage_type_id", F.col("first_mileage").alias("a"),
        F.try_element_at("results.mileage", F.lit(-1)).alias("b")).toPandas()
    m = r.merge(h, on=["damage_id", "damage_type_id"])
    assert got == int(((m.mileage >= m.a) & (m.mileage <= m.b)).sum())


def test_holdout_errors_match_numpy(spark, data_dir):
    got = scoring.evaluate_linear_trend(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    arrays = series.series_readings_arrays(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    merged = got.merge(arrays, on=["damage_id", "damage_type_id"])
    for row in merged.itertuples():
        m, d = np.asarray(row.mileage, float), np.asarray(row.damage, float)
        keep = ~(np.isnan(m) | np.isnan(d))
        m, d = m[keep], d[keep]
        k = int(np.floor(len(m) * 0.8))
        if k < 2 or len(m) <= k:
            assert pd.isna(row.mae)
            continue
        if np.ptp(m[:k]) > 0:
            slope, icpt = np.polyfit(m[:k], d[:k], 1)
        else:
            slope, icpt = 0.0, d[:k].mean()
        err = d[k:] - (icpt + slope * m[k:])
        assert np.isclose(row.mae, np.abs(err).mean(), rtol=1e-6, atol=1e-9)
        assert np.isclose(row.rmse, np.sqrt((err ** 2).mean()), rtol=1e-6, atol=1e-9)


def test_pending_series_are_not_resubmitted(spark, root):
    left = scoring.due_not_pending(spark, root)
    settled = tasks.settled_ledger(spark, root).where("status = 'Pending'")
    clash = left.join(settled, ["damage_id", "damage_type_id", "update_date_at"], "left_semi")
    assert clash.count() == 0
    due = projections.due_series(spark, root).select("damage_id", "damage_type_id", "updated_at").distinct()
    assert left.count() <= due.count()


def test_budget_flags_the_newest_and_keeps_all(spark, root):
    got = scoring.due_within_budget(spark, root, budget=10).toPandas()
    assert got.run_now.sum() == min(10, len(got))
    assert sorted(got["rank"]) == list(range(1, len(got) + 1))
    newest = got[got.run_now].updated_at.min()
    assert (got[~got.run_now].updated_at <= newest).all()


def test_series_health_matches_readings(spark, root):
    got = readings.series_health(spark, root).toPandas().set_index(["damage_id", "damage_type_id"])
    r = series.series_readings(spark, root).toPandas().sort_values("pos")
    for key, g in r.groupby(["damage_id", "damage_type_id"]):
        row = got.loc[key]
        assert bool(row.any_missing) == bool(g.damage.isna().any())
        m = g.mileage.dropna().to_numpy()
        assert bool(row.distance_rising) == bool(np.all(np.diff(m) >= 0))
        if g.damage.notna().any():
            assert row.peak_pos == int(g.loc[g.damage.idxmax(), "pos"])


def test_due_stream_equals_batch(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    docs = tables.damage_documents(spark, root)
    src = os.path.join(workdir, "src")
    for i in range(3):
        docs.where(F.pmod(F.xxhash64("_id"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(src)
    out = os.path.join(workdir, "out")
    due_stream.run_due_stream(spark, src, root, out)
    got = due_stream.streamed_due(spark, out)
    want = projections.due_projections(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_vins_and_long_form(spark, root):
    v = vehicles.clean_vins(spark, root).toPandas()
    assert v[v.valid].vin_clean.str.len().eq(17).all()
    assert not v[v.valid].vin_clean.str.contains("[IOQ]").any()
    wide = series_stats.last_damage_wide(spark, root)
    n = sum(wide.where(F.col(f"type_{t}").isNotNull()).count() for t in range(1, 7))
    assert series_stats.last_damage_long(spark, root).count() == n


def test_due_dates_match_numpy(spark, root):
    pdf = ledger.job_due_dates(spark, root).toPandas()
    want = np.busday_offset(pdf.created_at.values.astype("datetime64[D]"), 2, roll="forward")
    assert (want == pdf.reply_due.values.astype("datetime64[D]")).all()


def test_callback_asof_points_back_in_time(spark, root):
    got = lookups.callback_submission_asof(spark, root).where("submitted_at IS NOT NULL")
    assert got.where("submitted_at > event_time").count() == 0


def test_history_deduplication_modes(spark, root):
    raw = spark.read.parquet(os.path.join(root, "damage_outlooks.parquet")).toPandas()
    key = raw.apply(lambda r: (r.damage_id, r.damage_type_id, r.update_date_at, str(r.results)), axis=1)
    sizes = key.map(key.value_counts())
    first = projections.deduplicate_history(spark, root, "first").toPandas()
    none = projections.deduplicate_history(spark, root, "none").toPandas()
    assert len(first) == key.nunique()
    assert len(none) == int((sizes == 1).sum())
    assert set(first["_id"]) <= set(raw.groupby(key)["_id"].min())


def test_run_summary_counts(spark, root):
    got = {r.metric: r.value for r in scoring.run_summary(spark, root).collect()}
    prepared = series.prepare_series(spark, root)
    assert got["series"] == prepared.count()
    rejected = series.rejected_series(prepared).groupBy("reason").count().collect()
    assert {f"rejected_{r.reason}": r["count"] for r in rejected} == {
        k: v for k, v in got.items() if k.startswith("rejected_")}
    assert got["due_not_pending"] == scoring.due_not_pending(spark, root).count()
