"""Streams equal batch; scoring, encryption, user functions and text laws."""

import datetime as dt
import os

import numpy as np
import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from wearcast.plans import projections, ledger, readings, scoring, series, series_stats, tasks, vehicles
from wearcast.sources import tables
from wearcast.streaming import completions, submissions


def stage(df, order_col, folder, chunks=4):
    """Write rows as ``chunks`` files in arrival order, one per micro-batch."""
    w = df.withColumn("_c", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        w.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_completion_stream_equals_batch_and_survives_restart(spark, odd, workdir):
    events = tables.read_table(spark, odd, "task_events")
    requests = tables.read_table(spark, odd, "requests")
    source = stage(events, "received_at", os.path.join(workdir, "src"))
    out = os.path.join(workdir, "out")
    completions.run_completion_stream(spark, source, requests, out)
    completions.run_completion_stream(spark, source, requests, out)
    got = completions.streamed_status(spark, out, requests)
    want = tasks.task_status(spark, odd).where("last_event_time IS NOT NULL")
    # Jobs with a callback that arrived over two hours after it was sent may
    # keep an older status: the watermark drops such a callback.
    late = events.where(F.col("received_at") > F.col("event_time") + F.expr("INTERVAL 2 HOURS"))
    late = late.select("job_id").distinct()
    on_time = lambda df: df.join(late, "job_id", "left_anti")
    assert got.count() == want.count()
    assert on_time(got).exceptAll(on_time(want)).count() == 0
    assert on_time(want).exceptAll(on_time(got)).count() == 0
    assert completions.raw_callbacks(spark, out).count() == events.count()
    changed = completions.streamed_ledger_changes(spark, out)
    settled = tasks.settled_ledger(spark, odd).join(changed.select("request_id"), "request_id", "left_semi")
    assert changed.exceptAll(settled).count() == 0


def test_hourly_stream_equals_batch(spark, odd, workdir):
    requests = tables.read_table(spark, odd, "requests")
    source = stage(requests, "request_id", os.path.join(workdir, "src"))
    out = os.path.join(workdir, "out")
    submissions.run_submission_stream(spark, source, out)
    got = submissions.streamed_hourly(spark, out)
    want = requests.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start"),
                            "algorithm").agg(F.count(F.lit(1)).alias("submissions"),
                                             F.count("damage_id").alias("with_keys"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Every hour that ended ten minutes before the newest submission is published, lastly with its final count.
    newest = max(r.created_at for r in requests.select("created_at").collect())
    closed = {(r.window_start, r.algorithm): (r.submissions, r.with_keys) for r in want.collect()
              if r.window_start + dt.timedelta(minutes=70) <= newest}
    published = submissions.published_hourly(spark, out).orderBy("batch").collect()
    assert {(r.window_start, r.algorithm): (r.submissions, r.with_keys) for r in published} == closed
    assert 0 < len(closed) < want.count()


def test_builtin_and_user_linear_models_agree(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    run = scoring.projection_run(spark, root, run_time="2025-02-01 02:00:00")
    user = scoring.custom_model_scoring(spark, root)
    keys = ["damage_id", "damage_type_id", "update_date_at"]
    a = run.select(*keys, F.col("results_damage").alias("a")).toPandas()
    b = user.select(*keys, F.col("results_damage").alias("b")).toPandas()
    m = a.merge(b, on=keys)
    assert len(m) == len(a) == len(b) > 0
    np.testing.assert_allclose(np.stack(m.a), np.stack(m.b), rtol=1e-6, atol=1e-9)
    assert run.select("job_id").distinct().count() == run.count()


def test_projection_run_logs_each_job_once(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(workdir, "ledger")
    counts, repeated = {}, {}
    first = scoring.projection_run(spark, root, run_time="2025-02-01 02:00:00", ledger_dir=path, counts=counts).count()
    again = scoring.projection_run(spark, root, run_time="2025-02-02 02:00:00", ledger_dir=path, counts=repeated).count()
    assert counts == {"scored": first, "failed": 0, "logged": first}
    assert repeated == {"scored": first, "failed": 0, "logged": 0}
    assert first == again > 0


def test_payloads_decrypt_only_with_the_key(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    key = bytes(range(32))
    enc = projections.encrypt_payloads(projections.submission_payloads(spark, root), key)
    assert enc.where(~F.col("roundtrip_ok")).count() == 0
    wrong = projections.decrypt_payloads(enc, bytes(32)).where(F.col("payload").isNotNull()).count()
    assert wrong == 0
    flipped = enc.withColumn("cipher", F.concat(F.substring("cipher", 1, 20),
                                                F.unhex(F.lit("00")), F.expr("substring(cipher, 22)")))
    assert projections.decrypt_payloads(flipped, key).where(F.col("payload").isNotNull()).count() == 0


def test_payload_json_carries_arrays_in_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = projections.submission_payloads(spark, root).limit(5).collect()
    import json
    for r in rows:
        p = json.loads(r.payload)["data"]
        c = json.loads(r.correlation)
        assert len(p["damage"]) == len(p["distance"]) > 0
        assert c["update_date_at"].startswith('"') and c["damage_type_id"] == r.damage_type_id


def test_ewm_matches_pandas(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = readings.ewm_damage(spark, root).toPandas().sort_values(["damage_id", "damage_type_id", "pos"])
    r = series.series_readings(spark, root).toPandas().sort_values(["damage_id", "damage_type_id", "pos"])
    r["want"] = r.groupby(["damage_id", "damage_type_id"])["damage"].transform(
        lambda s: s.ewm(span=5, adjust=True, ignore_na=False).mean())
    np.testing.assert_allclose(got["ewm"].to_numpy(), r["want"].to_numpy(), equal_nan=True)


def test_rolling_user_function_matches_pandas(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = scoring.rolling_custom_function(spark, root).toPandas().sort_values(
        ["damage_id", "damage_type_id", "pos"])
    r = series.series_readings(spark, root).toPandas().sort_values(["damage_id", "damage_type_id", "pos"])
    want = r.groupby(["damage_id", "damage_type_id"])["damage"].transform(
        lambda s: s.rolling(5, min_periods=1).median())
    np.testing.assert_allclose(got.damage_rolling.to_numpy(), want.to_numpy(), equal_nan=True)


def test_user_aggregate_matches_window_form(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {(r.damage_id, r.damage_type_id): r.damage_area
           for r in scoring.per_series_custom_aggregate(spark, root).collect()}
    r = series.series_readings(spark, root).toPandas().dropna(subset=["mileage", "damage"])
    for (d, t), g in r.sort_values("pos").groupby(["damage_id", "damage_type_id"]):
        m, y = g.mileage.to_numpy(), g.damage.to_numpy()
        want = float(np.sum((m[1:] - m[:-1]) * (y[1:] + y[:-1]) / 2)) if len(g) > 1 else None
        have = got[(d, t)]
        assert (have is None or np.isnan(have)) if want is None else np.isclose(have, want)


def test_approximate_statistics_stay_in_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r.user_id: (r.series, r.submissions)
              for r in ledger.approx_distinct_series_per_user(spark, root).collect()}
    exact = tables.read_table(spark, root, "requests").where(
        "user_id IS NOT NULL AND damage_id IS NOT NULL AND damage_type_id IS NOT NULL"
    ).groupBy("user_id").agg(F.count_distinct("damage_id", "damage_type_id").alias("n"),
                             F.count(F.lit(1)).alias("s")).collect()
    for row in exact:
        est, subs = approx[row.user_id]
        assert subs == row.s
        assert est == row.n if row.n < 100 else abs(est - row.n) <= 0.05 * row.n
    q = series_stats.approx_mileage_quantiles(spark, root).collect()
    vals = series_stats.typed_endpoints(spark, root).where("last_mileage IS NOT NULL").toPandas()
    for r in q:
        v = np.sort(vals[vals.damage_type_id == r.damage_type_id].last_mileage.to_numpy())
        assert r.n == len(v)
        for p, qq in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            lo, hi = np.searchsorted(v, p, "left"), np.searchsorted(v, p, "right")
            target = qq * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_fingerprints_follow_their_laws(spark):
    rows = [(1, "a", None), (2, None, "a"), (3, "a", None)]
    df = spark.createDataFrame(rows, "id long, x string, y string")
    fp = {r.id: r.f for r in df.select("id", vehicles.row_fingerprint(df.drop("id")).alias("f")).collect()}
    assert fp[1] == fp[3] and fp[1] != fp[2]
    again = df.repartition(3).select("id", vehicles.row_fingerprint(df.drop("id")).alias("f"))
    assert {r.id: r.f for r in again.collect()} == fp


def test_slug_normalisation_laws(spark):
    # Made-up slugs: case, padding and composed versus decomposed accents.
    slugs = ["Café-Van ", " CAFÉ-VAN", "café-van", "Straße", None]
    df = spark.createDataFrame([(s,) for s in slugs], "s string")
    from wearcast.functions.text import canonical_text
    got = [r.n for r in df.select(canonical_text(F.col("s")).alias("n")).collect()]
    assert got[0] == got[1] == got[2] == "café-van"
    assert got[3] == "straße" and got[4] is None
