"""Operators against pandas and numpy on small made-up frames with odd rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wearcast.functions import temporal as TM
from wearcast.operators import aggregates as A
from wearcast.operators import joins as J
from wearcast.operators import ordering as O
from wearcast.operators import reshape as H


@pytest.fixture(scope="module")
def grouped(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300).astype(float),
                        "x": rng.normal(size=300).round(1)})
    pdf.loc[::17, "g"] = np.nan
    pdf.loc[::13, "x"] = np.nan
    pdf.loc[::29, "x"] = 0.5
    df = spark.createDataFrame(pdf).withColumn("g", F.col("g").cast("bigint"))
    return pdf, df


def by_group(df, cols):
    out = df.toPandas()
    out["g"] = out["g"].astype(float)
    return out.set_index("g").sort_index()[cols]


def test_exact_quantiles_match_pandas(grouped):
    pdf, df = grouped
    got = by_group(A.exact_quantiles(df, ["g"], "x", {"q1": 0.1, "q5": 0.5, "q9": 0.9}),
                   ["q1", "q5", "q9"])
    want = pdf.groupby("g", dropna=False)["x"].quantile([0.1, 0.5, 0.9]).unstack().sort_index()
    np.testing.assert_allclose(got.to_numpy(), want.to_numpy())


@pytest.mark.parametrize("method", ["average", "min", "max", "dense"])
def test_ranks_match_pandas(grouped, method):
    pdf, df = grouped
    got = A.rank_in_group(df.withColumn("i", F.monotonically_increasing_id()), ["g"], "x", method=method).toPandas()
    want = pdf.assign(rank=pdf.groupby("g", dropna=False)["x"].rank(method=method))
    merged = got.merge(want.drop_duplicates(["g", "x"]), on=["g", "x"], how="left")
    ok = merged["rank_x"].isna() == merged["rank_y"].isna()
    assert ok.all()
    np.testing.assert_allclose(merged["rank_x"].dropna(), merged["rank_y"].dropna())


def test_shape_and_dispersion_match_pandas(grouped):
    pdf, df = grouped
    got = by_group(A.shape(df, ["g"], "x"), ["skew", "kurt"])
    g = pdf.groupby("g", dropna=False)["x"]
    np.testing.assert_allclose(got["skew"], g.skew().sort_index())
    np.testing.assert_allclose(got["kurt"], g.apply(lambda s: s.kurt()).sort_index())
    disp = by_group(A.dispersion(df, ["g"], "x"), ["var", "std", "sem", "mad"])
    np.testing.assert_allclose(disp["var"], g.var().sort_index())
    np.testing.assert_allclose(disp["sem"], g.sem().sort_index())
    mad = g.apply(lambda s: (s.dropna() - s.mean()).abs().mean()).sort_index()
    np.testing.assert_allclose(disp["mad"], mad)


def test_constant_group_has_zero_shape(spark):
    df = spark.createDataFrame([(1, 2.0)] * 5, "g long, x double")
    row = A.shape(df, ["g"], "x").first()
    assert row.skew == 0.0 and row.kurt == 0.0


def test_histogram_matches_numpy(spark):
    values = [0.0, 1.0, 1.0, 2.5, 3.0, 10.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = A.equal_width_histogram(df, "x", 5).toPandas()
    counts, edges = np.histogram([0, 1, 1, 2.5, 3, 10], bins=5)
    assert got["count"].tolist() == counts.tolist()
    np.testing.assert_allclose(got["left_edge"], edges[:-1])


def test_modes_keep_ties(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (1, "b"), (2, "c")], "g long, v string")
    got = sorted((r.g, r.v) for r in A.all_modes(df, ["g"], "v").collect())
    assert got == [(1, "a"), (1, "b"), (2, "c")]


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    rows = O.with_position(df, [F.col("k")]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1000))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_top_with_ties_keeps_the_tie(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 4, 4, 3, 3, 3, 1])],
                               "i long, v double")
    got = sorted(r.v for r in O.top_with_ties(df, "v", 4).collect())
    assert got == [3.0, 3.0, 3.0, 4.0, 4.0, 5.0]


def test_last_rows_per_group_with_a_hot_key(spark):
    rows = [(1 if i % 3 else 2, i, i) for i in range(500)]
    df = spark.createDataFrame(rows, "u long, t long, rid long")
    got = O.last_rows_per_group(df, ["u"], ["t", "rid"], 3, salt_buckets=8, salt_col="rid")
    want = pd.DataFrame(rows, columns=["u", "t", "rid"]).sort_values("t").groupby("u").tail(3)
    assert sorted(r.rid for r in got.collect()) == sorted(want.rid)


def test_dense_codes(spark):
    df = spark.createDataFrame([(1, "b", 2), (2, "a", 1), (3, "b", 2), (4, None, 1), (5, "a", 3)],
                               "rid long, k string, t long")
    got = {r.rid: r.code for r in H.dense_codes(df, ["k", "t"]).collect()}
    assert got == {1: 2, 2: 0, 3: 2, 4: -1, 5: 1}


def test_cut_right_closed_first_bin_includes_lowest(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.5, 0.51, 2.0, 7.0, -1.0, None]], "x double")
    got = [r.b for r in df.select(H.cut(F.col("x"), [0, 0.5, 1, 2, 5, math.inf]).alias("b")).collect()]
    assert got == [0, 0, 1, 2, 4, None, None]


def test_null_safe_outer_merge_marks_sides(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n"), (3, "c")], "k long, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (4, "z")], "k long, r string")
    got = sorted((r.k if r.k is not None else -1, r.side)
                 for r in J.merge_outer(left, right, ["k"]).collect())
    assert got == [(-1, "both"), (1, "both"), (3, "left_only"), (4, "right_only")]


def test_business_days_match_numpy(spark):
    rng = np.random.default_rng(3)
    a = np.datetime64("2023-01-01") + rng.integers(0, 800, 400)
    b = a + rng.integers(-40, 40, 400)
    pdf = pd.DataFrame({"a": a.astype("datetime64[us]"), "b": b.astype("datetime64[us]")})
    df = spark.createDataFrame(pdf).select(F.to_date("a").alias("a"), F.to_date("b").alias("b"))
    got = [r.n for r in df.select(TM.weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()]
    assert got == np.busday_count(a, b).tolist()


def test_round_half_even_to_quarter_hours(spark):
    texts = ["2024-01-01 00:07:30", "2024-01-01 00:22:30", "2024-01-01 00:22:29.999999",
             "2024-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    got = [str(r.r) for r in df.select(TM.round_half_even_to(F.col("t"), 15 * 60_000_000).alias("r")).collect()]
    want = [str(pd.Timestamp(t).round("15min")) for t in texts]
    assert got == want
