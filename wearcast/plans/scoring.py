"""Scoring series with named models on the executors.

A model takes series rows carrying ``distance`` and ``damage`` arrays and
returns the same rows with a predicted curve (``results_mileage``,
``results_damage``) and an ``error``; the series key always passes through. A
series whose model fails gets the failure as text and no curve, and the others
are scored. Models are
registered by name. The built-in ``linear-trend`` model is written with
array expressions and runs inside generated code; user models are pandas
functions run by ``mapInPandas`` over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.operators.ordering import with_position
from wearcast.plans import projections
from wearcast.plans.series import (
    SERIES_READINGS_SQL_CTE,
    SERIES_SQL_CTE,
    explode_arrays,
    series_readings_arrays,
)
from wearcast.plans.tasks import SETTLE_LEDGER_SQL, settled_ledger
from wearcast.session import checkpoint_root
from wearcast.sources.versions import append_new

# Predicted curves start at the last observed mileage and step forward.
HORIZON_POINTS = 6
STEP_KM = 2000.0

# The ledger's algorithm name for damage projections.
ALGORITHM = "damage-outlook"


@dataclass(frozen=True)
class Model:
    name: str
    kind: str  # "frame": DataFrame -> DataFrame; "pandas": per-row curve function
    fn: Callable


_REGISTRY: dict[str, Model] = {}


def register_model(name: str, fn: Callable, kind: str = "pandas") -> None:
    """Register a model under ``name``.

    ``kind="pandas"``: ``fn(distance: np.ndarray, damage: np.ndarray) ->
    (mileage, damage)`` arrays of the predicted curve, called per series on
    the executors. ``kind="frame"``: ``fn(df) -> df`` adding the two result
    columns with DataFrame expressions.
    """
    if kind not in ("pandas", "frame"):
        raise ValueError("kind must be 'pandas' or 'frame'")
    _REGISTRY[name] = Model(name, kind, fn)


def model(name: str) -> Model:
    try:
        return _REGISTRY[name]
    except KeyError:
        raise KeyError(f"no model registered as {name!r}") from None


def horizon(last: Column, points: int = HORIZON_POINTS, step: float = STEP_KM) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda k: last + k * F.lit(step))


def line_sums(x: Column, y: Column) -> Column:
    """n, sum x, sum y, sum x^2 and sum xy over paired arrays, in one array pass."""
    zero = F.lit(0.0)
    init = F.struct(zero.alias("n"), zero.alias("sx"), zero.alias("sy"),
                    zero.alias("sxx"), zero.alias("sxy"))
    return F.aggregate(
        F.arrays_zip(x.alias("x"), y.alias("y")),
        init,
        lambda acc, p: F.struct(
            (acc["n"] + 1).alias("n"),
            (acc["sx"] + p["x"]).alias("sx"),
            (acc["sy"] + p["y"]).alias("sy"),
            (acc["sxx"] + p["x"] * p["x"]).alias("sxx"),
            (acc["sxy"] + p["x"] * p["y"]).alias("sxy"),
        ),
    )


def line_from_sums(sums: Column) -> Column:
    """struct(slope, intercept) of the least-squares line; a flat line when x is constant."""
    n, sx, sy, sxx, sxy = (sums[k] for k in ("n", "sx", "sy", "sxx", "sxy"))
    den = n * sxx - sx * sx
    slope = F.when(den != 0, F.try_divide(n * sxy - sx * sy, den)).otherwise(F.lit(0.0))
    # With no points the line is undefined (null) rather than an error.
    return F.struct(slope.alias("slope"), F.try_divide(sy - slope * sx, n).alias("intercept"))


def fit_line(df: DataFrame, x: Column, y: Column, name: str = "_fit") -> DataFrame:
    """Add the least-squares line of ``y`` on ``x`` (arrays) as a struct column.

    The sums are materialised in their own column first, so the fold runs
    once per row however often the formulas refer to it.
    """
    return df.withColumn("_sums", line_sums(x, y)).withColumn(
        name, line_from_sums(F.col("_sums"))).drop("_sums")


def apply_line(xs: Column, fit: Column) -> Column:
    """intercept + slope * x for every x of ``xs``.

    The fit is handed to the lambda as array elements (built once per row)
    rather than referenced from outside: an outside reference would be
    inlined by the optimizer and the fit recomputed for every element.
    """
    paired = F.arrays_zip(xs.alias("x"), F.array_repeat(fit, F.size(xs)).alias("f"))
    return F.transform(paired, lambda e: e["f"]["intercept"] + e["f"]["slope"] * e["x"])


def linear_trend(df: DataFrame) -> DataFrame:
    """Least-squares line of damage on distance, projected from the last mileage."""
    fitted = fit_line(df, F.col("distance"), F.col("damage"))
    miles = horizon(F.element_at("distance", -1))
    return fitted.withColumn("results_mileage", miles).withColumn(
        "results_damage", apply_line(F.col("results_mileage"), F.col("_fit"))
    ).drop("_fit")


register_model("linear-trend", linear_trend, kind="frame")


CURVE_FIELDS = [
    T.StructField("results_mileage", T.ArrayType(T.DoubleType())),
    T.StructField("results_damage", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
]


def _pandas_scorer(fn: Callable, out_schema: T.StructType):
    names = [f.name for f in out_schema.fields]

    def curve(distance, damage) -> tuple:
        # A user's model may raise anything; it is reported with its series.
        try:
            miles, values = fn(np.asarray(distance, dtype="float64"), np.asarray(damage, dtype="float64"))
            return np.asarray(miles, dtype="float64"), np.asarray(values, dtype="float64"), None
        except Exception as problem:
            return None, None, f"{type(problem).__name__}: {problem}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            curves = [curve(dist, dmg) for dist, dmg in zip(pdf["distance"], pdf["damage"])]
            made = pd.DataFrame(curves, columns=[f.name for f in CURVE_FIELDS], index=pdf.index, dtype=object)
            yield pdf.join(made)[names]

    return run


def score(df: DataFrame, name: str) -> DataFrame:
    """Apply the registered model ``name`` to series rows."""
    m = model(name)
    if m.kind == "frame":
        return m.fn(df).withColumn("error", F.lit(None).cast("string"))
    out_schema = T.StructType(list(df.schema.fields) + CURVE_FIELDS)
    return df.mapInPandas(_pandas_scorer(m.fn, out_schema), out_schema)


def numpy_linear(distance: np.ndarray, damage: np.ndarray):
    """A user-style model: numpy line fit, projected like the built-in one."""
    if len(distance) >= 2 and np.ptp(distance) > 0:
        slope, intercept = np.polyfit(distance, damage, 1)
    else:
        slope, intercept = 0.0, float(np.mean(damage))
    miles = distance[-1] + STEP_KM * np.arange(HORIZON_POINTS)
    return miles, intercept + slope * miles


def job_id_of(damage_id: Column, damage_type_id: Column, stamp: Column, algorithm: str) -> Column:
    """Deterministic job id of a submission: the same series and stamp give the same id."""
    return F.sha2(F.concat_ws("|", F.lit(algorithm), damage_id, damage_type_id.cast("string"),
                              stamp), 256)


def projection_run(spark: SparkSession, root: str, user=None, threshold=projections.DEFAULT_THRESHOLD,
                 model_name: str = "linear-trend", run_time: str | None = None,
                 ledger_dir: str | None = None, counts: dict[str, int] | None = None) -> DataFrame:
    """Score every valid due series and produce its ledger row.

    One row per distinct (series, vehicle stamp): repeated due rows from
    older projections are submitted once. Job ids are derived from the
    series and stamp, so with ``ledger_dir`` the rows are appended only if
    that job is not logged yet, and a rerun logs nothing twice. A series whose
    model failed carries the error; it is returned but not logged, so the next
    run tries it again. ``counts`` then receives the series ``scored`` and
    ``failed`` and the rows ``logged``, counted while they are written.
    """
    due = projections.due_series(spark, root, user, threshold, keep_arrays=True)
    payloads = projections.payload_rows(due)
    scored = score(payloads, model_name)
    created = (F.lit(run_time).cast("timestamp_ntz") if run_time
               else F.localtimestamp().cast("timestamp_ntz"))
    rows = scored.select(
        job_id_of(F.col("damage_id"), F.col("damage_type_id"), F.col("update_date_at"),
                  ALGORITHM).alias("job_id"),
        F.lit("Pending").alias("status"),
        F.lit(False).alias("success"),
        F.lit(False).alias("notify"),
        "user_id",
        created.alias("created_at"),
        F.lit(ALGORITHM).alias("algorithm"),
        "damage_id",
        "damage_type_id",
        "update_date_at",
        F.lit(model_name).alias("model"),
        "results_mileage",
        "results_damage",
        "error",
    )
    if ledger_dir:
        checkpoint_root(spark)
        run, log = Observation(), Observation()
        rows = rows.observe(run, F.count_if(F.col("error").isNull()).alias("scored"),
                            F.count_if(F.col("error").isNotNull()).alias("failed")).checkpoint()
        logged = append_new(rows.where("error IS NULL"), ledger_dir, key=["job_id"], written=log)
        if counts is not None:
            counts.update(run.get, logged=log.get["rows"])
        return logged.unionByName(rows.where("error IS NOT NULL"))
    return rows


def custom_model_scoring(spark: SparkSession, root: str, model_name: str = "numpy-linear",
                         fn: Callable = numpy_linear) -> DataFrame:
    """Score valid due series with a user model registered by name."""
    register_model(model_name, fn, kind="pandas")
    due = projections.due_series(spark, root, keep_arrays=True)
    payloads = projections.payload_rows(due).select(
        "damage_id", "damage_type_id", "update_date_at", "distance", "damage"
    )
    return score(payloads, model_name).select(
        "damage_id", "damage_type_id", "update_date_at", F.lit(model_name).alias("model"),
        "results_mileage", "results_damage", "error",
    )


# ------------------------------------------------ user functions per series


def trapezoid_area(pos: np.ndarray, mileage: np.ndarray, damage: np.ndarray) -> float:
    """Area under the damage-over-distance curve of one series (complete readings)."""
    keep = ~(np.isnan(mileage) | np.isnan(damage))
    m, d = mileage[keep], damage[keep]
    if m.size < 2:
        return float("nan")
    return float(np.sum((m[1:] - m[:-1]) * (d[1:] + d[:-1]) / 2.0))


def series_aggregate(arrays: DataFrame, fn: Callable, name: str) -> DataFrame:
    """Apply a user aggregate ``fn(pos, mileage, damage) -> float`` per series.

    The function gets numpy arrays in reading order (nulls as NaN). Each
    series already sits in one row as aligned arrays, so it runs in
    ``mapInPandas`` over Arrow batches of whole series: no shuffle, and one
    Python call per series rather than per reading.
    """
    out_schema = T.StructType([
        T.StructField("damage_id", T.StringType()),
        T.StructField("damage_type_id", T.LongType()),
        T.StructField(name, T.DoubleType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = []
            for n, m, d in zip(pdf["n"], pdf["mileage"], pdf["damage"]):
                values.append(fn(np.arange(1, n + 1), np.asarray(m, dtype="float64"),
                                 np.asarray(d, dtype="float64")))
            yield pd.DataFrame({"damage_id": pdf["damage_id"],
                                "damage_type_id": pdf["damage_type_id"], name: values})

    return arrays.select("damage_id", "damage_type_id", "n", "mileage", "damage").mapInPandas(
        run, out_schema)


def per_series_custom_aggregate(spark: SparkSession, root: str, fn: Callable = trapezoid_area,
                                name: str = "damage_area") -> DataFrame:
    """A user-supplied aggregate over the readings of every series."""
    out = series_aggregate(series_readings_arrays(spark, root), fn, name)
    return out.withColumn(name, F.when(~F.isnan(name), F.col(name)))


def rolling_median(values: np.ndarray) -> float:
    """Median of the non-null values in the frame; NaN when there are none."""
    v = values[~np.isnan(values)]
    return float(np.median(v)) if v.size else float("nan")


def rolling_apply(arrays: DataFrame, fn: Callable, rows: int, name: str) -> DataFrame:
    """Apply ``fn(values) -> float`` over the trailing ``rows`` readings of each series.

    ``values`` is a numpy array of the frame: the current reading and the
    ``rows - 1`` before it (fewer at the start of a series), nulls as NaN. Each series is
    handled whole by pandas' rolling machinery inside ``mapInPandas``.
    """
    out_schema = T.StructType([
        T.StructField("damage_id", T.StringType()),
        T.StructField("damage_type_id", T.LongType()),
        T.StructField(name, T.ArrayType(T.DoubleType())),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = [
                pd.Series(d, dtype="float64").rolling(rows, min_periods=0).apply(fn, raw=True)
                .to_numpy()
                for d in pdf["damage"]
            ]
            yield pd.DataFrame({"damage_id": pdf["damage_id"],
                                "damage_type_id": pdf["damage_type_id"], name: values})

    rolled = arrays.select("damage_id", "damage_type_id", "damage").mapInPandas(run, out_schema)
    cleaned = rolled.withColumn(name, F.transform(name, lambda x: F.when(~F.isnan(x), x)))
    return explode_arrays(cleaned, [name])


def rolling_custom_function(spark: SparkSession, root: str, fn: Callable = rolling_median,
                            rows: int = 5, name: str = "damage_rolling") -> DataFrame:
    """A user-supplied function over the last ``rows`` readings of each series."""
    return rolling_apply(series_readings_arrays(spark, root), fn, rows, name)


# ---------------------------------------------------------------- evaluation

# Share of a series' complete readings used to fit; the rest are held out.
TRAIN_SHARE = 0.8


def holdout_errors(arrays: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Hold-out MAE and RMSE of the least-squares line per series.

    The complete readings (mileage and damage both present) of a series are
    split by position: the first ``floor(train_share * n)`` fit the line, the
    rest are predicted. Series with fewer than two fitting or no held-out
    readings get null errors. Runs on the series arrays, so it needs no
    shuffle.
    """
    pairs = F.filter(F.arrays_zip(F.col("mileage").alias("x"), F.col("damage").alias("y")),
                     lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    staged = arrays.select("damage_id", "damage_type_id", pairs.alias("_p"))
    n = F.size("_p")
    k = F.floor(n * F.lit(train_share)).cast("int")
    staged = staged.withColumn("_k", k).withColumn("_n", n)
    train = F.slice("_p", 1, F.greatest(F.col("_k"), F.lit(1)))
    test = F.slice("_p", F.col("_k") + 1, F.greatest(F.col("_n") - F.col("_k"), F.lit(1)))
    staged = staged.withColumn("_train", train).withColumn("_test", test)
    staged = fit_line(staged, F.transform("_train", lambda p: p["x"]),
                      F.transform("_train", lambda p: p["y"]))
    test_x = F.transform("_test", lambda p: p["x"])
    test_y = F.transform("_test", lambda p: p["y"])
    predicted = apply_line(test_x, F.col("_fit"))
    fitted = staged.withColumn("_err", F.zip_with(test_y, predicted, lambda y, f: y - f))
    ok = (F.col("_k") >= 2) & (F.col("_n") > F.col("_k"))
    m = (F.col("_n") - F.col("_k")).cast("double")
    abs_sum = F.aggregate("_err", F.lit(0.0), lambda a, e: a + F.abs(e))
    sq_sum = F.aggregate("_err", F.lit(0.0), lambda a, e: a + e * e)
    return fitted.select(
        "damage_id", "damage_type_id",
        F.when(ok, F.col("_k")).otherwise(F.lit(None)).cast("int").alias("n_train"),
        F.when(ok, F.col("_n") - F.col("_k")).cast("int").alias("n_test"),
        F.when(ok, F.try_divide(abs_sum, m)).alias("mae"),
        F.when(ok, F.sqrt(F.try_divide(sq_sum, m))).alias("rmse"),
    )


def evaluate_linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy of the built-in linear model on every series."""
    return holdout_errors(series_readings_arrays(spark, root))


# ------------------------------------------------------- pending and budget


def not_pending(due: DataFrame, settled: DataFrame) -> DataFrame:
    """Distinct due series and stamps that the settled ledger does not hold as pending."""
    keys = due.select("damage_id", "damage_type_id", "user_id", "updated_at").dropDuplicates(
        ["damage_id", "damage_type_id", "updated_at"]
    ).withColumn("update_date_at", projections.encode_stamp(F.col("updated_at")))
    pending = settled.where(F.col("status") == "Pending").select(
        "damage_id", "damage_type_id", "update_date_at").distinct()
    return keys.join(pending, ["damage_id", "damage_type_id", "update_date_at"], "left_anti")


def due_not_pending(spark: SparkSession, root: str, threshold=projections.DEFAULT_THRESHOLD) -> DataFrame:
    """Due series that are not already pending.

    A series still pending for the same vehicle stamp would otherwise be
    submitted again every night.
    """
    return not_pending(projections.due_series(spark, root, threshold=threshold), settled_ledger(spark, root))


def due_within_budget(spark: SparkSession, root: str, budget: int = 100,
                      threshold=projections.DEFAULT_THRESHOLD) -> DataFrame:
    """All distinct due series and stamps, the newest ``budget`` flagged to run now.

    Nothing is dropped: the rest are marked deferred for the next run.
    """
    due = projections.due_series(spark, root, threshold=threshold).select(
        "damage_id", "damage_type_id", "updated_at").dropDuplicates()
    order = [F.desc_nulls_last("updated_at"), F.asc("damage_id"), F.asc("damage_type_id")]
    placed = with_position(due, order, "rank")
    return placed.select("damage_id", "damage_type_id", "updated_at", (F.col("rank") + 1).alias("rank"),
                         (F.col("rank") < budget).alias("run_now"))


def run_summary(spark: SparkSession, root: str, threshold=projections.DEFAULT_THRESHOLD) -> DataFrame:
    """Counts of one scoring run as (metric, value) rows.

    Series checked, rejected per reason, distinct due series and stamps, and
    those of them not already pending. The checked series and the due ones are
    computed once; the counts are stacked, not joined.
    """
    checkpoint_root(spark)
    series = projections.series_with_checks(spark, root).checkpoint()
    checked = series.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("series").alias("metric"), "value")
    rejected = series.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("value")).select(
        F.concat(F.lit("rejected_"), F.col("reason")).alias("metric"), "value")
    found = projections.apply_due_rule(series, projections.load_projection_history(spark, root), threshold).select(
        "damage_id", "damage_type_id", "user_id", "updated_at").checkpoint()
    due = found.select("damage_id", "damage_type_id", "updated_at").distinct().agg(
        F.count(F.lit(1)).alias("value")).select(F.lit("due").alias("metric"), "value")
    fresh = not_pending(found, settled_ledger(spark, root)).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("due_not_pending").alias("metric"), "value")
    return checked.unionByName(rejected).unionByName(due).unionByName(fresh)


# ------------------------------------------------------------ reference SQL

DUE_WITHIN_BUDGET_SQL = """
WITH due AS (""" + projections.DUE_PROJECTIONS_SQL + """),
d AS (SELECT DISTINCT damage_id, damage_type_id, updated_at FROM due)
SELECT damage_id, damage_type_id, updated_at,
       row_number() OVER (ORDER BY updated_at DESC NULLS LAST, damage_id, damage_type_id) AS rank,
       row_number() OVER (ORDER BY updated_at DESC NULLS LAST, damage_id, damage_type_id) <= 100
         AS run_now
FROM d
"""

EVALUATE_LINEAR_TREND_SQL = SERIES_READINGS_SQL_CTE + """,
ser AS (SELECT DISTINCT damage_id, damage_type_id FROM readings),
c AS (SELECT damage_id, damage_type_id, mileage AS x, damage AS y,
             row_number() OVER (PARTITION BY damage_id, damage_type_id ORDER BY pos) AS i,
             count(*) OVER (PARTITION BY damage_id, damage_type_id) AS n
      FROM readings WHERE mileage IS NOT NULL AND damage IS NOT NULL),
k AS (SELECT *, CAST(floor(n * 0.8) AS INTEGER) AS k FROM c),
sums AS (SELECT damage_id, damage_type_id, any_value(k) AS k, any_value(n) AS n,
                count(*) AS m, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
         FROM k WHERE i <= k GROUP BY ALL),
fit AS (SELECT *, CASE WHEN m * sxx - sx * sx <> 0
                       THEN (m * sxy - sx * sy) / (m * sxx - sx * sx) ELSE 0 END AS slope
        FROM sums),
line AS (SELECT *, (sy - slope * sx) / m AS icpt FROM fit WHERE k >= 2 AND n > k),
err AS (SELECT l.damage_id, l.damage_type_id, any_value(l.k) AS n_train,
               any_value(l.n - l.k) AS n_test,
               avg(abs(t.y - (l.icpt + l.slope * t.x))) AS mae,
               sqrt(avg(power(t.y - (l.icpt + l.slope * t.x), 2))) AS rmse
        FROM line l JOIN k t ON t.damage_id = l.damage_id AND t.damage_type_id = l.damage_type_id
                             AND t.i > l.k
        GROUP BY ALL)
SELECT ser.damage_id, ser.damage_type_id, CAST(e.n_train AS INTEGER) AS n_train,
       CAST(e.n_test AS INTEGER) AS n_test, e.mae, e.rmse
FROM ser LEFT JOIN err e ON ser.damage_id = e.damage_id AND ser.damage_type_id = e.damage_type_id
"""

DUE_NOT_PENDING_SQL = """
WITH due AS (""" + projections.DUE_PROJECTIONS_SQL + """),
settled AS (""" + SETTLE_LEDGER_SQL + """),
keys AS (
  SELECT DISTINCT damage_id, damage_type_id, user_id, updated_at,
         '"' || strftime(updated_at, '%Y-%m-%d %H:%M:%S')
             || CASE WHEN strftime(updated_at, '%f') = '000000' THEN ''
                     ELSE '.' || strftime(updated_at, '%f') END || '"' AS update_date_at
  FROM due)
SELECT k.damage_id, k.damage_type_id, k.update_date_at, k.user_id, k.updated_at
FROM keys k
WHERE NOT EXISTS (
  SELECT 1 FROM settled p
  WHERE p.status = 'Pending' AND p.damage_id = k.damage_id
    AND p.damage_type_id = k.damage_type_id AND p.update_date_at = k.update_date_at)
"""

RUN_SUMMARY_SQL = SERIES_SQL_CTE + """
SELECT 'series' AS metric, count(*) AS value FROM checked
UNION ALL
SELECT 'rejected_' || reason, count(*) FROM checked WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'due', count(*) FROM (SELECT DISTINCT damage_id, damage_type_id, updated_at
                             FROM (""" + projections.DUE_PROJECTIONS_SQL + """))
UNION ALL
SELECT 'due_not_pending', count(*) FROM (""" + DUE_NOT_PENDING_SQL + """)
"""
