"""A wear model that learns from the whole fleet.

A line through a few noisy readings swings widely further on. Most components
of one damage type start alike and wear at similar rates, so each series' line
is drawn towards the fleet's typical start and rate: strongly while it has few
or close readings, hardly at all once its own readings settle the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.plans.scoring import line_from_sums, line_sums
from wearcast.plans.series import series_readings_arrays
from wearcast.session import checkpoint_root

FOLDS = 5
MIN_POINTS = 6
# Distances are counted from a series' first reading, in this many km, to keep sums of squares exact.
UNIT_KM = 10_000.0
# Estimated differences between series never fall below this share of those between their fitted lines.
LEAST_SPREAD = 0.01


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def _determinant(sums: Column) -> Column:
    return sums["n"] * sums["sxx"] - sums["sx"] * sums["sx"]


def split_series(arrays: DataFrame) -> DataFrame:
    """Line sums of every series' known first half and of all its points, with the last point as target.

    Series with fewer than ``MIN_POINTS`` complete, finite points are left out.
    """
    complete = F.filter(F.arrays_zip(F.col("mileage").alias("x"), F.col("damage").alias("y")),
                        lambda p: _finite(p["x"]).isNotNull() & _finite(p["y"]).isNotNull())
    points = arrays.select("damage_id", "damage_type_id", complete.alias("_p")).where(F.size("_p") >= MIN_POINTS)
    first, last = F.col("_p")[0]["x"], F.element_at("_p", -1)
    placed = points.select(
        "damage_id", "damage_type_id", last["x"].alias("mileage"), last["y"].alias("actual"),
        F.transform("_p", lambda p: (p["x"] - first) / UNIT_KM).alias("_x"),
        F.transform("_p", lambda p: p["y"]).alias("_y"),
        F.floor(F.size("_p") / 2).cast("int").alias("_k"))
    known_x, known_y = F.slice("_x", 1, F.col("_k")), F.slice("_y", 1, F.col("_k"))
    return placed.select(
        "damage_id", "damage_type_id", "mileage", "actual",
        F.pmod(F.xxhash64("damage_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.element_at("_x", -1).alias("target"),
        F.element_at("_x", F.col("_k")).alias("last_x"), F.element_at("_y", F.col("_k")).alias("last_y"),
        (F.array_max(known_x) > F.array_min(known_x)).alias("has_span"),
        line_sums(known_x, known_y).alias("known"), line_sums(F.col("_x"), F.col("_y")).alias("all"),
        F.aggregate("_y", F.lit(0.0), lambda total, y: total + y * y).alias("syy"))


def learn_fleet(series: DataFrame) -> DataFrame:
    """Typical start and rate of each damage type, how far series differ in them, and the noise of readings.

    One row per damage type and fold, learned from the series of all other
    folds. The uncertainty of the fitted lines themselves is taken off the
    differences between them.
    """
    everything = F.col("all")
    fitted = series.select("damage_type_id", "fold", "syy", "all", line_from_sums(everything).alias("fit"),
                           _determinant(everything).alias("det")).where(F.col("det") > 0)
    start, rate = F.col("fit.intercept"), F.col("fit.slope")
    lines = fitted.select(
        "damage_type_id", "fold", start.alias("start"), rate.alias("rate"),
        F.greatest(F.col("syy") - start * everything["sy"] - rate * everything["sxy"], F.lit(0.0)).alias("squares"),
        (everything["n"] - 2).alias("freedom"),
        (everything["sxx"] / F.col("det")).alias("start_error"), (everything["n"] / F.col("det")).alias("rate_error"))
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    learned = lines.withColumn("fold", F.explode(others)).groupBy("damage_type_id", "fold").agg(
        (F.sum("squares") / F.sum("freedom")).alias("noise"),
        *[f(c).alias(f"{name}_{c}") for c in ("start", "rate") for name, f in (("mean", F.avg), ("var", F.var_pop))],
        F.avg("start_error").alias("start_error"), F.avg("rate_error").alias("rate_error"))

    def spread(c: str) -> Column:
        between = F.col(f"var_{c}")
        return F.greatest(between - F.col("noise") * F.col(f"{c}_error"), between * LEAST_SPREAD)

    return learned.select("damage_type_id", "fold", "mean_start", "mean_rate",
                          F.try_divide("noise", spread("start")).alias("pull_start"),
                          F.try_divide("noise", spread("rate")).alias("pull_rate"))


def project(series: DataFrame, fleet: DataFrame) -> DataFrame:
    """Damage at each series' target by its own line and by the line drawn towards the fleet's.

    Where the fleet has nothing to teach (no other series of the type), the
    own line stands; where that has no finite value, the last known damage.
    """
    known = F.col("known")
    usable = series.where(F.col("has_span") & (F.col("target") > F.col("last_x")))
    joined = usable.join(fleet, ["damage_type_id", "fold"], "left")
    n, sxx = known["n"] + F.col("pull_start"), known["sxx"] + F.col("pull_rate")
    sy = known["sy"] + F.col("pull_start") * F.col("mean_start")
    sxy = known["sxy"] + F.col("pull_rate") * F.col("mean_rate")
    det = n * sxx - known["sx"] * known["sx"]
    drawn = F.try_divide(sxx * sy - known["sx"] * sxy + (n * sxy - known["sx"] * sy) * F.col("target"), det)
    own = line_from_sums(known)
    line = own["intercept"] + own["slope"] * F.col("target")
    return joined.select("damage_id", "damage_type_id", "mileage", "actual", line.alias("line"),
                         F.coalesce(_finite(drawn), _finite(line), F.col("last_y")).alias("projected"))


def fleet_trained_projection(spark: SparkSession, root: str) -> DataFrame:
    """Project the last reading of every series from its first half, with a model trained on the fleet.

    No series is projected by a model that saw its own later readings: what
    the fleet teaches comes from the other folds of documents.
    """
    checkpoint_root(spark)
    series = split_series(series_readings_arrays(spark, root)).checkpoint()
    return project(series, learn_fleet(series))
