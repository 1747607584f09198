"""A user's own checks over every damage history."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wearcast.plans.series import SERIES_READINGS_SQL_CTE, series_readings_arrays

READING = ["mileage", "damage", "lower", "upper"]
Check = Callable[[pd.DataFrame], Iterable[int]]


def distance_falls(readings: pd.DataFrame) -> Iterable[int]:
    """Readings with less distance than the one before."""
    known = readings.dropna(subset=["mileage"])
    return known["pos"][known["mileage"].diff() < 0]


def damage_missing(readings: pd.DataFrame) -> Iterable[int]:
    """Readings with a distance but no damage."""
    return readings["pos"][readings["mileage"].notna() & readings["damage"].isna()]


CHECKS: dict[str, Check] = {"distance_falls": distance_falls, "damage_missing": damage_missing}


def check_series(arrays: DataFrame, checks: dict[str, Check]) -> DataFrame:
    """One row per series, check and finding.

    A check gets a series' readings in order and returns any number of
    positions. One that fails on a series gives one row with ``failed`` set and
    no position, whatever it had found there; all others go on.
    """
    def findings(readings: pd.DataFrame, check: Check) -> list[tuple[int | None, bool]]:
        try:
            return [(int(pos), False) for pos in check(readings.copy())]
        except Exception:
            return [(None, True)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for series in batches:
            rows = []
            for damage_id, damage_type, n, *arrays in series.itertuples(index=False):
                readings = pd.DataFrame({"pos": range(1, n + 1), **{c: a.astype(float) for c, a in zip(READING, arrays)}})
                rows += [(damage_id, damage_type, name, *found)
                         for name, check in checks.items() for found in findings(readings, check)]
            yield pd.DataFrame(rows, columns=["damage_id", "damage_type_id", "check_name", "pos", "failed"]).astype({"pos": "Int32"})

    return arrays.select("damage_id", "damage_type_id", "n", *READING).mapInPandas(
        run, "damage_id string, damage_type_id long, check_name string, pos int, failed boolean")


def run_custom_checks(spark: SparkSession, root: str, checks: dict[str, Check] | None = None) -> DataFrame:
    """Findings of the built-in checks and of ``checks``, which are named functions."""
    return check_series(series_readings_arrays(spark, root), CHECKS | (checks or {}))


RUN_CUSTOM_CHECKS_SQL = SERIES_READINGS_SQL_CTE + """,
known AS (SELECT *, mileage - lag(mileage) OVER (PARTITION BY damage_id, damage_type_id ORDER BY pos) AS gained
          FROM readings WHERE mileage IS NOT NULL)
SELECT damage_id, damage_type_id, 'distance_falls' AS check_name, pos, false AS failed FROM known WHERE gained < 0
UNION ALL
SELECT damage_id, damage_type_id, 'damage_missing', pos, false FROM known WHERE damage IS NULL
"""
