"""Replayed thresholds and decaying weights against plain loops."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import data_root
from tests.fleet_case import document, write_fleet
from wearcast.plans import readings, series


def replay(histories, threshold):
    """Series, projections, series without one, and the mean distance since the last one."""
    triggers, lags = [], []
    for history in histories:
        start, n = 0.0, 0
        for m in history:
            if m - start > threshold:
                start, n = m, n + 1
            lags.append(m - start)
        triggers.append(n)
    return len(triggers), sum(triggers), triggers.count(0), sum(lags) / len(lags) if lags else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_thresholds_are_replayed_reading_by_reading(spark, scale):
    arrays = series.series_readings_arrays(spark, data_root(scale)).select("mileage").collect()
    histories = [[m for m in r.mileage if m is not None and math.isfinite(m)] for r in arrays]
    histories = [h for h in histories if h]
    found = readings.threshold_study(spark, data_root(scale), (500, 3000, 500.0)).collect()
    assert sorted(r.threshold for r in found) == [500.0, 3000.0]
    for row in found:
        assert tuple(row)[1:] == pytest.approx(replay(histories, row.threshold))


def test_thresholds_without_readings(spark, workdir):
    root = write_fleet(spark, workdir, documents=[document("d", 11, [1], [])])
    assert [tuple(r) for r in readings.threshold_study(spark, root, (700,)).collect()] == [(700.0, 0, 0, 0, None)]
