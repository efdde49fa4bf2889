"""Forecast errors against a plain NumPy version."""

import numpy as np
from pyspark.sql import functions as F

from strata.plans.forecast import arima_fit, forecast_backtest


def plain_errors(speeds: np.ndarray) -> tuple:
    speeds = speeds[np.isfinite(speeds)]
    known, hidden = speeds[:-10], speeds[-10:]
    if len(known) == 0:
        return 0, None, None, None, True
    d = np.diff(known)
    forecast, fallback = np.full(10, known[-1]), True
    if len(known) >= 11:
        x = np.array([d[t - 5:t][::-1] for t in range(5, len(d))])
        if np.linalg.matrix_rank(x.T @ x) == 5:
            phi, fallback = np.linalg.solve(x.T @ x, x.T @ d[5:]), False
            past = list(d)
            for _ in range(10):
                past.append(float(phi @ past[:-6:-1]))
            forecast = known[-1] + np.cumsum(past[-10:])
    error = forecast - hidden
    return len(known), np.abs(error).mean(), np.sqrt((error ** 2).mean()), np.abs(known[-1] - hidden).mean(), fallback


def test_errors_match_numpy(spark):
    rng = np.random.default_rng(2)
    trips = {i: np.round(40 + np.cumsum(rng.normal(0, 1, n)), 2) for i, n in enumerate([5, 10, 11, 20, 21, 22, 80, 300])}
    trips[20] = np.full(60, 30.0)
    trips[21] = np.full(4, np.nan)
    trips[22] = trips[7].copy()
    trips[22][::9] = np.nan
    trips[22][4] = np.inf
    rows = [(1, trip, i, None if np.isnan(v) else float(v)) for trip, speeds in trips.items() for i, v in enumerate(speeds)]
    trace = (spark.createDataFrame(rows, "vehicle_id long, trip_id long, i long, speed_kmh double")
             .withColumn("ts", F.timestamp_seconds(F.col("i")).cast("timestamp_ntz")))
    found = {r["trip_id"]: tuple(r)[1:] for r in forecast_backtest(trace.repartition(4)).collect()}
    assert found.keys() == trips.keys()
    for trip, speeds in trips.items():
        *expected, fallback = plain_errors(speeds)
        assert found[trip][-1] == fallback, trip
        assert np.allclose(np.array(found[trip][:-1], float), np.array(expected, float), equal_nan=True, rtol=1e-6), trip


def test_trips_without_speeds_have_no_model(spark):
    trace = (spark.createDataFrame([(1, 1, 0, None), (1, 1, 1, None), (1, 2, 0, 3.0)],
                                   "vehicle_id long, trip_id long, i long, speed_kmh double")
             .withColumn("ts", F.timestamp_seconds(F.col("i")).cast("timestamp_ntz")))
    assert {r["trip_id"]: (r["n"], r["phi"], r["fallback"]) for r in arima_fit(trace).collect()} \
        == {1: (0, None, True), 2: (1, None, True)}
