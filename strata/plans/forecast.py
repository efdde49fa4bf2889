"""Autoregressive speed forecasts: AR(p) on first differences, one model per trip.

Conditional least squares reduces each trip to ``p(p+1)/2 + p + 1`` sums of lagged
products (one grouped aggregate with partial aggregation); only the small normal
equations go through Python, solved for a whole Arrow batch of trips at once. The
forecast recursion runs in SQL array functions on one row per trip.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.series import series_window
from ..session import materialize, ship_package

ORDER = 5
MIN_SPEEDS = 11


def _lagged(trace: DataFrame, p: int) -> DataFrame:
    """Each sample's speed difference and the ``p`` before it.

    Samples without a speed come after all others of their trip, so a trip that has no speed
    at all keeps its rows and no difference spans a gap.
    """
    w = series_window(["trip_id"], [F.col("speed_kmh").isNull(), F.col("ts")])
    d = F.col("speed_kmh") - F.lag("speed_kmh").over(w)
    staged = trace.withColumn("_d", d)
    return staged.withColumns({f"_l{i}": F.lag("_d", i).over(w) for i in range(1, p + 1)})


def normal_equation_sums(trace: DataFrame, p: int = ORDER) -> DataFrame:
    """Per trip: speeds used, regression rows and the sums X'X, X'y, y'y."""
    lagged = _lagged(trace, p)
    full = F.col("_d").isNotNull() & F.col(f"_l{p}").isNotNull()
    aggs = [F.count("speed_kmh").alias("n"), F.count_if(full).alias("m"),
            F.sum(F.when(full, F.col("_d") * F.col("_d"))).alias("yy")]
    for i in range(1, p + 1):
        aggs.append(F.sum(F.when(full, F.col(f"_l{i}") * F.col("_d"))).alias(f"xy_{i}"))
        for j in range(i, p + 1):
            aggs.append(F.sum(F.when(full, F.col(f"_l{i}") * F.col(f"_l{j}"))).alias(f"xx_{i}_{j}"))
    return lagged.groupBy("trip_id").agg(*aggs)


def _solver(p: int, min_speeds: int):
    def solve(batches):
        for pdf in batches:
            k = len(pdf)
            xx = np.zeros((k, p, p))
            xy = np.zeros((k, p))
            for i in range(1, p + 1):
                xy[:, i - 1] = pdf[f"xy_{i}"].fillna(0.0).to_numpy()
                for j in range(i, p + 1):
                    v = pdf[f"xx_{i}_{j}"].fillna(0.0).to_numpy()
                    xx[:, i - 1, j - 1] = v
                    xx[:, j - 1, i - 1] = v
            n = pdf["n"].to_numpy()
            m = pdf["m"].to_numpy()
            ok = (n >= min_speeds) & (m >= p)
            if ok.any():
                ok[ok] = np.linalg.matrix_rank(xx[ok]) == p
            phi = np.full((k, p), np.nan)
            if ok.any():
                phi[ok] = np.linalg.solve(xx[ok], xy[ok][..., None])[..., 0]
            yy = pdf["yy"].fillna(0.0).to_numpy()
            rss = yy - np.einsum("ij,ij->i", np.nan_to_num(phi), xy)
            sigma2 = np.where(ok, np.maximum(rss, 0.0) / np.maximum(m, 1), np.nan)
            yield pd.DataFrame({
                "trip_id": pdf["trip_id"].to_numpy(),
                "n": n.astype("int64"),
                "phi": [list(r) if good else None for r, good in zip(phi, ok)],
                "sigma2": sigma2,
                "fallback": ~ok,
            })
    return solve


def arima_fit(trace: DataFrame, p: int = ORDER, min_speeds: int = MIN_SPEEDS) -> DataFrame:
    """phi_1..phi_p per trip; trips too short or singular get NULL phi and fallback."""
    ship_package(trace.sparkSession)
    sums = normal_equation_sums(trace, p)
    return sums.mapInPandas(_solver(p, min_speeds),
                            "trip_id long, n long, phi array<double>, sigma2 double, fallback boolean")


def arima_forecast(trace: DataFrame, fit: DataFrame, horizon: int = 10, p: int = ORDER) -> DataFrame:
    """Next ``horizon`` speeds per trip; fallback trips repeat their last speed.

    Each trip's last ``p`` differences (most recent first), last speed and last time
    are a bounded per-trip row; the recursion feeds each forecast difference back.
    """
    lagged = _lagged(trace, p).where(F.col("speed_kmh").isNotNull())
    last = lagged.withColumn("_rn", F.row_number().over(Window.partitionBy("trip_id").orderBy(F.desc("ts"))))
    last = last.where(F.col("_rn") == 1).select(
        "trip_id", "vehicle_id", F.col("ts").alias("_last_ts"), F.col("speed_kmh").alias("_last"),
        F.array(F.col("_d"), *[F.col(f"_l{i}") for i in range(1, p)]).alias("_hist"))
    joined = last.join(fit.select("trip_id", "phi", "fallback"), "trip_id")
    nd = "aggregate(zip_with(phi, acc.d, (c, x) -> c * x), CAST(0 AS DOUBLE), (s, v) -> s + v)"
    step = (f"named_struct('d', concat(array({nd}), slice(acc.d, 1, {p - 1})), "
            f"'lvl', acc.lvl + {nd}, 'out', concat(acc.out, array(acc.lvl + {nd})))")
    recursion = (f"aggregate(sequence(1, {horizon}), named_struct('d', _hist, 'lvl', _last, "
                 f"'out', CAST(array() AS ARRAY<DOUBLE>)), (acc, k) -> {step}).out")
    flat = f"array_repeat(_last, {horizon})"
    paths = joined.withColumn("_path", F.expr(f"CASE WHEN fallback OR phi IS NULL THEN {flat} ELSE {recursion} END"))
    out = paths.select("trip_id", "vehicle_id", "_last_ts", "fallback", F.posexplode("_path").alias("_k", "forecast"))
    return out.select("trip_id", "vehicle_id", (F.col("_k") + 1).cast("int").alias("step"),
                      F.expr("_last_ts + make_dt_interval(0, 0, 0, _k + 1)").alias("ts"),
                      "forecast", F.col("fallback").cast("boolean"))


def forecast_backtest(trace: DataFrame, horizon: int = 10, p: int = ORDER, min_speeds: int = MIN_SPEEDS) -> DataFrame:
    """How far forecasts of each trip's last ``horizon`` speeds are from the hidden truth.

    Samples without a finite speed are left out. The model sees only the speeds before the
    hidden ones. ``naive_mae`` is the error of repeating the last of those; a trip without a
    model repeats it too. A trip with too few speeds to hide any keeps its row, with NULL errors.
    """
    speed = F.when(F.abs("speed_kmh") < float("inf"), F.col("speed_kmh"))
    from_end = Window.partitionBy("trip_id").orderBy(F.desc("ts"))
    series = materialize(trace.select("trip_id", "vehicle_id", "ts", speed.alias("speed_kmh"))
                         .where("speed_kmh is not null").withColumn("from_end", F.row_number().over(from_end)), "speeds")
    known = series.where(F.col("from_end") > horizon)
    fit = materialize(arima_fit(known, p, min_speeds), "speed_models")
    forecasts = arima_forecast(known, fit, horizon, p).select("trip_id", "step", "forecast", "fallback")
    last = F.max(F.when(F.col("from_end") == horizon + 1, F.col("speed_kmh"))).over(Window.partitionBy("trip_id"))
    hidden = (series.where(F.col("from_end") <= horizon + 1)
              .select("trip_id", (horizon + 1 - F.col("from_end")).alias("step"), "speed_kmh", last.alias("last")))
    error, naive = F.col("forecast") - F.col("speed_kmh"), F.col("last") - F.col("speed_kmh")
    errors = hidden.join(forecasts, ["trip_id", "step"]).groupBy("trip_id").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(naive)).alias("naive_mae"))
    trips = trace.select("trip_id").distinct()
    return trips.join(fit, "trip_id", "left").join(errors, "trip_id", "left").select(
        "trip_id", F.coalesce("n", F.lit(0)).alias("n_train"), "mae", "rmse", "naive_mae",
        F.coalesce("fallback", F.lit(True)).alias("fallback"))
