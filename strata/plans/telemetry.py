"""Vehicle telemetry jobs over the clean trace.

Every per-sample window is partitioned by ``trip_id`` (a trip is one drive of a few
thousand samples at most), so even a vehicle holding a large share of all rows is
spread over many tasks. Per-vehicle and per-cell summaries are plain grouped
aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.series import central_gradient, running_sum, series_window
from ..sources.telemetry import clean_samples

TRIP = ["trip_id"]


def _trip_window():
    return series_window(TRIP, "ts")


def with_acceleration(trace: DataFrame, scale: float = 1.0) -> DataFrame:
    """acceleration_ms2: central gradient of speed per trip, rows as unit steps.

    As in the original data the gradient is in km/h per step (``scale`` converts).
    """
    return trace.withColumn("acceleration_ms2", central_gradient("speed_kmh", _trip_window(), scale))


def clean_trace(samples: DataFrame) -> DataFrame:
    """The clean trace table with acceleration, in the trace column order."""
    return with_acceleration(clean_samples(samples)).select(
        "vehicle_id", "trip_id", "ts", "latitude", "longitude", "speed_kmh", "acceleration_ms2", "received_at")


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and per-column type, non-null and null counts (NaN counts as null).

    One aggregate pass; the one-row result is reshaped to a row per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        missing = F.col(f"`{f.name}`").isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(F.col(f"`{f.name}`"))
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_n{i}").alias("nulls"))
            for i, f in enumerate(fields)]
    out = counts.select("_rows", F.inline(F.array(*rows)))
    return out.select(F.col("position").cast("int"), "column_name", "data_type",
                      F.col("_rows").alias("rows"), (F.col("_rows") - F.col("nulls")).alias("non_null"),
                      F.col("nulls").cast("long"))


def geo_centroid(trace: DataFrame) -> DataFrame:
    """Mean position and sample count of each vehicle."""
    return trace.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"))


def heat_grid(trace: DataFrame, cell: float = 0.01) -> DataFrame:
    """Speed-weighted heat map: points, total and mean speed per grid cell."""
    kept = trace.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & F.col("speed_kmh").isNotNull())
    cells = kept.select(F.floor(F.col("latitude") / F.lit(cell)).cast("long").alias("cell_lat"),
                        F.floor(F.col("longitude") / F.lit(cell)).cast("long").alias("cell_lon"),
                        "speed_kmh")
    agg = cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("points"),
                                                   F.sum("speed_kmh").alias("total_speed"))
    return agg.withColumn("mean_speed", F.col("total_speed") / F.col("points"))


def trajectory_path(trace: DataFrame) -> DataFrame:
    """One ordered point list per vehicle and day (a day holds at most 86,400 samples)."""
    point = F.struct("ts", "trip_id", "latitude", "longitude", "speed_kmh", "acceleration_ms2")
    grouped = trace.groupBy("vehicle_id", F.to_date("ts").alias("day")).agg(
        F.array_sort(F.collect_list(point)).alias("_pts"))
    points = F.transform("_pts", lambda p: F.struct(
        p["ts"].alias("ts"), p["latitude"].alias("latitude"), p["longitude"].alias("longitude"),
        p["speed_kmh"].alias("speed_kmh"), p["acceleration_ms2"].alias("acceleration_ms2")))
    return grouped.select("vehicle_id", "day", F.size("_pts").cast("int").alias("n_points"),
                          points.alias("points"))


def series_head_tail(trace: DataFrame, head_k: int = 5, tail_k: int = 50) -> DataFrame:
    """First ``head_k`` and last ``tail_k`` samples of every trip, from one sort."""
    w = _trip_window()
    n = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = trace.select("trip_id", "ts", "speed_kmh", F.row_number().over(w).alias("_rn"), n.alias("_n"))
    ranked = ranked.where((F.col("_rn") <= head_k) | (F.col("_n") - F.col("_rn") < tail_k))
    parts = F.array(
        F.struct(F.lit("head").alias("part"), F.col("_rn").alias("pos"), (F.col("_rn") <= head_k).alias("keep")),
        F.struct(F.lit("tail").alias("part"), (F.col("_n") - F.col("_rn") + 1).alias("pos"),
                 (F.col("_n") - F.col("_rn") < tail_k).alias("keep")))
    out = ranked.select("trip_id", "ts", "speed_kmh", F.inline(parts)).where("keep")
    return out.select("part", "trip_id", F.col("pos").cast("int"), "ts", "speed_kmh")


def odometer(trace: DataFrame) -> DataFrame:
    """step_km (speed times seconds since the previous sample) and its running sum."""
    w = _trip_window()
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    secs = (micros - F.lag(micros).over(w)) / F.lit(1e6)
    step = F.coalesce(F.col("speed_kmh") * secs / F.lit(3600.0), F.lit(0.0))
    staged = trace.withColumn("step_km", step)
    return staged.withColumn("odometer_km", running_sum("step_km", w))


def trip_summary(trace: DataFrame) -> DataFrame:
    """One line per trip: span, samples, gaps, speed figures, distance, missing positions."""
    w = _trip_window()
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    staged = odometer(trace).withColumn("_gap", (micros - F.lag(micros).over(w)) > F.lit(1_000_000))
    return staged.groupBy("trip_id").agg(
        F.min("vehicle_id").alias("vehicle_id"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("_gap")).alias("gaps"),
        F.avg("speed_kmh").alias("mean_speed"), F.max("speed_kmh").alias("max_speed"),
        F.max_by("odometer_km", "ts").alias("distance_km"),
        F.count_if(F.col("latitude").isNull()).alias("null_positions"),
    )


def vehicle_daily_activity(trace: DataFrame) -> DataFrame:
    """Per vehicle and day: trips, samples, moving samples and mean speed."""
    return trace.groupBy("vehicle_id", F.to_date("ts").alias("day")).agg(
        F.count_distinct("trip_id").alias("trips"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("speed_kmh") > 0).alias("moving_samples"),
        F.avg("speed_kmh").alias("mean_speed"),
    )


def standard_scale(trace: DataFrame, features: dict[str, str] | None = None) -> DataFrame:
    """Scale features to zero mean and unit population deviation over the kept rows.

    Rows missing any feature are left out. The statistics are one bounded aggregate
    row; a constant feature scales to 0.
    """
    features = features or {"speed_kmh": "speed_z", "acceleration_ms2": "acceleration_z"}
    kept = trace.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features)))
    stats = kept.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                     *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    cols = []
    for i, (c, out) in enumerate(features.items()):
        mean, std = stats[f"m_{i}"], stats[f"s_{i}"]
        if mean is None or not std:
            cols.append(F.lit(0.0).alias(out))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(out))
    return kept.select("*", *cols)


def goal_progress(runs: DataFrame, goal: tuple[float, float] = (1.0, 1.0), radius: float = 0.1,
                  cap: int = 20) -> DataFrame:
    """Reward (minus the distance to the goal) per step, cut at the first done step.

    Copies of a ``(run_id, step)`` row are dropped inside the same per-run sort that
    finds the first done step, so the job shuffles once.
    """
    w = series_window(["run_id"], "step")
    dist = F.sqrt((F.col("x") - F.lit(goal[0])) ** 2 + (F.col("y") - F.lit(goal[1])) ** 2)
    staged = (runs.withColumn("_prev_step", F.lag("step").over(w))
              .where(F.col("_prev_step").isNull() | (F.col("_prev_step") != F.col("step")))
              .withColumn("reward", -dist)
              .withColumn("done", F.coalesce(dist < F.lit(radius), F.lit(False)) | (F.col("step") == F.lit(cap))))
    whole = Window.partitionBy("run_id")
    staged = staged.withColumn("_first_done", F.min(F.when(F.col("done"), F.col("step"))).over(whole))
    kept = staged.where(F.col("_first_done").isNull() | (F.col("step") <= F.col("_first_done")))
    return kept.select("run_id", "step", "x", "y", "reward", "done")


def late_arrivals(samples: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per vehicle and sample hour: arrivals, late arrivals and the longest delay."""
    delay = (F.unix_micros(F.col("received_at").cast("timestamp"))
             - F.unix_micros(F.col("ts").cast("timestamp"))) / F.lit(1e6)
    staged = samples.select("vehicle_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"),
                            delay.alias("_delay"))
    return staged.groupBy("vehicle_id", "hour").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("_delay") > F.lit(late_after_s)).alias("late"),
        F.max("_delay").alias("max_delay_s"))


__all__ = [
    "clean_trace", "clean_samples", "with_acceleration", "table_profile", "geo_centroid", "heat_grid",
    "trajectory_path", "series_head_tail", "odometer", "trip_summary", "vehicle_daily_activity",
    "standard_scale", "goal_progress", "late_arrivals",
]
