"""Vehicle telemetry jobs over ``gps_samples`` and ``route_runs``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import anomaly as A
from ..plans import forecast as FC
from ..plans import telemetry as P
from ..outputs import job_output
from ..session import materialize, scratch_path
from ..sinks import read_csv_report, write_csv_report
from ..streaming import telemetry as stream
from ..tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gps_samples")


def _trace(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_trace(_samples(spark, folder))


def ingest_trace(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the raw samples into the clean trace table at ``out``; later runs add what is new."""
    return stream.ingest_trace(spark, os.path.join(folder, "gps_samples.parquet"),
                               out or job_output(spark, folder, "telemetry"))


def gradient(spark: SparkSession, folder: str) -> DataFrame:
    return _trace(spark, folder).select("trip_id", "ts", "speed_kmh", "acceleration_ms2")


def profile_samples(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_profile(_samples(spark, folder))


def vehicle_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return P.geo_centroid(_trace(spark, folder))


def speed_heat_grid(spark: SparkSession, folder: str) -> DataFrame:
    return P.heat_grid(_trace(spark, folder))


def daily_paths(spark: SparkSession, folder: str) -> DataFrame:
    return P.trajectory_path(_trace(spark, folder))


def trip_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    return P.series_head_tail(_trace(spark, folder))


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.standard_scale(_trace(spark, folder)).select("trip_id", "ts", "speed_z", "acceleration_z")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    scaled = materialize(P.standard_scale(_trace(spark, folder)).select(
        "trip_id", "ts", "speed_kmh", "speed_z", "acceleration_z"), "scaled_trace")
    return A.isolation_forest(scaled)


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder).select("trip_id", "ts", "anomaly_score", "anomaly")


def anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.label_counts(_labelled(spark, folder))


def speed_models(spark: SparkSession, folder: str) -> DataFrame:
    return FC.arima_fit(_trace(spark, folder))


def speed_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    trace = materialize(_trace(spark, folder).select("vehicle_id", "trip_id", "ts", "speed_kmh"), "forecast_trace")
    return FC.arima_forecast(trace, FC.arima_fit(trace))


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the speed forecasts on every trip's last ten speeds."""
    return FC.forecast_backtest(_trace(spark, folder))


def run_goal_progress(spark: SparkSession, folder: str) -> DataFrame:
    return P.goal_progress(read_table(spark, folder, "route_runs"))


def trip_odometer(spark: SparkSession, folder: str) -> DataFrame:
    return P.odometer(_trace(spark, folder)).select("trip_id", "ts", "step_km", "odometer_km")


def trip_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return P.trip_summary(_trace(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return stream.late_arrival_stream(spark, os.path.join(folder, "gps_samples.parquet"),
                                      scratch_path(spark, "late_arrivals"))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return P.vehicle_daily_activity(_trace(spark, folder))


def synthetic_traces(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic trace per vehicle of the sample table, as long as its real one."""
    from ..sources.telemetry import generate_trace
    counts = _samples(spark, folder).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    return generate_trace(counts)


def export_samples_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the raw samples as headed CSV files at ``out`` and return the rows read back.

    The files replace earlier output (one part file per task, no index column), and reading
    them with the sample schema gives the stored rows back, times to the microsecond.
    """
    samples = _samples(spark, folder)
    path = out or job_output(spark, folder, "gps_samples_csv")
    write_csv_report(samples, path)
    return read_csv_report(spark, path, samples.schema)
