"""Streaming ingest of raw GPS samples.

Samples are read as a file stream with the declared schema. Each micro-batch splits
impossible clocks into a quarantine table and adds the remaining arrivals to a staging
table, as the run with the number of the micro-batch. A restart from the checkpoint
therefore replays a batch without duplicating it, and no file is lost or read twice.

Keeping the earliest of several re-sends and the per-trip gradient need whole trips, and
late blocks arrive hours after the rest of a trip. The trace is therefore a batch step over
the staged arrivals. It rebuilds only the trips that have new ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..outputs import complete_runs, newest_rows, read_runs, write_table
from ..plans.telemetry import late_arrivals, with_acceleration
from ..sources.telemetry import GPS_SCHEMA, clean_samples, valid_clock


def stream_path(path: str) -> str:
    """File streams watch folders or globs; a single file becomes a one-file glob."""
    if os.path.isfile(path) and not any(ch in path for ch in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stage_arrivals(spark: SparkSession, source: str, staging: str, quarantine: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream until every available file is processed.

    ``source`` is a Parquet file, folder or glob of raw samples; ``staging`` and
    ``quarantine`` receive one run per micro-batch. Every row is kept, however late it
    arrives; repeats are dropped when the staged rows are read as a whole.
    """
    reader = spark.readStream.schema(GPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(stream_path(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = F.coalesce(valid_clock(), F.lit(False))
        write_table(batch.where(~ok), quarantine, batch_id)
        write_table(batch.where(ok), staging, batch_id)

    query = (raw.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    """Every staged arrival, repeats included."""
    if not complete_runs(spark, staging):
        return spark.createDataFrame([], GPS_SCHEMA)
    return read_runs(spark, staging).drop("run")


def build_trace(samples: DataFrame) -> DataFrame:
    """The clean trace: earliest arrival per ``(trip_id, ts)`` plus acceleration."""
    return with_acceleration(clean_samples(samples)).select(
        "vehicle_id", "trip_id", "ts", "latitude", "longitude", "speed_kmh", "acceleration_ms2", "received_at")


def update_trace(spark: SparkSession, staging: str, trace: str) -> None:
    """Rebuild the trips that have arrivals staged since the last update.

    An update has the number of the last micro-batch in it, so the next one goes on from there
    even where a job stopped between staging and updating.
    """
    staged, done = max(complete_runs(spark, staging), default=-1), max(complete_runs(spark, trace), default=-1)
    if staged <= done:
        return
    samples = read_staged(spark, staging)
    if done >= 0:
        changed = read_runs(spark, staging, after=done).select(F.col("trip_id").alias("_trip")).distinct()
        samples = samples.join(broadcast_if_small(changed), F.col("trip_id").eqNullSafe(F.col("_trip")), "left_semi")
    write_table(build_trace(samples), trace, staged)


def ingest_trace(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Stream ``source`` into ``out_root`` and return the trace table kept there.

    Running it again with the same ``out_root`` reads only new files and rebuilds only their trips.
    """
    staging, trace = os.path.join(out_root, "arrivals"), os.path.join(out_root, "trace")
    stage_arrivals(spark, source, staging, os.path.join(out_root, "quarantine"),
                   os.path.join(out_root, "_checkpoint"))
    update_trace(spark, staging, trace)
    if not complete_runs(spark, trace):
        return build_trace(read_staged(spark, staging))
    return newest_rows(spark, trace, "trip_id")


def late_arrival_stream(spark: SparkSession, source: str, out_root: str, late_after_s: float = 60.0) -> DataFrame:
    """Late-arrival counts per vehicle and sample hour over the sample stream.

    Arrivals are staged by the stream and counted as a whole, so re-sends count as separate
    arrivals while exact repeats count once, even when they come in different micro-batches.
    """
    staging = os.path.join(out_root, "late_arrivals")
    stage_arrivals(spark, source, staging, os.path.join(out_root, "late_quarantine"),
                   os.path.join(out_root, "_late_checkpoint"))
    return late_arrivals(read_staged(spark, staging).distinct(), late_after_s)
