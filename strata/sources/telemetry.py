"""Raw vehicle telemetry: the declared sample schema and the clean trace.

Samples arrive out of order, some twice (exact repeats, or re-sends with a later
arrival time) and a few with a reset clock. The clean trace keeps one row per
``(trip_id, ts)`` - the earliest arrival - and quarantines impossible timestamps.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GPS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

def read_samples_csv(spark, path: str) -> DataFrame:
    """Raw samples from a headed CSV file or folder, typed as :data:`GPS_SCHEMA`.

    Every cell is read as text and then parsed: the two times strictly (a malformed
    time fails the job rather than silently becoming NULL), ids and measurements
    leniently (a malformed or non-finite number becomes NULL). The columns come out
    in schema order; a missing column is an error.
    """
    from ..functions.numbers import coerce_types
    from ..sinks import CSV_OPTIONS

    text = spark.read.options(**CSV_OPTIONS).option("inferSchema", False).csv(path)
    missing = [c for c in GPS_SCHEMA.fieldNames() if c not in text.columns]
    if missing:
        raise ValueError(f"sample CSV lacks columns {missing}")
    typed = coerce_types(text, timestamps=["ts", "received_at"],
                         numbers=["latitude", "longitude", "speed_kmh"],
                         integers=["vehicle_id", "trip_id"])
    return typed.select(*GPS_SCHEMA.fieldNames())


# Sample times before this instant come from reset clocks and are quarantined.
EARLIEST_VALID_TS = dt.datetime(2000, 1, 1)


def valid_clock(ts: str = "ts"):
    return F.col(ts) >= F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz")


def quarantined(samples: DataFrame) -> DataFrame:
    """Samples whose timestamp is impossible (missing or before 2000-01-01)."""
    return samples.where(~F.coalesce(valid_clock(), F.lit(False)))


def clean_samples(samples: DataFrame) -> DataFrame:
    """Valid-clock samples, one per ``(trip_id, ts)`` (the earliest arrival), no acceleration.

    The repeat check runs inside a ``trip_id`` window ordered by time and arrival, the
    same partitioning and order the per-trip gradient needs next, so cleaning and the
    gradient share one exchange and one sort.
    """
    kept = samples.where(valid_clock())
    others = [c for c in GPS_SCHEMA.fieldNames() if c not in ("trip_id", "ts", "received_at")]
    w = Window.partitionBy("trip_id").orderBy("ts", "received_at", *others)
    prev = F.lag("ts").over(w)
    first = kept.withColumn("_prev_ts", prev).where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts")))
    return first.select(*GPS_SCHEMA.fieldNames())


# Synthetic trace defaults: start time, origin and the walk and speed distributions.
SYNTHETIC_START = dt.datetime(2024, 1, 1, 12, 0, 0)
SYNTHETIC_ORIGIN = (37.7749, -122.4194)
SYNTHETIC_STEP_SD = 0.0001
SYNTHETIC_SPEED_MEAN, SYNTHETIC_SPEED_SD = 30.0, 5.0


def generate_trace(counts: DataFrame, seed: int = 42, chunk: int = 4096, bucket: int = 4096) -> DataFrame:
    """A synthetic 1 Hz trace with ``n`` samples for each ``(vehicle_id, n)`` row.

    Position is the origin plus a running sum of N(0, sd) steps (the first sample already
    includes one step), speed is |N(mean, sd)| and acceleration its unit-step gradient.
    Every draw is a function of (seed, vehicle, step), so a sample's neighbours are
    recomputed instead of looked up, and only the position walk needs a prefix sum.
    Vehicles are cut into chunks before rows are exploded, so a vehicle with a huge
    count is generated by many tasks.
    """
    from ..functions.draws import uniform_draw
    from ..operators.ordering import prefix_sums

    chunks = counts.where(F.col("n") > 0).select(
        "vehicle_id", "n", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk))).alias("_chunk"))
    chunks = chunks.repartition(max(1, counts.sparkSession.sparkContext.defaultParallelism), "vehicle_id", "_chunk")
    rows = chunks.select("vehicle_id", "n", F.explode(F.sequence(
        F.col("_chunk") * chunk, F.least(F.col("n"), (F.col("_chunk") + 1) * chunk) - 1)).alias("step"))

    def normal(stream: str, step) -> Column:
        key = F.concat_ws(":", F.col("vehicle_id").cast("string"), step.cast("string"))
        u1 = uniform_draw(F.lit(seed), F.lit(f"{stream}_a"), key)
        u2 = uniform_draw(F.lit(seed), F.lit(f"{stream}_b"), key)
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)

    def speed(step) -> Column:
        return F.abs(F.lit(SYNTHETIC_SPEED_MEAN) + F.lit(SYNTHETIC_SPEED_SD) * normal("speed", step))

    step = F.col("step")
    last = F.col("n") - 1
    accel = (F.when(F.col("n") == 1, F.lit(None).cast("double"))
             .when(step == 0, speed(step + 1) - speed(step))
             .when(step == last, speed(step) - speed(step - 1))
             .otherwise((speed(step + 1) - speed(step - 1)) / F.lit(2.0)))
    staged = rows.withColumns({
        "_dlat": F.lit(SYNTHETIC_STEP_SD) * normal("lat", step),
        "_dlon": F.lit(SYNTHETIC_STEP_SD) * normal("lon", step),
        "speed_kmh": speed(step),
        "acceleration_ms2": accel,
    })
    walked = prefix_sums(staged, ["step"], {"_lat_before": "_dlat", "_lon_before": "_dlon"},
                         F.floor(step / bucket), partition_cols=["vehicle_id"])
    return walked.select(
        "vehicle_id", step.cast("long").alias("step"),
        (F.lit(SYNTHETIC_START).cast("timestamp_ntz") + F.make_dt_interval(secs=step.cast("double")))
        .alias("timestamp"),
        (F.lit(SYNTHETIC_ORIGIN[0]) + F.col("_lat_before") + F.col("_dlat")).alias("latitude"),
        (F.lit(SYNTHETIC_ORIGIN[1]) + F.col("_lon_before") + F.col("_dlon")).alias("longitude"),
        "speed_kmh", "acceleration_ms2")
