"""The telemetry ingest stream: quarantine, de-duplication and resuming."""

import datetime as dt
import os
import tempfile

from strata.sources.telemetry import GPS_SCHEMA
from strata.streaming import telemetry as stream


def _write(spark, folder, rows):
    spark.createDataFrame(rows, GPS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = os.path.join(root, "in")
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    s = dt.timedelta(seconds=1)
    first = [(1, 10, t0, 1.0, 1.0, 10.0, t0 + s), (1, 10, t0 + s, 1.0, 1.0, 14.0, t0 + 2 * s),
             (1, 10, t0 + s, 1.0, 1.0, 14.0, t0 + 2 * s),
             (1, 10, dt.datetime(1970, 1, 1), 1.0, 1.0, 5.0, t0 + 2 * s)]
    _write(spark, src, first)
    out = os.path.join(root, "out")
    trace = stream.ingest_trace(spark, src, out)
    assert trace.count() == 2
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1
    # A re-send of a sample arrives later in a second file, plus one new sample.
    second = [(1, 10, t0 + s, 1.0, 1.0, 14.0, t0 + 9 * s), (1, 10, t0 + 2 * s, 1.0, 1.0, 20.0, t0 + 10 * s)]
    _write(spark, src, second)
    trace = stream.ingest_trace(spark, src, out)
    rows = sorted(trace.collect(), key=lambda r: r["ts"])
    assert len(rows) == 3
    assert rows[1]["received_at"] == t0 + 2 * s
    assert [r["acceleration_ms2"] for r in rows] == [4.0, 5.0, 6.0]
    again = stream.ingest_trace(spark, src, out)
    assert again.count() == 3


def test_rows_far_behind_earlier_ones_are_kept(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    t0, s = dt.datetime(2024, 1, 1, 12, 0, 0), dt.timedelta(seconds=1)
    for trip, start in ((10, t0), (11, t0 - dt.timedelta(hours=7))):
        _write(spark, src, [(1, trip, start + i * s, 1.0, 1.0, 10.0, start + (i + 1) * s) for i in range(3)])
        trace, late = stream.ingest_trace(spark, src, out), stream.late_arrival_stream(spark, src, out)
    assert trace.count() == 6
    assert sum(r["arrivals"] for r in late.collect()) == 6
