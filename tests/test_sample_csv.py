"""Raw samples through CSV: the sink round trip and the text reader's parsing rules."""

import datetime as dt
import os
import uuid

import pytest


def _write_text(spark, lines):
    from strata.session import scratch_path
    path = scratch_path(spark, f"samples-{uuid.uuid4().hex[:6]}")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


HEADER = "vehicle_id,trip_id,ts,latitude,longitude,speed_kmh,received_at"


def test_text_reader_parses_numbers_leniently(spark):
    from strata.sources.telemetry import read_samples_csv
    # Made-up sample rows for the test: a fractional second, a bad number, NaN, an
    # infinity, a missing cell, a non-numeric id and columns in another order.
    lines = ["speed_kmh,trip_id,vehicle_id,ts,latitude,longitude,received_at",
             "30.5,7,1,2024-01-01 12:00:00.123456,37.7,-122.4,2024-01-01 12:00:01",
             "abc,7,1,2024-01-01 12:00:01,NaN,Infinity,2024-01-01 12:00:02",
             ",7,x1,2024-01-01 12:00:02, 1e-3 ,-0.5,2024-01-01 12:00:03"]
    rows = read_samples_csv(spark, _write_text(spark, lines)).orderBy("ts").collect()
    assert [r.speed_kmh for r in rows] == [30.5, None, None]
    assert [r.latitude for r in rows] == [37.7, None, 0.001]
    assert [r.longitude for r in rows] == [-122.4, None, -0.5]
    assert [r.vehicle_id for r in rows] == [1, 1, None]
    assert rows[0].ts == dt.datetime(2024, 1, 1, 12, 0, 0, 123456)
    assert list(rows[0].asDict()) == HEADER.split(",")


def test_text_reader_fails_on_a_bad_time(spark):
    from strata.sources.telemetry import read_samples_csv
    path = _write_text(spark, [HEADER, "1,7,yesterday noon,37.7,-122.4,30.0,2024-01-01 12:00:01"])
    with pytest.raises(Exception, match="bad timestamp in ts"):
        read_samples_csv(spark, path).collect()


def test_text_reader_needs_every_column(spark):
    from strata.sources.telemetry import read_samples_csv
    path = _write_text(spark, ["vehicle_id,trip_id,ts", "1,7,2024-01-01 12:00:00"])
    with pytest.raises(ValueError, match="lacks columns"):
        read_samples_csv(spark, path)
