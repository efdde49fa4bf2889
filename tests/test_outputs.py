"""Jobs that run again: one current output, nothing deleted, only new samples added."""

import datetime as dt
import os

import pytest

from strata import outputs
from strata.jobs import images, issues, markets, telemetry
from strata.sources.telemetry import GPS_SCHEMA
from strata.streaming import telemetry as stream


def test_a_stopped_run_does_not_count(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        outputs.current_run(spark, path)
    first = outputs.write_table(spark.range(3), path)
    folder = outputs.new_run(spark, path)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert spark.read.parquet(outputs.current_run(spark, path)).count() == 3
    outputs.write_table(spark.range(5), path)
    assert spark.read.parquet(outputs.current_run(spark, path)).count() == 5
    assert first.count() == 3  # whoever still reads the earlier output can finish


def test_newest_rows_take_each_key_from_its_last_run(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k long, v string"
    outputs.write_table(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], schema), path)
    outputs.write_table(spark.createDataFrame([(1, "e"), (None, "f")], schema), path)
    rows = outputs.newest_rows(spark, path, "k").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "e"), (2, "c"), (None, "f")]


@pytest.mark.parametrize("job, table", [
    (markets.screen_markets, ""), (markets.export_report_csv, ""), (issues.export_payloads, ""),
    (telemetry.export_samples_csv, "")])
def test_jobs_replace_their_earlier_output(spark, odd, tmp_path, job, table):
    out = str(tmp_path / "out")
    first = job(spark, odd, out)
    expected = first.count()
    again = job(spark, odd, out)
    assert again.count() == first.count() == expected
    assert list(outputs.complete_runs(spark, os.path.join(out, table))) == [0, 1]


def test_ingest_adds_only_trips_with_new_samples(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    start, second = dt.datetime(2024, 1, 1, 12), dt.timedelta(seconds=1)

    def arrive(trip, first, n):
        rows = [(1, trip, start + i * second, 1.0, 1.0, float(i * i), start + i * second) for i in range(first, first + n)]
        spark.createDataFrame(rows, GPS_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    arrive(10, 0, 4), arrive(11, 0, 5), arrive(None, 0, 2)
    assert stream.ingest_trace(spark, source, out).count() == 11
    arrive(10, 4, 3), arrive(None, 2, 1)
    # The job stops between staging the samples and updating the trace.
    stream.stage_arrivals(spark, source, f"{out}/arrivals", f"{out}/quarantine", f"{out}/_checkpoint")
    trace = stream.ingest_trace(spark, source, out)
    whole = stream.build_trace(spark.read.parquet(source))
    assert sorted(map(str, trace.collect())) == sorted(map(str, whole.collect()))
    last = spark.read.parquet(outputs.current_run(spark, f"{out}/trace"))
    assert {r["trip_id"] for r in last.select("trip_id").distinct().collect()} == {10, None}
    runs = outputs.complete_runs(spark, f"{out}/trace")
    stream.ingest_trace(spark, source, out)
    assert outputs.complete_runs(spark, f"{out}/trace") == runs


def test_classifier_tells_its_accuracy_and_model(spark, odd, tmp_path):
    from pyspark.ml.classification import LogisticRegressionModel
    predictions = images.classify_images(spark, odd, str(tmp_path))
    report = images.classifier_report(spark, str(tmp_path)).first()
    assert report["pictures"] == predictions.count()
    assert report["training_accuracy"] == predictions.where("label = predicted_label").count() / report["pictures"]
    assert LogisticRegressionModel.load(report["model"]).numFeatures == 64 * 64 * 3


def test_vendor_files_are_screened_as_published(spark, tmp_path):
    # Regions and values made up for the test.
    months = [f"{2020 + m // 12}-{m % 12 + 1:02d}-28" for m in range(30)]
    heading = ",".join(["RegionID,SizeRank,RegionName,RegionType,StateName", *months])
    for name, base in (("home", 200_000), ("rent", 1_500)):
        rows = [",".join([f'{r},{r},"Town {r}, ST",msa,{"ST" if r else ""}', *(str(base + r * i * base // 999) for i in range(30))])
                for r in range(4)]
        (tmp_path / f"{name}.csv").write_text("\n".join([heading, *rows]) + "\n")
    report = markets.screen_panel_files(spark, str(tmp_path / "home.csv"), str(tmp_path / "rent.csv"),
                                        str(tmp_path / "report")).collect()
    assert sorted(r["region_id"] for r in report) == [1, 2, 3]
    assert all(r["date"] == dt.date(2022, 6, 28) and r["region_name"] == f"Town {r['region_id']}, ST" for r in report)
    assert all(r["rent_value"] == 1_500 + r["region_id"] * 29 * 1_500 // 999 for r in report)
