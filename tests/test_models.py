"""Laws of the fitted models: forest labels, autoregression, image classifier."""

import math
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import anomaly as A
from strata.plans import forecast as FC
from strata.plans import images as P
from strata.sources.images import image_dir_scan, image_features


def test_forest_finds_planted_outliers(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(0, 1, size=(3000, 2))
    pts[:30] = rng.normal(12, 0.5, size=(30, 2))
    df = spark.createDataFrame([(i, i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "trip_id long, ts long, speed_z double, acceleration_z double")
    out = A.isolation_forest(df, n_trees=50, seed=7).collect()
    share = sum(r["anomaly"] == "Anomaly" for r in out) / len(out)
    assert 0.09 <= share <= 0.11
    planted = [r for r in out if r["trip_id"] < 30]
    assert all(r["anomaly"] == "Anomaly" for r in planted)
    lo = min(r["anomaly_score"] for r in out if r["anomaly"] == "Anomaly")
    hi = max(r["anomaly_score"] for r in out if r["anomaly"] == "Normal")
    assert lo >= hi and all(0 < r["anomaly_score"] < 1 for r in out)
    again = A.isolation_forest(df, n_trees=50, seed=7)
    assert {r["trip_id"] for r in out if r["anomaly"] == "Anomaly"} == \
        {r["trip_id"] for r in again.collect() if r["anomaly"] == "Anomaly"}


def test_equal_samples_share_score_and_label(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(0, 1, size=(2000, 2))
    pts[:150] = [2.2, 2.2]
    df = spark.createDataFrame([(i, i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "trip_id long, ts long, speed_z double, acceleration_z double")
    out = A.isolation_forest(df, n_trees=50, seed=3).collect()
    assert len({(r["anomaly_score"], r["anomaly"]) for r in out if r["trip_id"] < 150}) == 1
    lo = min(r["anomaly_score"] for r in out if r["anomaly"] == "Anomaly")
    hi = max(r["anomaly_score"] for r in out if r["anomaly"] == "Normal")
    marked = sum(r["anomaly"] == "Anomaly" for r in out)
    tied = sum(r["anomaly"] == "Normal" and r["anomaly_score"] == hi for r in out)
    assert lo > hi and marked <= 0.11 * len(out) and marked + tied >= 0.09 * len(out)


def test_every_tree_draws_from_the_whole_table(spark):
    rows = spark.range(40_000).select(F.col("id").alias("trip_id"), F.col("id").alias("ts"))
    drawn = A.tree_samples(rows, 40_000).collect()
    trees = {}
    for r in drawn:
        trees.setdefault(r["tree"], set()).add(r["trip_id"])
    assert len(drawn) == 25_600 and {len(t) for t in trees.values()} == {256} and len(trees) == 100
    assert len(set().union(*trees.values())) > 17_000  # 18,900 expected of independent draws
    assert A.tree_samples(rows.limit(9), 9, n_trees=3, max_samples=9).count() == 27


def test_average_path_length():
    assert A.average_path(np.array([1.0, 2.0]))[0] == 0.0
    assert A.average_path(np.array([2.0]))[0] == 1.0
    assert math.isclose(A.average_path(np.array([256.0]))[0], 2 * (math.log(255) + A.EULER_GAMMA) - 2 * 255 / 256)


def _trace(spark, series_by_trip):
    rows = []
    for trip, values in series_by_trip.items():
        for i, v in enumerate(values):
            rows.append((1, trip, i, float(v) if v is not None else None))
    return (spark.createDataFrame(rows, "vehicle_id long, trip_id long, i long, speed_kmh double")
            .withColumn("ts", F.timestamp_seconds(F.col("i") + 1_700_000_000).cast("timestamp_ntz")))


def test_autoregression_recovers_known_coefficients(spark):
    rng = np.random.default_rng(11)
    phi = [0.5, -0.2, 0.1, 0.05, -0.05]
    d = np.zeros(3000)
    for t in range(5, len(d)):
        d[t] = sum(phi[i] * d[t - 1 - i] for i in range(5)) + rng.normal(0, 1)
    speeds = 50 + np.cumsum(d)
    fit = FC.arima_fit(_trace(spark, {1: speeds, 2: [30.0] * 40, 3: list(range(10))})).collect()
    got = {r["trip_id"]: r for r in fit}
    assert not got[1]["fallback"] and np.allclose(got[1]["phi"], phi, atol=0.06)
    assert got[2]["fallback"] and got[2]["phi"] is None
    assert got[3]["fallback"]


def test_forecast_repeats_last_value_on_fallback(spark):
    trace = _trace(spark, {2: [30.0] * 40, 4: [1, 2, 4, 7, 11, 16, 22, 29, 37, 46, 56, 67]})
    out = FC.arima_forecast(trace, FC.arima_fit(trace)).collect()
    flat = sorted((r for r in out if r["trip_id"] == 2), key=lambda r: r["step"])
    assert [r["forecast"] for r in flat] == [30.0] * 10 and all(r["fallback"] for r in flat)
    assert [r["step"] for r in flat] == list(range(1, 11))


def _png(width, height, pixels, color=2):
    raw = b"".join(b"\x00" + bytes(pixels[y].reshape(-1)) for y in range(height))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _light(lit_top: bool, size: int, rng):
    img = rng.integers(0, 40, size=(size, size, 3)).astype(np.uint8)
    half = slice(0, size // 2) if lit_top else slice(size // 2, size)
    img[half, :, 0 if lit_top else 1] = 230
    return img


def test_classifier_separates_made_up_lights(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(40):
        red = i % 2 == 0
        size = int(rng.integers(40, 90))
        data = _png(size, size, _light(red, size, rng))
        rows.append((f"lights/{'red' if red else 'Green'}/img_{i}.png", data))
    rows.append(("lights/red/broken.png", rows[0][1][:100]))
    rows.append(("lights/green/note.txt", b"not an image"))
    files = spark.createDataFrame(rows, "path string, content binary")
    scanned = image_dir_scan(files)
    assert scanned.count() == 40
    assert {r["class_name"]: r["label"] for r in scanned.select("class_name", "label").distinct().collect()} == \
        {"green": 0, "red": 1}
    feats = image_features(scanned)
    first = feats.select(F.size("features").alias("n")).first()["n"]
    assert first == 64 * 64 * 3
    model = P.train_classifier(feats, str(tmp_path / "model"))
    preds = P.predict(model, feats)
    assert P.accuracy(preds) >= 0.95
    from pyspark.ml.classification import LogisticRegressionModel
    reloaded = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert P.accuracy(P.predict(reloaded, feats)) >= 0.95


def test_grey_and_alpha_pictures_become_rgb():
    from strata.functions.png import decode_png, rgb_features
    grey = np.arange(16, dtype=np.uint8).reshape(4, 4, 1)
    feats = rgb_features(_png(4, 4, grey, color=0), size=2)
    assert np.allclose(feats.reshape(2, 2, 3)[0, 0], [grey[1, 1, 0] / 255] * 3)
    rgba = np.full((2, 2, 4), 200, dtype=np.uint8)
    assert decode_png(_png(2, 2, rgba, color=6)).shape == (2, 2, 4)
    with pytest.raises(ValueError):
        decode_png(_png(2, 2, rgba, color=6)[:-20])


def test_synthetic_trace_walk_and_gradient(spark):
    from strata.sources.telemetry import generate_trace
    counts = spark.createDataFrame([(1, 5000), (2, 3), (3, 1)], "vehicle_id long, n long")
    small = generate_trace(counts, chunk=700, bucket=300).toPandas().sort_values(["vehicle_id", "step"])
    whole = generate_trace(counts, chunk=10_000, bucket=10**9).toPandas().sort_values(["vehicle_id", "step"])
    assert small.groupby("vehicle_id").size().to_dict() == {1: 5000, 2: 3, 3: 1}
    assert np.allclose(small["latitude"].to_numpy(), whole["latitude"].to_numpy(), rtol=0, atol=1e-9)
    v = small[small.vehicle_id == 1]
    assert np.allclose(np.gradient(v["speed_kmh"].to_numpy()), v["acceleration_ms2"].to_numpy())
    steps = np.diff(v["latitude"].to_numpy())
    assert 0.00008 < steps.std() < 0.00012 and abs(v["speed_kmh"].mean() - 30) < 0.5
    assert small[small.vehicle_id == 3]["acceleration_ms2"].isna().all()
    assert (v["timestamp"].diff().dropna().dt.total_seconds() == 1).all()


def test_autoregression_and_forecast_match_numpy(spark):
    rng = np.random.default_rng(21)
    speeds = list(40 + np.cumsum(rng.normal(0, 1, size=300)))
    speeds[50] = None
    trace = _trace(spark, {7: speeds})
    fit = FC.arima_fit(trace).collect()[0]
    s = np.array([v for v in speeds if v is not None])
    d = np.diff(s)
    x = np.column_stack([d[4 - i:len(d) - 1 - i] for i in range(5)])
    y = d[5:]
    phi, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fit["n"] == len(s) and np.allclose(fit["phi"], phi, rtol=1e-8, atol=1e-10)
    assert math.isclose(fit["sigma2"], float(np.mean((y - x @ phi) ** 2)), rel_tol=1e-6)
    hist = list(d[::-1][:5])
    level, want = s[-1], []
    for _ in range(10):
        nd = float(np.dot(phi, hist))
        hist = [nd] + hist[:4]
        level += nd
        want.append(level)
    got = sorted(FC.arima_forecast(trace, FC.arima_fit(trace)).collect(), key=lambda r: r["step"])
    assert np.allclose([r["forecast"] for r in got], want, rtol=1e-9)
    last_ts = max(r["ts"] for r in trace.collect() if r["speed_kmh"] is not None)
    assert [(r["ts"] - last_ts).total_seconds() for r in got] == [float(k) for k in range(1, 11)]


def test_rgb_features_match_a_direct_resize(spark):
    rng = np.random.default_rng(8)
    img = rng.integers(0, 256, size=(37, 91, 3)).astype(np.uint8)
    files = spark.createDataFrame([("lights/red/a.png", _png(91, 37, img))], "path string, content binary")
    got = np.array(image_features(image_dir_scan(files)).first()["features"])
    rows = np.floor((np.arange(64) + 0.5) * 37 / 64).astype(int)
    cols = np.floor((np.arange(64) + 0.5) * 91 / 64).astype(int)
    want = img[rows][:, cols].reshape(-1) / 255.0
    assert np.array_equal(got, want)
