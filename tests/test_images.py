"""PNG layouts and cross-validation, on pictures made for the tests."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.functions.png import PASSES, SIGNATURE, decode_png, rgb_features
from strata.jobs import images as jobs
from strata.jobs.images import classify_images, cross_validate_images
from strata.plans.images import content_fold, cross_validate, fold_accuracy
from strata.session import materialize
from strata.sources.images import feature_parts, image_dir_scan, image_features


def write_png(samples: np.ndarray, color: int, depth: int, interlaced: bool = False, palette: bytes = b"") -> bytes:
    """A PNG of (height, width, channels) samples, with a different row filter on every row."""
    def packed(part):
        if depth == 16:
            return part.astype(">u2").view(np.uint8).reshape(len(part), -1)
        flat = part.reshape(len(part), -1).astype(np.uint8)
        return flat if depth == 8 else np.packbits(np.unpackbits(flat[..., None], axis=2)[..., 8 - depth:]
                                                   .reshape(len(part), -1), axis=1)

    data = b""
    for x, y, right, down in PASSES if interlaced else [(0, 0, 1, 1)]:
        part = samples[y::down, x::right]
        if part.size:
            lines, step = packed(part).astype(int), max(1, samples.shape[2] * depth // 8)
            for i, line in enumerate(lines):
                up = lines[i - 1] if i else np.zeros_like(line)
                left = np.r_[np.zeros(step, int), line[:-step]][:len(line)]
                data += bytes([i % 3]) + ((line - [0, left, up][i % 3]) % 256).astype(np.uint8).tobytes() \
                    if i % 3 else b"\0" + line.astype(np.uint8).tobytes()

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    height, width = samples.shape[:2]
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, int(interlaced)))
    return SIGNATURE + header + (chunk(b"PLTE", palette) if palette else b"") + chunk(b"IDAT", zlib.compress(data)) \
        + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("color,stored,depths", [(0, 1, (1, 2, 4, 8, 16)), (2, 3, (8, 16)), (3, 1, (1, 2, 4, 8)),
                                                 (4, 2, (8, 16)), (6, 4, (8, 16))])
def test_every_layout_is_read(color, stored, depths, interlaced):
    rng = np.random.default_rng(color)
    for depth in depths:
        for height, width in ((1, 1), (5, 3), (13, 10)):
            samples = rng.integers(0, 1 << depth, (height, width, stored))
            palette = rng.integers(0, 256, (1 << depth, 3), np.uint8) if color == 3 else None
            found = decode_png(write_png(samples, color, depth, interlaced, palette.tobytes() if color == 3 else b""))
            expected = palette[samples[..., 0]] if color == 3 else samples >> 8 if depth == 16 \
                else samples * 255 // ((1 << depth) - 1)
            assert np.array_equal(found, expected), (depth, height, width)


def pictures(n: int) -> list[tuple[str, bytes]]:
    """Red and green pictures; every tenth also under another name."""
    rng, rows = np.random.default_rng(1), []
    for i in range(n):
        samples = rng.integers(0, 90, (9, 9, 3))
        samples[..., i % 2] += 120
        name = f"lights/{('red', 'green')[i % 2]}/{i}"
        rows += [(f"{name}{end}.png", write_png(samples, 2, 8)) for end in (("", "-copy") if i % 10 == 0 else ("",))]
    return rows


def test_pictures_are_judged_by_models_that_did_not_see_them(spark):
    files = spark.createDataFrame(pictures(60), "path string, content binary")
    images = image_dir_scan(files).withColumn("fold", content_fold(F.col("content"), 5))
    features = image_features(images).select("path", "label", "fold", "features").cache()
    rows = {r["path"]: r for r in cross_validate(features).collect()}
    assert len(rows) == files.count()
    for path, row in rows.items():
        copy = rows.get(path.replace(".png", "-copy.png"), row)
        assert (copy["fold"], copy["prob_red"]) == (row["fold"], row["prob_red"])
        assert 0 <= row["prob_red"] <= 1 and row["predicted_label"] == (row["prob_red"] > 0.5)
    accuracy = {r["fold"]: r for r in fold_accuracy(cross_validate(features)).collect()}
    assert accuracy[None]["pictures"] == len(rows) and accuracy[None]["accuracy"] >= 0.9 and len(accuracy) == 6


def test_one_class_is_predicted_where_only_one_was_seen(spark):
    features = spark.createDataFrame([("a", 1, 0, [0.5]), ("b", 1, 1, [0.5])],
                                     "path string, label int, fold int, features array<double>")
    assert {(r["predicted_label"], r["prob_red"]) for r in cross_validate(features).collect()} == {(1, 1.0)}


def test_features_of_long_batches_are_handed_over_in_parts():
    blobs = [content for _, content in pictures(150)]
    found = list(feature_parts(pa.array(blobs, pa.binary()), 4))
    assert [len(part) for part in found] == [64, 64, len(blobs) - 128]
    assert np.array_equal([row for part in found for row in part.to_pylist()], [rgb_features(b, 4) for b in blobs])


@pytest.mark.parametrize("job", [cross_validate_images, classify_images])
def test_stored_pictures_take_one_byte_a_value(spark, tmp_path, monkeypatch, job):
    spark.createDataFrame(pictures(20), "path string, content binary").write.parquet(
        str(tmp_path / "traffic_images.parquet"))
    stored = []
    monkeypatch.setattr(jobs, "materialize", lambda df, name: stored.append(df) or materialize(df, name))
    assert job(spark, str(tmp_path)).count() == 22
    assert "array<double>" not in {kind for df in stored for _, kind in df.dtypes}
    row = stored[0].first()
    assert len(row["pixels"]) == 64 * 64 * 3
