"""Labelled image folders: one sub-folder per class, read as binary files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import list_array
from ..functions.png import png_info, rgb_features, rgb_pixels, scaled
from ..operators.joins import broadcast_if_small
from ..session import ship_package

INFO_SCHEMA = T.StructType([T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
                            T.StructField("channels", T.IntegerType())])
# Feature rows are a hundred times as large as most rows, so few go to Spark at once.
PICTURES_PER_BATCH = 64


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as ``(path, modification_time, length, content)``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def class_from_path(path, root: str = "lights") -> "F.Column":
    """The folder right after ``root/``, lower-cased."""
    return F.lower(F.regexp_extract(path, rf"(?:^|/){root}/([^/]+)/", 1))


def _info_udf():
    @F.pandas_udf(INFO_SCHEMA)
    def info(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for blobs in batches:
            rows = [png_info(bytes(b)) if b is not None else None for b in blobs]
            yield pd.DataFrame({"width": [r[0] if r else None for r in rows],
                                "height": [r[1] if r else None for r in rows],
                                "channels": [r[2] if r else None for r in rows]})
    return info


def decode_info(files: DataFrame) -> DataFrame:
    """Files with their decoded size and channel count (NULL when undecodable)."""
    ship_package(files.sparkSession)
    return files.withColumn("_info", _info_udf()(F.col("content"))).select("*", "_info.*").drop("_info")


def image_dir_scan(files: DataFrame, root: str = "lights") -> DataFrame:
    """Readable images with class name, class id (sorted class order), size and channels.

    There is one class name per folder, and their table is broadcast behind a check of its size.
    """
    staged = decode_info(files.withColumn("class_name", class_from_path(F.col("path"), root)))
    kept = staged.where(F.col("width").isNotNull() & (F.col("class_name") != ""))
    names = kept.select("class_name").distinct()
    classes = names.select("class_name", (F.row_number().over(Window.orderBy("class_name")) - 1).alias("label"))
    return kept.join(broadcast_if_small(classes), "class_name")


def undecodable_count(files: DataFrame, root: str = "lights") -> int:
    staged = decode_info(files.withColumn("class_name", class_from_path(F.col("path"), root)))
    return staged.where(F.col("width").isNull()).count()


def _few_at_a_time(cells: pa.Array) -> Iterator[list[bytes]]:
    for at in range(0, len(cells), PICTURES_PER_BATCH):
        yield cells.slice(at, PICTURES_PER_BATCH).to_pylist()


def image_pixels(images: DataFrame, size: int = 64) -> DataFrame:
    """``pixels``: size*size*3 bytes per image (rows, columns, then RGB).

    A table that is read again should hold these and not the features: Spark's Parquet reader
    loads thousands of rows at once, and an array of doubles takes many times the memory.
    """
    ship_package(images.sparkSession)

    @F.arrow_udf(T.BinaryType())
    def pixels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in batches:
            for blobs in _few_at_a_time(cells):
                yield pa.array([rgb_pixels(b, size).tobytes() for b in blobs], pa.binary())

    return images.withColumn("pixels", pixels(F.col("content")))


def pixel_features(pictures: DataFrame) -> DataFrame:
    """``features`` as in :func:`image_features`, in place of the ``pixels`` they are made of."""
    ship_package(pictures.sparkSession)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in batches:
            for stored in _few_at_a_time(cells):
                yield list_array([scaled(np.frombuffer(b, np.uint8)) for b in stored])

    return pictures.withColumn("features", features(F.col("pixels"))).drop("pixels")


def feature_parts(blobs: pa.Array, size: int = 64) -> Iterator[pa.Array]:
    """The features of a few image files at a time."""
    for few in _few_at_a_time(blobs):
        yield list_array([rgb_features(b, size) for b in few])


def image_features(images: DataFrame, size: int = 64) -> DataFrame:
    """``features``: size*size*3 values in [0, 1] per image (rows, columns, then RGB)."""
    ship_package(images.sparkSession)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for blobs in batches:
            yield from feature_parts(blobs, size)

    return images.withColumn("features", features(F.col("content")))
