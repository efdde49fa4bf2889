"""Image jobs over ``traffic_images`` (a binary-file scan of a class-per-folder tree)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..outputs import current_run, job_output, new_run, next_run, write_table
from ..plans import images as P
from ..session import materialize, scratch_path
from ..sources.images import image_dir_scan, image_features, image_pixels, pixel_features
from ..tables import read_table

log = logging.getLogger(__name__)


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return image_dir_scan(read_table(spark, folder, "traffic_images"))


def scan_images(spark: SparkSession, folder: str) -> DataFrame:
    """Readable, labelled pictures; the number of undecodable files is logged."""
    scanned = materialize(_images(spark, folder).select("path", "class_name", "label", "width", "height",
                                                        "channels"), "image_scan")
    total = read_table(spark, folder, "traffic_images").count()
    log.info("dropped %d undecodable files of %d", total - scanned.count(), total)
    return scanned


def image_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return image_features(_images(spark, folder)).select("path", "class_name", "label", "features")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.value_counts(_images(spark, folder))


def classify_images(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train and save a classifier and return its prediction for every picture.

    The table ``report`` at ``out`` tells the training accuracy, the number of pictures and the
    folder of the saved model; :func:`classifier_report` reads it.
    """
    out = out or job_output(spark, folder, "traffic_light_classifier")
    pictures = materialize(image_pixels(_images(spark, folder)).select("path", "label", "pixels"), "image_pixels")
    feats = pixel_features(pictures)
    saved = new_run(spark, os.path.join(out, "models"), next_run(spark, os.path.join(out, "report")))
    preds = materialize(P.predict(P.train_classifier(feats, saved), feats), "predictions")
    accuracy = F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("training_accuracy")
    write_table(preds.agg(F.count("*").alias("pictures"), accuracy).withColumn("model", F.lit(saved)),
                os.path.join(out, "report"))
    return preds


def classifier_report(spark: SparkSession, out: str) -> DataFrame:
    """Pictures, training accuracy and model folder of the last training at ``out``."""
    return spark.read.parquet(current_run(spark, os.path.join(out, "report")))


def cross_validate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the classifier; accuracy per fold and overall is written beside them."""
    images = _images(spark, folder).withColumn("fold", P.content_fold(F.col("content"), 5))
    pictures = materialize(image_pixels(images).select("path", "label", "fold", "pixels"), "fold_pixels")
    predictions = materialize(P.cross_validate(pixel_features(pictures)), "held_out_predictions")
    report = scratch_path(spark, "held_out_accuracy")
    P.fold_accuracy(predictions).coalesce(1).write.json(report)
    log.warning("held-out accuracy per fold: %s", report)
    return predictions
