"""Traffic-light image jobs: class counts and a red/green classifier.

The classifier is MLlib logistic regression on the flattened RGB features: training
is a distributed gradient aggregate over the feature table, and the fitted model is
saved to a folder the caller names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str = "class_name") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().orderBy(F.desc("count"), F.col(col))


def _fit(train: DataFrame, max_iter: int = 50, reg: float = 1e-3) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol="fv", labelCol="label", maxIter=max_iter, regParam=reg).fit(train)


def train_classifier(features: DataFrame, model_path: str, holdout: float = 0.0, max_iter: int = 50,
                     reg: float = 1e-3):
    """Fit on all rows (or all but a hash-chosen hold-out share) and save the model."""
    data = features.select("path", "label", array_to_vector("features").alias("fv"))
    if holdout > 0:
        pick = (F.conv(F.substring(F.md5("path"), 1, 8), 16, 10).cast("double") / float(16 ** 8)) < holdout
        train = data.where(~pick)
    else:
        train = data
    model = _fit(train, max_iter, reg)
    model.write().overwrite().save(model_path)
    return model


def predict(model, features: DataFrame) -> DataFrame:
    data = features.select("path", "label", array_to_vector("features").alias("fv"))
    scored = model.transform(data)
    prob = vector_to_array("probability")[1]
    return scored.select("path", F.col("label").cast("int"),
                         F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("predicted_label"),
                         prob.alias("prob_red"))


def accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def content_fold(content: Column, folds: int) -> Column:
    """A fold number that depends only on a file's bytes, so copies always share one."""
    return F.pmod(F.xxhash64(content), F.lit(folds)).cast("int")


def cross_validate(features: DataFrame, folds: int = 5) -> DataFrame:
    """Every picture's prediction by a model trained on the other folds.

    ``features`` has ``path``, ``label``, ``fold`` and ``features``. Where the other folds hold
    only one class, that class is predicted.
    """
    parts = []
    for fold in range(folds):
        held_out, others = features.where(F.col("fold") == fold), features.where(F.col("fold") != fold)
        classes = [r["label"] for r in others.select("label").distinct().limit(2).collect()]
        if len(classes) == 2:
            model = _fit(others.select("label", array_to_vector("features").alias("fv")))
            part = predict(model, held_out)
        else:
            only = F.lit(classes[0] if classes else 0)
            part = held_out.select("path", F.col("label").cast("int"), only.cast("int").alias("predicted_label"),
                                   only.cast("double").alias("prob_red"))
        parts.append(part.withColumn("fold", F.lit(fold)))
    return reduce(DataFrame.unionByName, parts).select("path", "fold", "label", "predicted_label", "prob_red")


def fold_accuracy(predictions: DataFrame) -> DataFrame:
    """Pictures and held-out accuracy per fold, and overall where ``fold`` is NULL."""
    right = F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("accuracy")
    return predictions.rollup("fold").agg(F.count("*").alias("pictures"), right)
