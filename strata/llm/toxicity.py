"""Toxicity of whole texts, from a recurrent network over overlapping windows.

The network is trained on the driver from a bounded sample of labelled documents. Scoring is
spread over all executors and reads every word; a text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import gives_back_memory, limit_batches, ship_package
from ..tables import read_table
from .recurrent import Weights, text_logits, train
from .spans import flat_text, text_slices

# The most labelled documents of each class that training reads.
SAMPLE_PER_CLASS = 1500
REJECT_FROM = 0.7


class ToxicityModel(NamedTuple):
    weights: Weights | None  # None: the labels had one class only, so every text gets the prior
    known: np.ndarray
    shift: float             # log odds of the label among all labelled documents, against the sample


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", per_class: int = SAMPLE_PER_CLASS, steps: int = 400) -> ToxicityModel:
    """Fit the network to at most ``per_class`` documents of each label, 0 or 1.

    Documents are drawn by a hash of their id, so the same tables give the same model. Null ids
    and labels are ignored. Only texts and labels are learned from.
    """
    found = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    counts = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(None, np.zeros(0, np.uint64), 4.0 if 1 in counts else -4.0)
    drawn = [found.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(per_class) for v in (0, 1)]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = (texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")  # two bounded draws
              .toArrow().sort_by("id"))
    y = sample.column("label").to_numpy()
    if len(np.unique(y)) < 2:
        return ToxicityModel(None, np.zeros(0, np.uint64), -4.0)
    weights, known = train(*flat_text(sample.column("text")), y, steps=steps)
    return ToxicityModel(weights, known, float(np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is toxic. A null or empty text is scored too."""
    ship_package(spark)
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    @gives_back_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, known, shift = shared.value
        for batch in batches:
            logits = np.zeros(len(batch))
            if weights is not None:
                for first, last, data, offsets in text_slices(pa.array(batch, pa.string(), from_pandas=True)):
                    logits[first:last] = text_logits(weights, known, data, offsets)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits + shift, -500, 500))))

    return score(text)


def in_training(id_col: str) -> Column:
    """True for the two thirds of documents that labels may be learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 != 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_toxicity(docs, labels.where(in_training("doc_id")))
    scored = docs.select("doc_id", (~in_training("doc_id")).alias("held_out"),
                         toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
