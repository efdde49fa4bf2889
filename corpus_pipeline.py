"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before it kept. All but
the last return the columns of ``documents``. ``folder`` holds the tables of labels and of
benchmark items.

Documents may have further columns of any name; they travel along unchanged. Repeated rows of one
document are kept or dropped together. A null text counts as an empty one and stays null. Rows
with a null id are never copies of others. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bwt_dedup import remove_repeated_bytes
from strata.llm.near_dedup import group_near_copies
from strata.llm.packing import pack_documents
from strata.llm.phrase_index import find_phrases
from strata.llm.repeats import BROADCAST_BYTES
from strata.llm.toxicity import REJECT_FROM, in_training, toxicity, train_toxicity
from strata.operators.joins import broadcast_if_small
from strata.session import materialize
from strata.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the listed documents; rows with a null id stay."""
    return docs.join(broadcast_if_small(materialize(ids.toDF("doc_id").distinct(), "dropped"), BROADCAST_BYTES),
                     "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = read_table(spark, folder, "labels").where(in_training("doc_id"))
    model = train_toxicity(docs, labels)
    return docs.where(toxicity(spark, model, F.col("text")) < REJECT_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near copies."""
    return _without(docs, group_near_copies(docs).where("id != class_id").select("id"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the strings that an earlier document holds."""
    # Other columns travel under neutral names, as theirs may be those of the result.
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    held = docs.select("doc_id", "text", F.isnull("text").alias("no_text"),
                       *(F.col(f"`{c}`").alias(name) for c, name in others.items()))
    cut = remove_repeated_bytes(held, as_text=True, carry=["no_text", *others.values()])
    text = F.when(~F.col("no_text"), F.col("kept"))
    columns = {c: F.col(name) for c, name in others.items()} | {"doc_id": F.col("id"), "text": text}
    if "n_chars" in others:
        columns["n_chars"] = F.coalesce(F.length(text).cast("long"), F.col(others["n_chars"]))
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    # Written first: a filter pushed below the search would split each text once per candidate.
    found = materialize(find_phrases(docs, read_table(spark, folder, "benchmark")), "phrases-found")
    return _without(docs, found.where("size(matches) > 0").select("id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All that is left, as pieces with their places in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("string_dedup", cut_repeated_strings),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents``; each is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
