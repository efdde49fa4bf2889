"""Counting a corpus's tokens without encoding its documents.

White space ends every pre-token of a tokenizer that drops it, so a document's token count is
the sum over its words. Each distinct word of an Arrow batch is split into pieces once, and the
counts are joined to the documents' words by dictionary code; no ids are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .repeats import pick

WORDS_PER_CALL = 20_000
CONTEXT_TOKENS = 2048


def piece_counts(tokenizer, words: list[str]) -> np.ndarray:
    """How many tokens each word becomes."""
    counts = [len(e.ids) for at in range(0, len(words), WORDS_PER_CALL)
              for e in tokenizer.encode_batch_fast(words[at:at + WORDS_PER_CALL], add_special_tokens=False)]
    return np.array(counts, np.int64)


def _count(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            words = pc.ascii_split_whitespace(texts)
            coded = words.flatten().dictionary_encode()
            counts = piece_counts(tokenizer, coded.dictionary.to_pylist())
            total = np.r_[0, np.cumsum(counts[coded.indices.to_numpy()])]
            ends = np.cumsum(np.r_[0, words.value_lengths().to_numpy(zero_copy_only=False)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(np.diff(total[ends]))],
                ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver, whose pre-tokenizer
    drops white space. No begin or end tokens are added; special strings inside a text count as
    the library reads them. One row comes out per row in, null ids and repeated rows included;
    a null text is empty, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    return pick(docs, id_col, text_col).mapInArrow(_count(definition), "id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document in the lower-case word vocabulary, and which exceed one context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), path)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
