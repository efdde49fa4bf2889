"""Subword tokenisation with a tokenizer file the caller supplies.

The tokenizer is loaded once per Python worker (cached by path) inside an Arrow UDF, and
whole documents are encoded - no truncation and no padding. Tokens take far more memory than
their text, so a worker handles a few documents of an Arrow batch at a time and hands their
tokens over before the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import list_array, parts
from ..session import ship_package

_CACHE: dict[str, object] = {}
PART_BYTES = 1 << 18  # of text that is encoded together, or one longer document
PART_TOKENS = 1 << 17  # decoded together, or one longer document

TOKEN_SCHEMA = T.StructType([
    T.StructField("input_ids", T.ArrayType(T.LongType())),
    T.StructField("token_type_ids", T.ArrayType(T.IntegerType())),
    T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
])


def load_tokenizer(path: str):
    tok = _CACHE.get(path)
    if tok is None:
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(path)
        tok.no_truncation()
        tok.no_padding()
        _CACHE[path] = tok
    return tok


def encoded_parts(tok, texts: pa.Array, add_special_tokens: bool = True) -> Iterator[pa.Array]:
    """The tokens of a few texts at a time, as ``TOKEN_SCHEMA`` rows."""
    for part in parts(texts, pc.fill_null(pc.binary_length(texts), 0).to_numpy(), PART_BYTES):
        enc = tok.encode_batch_fast(pc.fill_null(part, "").to_pylist(), add_special_tokens=add_special_tokens)
        yield pa.StructArray.from_arrays([list_array([np.array(e.ids, np.int64) for e in enc]),
                                          list_array([np.array(e.type_ids, np.int32) for e in enc]),
                                          list_array([np.array(e.attention_mask, np.int32) for e in enc])],
                                         TOKEN_SCHEMA.names)


def subword_tokenize(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                     add_special_tokens: bool = True) -> DataFrame:
    """``(doc, input_ids, token_type_ids, attention_mask)`` per document."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(TOKEN_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tok = load_tokenizer(tokenizer_path)
        for texts in batches:
            yield from encoded_parts(tok, texts, add_special_tokens)

    return docs.select("doc", encode(F.col(text_col)).alias("_t")).select("doc", "_t.*")


def decoded_parts(tok, ids: pa.Array) -> Iterator[pa.Array]:
    """The texts of a few id lists at a time; null lists give empty texts."""
    for part in parts(ids, pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), PART_TOKENS):
        yield pa.array(tok.decode_batch([row or [] for row in part.to_pylist()], skip_special_tokens=True), pa.string())


def subword_decode(tokens: DataFrame, tokenizer_path: str, ids_col: str = "input_ids") -> DataFrame:
    """``(doc, text)``: ids back to text with special tokens dropped."""
    ship_package(tokens.sparkSession)

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tok = load_tokenizer(tokenizer_path)
        for ids in batches:
            yield from decoded_parts(tok, ids)

    return tokens.select("doc", decode(F.col(ids_col).cast("array<bigint>")).alias("text"))
