"""Packing tokenised documents into sequences of a fixed length.

Texts are encoded once and leave only lengths and checksums. The plan is made from the
histogram of lengths, which never has more entries than a sequence has tokens; documents then
find their places by their rank among those of equal length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import gives_back_memory, limit_batches, materialize, ship_package
from ..tables import read_table
from .patterns import plan_packing
from .repeats import pick
from .spans import flat_text

CAPACITY = 2048
END_ID = 0
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# First UTF-8 byte of U+0250. The two libraries' tables of letters may differ beyond Latin
# scripts, so texts with such characters go to the slower one, which defines the ids.
_BEYOND_LATIN = 0xC9


@lru_cache(maxsize=1)
def _encoders(definition: str):
    """(fast, exact) functions from a text to its ids, for one byte-level vocabulary."""
    import tiktoken
    from tokenizers import Tokenizer

    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    content = json.loads(definition)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items()
             if piece not in special}
    fast = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    exact = Tokenizer.from_str(definition)

    def encode(text: str) -> np.ndarray:
        return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_fast(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern matcher gives up on about a million blanks in a row
            return encode(text)

    return encode_fast, encode


def checksums(ids: np.ndarray, first: int, capacity: int) -> list[int]:
    """CRC-32 of each piece's little-endian 32-bit ids; the first piece has ``first`` ids."""
    data = ids.astype("<u4").tobytes()
    return [zlib.crc32(data[max(0, end - 4 * capacity):end] if end > 4 * first else data[:end])
            for end in range(4 * first, len(data) + 1, 4 * capacity)]


def _encode(definition, capacity: int, end_id: int):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        fast, exact = _encoders(definition.value)
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            beyond = np.r_[0, np.cumsum(data >= _BEYOND_LATIN)][offsets]
            heads, sums = [], []
            for i, text in enumerate(batch.column("text")):
                encode = exact if beyond[i + 1] > beyond[i] else fast
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                heads.append((len(ids) - 1) % capacity + 1)
                sums.append(checksums(ids, heads[-1], capacity))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(heads, pa.int32()), pa.array(sums, pa.list_(pa.int64()))],
                ["id", "head", "sums"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens.

    A document is its ids and then ``end_id``. Only documents longer than a sequence are cut:
    all their pieces are full but the first, which holds the remainder. ``tokenizer_file`` is a
    byte-level ``tokenizers`` JSON file, read on the driver.

    Returns one row per piece: ``id``, ``piece``, ``start`` (ids before it in its document),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. A null or empty text is the end id
    alone. Null ids and repeated rows are packed like any other row; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    limit_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    encoded = materialize(
        pick(docs, id_col, text_col)
        .mapInArrow(_encode(definition, capacity, end_id), "id long, head int, sums array<long>")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumns({"part": F.shiftright("row", 33), "more": F.size("sums") - 1}), "encoded")

    groups = encoded.groupBy("head", "part").agg(F.count("*").alias("n"), F.sum("more").alias("full"))
    counts, full = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for r in groups.groupBy("head").agg(F.sum("n").alias("n"), F.sum("full").alias("full")).collect():
        counts[r["head"]], full[r["head"]] = r["n"], r["full"]
    slots, sequences = plan_packing(counts)
    before = sequences + np.cumsum(full) - full  # numbers of the full pieces, after the planned ones
    plan = spark.createDataFrame(
        [(*map(int, s), int(before[s.length])) for s in slots],
        "head int, rank long, count long, sequence long, offset long, full_from long")

    earlier = Window.partitionBy("head").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = groups.select("head", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                          F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("full_before"))
    within = Window.partitionBy("head", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (encoded.withColumns({"nth": F.count("*").over(within),
                                   "nth_full": F.coalesce(F.sum("more").over(within), F.lit(0))})
              .join(broadcast_if_small(bases), ["head", "part"])
              .withColumn("at", F.col("nth") + F.col("n_before"))
              .join(F.broadcast(plan), "head")  # a few slots for each possible length
              .where("at >= rank and at < rank + count"))
    first = F.col("piece") == 0
    return placed.select("*", F.posexplode("sums").alias("piece", "ids_crc32")).select(
        "id", "piece",
        F.when(first, 0).otherwise(F.col("head") + (F.col("piece") - 1) * capacity).cast("long").alias("start"),
        F.when(first, F.col("head")).otherwise(capacity).cast("long").alias("length"), "ids_crc32",
        F.when(first, F.col("sequence") + F.col("at") - F.col("rank"))
        .otherwise(F.col("full_from") + F.col("full_before") + F.col("nth_full") + F.col("piece") - 1)
        .alias("sequence_id"),
        F.when(first, F.col("offset")).otherwise(0).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path).withColumnRenamed("id", "doc_id")
