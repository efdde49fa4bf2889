"""Character-level corpus preparation: normalise, build a vocabulary, encode, split.

Documents stay one row each with their ids as arrays; nothing is shuffled per
character except the distinct-character aggregate (pre-aggregated per document). The
vocabulary is bounded by the Unicode repertoire, so it is the one thing collected and
shipped, as an array constant that is indexed by code point (encoding) or by id (decoding).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import characters, line_count, normalize_text
from ..operators.ordering import bucket_count, prefix_sum, range_bucket, sample_bounds


def text_normalize(docs: DataFrame) -> DataFrame:
    return docs.select("doc", normalize_text(F.col("text")).alias("text"))


def char_vocab(docs: DataFrame) -> DataFrame:
    """``(ch, id)``: distinct code points numbered from 0 in code-point order.

    Spark orders strings by UTF-8 bytes, which is code-point order. The distinct set is
    bounded by the Unicode repertoire, so numbering it in one window is bounded work.
    """
    chars = docs.select(F.explode(F.array_distinct(characters(F.col("text")))).alias("ch")).distinct()
    return chars.select("ch", (F.row_number().over(Window.orderBy("ch")) - 1).cast("long").alias("id"))


def _vocab_rows(vocab: DataFrame) -> list[tuple[str, int]]:
    return [(r["ch"], int(r["id"])) for r in vocab.orderBy("id").collect()]


def _constant(values: list, kind: str) -> Column:
    """An array constant, as one expression however long it is."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def char_encode(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc, n_ids, ids)``; a character outside the vocabulary raises an error."""
    rows = _vocab_rows(vocab)
    by_code_point = [None] * (1 + max((ord(ch) for ch, _ in rows), default=0))
    for ch, i in rows:
        by_code_point[ord(ch)] = i
    lookup = _constant(by_code_point, "bigint")
    ids = F.transform(characters(F.col("text")), lambda c: F.coalesce(
        F.get(lookup, F.ascii(c)), F.raise_error(F.concat(F.lit("character not in vocabulary: "), c)).cast("long")))
    return docs.select("doc", ids.alias("ids")).select("doc", F.size("ids").cast("long").alias("n_ids"), "ids")


def char_decode(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Text back from ids, by position in the id-ordered character array."""
    alphabet = _constant([ch for ch, _ in _vocab_rows(vocab)], "string")
    text = F.array_join(F.transform("ids", lambda i: F.element_at(alphabet, (i + 1).cast("int"))), "")
    return encoded.select("doc", text.alias("text"))


def token_split(encoded: DataFrame, train_fraction: float = 0.9, n_buckets: int | None = None) -> DataFrame:
    """Lay documents end to end in doc order; the first floor(f * N) ids are train.

    Only one document holds the last training id. It is found from the documents' names and lengths, by a
    bucketed prefix sum, so no ids are shuffled: names before it are train, those after it not.
    """
    lengths = encoded.select("doc", "n_ids")
    if n_buckets is None:
        n_buckets = bucket_count(lengths)
    total = lengths.agg(F.sum("n_ids")).first()[0] or 0
    cut = int(train_fraction * total)
    bounds = sample_bounds(lengths, "doc", n_buckets)
    placed = prefix_sum(lengths, ["doc"], "n_ids", "_before", range_bucket(F.col("doc"), bounds))
    at = placed.where((F.col("_before") < cut) & (F.col("_before") + F.col("n_ids") >= cut)).first()
    name, inside = (at["doc"], cut - at["_before"]) if at else (None, 0)
    k = (F.lit(0) if name is None else F.when(F.col("doc") < name, F.col("n_ids")).when(F.col("doc") == name, inside)
         .otherwise(0)).cast("int")
    return encoded.select("doc", F.slice("ids", F.lit(1), k).alias("train_ids"),
                          F.slice("ids", k + 1, F.col("n_ids").cast("int") - k).alias("val_ids"))


def split_rows(split: DataFrame) -> DataFrame:
    """One row per non-empty side: ``(doc, split, ids)``."""
    sides = F.array(F.struct(F.lit("train").alias("split"), F.col("train_ids").alias("ids")),
                    F.struct(F.lit("val").alias("split"), F.col("val_ids").alias("ids")))
    return split.select("doc", F.inline(sides)).where(F.size("ids") > 0)


def dataset_split(docs: DataFrame, test_below: int = 52) -> DataFrame:
    """A labelled dataset: 'test' when the first md5 byte of the doc name is below the bound."""
    first_byte = F.conv(F.substring(F.md5(F.col("doc")), 1, 2), 16, 10).cast("int")
    return docs.withColumn("split", F.when(first_byte < test_below, F.lit("test")).otherwise(F.lit("train")))


def first_records(dataset: DataFrame, split: str = "train", k: int = 1) -> DataFrame:
    """The first ``k`` records of one split in doc order (the limit is the feature)."""
    return dataset.where(F.col("split") == split).orderBy("doc").limit(k).select("doc", "split", "text")


def corpus_stats(docs: DataFrame) -> DataFrame:
    """Per document: characters and lines as read, distinct characters once normalised,
    and the share of the corpus vocabulary that the document uses.

    The corpus vocabulary size is one global aggregate over per-document distinct sets
    (combined map-side before the shuffle); its single row is joined back to every
    document, so no document is read twice and nothing reaches the driver.
    """
    staged = docs.select("doc", "text", F.array_distinct(characters(normalize_text(F.col("text")))).alias("_chars"))
    vocab_size = (staged.select(F.explode("_chars").alias("ch")).distinct()
                  .agg(F.count(F.lit(1)).alias("vocab_size")).withColumn("_one", F.lit(1)))
    stats = staged.select(
        "doc",
        F.length("text").cast("long").alias("n_chars"),
        line_count(F.col("text")).alias("n_lines"),
        F.size("_chars").cast("long").alias("distinct_chars"),
        F.lit(1).alias("_one"))
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    joined = stats.join(F.broadcast(vocab_size), "_one")
    return joined.select("doc", "n_chars", "n_lines", "distinct_chars", "vocab_size",
                         F.try_divide(F.col("distinct_chars").cast("double"), F.col("vocab_size"))
                         .alias("vocab_share"))
