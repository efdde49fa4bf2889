"""Removing repeated word passages, found through difference-cover anchors.

A set D of residues is a difference cover of a period v when every difference modulo v is one
between two members of D. Hashing short windows only where a word's place modulo v lies in D
then misses no repeat: two copies of a passage of ``v - 1 + ANCHOR`` words, wherever they stand
in their documents, share an anchor at the same distance from the passage's start. Only places
around shared anchors are extended to whole windows and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize, ship_package
from ..tables import read_table
from .repeats import (BROADCAST_BYTES, PLACES, covered, later_copies, list_column, pick, runs,
                      shared_places, without)
from .spans import signed, span_hashes, text_slices, window_starts, word_spans

PERIOD = 31
# Every difference modulo 31 occurs between two of these residues.
COVER = (0, 1, 3, 8, 12, 18)
WINDOW = 50
LEAST_WINDOW = PERIOD + 7  # shorter windows leave anchors too short to be telling


def _places(first_word: np.ndarray) -> np.ndarray:
    """Each word's place in its document."""
    return np.arange(first_word[-1]) - np.repeat(first_word[:-1], np.diff(first_word))


def _anchors(window: int):
    size = window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                starts, ends, first_word = word_spans(data, offsets)
                place = _places(first_word)
                at = np.flatnonzero(in_cover[place % PERIOD] & window_starts(first_word, size))
                doc = first + np.searchsorted(first_word, at, side="right") - 1
                words = span_hashes(data, starts, ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(span_hashes(words, at, at + size))),
                    batch.column("id").take(pa.array(doc)),
                    pa.array(place[at].astype(np.int32)),
                ], ["anchor", "id", "place"])
    return run


def _windows(window: int):
    reach = PERIOD - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, at = list_column(batch.column("places"))
            for first, last, data, offsets in text_slices(batch.column("text")):
                starts, ends, first_word = word_spans(data, offsets)
                doc = np.repeat(np.arange(first, last), np.diff(at[first:last + 1]))
                anchor = places[at[first]:at[last]] + first_word[doc - first]
                near = covered(np.maximum(anchor - reach, first_word[doc - first]), anchor + 1, len(starts))
                begin = np.flatnonzero(near & window_starts(first_word, window))
                words = span_hashes(data, starts, ends)
                doc = first + np.searchsorted(first_word, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(span_hashes(words, begin, begin + window))),
                    pa.array(signed(span_hashes(words, begin, begin + window, lane=1))),
                    batch.column("id").take(pa.array(doc)),
                    pa.array(_places(first_word)[begin].astype(np.int32)),
                ], ["h1", "h2", "id", "place"])
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, at = list_column(batch.column("places"))
            copy = batch.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
            counts, spans, kept = [], [], []
            for i, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                gone = np.full(n, bool(copy[i]) and n >= window)
                if at[i] < at[i + 1]:
                    begin = places[at[i]:at[i + 1]].astype(np.int64)
                    gone |= covered(begin, begin + window, n)
                starts, ends = runs(gone)
                if len(starts):
                    words = [w for a, b in zip(np.r_[0, ends], np.r_[starts, n]) for w in words[a:b]]
                counts.append(n)
                spans.append([{"start": int(a), "length": int(b - a)} for a, b in zip(starts, ends)])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ], ["id", "n_words", "removed", "kept_text"])
    return run


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """Each document without the words that repeat an earlier document.

    A word goes when it lies in a window of ``window`` consecutive words that also starts in a
    document with a smaller id. Windows are judged on the texts as given. Words are runs of
    bytes other than ASCII white space.

    Returns ``id``, ``n_words``, ``removed`` (array of word ranges) and ``kept_text`` (the
    kept words joined by single spaces), one row per input row; other columns are ignored. A
    null or empty text has no words. A null id neither loses words nor removes any. Repeated
    rows of one document do not remove each other and get equal results.
    """
    if window < LEAST_WINDOW:
        raise ValueError(f"a window needs at least {LEAST_WINDOW} words, not {window}")
    ship_package(docs.sparkSession)
    texts = pick(docs, id_col, text_col)
    copies = later_copies(texts)
    originals = without(texts, copies)
    anchors = originals.mapInArrow(_anchors(window), PLACES)
    places = shared_places(anchors)
    windows = (originals.join(broadcast_if_small(places, BROADCAST_BYTES), "id")
               .mapInArrow(_windows(window), "h1 long, h2 long, id long, place int"))
    firsts = (windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    repeated = (windows.join(firsts, ["h1", "h2"]).where("id > first")
                .groupBy("id").agg(F.collect_set("place").alias("places")).withColumn("copy", F.lit(False)))
    none = F.lit(None).cast("array<int>")
    found = materialize(repeated.unionByName(copies.select("id", none.alias("places"), F.lit(True).alias("copy"))),
                        "repeats")
    return texts.join(broadcast_if_small(found, BROADCAST_BYTES), "id", "left").mapInArrow(
        _cut(window), "id long, n_words long, removed array<struct<start:int,length:int>>, kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats of 50 or more, and a digest of the rest."""
    cut = remove_repeated_words(read_table(spark, folder, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"), "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["length"]).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"))
