"""Shared steps of the operators that remove repeated text.

Both find places whose hash also occurs in another document, decide which windows repeat, and
cut the covered words or bytes. Tables that travel to the texts are broadcast only behind a
check of their size; larger ones are joined with a shuffle.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import gives_back_memory, materialize

BROADCAST_BYTES = 48 << 20
PLACES = "anchor long, id long, place int"


def pick(docs: DataFrame, id_col: str, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Only the id (as a long), the text and the carried columns, under names that cannot clash."""
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       *(F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(carry)))


def later_copies(texts: DataFrame) -> DataFrame:
    """Ids of documents whose whole text also stands in a document with a smaller id."""
    marks = texts.select("id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    firsts = (marks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("digest", "first"))
    return materialize(marks.join(firsts, "digest").where("id > first").select("id").distinct(), "copies")


def without(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is not listed."""
    return texts.join(broadcast_if_small(ids, BROADCAST_BYTES), "id", "left_anti")


@gives_back_memory
def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose anchor also occurs under another id, from rows sorted by anchor.

    The first and the last anchor of the partition may go on in the next one, so their rows
    are always passed on: a place too many costs work later, never a wrong result.
    """
    held, edge = None, True
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        anchor = held.column("anchor").to_numpy()
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        ids = held.column("id").to_numpy()
        if len(starts) == 1:  # one anchor fills the batch: pass it on once it is known to be shared
            if edge or ids.min() != ids.max():
                yield from held.select(["id", "place"]).to_batches()
                held, edge = held.slice(len(held) - 1, 1), True
            continue
        done = starts[-1]
        keep = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        keep[0] |= edge
        rows = np.repeat(keep, np.diff(np.append(starts, len(anchor))))[:done]
        yield from held.slice(0, done).filter(pa.array(rows)).select(["id", "place"]).to_batches()
        held, edge = held.slice(done), False
    if held is not None and len(held):
        yield from held.select(["id", "place"]).to_batches()


def shared_places(anchors: DataFrame) -> DataFrame:
    """(id, places) of the anchors that occur in two or more documents.

    ``anchors`` has ``PLACES`` columns. Rows are dealt by ranges of (anchor, id, place), so an
    anchor that a third of all documents hold is spread over many tasks, and each task streams
    its sorted rows.
    """
    dealt = (anchors.where("id is not null").repartitionByRange("anchor", "id", "place")
             .sortWithinPartitions("anchor"))
    found = dealt.mapInArrow(_in_company, "id long, place int")
    return materialize(found.groupBy("id").agg(F.collect_set("place").alias("places")), "places")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the driver's JVM collects the plans that own them, which may otherwise take
    until long after the next steps have filled the disks too.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``start .. start + length - 1``."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An array column as (flat values, offsets); a null list is empty."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return flat, np.r_[0, np.cumsum(lengths)]


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True at each of ``n`` items that one of the ranges covers."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.minimum(starts, n), 1)
    np.add.at(steps, np.minimum(ends, n), -1)
    return np.cumsum(steps[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of each maximal run of True."""
    edges = np.diff(np.r_[False, mask, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
