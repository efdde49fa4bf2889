"""Grouping near copies by weighted and plain MinHash.

Rare shingles weigh more than common ones. In a very large group of edits the shared text is
itself common, so its weight would shrink until the edits no longer look alike. Texts are
therefore also sampled and compared without weights.

Texts that share a band of samples share a bucket. First every text is compared in full with one
central text of each of its buckets, which joins most groups. Then all pairs of a bucket that are
still in different groups are compared by short outlines, whose differing bits tell how many
shingles two texts can have in common. Only pairs that may be alike are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import gives_back_memory, limit_batches, materialize, ship_package
from ..tables import read_table
from .components import connected_components
from .repeats import BROADCAST_BYTES, pick, ragged, release_shuffles
from .spans import flat_text, signed, slices, text_slices
from .weighted_minhash import (BANDS, FREQUENCY_ROWS, band_keys, frequency_row, may_be_alike, outlines, plain_samples,
                               rarity, read_shingles, similarities, sketches, weighted_samples)

SIMILARITY = 0.8
# Of the 60 bits of two sketches, on average 6 differ at a similarity of 0.8 and 24 at 0.2. More
# than 18 differ for one to four in a million pairs at 0.8; such pairs are left to their outlines.
DIFFERENT_BITS = 18
CELL_TEXTS = 4096         # about half of the texts that are compared by outlines in one place
PAIRS_AT_ONCE = 1 << 16


@gives_back_memory
def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_ROWS, np.int64)
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            shingles = read_shingles(data, offsets)
            pairs = np.unique(shingles.text * FREQUENCY_ROWS + frequency_row(shingles.hashes))
            total += np.bincount(pairs % FREQUENCY_ROWS, minlength=FREQUENCY_ROWS)
    rows = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), pa.array(total[rows])], ["row", "n"])


def _buckets(shared_idf):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                shingles = read_shingles(data, offsets)
                some = np.unique(shingles.text)  # texts without words have no samples
                for samples in (weighted_samples(shingles, shared_idf.value, last - first),
                                plain_samples(shingles, last - first)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(signed(band_keys(samples)[some].ravel())),
                        batch.column("id").take(pa.array(first + np.repeat(some, BANDS))),
                        pa.array(signed(np.repeat(sketches(samples[some]), BANDS)))], ["bucket", "id", "sketch"])
    return run


def _linked(shared_idf, least: float):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sides = []
                for side in ("text_u", "text_v"):
                    found = [(first, read_shingles(data, offsets))
                             for first, _, data, offsets in text_slices(part.column(side))]
                    sides.append(type(found[0][1])(np.concatenate([s.text + first for first, s in found]),
                                                   *(np.concatenate([s[i] for _, s in found]) for i in (1, 2))))
                alike = similarities(*sides, shared_idf.value, len(part), plain=True) >= least
                yield part.select(["u", "v"]).filter(pa.array(alike))
    return run


def _outlined(shared_idf):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                bits, amounts = outlines(read_shingles(data, offsets), shared_idf.value, last - first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, last - first), pa.array(list(map(bytes, bits)), pa.binary()),
                    pa.array(amounts[:, 0]), pa.array(amounts[:, 1])], ["id", "outline", "shingles", "units"])
    return run


def _compared(least: float):
    """The pairs of each cell that are in different groups and may be alike, from rows sorted by cell."""
    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        cell, side, ids, group = (table.column(c).to_numpy() for c in ("cell", "side", "id", "group"))
        bits = flat_text(table.column("outline"))[0].reshape(len(table), -1).copy().view(np.uint64)
        amounts = np.stack([table.column(c).to_numpy() for c in ("shingles", "units")], axis=1)
        partners = np.searchsorted(cell, cell, side="right") - np.arange(len(cell)) - 1
        for first, last in slices(np.r_[0, np.cumsum(partners)], PAIRS_AT_ONCE):
            left = np.repeat(np.arange(first, last), partners[first:last])
            right = ragged(np.arange(first, last) + 1, partners[first:last])
            apart = (group[left] != group[right]) & ((side[left] != side[right]) | (side[left] == 2))
            left, right = left[apart], right[apart]
            alike = may_be_alike(bits[left], bits[right], amounts[left] + amounts[right], least)
            u, v = ids[left[alike]], ids[right[alike]]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(u, v)), pa.array(np.minimum(u, v))], ["u", "v"])

    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            cell = held.column("cell").to_numpy()
            done = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if done:
                yield from pairs(held.slice(0, done))
                held = held.slice(done)
        if held is not None and len(held):
            yield from pairs(held)
    return run


def _pairs_apart(apart: DataFrame, found: DataFrame, shared_idf, least: float) -> DataFrame:
    """Pairs (u, v) that share a bucket, are in different groups and may be alike.

    A large bucket is cut into shares, and every two shares meet in a cell of their own, so no
    task holds a whole bucket.
    """
    outlined = materialize(found.join(apart.select("id").distinct(), "id", "left_semi").mapInArrow(
        _outlined(shared_idf), "id long, outline binary, shingles float, units float"), "outlines")
    shares = F.ceil(F.col("size") / CELL_TEXTS)
    cells = (apart.withColumn("share", F.pmod(F.xxhash64("id"), shares))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
             .select(F.xxhash64("bucket", F.least("share", "other"), F.greatest("share", "other")).alias("cell"),
                     F.when(F.col("share") == F.col("other"), 2).otherwise((F.col("share") < F.col("other")).cast("int"))
                     .alias("side"), "id", "group"))
    return (cells.join(outlined, "id").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compared(least), "u long, v long").distinct())


def group_near_copies(docs: DataFrame, least: float = SIMILARITY, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id`` and ``class_id``, the least id among a document's direct and indirect near copies.

    Two texts are near copies when the Jaccard similarity of their five-word shingles, either
    plain or weighted by TF-IDF over all documents, is at least ``least``; equal texts always are,
    empty ones included. Pairs at 0.8 share a bucket with a probability of 0.9996, more similar ones with a
    higher one; the test of their outlines then loses less than one in a million. One row comes out per row in. A null id is its own class, with a null class id.
    Repeated rows of one document share a class. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    limit_batches(spark)
    different_bits = DIFFERENT_BITS + round(30 * max(0.0, SIMILARITY - least))
    texts = pick(docs, id_col, text_col)
    marks = texts.select("id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    firsts = materialize(marks.where("id is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")), "firsts")
    copied = firsts.where("first < last")
    later = materialize(marks.join(broadcast_if_small(copied, BROADCAST_BYTES), "digest").where("id > first")
                        .select("id", "first").distinct(), "copies")
    originals = (texts.where("id is not null")
                 .join(broadcast_if_small(later.select("id"), BROADCAST_BYTES), "id", "left_anti"))

    counted = originals.mapInArrow(_frequencies, "row int, n long").groupBy("row").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(FREQUENCY_ROWS, np.int64)
    table = counted.toArrow()  # at most FREQUENCY_ROWS rows
    frequencies[table.column("row").to_numpy()] = table.column("n").to_numpy()
    shared_idf = spark.sparkContext.broadcast(rarity(frequencies, firsts.count()))

    # Texts in large buckets are likely centres: most others were edited from them.
    bucket = Window.partitionBy("bucket")
    members = materialize(
        originals.mapInArrow(_buckets(shared_idf), "bucket long, id long, sketch long")
        .select("*", F.min("id").over(bucket).alias("a"), F.max("id").over(bucket).alias("b"),
                F.count("*").over(bucket).alias("size"))
        .where("a < b").drop("a", "b").distinct(), "members")
    weight = materialize(members.groupBy("id").agg(F.sum(F.log("size")).alias("weight")), "weights")
    found = materialize(originals.join(weight.select("id"), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        # Joined by shuffles at every size: texts are too large to be held by each executor.
        left, right = (found.toDF(side, f"text_{side}").hint("merge") for side in "uv")
        return pairs.join(left, "u").join(right, "v").mapInArrow(_linked(shared_idf, least), "u long, v long")

    release_shuffles(spark)
    links = later.select(F.col("id").alias("u"), F.col("first").alias("v"))
    members = members.drop("size").join(weight, "id")
    centres = members.groupBy("bucket").agg(
        F.max_by(F.struct("id", "sketch"), F.struct("weight", -F.col("id"))).alias("centre"))
    pairs = (members.join(centres, "bucket").where("id != centre.id")
             .where(F.bit_count(F.col("sketch").bitwiseXOR(F.col("centre.sketch"))) <= different_bits)
             .select(F.greatest("id", "centre.id").alias("u"), F.least("id", "centre.id").alias("v")).distinct())
    links = materialize(links.unionByName(linked(pairs)), "links")
    groups = connected_components(links)

    grouped = members.select("bucket", "id").join(groups, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("group"))
    several = grouped.groupBy("bucket").agg(
        F.min("group").alias("a"), F.max("group").alias("b"), F.count("*").alias("size")).where("a < b")
    apart = materialize(grouped.join(several.select("bucket", "size"), "bucket"), "apart")
    more = materialize(linked(_pairs_apart(apart, found, shared_idf, least)), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return (texts.select("id").join(broadcast_if_small(groups, BROADCAST_BYTES), "id", "left")
            .select("id", F.coalesce("component", "id").alias("class_id")))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return group_near_copies(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
