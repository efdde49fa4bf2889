"""Removing repeated byte strings, found by merging Burrows-Wheeler transforms.

Every window of ``window`` bytes belongs to the smallest hash among its inner grams, so equal
windows always belong to equal grams. Runs of windows of one gram are cut out as pieces, equal
pieces are folded into one, and the pieces of a gram meet in one task. There the pieces are
split into shards, each shard gets a transform, and the merge of the transforms tells which
windows are equal. A gram whose pieces lie in several tasks is brought together and merged
afterwards. One with too many pieces for that stays spread over many tasks, and its windows are
counted one by one. Grams that stand in one document only never travel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import gives_back_memory, limit_batches, materialize, ship_package
from ..tables import read_table
from .bwt_merge import merge, transform
from .repeats import (BROADCAST_BYTES, PLACES, covered, later_copies, list_column, pick, ragged, release_shuffles,
                      runs, shared_places, without)
from .spans import flat_text, gram_hashes, signed, span_hashes, text_slices

WINDOW = 50
GRAM = 26
SHARD_BYTES = 1 << 16
MERGE_BYTES = 1 << 18  # small enough for a merge to stay in the processor's cache
GRAM_BYTES = 1 << 22  # a merge takes up to 50 times the memory of its pieces
SLICE_BYTES = 1 << 17  # the window arrays of a slice stay in the processor's cache
_OWNERS = ["anchor", "code", "windows", "low", "high", "firsts", "gram_at", "piece"]
_OWNERS_SCHEMA = ("anchor long, code long, windows int, low long, high long, firsts array<long>, gram_at int, "
                  "piece binary")
_PLACE_BITS = 28  # a slice's places; the other bits order grams by hash


def _window_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(hash of each gram; first window, last window and place of the gram of each run of windows).

    A run is all windows that belong to one gram. Runs come in the order of their places.
    """
    if len(data) < window:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    grams = gram_hashes(data, GRAM)
    low = grams >> np.uint64(_PLACE_BITS)
    low <<= np.uint64(_PLACE_BITS)
    low |= np.arange(len(grams), dtype=np.uint64)
    span, width = window - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    after = np.maximum(offsets[1:] - window + 1, offsets[:-1])  # from here on, windows leave their document
    outside = ragged(after, offsets[1:] - after)
    low[outside[:np.searchsorted(outside, len(low))]] = ~np.uint64(0)
    edge = np.r_[0, np.flatnonzero(low[1:] != low[:-1]) + 1, len(low)]
    own = low[edge[:-1]]
    fits = own != ~np.uint64(0)
    return (grams, edge[:-1][fits], edge[1:][fits] - 1,
            (own[fits] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64))


def _documents_of(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The document of each of the ascending ``places``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(places, offsets)))


def _anchors(window: int):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                grams, _, _, own = _window_runs(data, offsets, window)
                doc = _documents_of(own, offsets)
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(grams[own])), batch.column("id").take(pa.array(first + doc)),
                    pa.array((own - offsets[doc]).astype(np.int32)),
                ], ["anchor", "id", "place"])
    return run


def _pieces(window: int, with_text: bool):
    """The runs of windows whose gram is shared, as pieces of text or only as places."""
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, at = list_column(batch.column("places"))
            for first, last, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                grams, begin, end, gram = _window_runs(data, offsets, window)
                shared = np.zeros(len(data), bool)
                shared[places[at[first]:at[last]] + np.repeat(offsets[:-1], np.diff(at[first:last + 1]))] = True
                keep = shared[gram]
                begin, end, gram = begin[keep], end[keep] + window, gram[keep]
                doc = _documents_of(gram, offsets)
                columns = {"anchor": pa.array(signed(grams[gram])),
                           "code": pa.array(signed(span_hashes(data, begin, end, lane=1))),
                           "id": batch.column("id").take(pa.array(first + doc))}
                if with_text:
                    lengths = end - begin
                    columns |= {"gram_at": pa.array((gram - begin).astype(np.int32)),
                                "piece": pa.Array.from_buffers(pa.binary(), len(begin), [
                                    None, pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int32)),
                                    pa.py_buffer(data[ragged(begin, lengths)])])}
                else:
                    columns["place"] = pa.array((begin - offsets[doc]).astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def equal_windows(texts: list[np.ndarray], owner: np.ndarray, window: int) -> np.ndarray:
    """For each place of the ended strings in ``texts``, the least owner of an equal window.

    ``texts`` are shards of strings that each end in 0; ``owner`` has one value per place.
    """
    suffixes, block = merge([transform(t) for t in texts], window)
    out = owner.copy()
    if len(block):
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        least = np.minimum.reduceat(owner[suffixes], starts)
        out[suffixes] = np.repeat(least, np.diff(np.r_[starts, len(block)]))
    return out


def _may_repeat(data: np.ndarray, offsets: np.ndarray, gram_at: np.ndarray, window: int) -> np.ndarray:
    """Pieces that share more than their gram with another piece.

    A window holds half of its other bytes or more on one side of its gram, so a piece has no
    window in common with others when neither longer side occurs twice.
    """
    out, more = np.zeros(len(gram_at), bool), (window - GRAM) // 2
    gram = offsets[:-1] + gram_at
    for start, end in ((gram - more, gram + GRAM), (gram, gram + GRAM + more)):
        fits = np.flatnonzero((start >= offsets[:-1]) & (end <= offsets[1:]))
        _, code, times = np.unique(span_hashes(data, start[fits], end[fits]), return_inverse=True, return_counts=True)
        out[fits] |= times[code] > 1
    return out


def _first_owners(table: pa.Table, window: int) -> pa.RecordBatch:
    """Per piece, the least id that each of its windows starts in."""
    data, offsets = flat_text(table.column("piece"))
    lengths = np.diff(offsets)
    first = table.column("first").to_numpy()
    counts = lengths - window + 1
    owners = np.repeat(first, counts)
    some = np.flatnonzero(_may_repeat(data, offsets, table.column("gram_at").to_numpy(), window))
    if len(some):
        size = lengths[some] + 1
        text = np.zeros(int(size.sum()), np.uint16)
        begin = np.cumsum(size) - size
        text[ragged(begin, lengths[some])] = data[ragged(offsets[some], lengths[some])].astype(np.uint16) + 1
        if text.max() < 256:
            text = text.astype(np.uint8)
        cuts = begin[np.flatnonzero(np.diff(begin // SHARD_BYTES)) + 1]
        least = equal_windows(np.split(text, cuts), np.repeat(first[some], size), window)
        at = np.cumsum(counts) - counts
        owners[ragged(at[some], counts[some])] = least[ragged(begin, counts[some])]
    ends = np.cumsum(counts)
    low, high = np.minimum.reduceat(owners, ends - counts), np.maximum.reduceat(owners, ends - counts)
    mixed = np.where(low != high, counts, 0)
    firsts = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(mixed)].astype(np.int32)),
                                      pa.array(owners[np.repeat(low != high, counts)]))
    out = pa.RecordBatch.from_arrays([table.column("anchor").combine_chunks(), table.column("code").combine_chunks(),
                                      pa.array(counts.astype(np.int32)), pa.array(low), pa.array(high), firsts],
                                     ["anchor", "code", "windows", "low", "high", "firsts"])
    return out.filter(pa.array(table.column("last").to_numpy() > low))


def _passed_on(table: pa.Table, window: int) -> pa.Table:
    """Pieces that are not merged here, in the columns of those that are."""
    windows = pc.subtract(pc.binary_length(table.column("piece")), window - 1).cast(pa.int32())
    return pa.table([table.column("anchor"), table.column("code"), windows, table.column("first"), table.column("last"),
                     pa.nulls(len(table), pa.list_(pa.int64())), table.column("gram_at"), table.column("piece")], _OWNERS)


def _merge_pieces(window: int, whole: bool = False):
    """Merge the pieces of each gram, from rows sorted by gram.

    Unless partitions hold ``whole`` grams, the first and the last gram of the partition may go on
    in the next one, and a gram may have more than ``GRAM_BYTES`` of pieces. Their pieces are
    passed on as they are.
    """
    def merged(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table):
            out = _first_owners(table, window)
            yield pa.RecordBatch.from_arrays([*out.columns, pa.nulls(len(out), pa.int32()),
                                              pa.nulls(len(out), pa.binary())], _OWNERS)

    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, passed = 0, None
        for batch in batches:
            for at in range(0, len(batch), 10_000):
                held.append(batch.slice(at, 10_000))
                size += held[-1].column("piece").nbytes
                if size < MERGE_BYTES:
                    continue
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                passed = anchor[0] if passed is None else passed
                skip = 0 if whole else int(np.searchsorted(anchor, passed, side="right"))
                done = max(skip, int(np.searchsorted(anchor, anchor[-1])))  # the last gram may go on
                yield from _passed_on(table.slice(0, skip), window).to_batches()
                yield from merged(table.slice(skip, done - skip))
                rest = table.slice(done)
                if not whole and rest.column("piece").nbytes > GRAM_BYTES:
                    yield from _passed_on(rest, window).to_batches()
                    passed, rest = anchor[-1], rest.slice(len(rest))
                held, size = rest.to_batches(), 0
        table = pa.Table.from_batches(held) if held else None
        if table and whole:
            yield from merged(table)
        elif table:
            anchor = table.column("anchor").to_numpy()
            skip = int(np.searchsorted(anchor, anchor[0] if passed is None else passed, side="right"))
            done = max(skip, int(np.searchsorted(anchor, anchor[-1])))
            yield from _passed_on(table.slice(0, skip), window).to_batches()
            yield from merged(table.slice(skip, done - skip))
            yield from _passed_on(table.slice(done), window).to_batches()
    return run


def _merge_rest(pieces: DataFrame, window: int) -> DataFrame:
    """What a merge tells about the pieces that the first merge passed on."""
    large = materialize(pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("bytes"))
                        .where(F.col("bytes") > GRAM_BYTES).select("anchor"), "large-grams")
    large = broadcast_if_small(large, BROADCAST_BYTES)
    found = (pieces.join(large, "anchor", "left_anti")
             .select("anchor", "code", "gram_at", "piece", F.col("low").alias("first"), F.col("high").alias("last"))
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_merge_pieces(window, whole=True), _OWNERS_SCHEMA).drop("gram_at", "piece"))
    if large.isEmpty():
        return found
    return found.unionByName(_count_windows(pieces.drop("gram_at").join(large, "anchor", "left_semi"), window))


def _count_windows(pieces: DataFrame, window: int) -> DataFrame:
    """What a merge tells about the pieces, from the least id of each single window."""
    windows = pieces.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("windows")))).withColumn(
        "bytes", F.substring("piece", F.col("at"), F.lit(window))).drop("piece", "firsts")
    repeated = materialize(windows.groupBy("bytes").agg(F.min("low").alias("least"), F.max("high").alias("most"))
                           .where("least < most").drop("most"), "windows")
    found = windows.join(broadcast_if_small(repeated, BROADCAST_BYTES), "bytes").groupBy("anchor", "code").agg(
        F.max("windows").alias("windows"), F.min("low").alias("first"), F.max("high").alias("last"),
        F.map_from_entries(F.collect_set(F.struct("at", "least"))).alias("known"))
    firsts = F.transform(F.sequence(F.lit(1), F.col("windows")), lambda i: F.coalesce(F.col("known")[i], "first"))
    return found.withColumn("firsts", firsts).where(F.col("last") > F.array_min("firsts")).select(
        "anchor", "code", "windows", F.array_min("firsts").alias("low"), F.array_max("firsts").alias("high"), "firsts")


@gives_back_memory
def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans, sorted and with those that touch made one."""
    for batch in batches:
        spans = batch.column("spans")
        flat, at = spans.flatten(), list_column(spans)[1]
        start, end = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        doc = np.repeat(np.arange(len(batch)), np.diff(at))
        order = np.lexsort([end, start, doc])
        doc, start, end = doc[order], start[order], end[order]
        new = np.ones(len(doc) + 1, bool)  # a later window also ends later, so the last end is the largest
        new[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(
            pa.array(np.searchsorted(doc[first], np.arange(len(batch) + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(start[first]), pa.array(end[last])], ["start", "end"]))],
            ["id", "spans"])


def _cut(window: int, as_text: bool):
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copy = batch.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
            spans = batch.column("spans")
            at = list_column(spans)[1] if len(spans) else np.zeros(1, np.int64)
            flat = spans.flatten()
            starts, ends = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            data, offsets = flat_text(batch.column("text"))
            removed, kept = [], []
            for i in range(len(batch)):
                text = data[offsets[i]:offsets[i + 1]]
                begin, end = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if copy[i] and len(text) >= window:
                    begin, end, text = np.array([0]), np.array([len(text)]), text[:0]
                elif at[i] < at[i + 1]:
                    gone = covered(starts[at[i]:at[i + 1]], ends[at[i]:at[i + 1]], len(text))
                    (begin, end), text = runs(gone), text[~gone]
                removed.append([{"start": int(a), "length": int(b - a)} for a, b in zip(begin, end)])
                kept.append(text.tobytes().decode("utf-8", "ignore") if as_text else text.tobytes())
            carried = [name for name in batch.schema.names if name.startswith("carried_")]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(offsets)),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                pa.array(kept, pa.string() if as_text else pa.binary()), *(batch.column(name) for name in carried),
            ], ["id", "n_bytes", "removed", "kept", *carried])
    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW, as_text: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Each document without the bytes that repeat an earlier document.

    A UTF-8 byte goes when a string of ``window`` bytes that covers it also starts in a
    document with a smaller id. Strings are judged on the texts as given and never cross
    documents.

    Returns ``id``, ``n_bytes``, ``removed`` (array of maximal byte ranges), ``kept`` and the
    columns named in ``carry``, one row per input row; other columns are ignored. ``kept`` is binary, because a cut may fall
    inside a character; with ``as_text`` it is a string without such broken characters. A null
    text is empty. A null id neither loses bytes nor removes any. Repeated rows of one document
    do not remove each other and get equal results.
    """
    if window < GRAM + 8:
        raise ValueError(f"a window needs at least {GRAM + 8} bytes, not {window}")
    ship_package(docs.sparkSession)
    limit_batches(docs.sparkSession)
    rows = pick(docs, id_col, text_col, carry)
    texts = rows.select("id", "text")
    copies = later_copies(texts)
    originals = without(texts, copies)
    places = shared_places(originals.mapInArrow(_anchors(window), PLACES))
    release_shuffles(docs.sparkSession)
    placed = originals.join(broadcast_if_small(places, BROADCAST_BYTES), "id")
    distinct = placed.mapInArrow(
        _pieces(window, with_text=True), "anchor long, code long, id long, gram_at int, piece binary").groupBy(
        "anchor", "code", "gram_at", "piece").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    merged = materialize(distinct.repartitionByRange("anchor", "code").sortWithinPartitions("anchor", "code")
                         .mapInArrow(_merge_pieces(window), _OWNERS_SCHEMA), "owners")
    release_shuffles(docs.sparkSession)
    owners = materialize(merged.where("piece is null").drop("gram_at", "piece").unionByName(
        _merge_rest(merged.where("piece is not null"), window)), "all-owners")
    span = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    offsets = F.filter(F.sequence(F.lit(0), F.col("windows") - 1), lambda i: F.get("firsts", i) < F.col("id"))
    spans = F.when(F.col("high") < F.col("id"),
                   F.array(span(F.col("place"), F.col("place") + F.col("windows") - 1 + window))).otherwise(
        F.transform(offsets, lambda i: span(F.col("place") + i, F.col("place") + i + window)))
    pieces = placed.mapInArrow(_pieces(window, with_text=False), "anchor long, code long, id long, place int")
    repeated = (pieces.join(owners, ["anchor", "code"]).where("low < id")
                .groupBy("id").agg(F.flatten(F.collect_list(spans)).alias("spans"))
                .mapInArrow(_join_spans, "id long, spans array<struct<start:int,end:int>>")
                .withColumn("copy", F.lit(False)))
    none = F.lit(None).cast("array<struct<start:int,end:int>>")
    found = materialize(repeated.unionByName(copies.select("id", none.alias("spans"), F.lit(True).alias("copy"))),
                        "repeats")
    release_shuffles(docs.sparkSession)
    carried = "".join(f", carried_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(carry))
    cut = rows.join(broadcast_if_small(found, BROADCAST_BYTES), "id", "left").mapInArrow(
        _cut(window, as_text), "id long, n_bytes long, removed array<struct<start:int,length:int>>, kept "
        + ("string" if as_text else "binary") + carried)
    return cut.withColumnsRenamed({f"carried_{i}": c for i, c in enumerate(carry)})


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats, and a digest of the rest."""
    cut = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
