"""Aligning the tokens of two tokenizers, weighted by how common each pairing is.

Both encode the same bytes; where a token of each ends, a group ends, and tokens that share a
group are linked. A first pass counts in how many documents each pair of ids is linked. The
distinct pairs are numbered by a minimal perfect hash, so a count table is a dense vector, and
the vectors of all tasks are summed in a tree. A second pass aligns the documents again and
looks its pairs up, checking each key.

Texts are cut into units that both tokenizers treat alone; each distinct unit is aligned once
per task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..tables import read_table
from .merge_tree import BEYOND_LATIN, byte_letters, latin_encoder
from .perfect_hash import PerfectHash
from .repeats import pick
from .text_units import UnitNumbers, string_together, text_slices

LOOKUP_PAIRS = 4_000_000  # pairs in one broadcast table; more are looked up in turn
SEGMENT = 1 << 16  # hash numbers per row of a count vector
BRANCHES = 16
COUNTED_PAIRS = 1 << 20  # pairs that a task holds before it passes their counts on
ID_BITS = 20  # of a token id; a pair has twice as many
ID_MASK = (1 << ID_BITS) - 1


@dataclass
class AlignedUnits:
    """Per unit: the numbers of tokens, groups and links, its groups as text, and whether the
    second tokenizer changed its bytes. Links are sorted by unit, each distinct pair of a group
    once with how often it is linked there."""
    totals: np.ndarray
    texts: list[str]
    changed: np.ndarray
    owners: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _sorted_once(keys: np.ndarray) -> np.ndarray:
    """Distinct keys in order (a sort beats the hash table of ``np.unique`` here)."""
    keys = np.sort(keys)
    return keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys


def _distinct(groups: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Each group's distinct ids: (ids, times, first place per group, number per group)."""
    keys, times = np.unique(groups << ID_BITS | ids, return_counts=True)
    number = np.bincount(keys >> ID_BITS, minlength=count)
    return keys & ID_MASK, times, np.cumsum(number) - number, number


class Aligner:
    """Aligns text units with a byte-level BPE (JSON text) and a byte-fallback BPE (model bytes)."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(first)
        self.a.encode_special_tokens = True
        self.a_latin = latin_encoder(first)
        self.b = SentencePieceProcessor(model_proto=second)
        self.a_lengths = np.zeros(self.a.get_vocab_size(), np.int64)
        letters = byte_letters()
        for piece, i in self.a.get_vocab(False).items():
            self.a_lengths[i] = len(piece) if all(c in letters for c in piece) else 0
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i)
                                else piece.replace("\u2581", " ").encode())
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self.numerals = list(map(str, range(max(len(self.a_lengths), len(self.b_lengths)))))

    def align(self, units: list[str], with_texts: bool = True) -> AlignedUnits:
        out = AlignedUnits(np.zeros((len(units), 4), np.int64), [""] * len(units), np.zeros(len(units), bool),
                           *(np.zeros(0, np.int64) for _ in range(3)))
        links = [(out.owners, out.pairs, out.times)]
        latin = np.fromiter((max(unit) < BEYOND_LATIN for unit in units), bool, len(units))
        for encode, some in ((self.a_latin, np.flatnonzero(latin)), (self._encode_other, np.flatnonzero(~latin))):
            for strings, places in string_together([units[i] for i in some]):
                self._align(strings, some[places], encode, with_texts, out, links)
        owners, pairs, times = map(np.concatenate, zip(*links))
        order = np.argsort(owners, kind="stable")
        out.owners, out.pairs, out.times = owners[order], pairs[order], times[order]
        return out

    def _encode_other(self, text: str) -> np.ndarray:
        return np.array(self.a.encode(text, add_special_tokens=False).ids)

    def _align(self, strings: list[str], places: np.ndarray, encode: Callable[[str], np.ndarray], with_texts: bool,
               out: AlignedUnits, links: list) -> None:
        """Aligns neighbouring units at once and files the results under their places."""
        text = "".join(strings)
        # After a line feed, which is a token of its own, the text is encoded as inside a text.
        a, b = encode(text).astype(np.int64), self.b.encode("\n" + text)[2:]
        if b"".join(map(self.b_bytes.__getitem__, b)) != text.encode():
            if len(strings) == 1:
                out.changed[places] = True
                return
            half = len(strings) // 2
            self._align(strings[:half], places[:half], encode, with_texts, out, links)
            self._align(strings[half:], places[half:], encode, with_texts, out, links)
            return
        b = np.array(b)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_groups, b_groups = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        n_a, n_b = np.bincount(a_groups), np.bincount(b_groups)
        owners = np.searchsorted(np.cumsum([len(s.encode()) for s in strings]), ends)

        if with_texts:
            a_texts, b_texts = (list(map(self.numerals.__getitem__, ids.tolist())) for ids in (a, b))
            a_to, b_to, group_ends = (np.cumsum(n).tolist() for n in (n_a, n_b, np.bincount(owners)))
            groups = [",".join(a_texts[i:j]) + "|" + ",".join(b_texts[k:m])
                      for i, j, k, m in zip([0, *a_to], a_to, [0, *b_to], b_to)]
            for place, i, j in zip(places.tolist(), [0, *group_ends], group_ends):
                out.texts[place] = ";".join(groups[i:j])
        for k, n in enumerate((n_a, n_b, np.ones(len(ends)), n_a * n_b)):
            out.totals[places, k] = np.bincount(owners, n)

        a, a_times, _, a_number = _distinct(a_groups, a, len(ends))
        b, b_times, b_first, b_number = _distinct(b_groups, b, len(ends))
        group = np.repeat(np.arange(len(ends)), a_number)
        partners = b_number[group]
        at = _spread(b_first[group], partners)
        links.append((places[owners[np.repeat(group, partners)]], np.repeat(a, partners) << ID_BITS | b[at],
                      np.repeat(a_times, partners) * b_times[at]))


def _with_space(texts: pa.Array) -> list[str]:
    """Texts with the space both tokenizers put before them; null and empty ones stay empty."""
    return [" " + text if text else "" for text in pc.fill_null(texts, "").to_pylist()]


def _merged(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


def _count_documents(first: Broadcast, second: Broadcast):
    """Partial counts of the documents that hold each pair, in rows (pair, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        aligner, units = Aligner(first.value, second.value), UnitNumbers()
        none = np.zeros(0, np.int64)
        pairs, counts, changed = none, none, none.astype(bool)
        held, firsts = none, np.zeros(1, np.int64)  # the known units' pairs, and where each unit's begin
        for batch in batches:
            texts = _with_space(batch.column("text"))
            for low, high in text_slices(texts):
                anew, new, numbers, ends = units.number(texts[low:high])
                if anew:
                    held, firsts, changed = none, np.zeros(1, np.int64), none.astype(bool)
                aligned = aligner.align(new, with_texts=False)
                held = np.r_[held, aligned.pairs]
                firsts = np.r_[firsts, firsts[-1] + np.cumsum(np.bincount(aligned.owners, minlength=len(new)))]
                changed = np.r_[changed, aligned.changed]

                documents = np.repeat(np.arange(high - low), np.diff(ends))
                whole = ~np.isin(documents, documents[changed[numbers]])
                size = len(changed) + 1
                keys = _sorted_once(documents[whole] * size + numbers[whole])
                begins, number = firsts[keys % size], firsts[keys % size + 1] - firsts[keys % size]
                found = _sorted_once(np.repeat(keys // size, number) << 2 * ID_BITS | held[_spread(begins, number)])
                found = found & ((1 << 2 * ID_BITS) - 1)
                pairs, counts = _merged([pairs, found], [counts, np.ones(len(found))])
                if len(pairs) > COUNTED_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = none, none
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
    return run


def _count_vectors(number: Broadcast):
    """Rows (pair, n) as segments of a dense vector of counts by hash number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(-(-number.value.size // SEGMENT) * SEGMENT, np.int64)
        for batch in batches:
            np.add.at(totals, number.value(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        for i, segment in enumerate(totals.reshape(-1, SEGMENT)):
            if segment.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([segment.tobytes()])],
                                                 ["segment", "counts"])
    return run


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per segment: the sum of its vectors."""
    totals = {}
    for batch in batches:
        for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(counts.as_buffer(), np.int64)
            totals[segment] = totals[segment] + counts if segment in totals else counts.copy()
    for segment, counts in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([counts.tobytes()])],
                                         ["segment", "counts"])


@dataclass
class PairCounts:
    """Document counts of some of the first tokenizer's ids' pairs, by hash number."""
    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    highest: np.ndarray  # whether no other pair of the same first id has a higher count

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, is highest) of each pair; zeros for a pair that another table holds."""
        at = self.number(pairs)
        found = (at >= 0) & (self.keys[at] == pairs)
        return np.where(found, self.counts[at], 0), found & self.highest[at]


def sum_counts(partials: DataFrame) -> PairCounts:
    """The total of every pair in rows (pair, n); at most a broadcast table's worth of pairs."""
    spark = partials.sparkSession
    keys = partials.select("pair").distinct().toArrow().column("pair").to_numpy()
    number = PerfectHash(keys)
    vector = "segment int, counts binary"
    summed = (partials.mapInArrow(_count_vectors(spark.sparkContext.broadcast(number)), vector)
              .withColumn("branch", F.spark_partition_id() % BRANCHES)
              .repartition("segment", "branch").mapInArrow(_add_vectors, vector)
              .repartition("segment").mapInArrow(_add_vectors, vector))
    totals = np.zeros(-(-number.size // SEGMENT) * SEGMENT, np.int64)
    for row in summed.toLocalIterator():
        totals[row["segment"] * SEGMENT:(row["segment"] + 1) * SEGMENT] = np.frombuffer(row["counts"], np.int64)
    ordered = np.zeros(number.size, np.int64)
    ordered[number(keys)] = keys
    totals = totals[:number.size]
    _, ids = np.unique(ordered >> ID_BITS, return_inverse=True)
    most = np.zeros(ids.max() + 1 if len(ids) else 0, np.int64)
    np.maximum.at(most, ids, totals)
    return PairCounts(number, ordered, totals, totals == most[ids])


_SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _look_up(first: Broadcast, second: Broadcast, table: Broadcast, last: bool):
    """Adds a table's counts to the sums a row carries; the last pass also writes the groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        aligner, units = Aligner(first.value, second.value), UnitNumbers()
        known, written = np.zeros((0, len(_SUMS) + 1), np.int64), []
        for batch in batches:
            texts = _with_space(batch.column("text"))
            for low, high in text_slices(texts):
                anew, new, numbers, ends = units.number(texts[low:high])
                if anew:
                    known, written = known[:0], []
                aligned = aligner.align(new)
                counts, best = table.value.look_up(aligned.pairs)
                weighed = [np.bincount(aligned.owners, aligned.times * n, len(new)).astype(np.int64) for n in (best, counts)]
                known = np.r_[known, np.c_[aligned.totals, np.array(weighed).T, aligned.changed]]
                written += aligned.texts

                running = np.r_[np.zeros((1, known.shape[1]), np.int64), np.cumsum(known[numbers], axis=0)]
                sums = running[ends[1:]] - running[ends[:-1]]
                sums[sums[:, -1] > 0] = 0
                kept = batch.slice(low, high - low)
                for k in (4, 5):
                    sums[:, k] += kept.column(_SUMS[k]).to_numpy()
                if last:
                    numbers = numbers.tolist()
                    text = pa.array([";".join([written[k] for k in numbers[i:j]]) if n else ""
                                     for i, j, n in zip(ends[:-1].tolist(), ends[1:].tolist(), sums[:, 0])], pa.string())
                else:
                    text = kept.column("text")
                yield pa.RecordBatch.from_arrays([kept.column("id"), text, *map(pa.array, sums.T[:-1].copy())],
                                                 ["id", "groups" if last else "text", *_SUMS])
    return run


def align_tokens(docs: DataFrame, first_file: str, second_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's aligned token groups, with its links weighed by how common they are.

    ``first_file`` is a byte-level BPE of the ``tokenizers`` library and ``second_file`` a
    byte-fallback BPE of ``sentencepiece`` that puts a space before each text; both are read on
    the driver. Special strings inside texts are plain text.

    Returns one row per row in: ``id``; ``groups``, as ``a1,a2|b1;a3|b2,b3``; the numbers of
    tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``, the links whose pair is in
    as many documents as any pair of its first id; and ``count_sum``, the documents of all
    linked pairs. Texts that are null, empty or changed by the second tokenizer have no tokens:
    '' and zeros. Repeated rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(first_file, encoding="utf-8") as f, open(second_file, "rb") as g:
        files = spark.sparkContext.broadcast(f.read()), spark.sparkContext.broadcast(g.read())
    texts = pick(docs, id_col, text_col)
    partials = materialize(texts.select("text").mapInArrow(_count_documents(*files), "pair long, n long"), "pairs")
    turns = 1 + partials.select("pair").distinct().count() // LOOKUP_PAIRS
    # All pairs of one first id are in the same table, so the table knows the highest of them.
    table = F.pmod(F.xxhash64(F.shiftright("pair", ID_BITS)), F.lit(turns))
    sums = ", ".join(f"{c} long" for c in _SUMS)
    rows = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for turn in range(turns):
        counts = spark.sparkContext.broadcast(sum_counts(partials.where(table == turn)))
        last = turn == turns - 1
        rows = rows.mapInArrow(_look_up(*files, counts, last), f"id long, {'groups' if last else 'text'} string, {sums}")
        rows = rows if last else materialize(rows, "aligned")
    return rows


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all documents between the byte-level and the byte-fallback vocabulary."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                           os.path.join(tokenizers, "piece_bpe_32k.model"))
    return aligned.select(F.col("id").alias("doc_id"), *_SUMS,
                          F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
