"""Byte-pair encoding and decoding of whole texts.

The adjacent pairs of a pre-token stand in a segment tree by their merge rank. Its root names
the leftmost pair of the lowest rank; merging it changes three leaves and the nodes above them,
until no pair can be merged. All new words of a slice of texts are merged together, one row of a
matrix each, and looked up after that.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .repeats import pick
from .text_units import UnitNumbers, string_together, text_slices

SHORT = 64  # words of up to so many bytes are merged together
_NONE = 1 << 62
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# From here on, libraries may know different letters.
BEYOND_LATIN = "\u0250"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def latin_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A fast encoder that reads no special tokens, for texts below ``BEYOND_LATIN``."""
    import tiktoken

    content, letters = json.loads(definition), byte_letters()
    added = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items()
             if piece not in added}
    encoding = tiktoken.Encoding("latin", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encoding.encode_to_numpy(text, disallowed_special=())


class Merges:
    """Ranks of mergeable pairs, and the ids that replace them."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        """``pairs`` lists the pairs by rank, each with its replacement."""
        self._first = 1 + max((max(pair) for pair in pairs), default=0)
        keys = np.array([(a + 1) * self._first + b for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self.replacement = np.array([*pairs.values()], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree entries of the pairs (left, right) that stand at ``at``; ids of -1 have no pair."""
        if not len(self._keys):
            return np.full(left.shape, _NONE)
        keys = np.where((left < 0) | (right < 0) | (np.maximum(left, right) >= self._first), 0,
                        (left + 1) * self._first + right)
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[found] == keys, self._ranks[found] << 32 | at, _NONE)


def merge_rows(ids: np.ndarray, merges: Merges) -> np.ndarray:
    """Every row of ``ids`` after all merges; rows are padded with -1, which also marks gaps."""
    count, n = ids.shape
    ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=-1)  # so every id has two neighbours
    width, size = n + 2, 1 << (n + 1).bit_length()
    tree = np.full((count, 2 * size), _NONE)
    tree[:, size:size + width - 1] = merges.leaves(ids[:, :-1], ids[:, 1:], np.arange(width - 1))
    level = size
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    after, before = (np.tile(np.arange(width) + step, (count, 1)).ravel() for step in (1, -1))
    flat, tree = ids.ravel(), tree.ravel()
    rows = np.arange(count)
    while len(rows := rows[tree[rows * 2 * size + 1] != _NONE]):
        at, top = rows * width, rows * 2 * size
        root = tree[top + 1]
        left = root & 0xFFFFFFFF
        right = after[at + left]
        next_, previous = after[at + right], before[at + left]
        flat[at + left] = merged = merges.replacement[root >> 32]
        flat[at + right] = -1
        after[at + left], before[at + next_] = next_, left
        tree[top + size + right] = _NONE
        tree[top + size + left] = merges.leaves(merged, flat[at + next_], left)
        tree[top + size + previous] = merges.leaves(flat[at + previous], merged, previous)
        nodes = [size + right, size + left, size + previous]
        for _ in range(size.bit_length() - 1):
            nodes = [node >> 1 for node in nodes]
            for node in nodes:
                tree[top + node] = np.minimum(tree[top + 2 * node], tree[top + 2 * node + 1])
    return flat.reshape(count, width)[:, 1:-1]


def merge_long(ids: list[int], merges: Merges) -> list[int]:
    """The same for one long word, in plain Python: a merge touches few nodes."""
    n = len(ids)
    size = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * size)
    array = np.array(ids, np.int64)
    tree[size:size + n - 1] = merges.leaves(array[:-1], array[1:], np.arange(n - 1)).tolist()
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    ranks = {}

    def put(at: int, right: int) -> None:
        pair = (ids[at], ids[right]) if right < n else None
        if pair and pair not in ranks:
            ranks[pair] = int(merges.leaves(*np.array(pair), np.int64(0)))
        value = _NONE if pair is None or ranks[pair] == _NONE else ranks[pair] | at
        node = at + size
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node >>= 1

    after, before, ids = list(range(1, n + 1)), list(range(-1, n - 1)), list(ids)
    while tree[1] != _NONE:
        rank, left = tree[1] >> 32, tree[1] & 0xFFFFFFFF
        right = after[left]
        ids[left], ids[right] = int(merges.replacement[rank]), -1
        follower = after[left] = after[right]
        if follower < n:
            before[follower] = left
        put(right, n)
        put(left, follower)
        if before[left] >= 0:
            put(before[left], left)
    return [i for i in ids if i >= 0]


class PairEncoder:
    """Encodes and decodes with one byte-level ``tokenizers`` definition (its JSON text)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        content = json.loads(definition)
        vocab = content["model"]["vocab"]
        letters = byte_letters()
        self._letters = np.zeros(1 + max(map(ord, letters)), np.int64)
        for letter in letters:
            self._letters[ord(letter)] = vocab[letter]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"])
        self._merges = Merges({(vocab[a], vocab[b]): vocab[a + b] for a, b in pairs})
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._added = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") \
            if added else None
        self.pieces = [b""] * (1 + max([*vocab.values(), *added.values()]))
        for piece, i in vocab.items():
            if piece not in added:
                self.pieces[i] = bytes(map(letters.__getitem__, piece))
        for text, i in added.items():
            self.pieces[i] = text.encode()
        self._split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self._units, self._ids = UnitNumbers(), []

    def _merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of words in the vocabulary's byte letters."""
        merged = np.empty(len(words), object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        shorter = 0
        for longest in (4, 8, 16, SHORT):
            some = np.flatnonzero((lengths > shorter) & (lengths <= longest))
            shorter = longest
            if len(some):
                text = "".join([words[i].ljust(longest, "\0") for i in some])
                codes = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(some), longest)
                rows = merge_rows(np.where(codes == 0, -1, self._letters[codes]), self._merges)
                ids, ends = rows[rows >= 0].astype("<u4").tobytes(), 4 * np.cumsum((rows >= 0).sum(1))
                merged[some] = [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for i in np.flatnonzero(lengths > SHORT):
            merged[i] = np.array(merge_long(self._letters[list(map(ord, words[i]))].tolist(), self._merges), "<u4").tobytes()
        return merged

    def _encode_units(self, units: list[str]) -> list[bytes]:
        words, owners = [], []
        for strings, places in string_together(units):
            starts = np.cumsum([0, *map(len, strings[:-1])])
            pieces = self._split("".join(strings))
            words += [piece for piece, _ in pieces]
            owners.append(places[np.searchsorted(starts, [at for _, (at, _) in pieces], "right") - 1])
        distinct = dict.fromkeys(words)
        distinct = dict(zip(distinct, self._merge_words(list(distinct))))
        encoded = [b""] * len(units)
        for word, owner in zip(words, np.concatenate(owners).tolist() if owners else []):
            if owner >= 0:
                encoded[owner] += distinct[word]
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as little-endian 32-bit integers."""
        split = self._specials.split if self._specials else lambda text: [text]
        parts = [split(text) for text in texts]
        anew, new, numbers, ends = self._units.number(part for p in parts for part in p[::2])
        if anew:
            self._ids = []
        self._ids += self._encode_units(new)
        ids, numbers, ends = self._ids, numbers.tolist(), iter(zip(ends[:-1].tolist(), ends[1:].tolist()))
        return [b"".join([self._added[part] if i % 2 else b"".join([ids[k] for k in numbers[slice(*next(ends))]])
                          for i, part in enumerate(p)]) for p in parts]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
        pieces = map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(pieces).decode("utf-8", "replace")


def _encode(definition: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(definition.value)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            for first, last in text_slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first),
                                                  pa.array(encoder.encode(texts[first:last]), pa.binary())], ["id", "ids"])
    return run


def _decode(definition: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(definition.value)
        for batch in batches:
            texts = [encoder.decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])
    return run


def _definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` of every whole text: its token ids as little-endian 32-bit integers.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, read on the
    driver. Strings of its added tokens become those tokens; nothing else is added, cut or
    padded. One row comes out per row in, null ids and repeated rows included; a null or empty
    text has no ids, and other columns are ignored.
    """
    definition = _definition(docs.sparkSession, tokenizer_file)
    return pick(docs, id_col, text_col).mapInArrow(_encode(definition), "id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (``id``, ``ids``) with the ``text`` its ids stand for, special tokens included."""
    definition = _definition(encoded.sparkSession, tokenizer_file)
    return encoded.select("id", "ids").mapInArrow(_decode(definition), "id long, ids binary, text string")


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), path), path)
    return decoded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
