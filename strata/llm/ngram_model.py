"""Scoring texts with language models that are spread over the cluster.

Neither the vocabulary nor the model ever stands in one place. Documents are turned into codes
of their batch's dictionary, words and word n-grams are counted once each, and the figures travel
back to the batches that asked for them. The model backs off from a word's context to its
frequency and from there to its spelling, which also tells how likely a word is that training
never saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..tables import read_table
from .ngram_trie import LEAST_CONTEXT, ORDER, SYMBOL_BITS, Trie, log10_of, spelled
from .repeats import list_column, release_shuffles
from .spans import flat_text, mix, signed, slices, span_hashes

# Bytes of text whose n-grams a task holds at once; a longer text is a batch of its own.
BATCH_BYTES = 8 << 20
# How many distinct words one task scores.
WORDS_PER_PART = 400_000
SMOOTHING = 0.1
# How many words or n-grams that batches ask for one part of the answers takes in.
GRAMS_PER_PART = 1_000_000
# Batches ask for their n-grams in so many turns, by hash, so only a share of them is on disk at once.
TURNS = 3
# For each n-gram length from two words on: so many observations speak for the shorter context.
# Of the weights tried (5 to 2000 and 1 to 2000), these make held-out texts most likely.
CONTEXT_WEIGHTS = (2000.0, 5.0)
WORD_ORDER = 1 + len(CONTEXT_WEIGHTS)  # words in the longest n-gram
_TEXT_START = np.uint64(0x9E3779B97F4A7C15)


def _stored(table: pa.RecordBatch) -> bytes:
    """A table as compressed bytes, which are small on disk and in every shuffle."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write(table)
    return out.getvalue().to_pybytes()


def _restored(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each batch: its texts as codes, and the distinct words that the codes stand for."""
    batch_number = TaskContext.get().partitionId() << 24
    for batch in (whole.slice(first, last - first) for whole in batches
                  for first, last in slices(flat_text(whole.column("text"))[1], BATCH_BYTES)):
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
        n = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        flat = words.flatten()
        doc = np.repeat(np.arange(len(batch)), n)
        if len(flat):  # white space at a text's start or end leaves empty strings
            full = pc.greater(pc.binary_length(flat), 0)
            flat, doc = flat.filter(full), doc[full.to_numpy(zero_copy_only=False)]
        coded = pa.concat_arrays([flat, pa.array([""])]).dictionary_encode()  # the empty word ends each text
        codes, end = coded.indices.to_numpy()[:-1].astype(np.uint32), len(coded.dictionary) - 1
        train = batch.column("train").to_numpy(zero_copy_only=False).astype(float)
        counts = np.bincount(codes, train[doc], minlength=end + 1)
        counts[end] = train.sum()
        offsets = np.searchsorted(doc, np.arange(len(batch) + 1)).astype(np.int32)
        texts = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("train"),
                                            pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes))],
                                           ["id", "train", "codes"])
        words = pa.RecordBatch.from_arrays([coded.dictionary, pa.array(counts.astype(np.int64))], ["word", "n"])
        yield pa.RecordBatch.from_pydict({"batch": [batch_number], "tokens": [len(codes) + len(batch)],
                                          "distinct": [len(words)], "texts": [_stored(texts)],
                                          "words": [_stored(words)]})
        batch_number += 1


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each batch, with their counts in training."""
    for batch in batches:
        for row in batch.column("words"):
            yield from _restored(row).to_batches(max_chunksize=100_000)


def _keys(words: pa.ChunkedArray) -> np.ndarray:
    """A 64-bit hash of each word."""
    data, offsets = flat_text(words)
    return np.concatenate([np.zeros(0, np.uint64), *(
        span_hashes(data[offsets[i]:offsets[j]], offsets[i:j] - offsets[i], offsets[i + 1:j + 1] - offsets[i])
        for i, j in slices(offsets))])


def _grams(table: pa.Table) -> pa.Table:
    """The distinct n-grams of one part of the vocabulary, with their counts in training."""
    grams, at = spelled(*flat_text(table.column("word")))
    grams, code = np.unique(grams, return_inverse=True)
    counts = np.bincount(code, np.repeat(table.column("n").to_numpy(), np.diff(at)), minlength=len(grams))
    part = table.column("part")[0].as_py()
    return pa.table({"part": pa.array(np.full(len(grams), part, np.int32)), "gram": grams, "n": counts.astype(np.int64)})


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the trie of the n-grams in this partition and look each of them up."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    grams, code = np.unique(table.column("gram").to_numpy(), return_inverse=True)
    costs = Trie(grams, np.bincount(code, table.column("n").to_numpy(), minlength=len(grams))).costs(grams)
    yield from pa.table({"part": table.column("part"), "gram": table.column("gram"),
                         "cost": costs[code].astype(np.int32)}).to_batches(max_chunksize=100_000)


def _spell(words: pa.Table, answers: pa.Table) -> pa.Table:
    """What it costs that the characters of each word follow one another."""
    grams, at = spelled(*flat_text(words.column("word")))
    known = answers.column("gram").to_numpy()
    order = np.argsort(known)
    cost = answers.column("cost").to_numpy()[order][np.searchsorted(known[order], grams)]
    return pa.table({"key": signed(_keys(words.column("word"))), "n": words.column("n"),
                     "cost": np.add.reduceat(cost.astype(np.int64), at[:-1])})


def _word_grams(texts: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """(word of each token, where texts begin, places that end an n-gram, hashes of these n-grams).

    The last two have one entry for each length from two words on. The start of a text counts as
    a word, and its end is the last of ``keys``, which holds a hash for each word of the batch.
    """
    codes, offsets = list_column(texts.column("codes").combine_chunks())
    begin = offsets + np.arange(len(offsets))
    word = np.full(begin[-1], len(keys) - 1, np.int64)
    inner = np.ones(len(word), bool)
    inner[begin[1:] - 1] = False
    word[inner] = codes
    place = np.arange(len(word)) - np.repeat(begin[:-1], np.diff(begin))
    own = keys[word]
    ends, grams, shorter = [], [], own
    for size in range(2, WORD_ORDER + 1):
        before = np.roll(shorter, 1)
        if size == 2:
            before[begin[:-1]] = _TEXT_START
        shorter = mix(before * np.uint64(2 * size + 1) + own)
        ends.append(np.flatnonzero(place >= size - 2))
        grams.append(shorter[ends[-1]])
    return word, begin, ends, grams


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their highest bytes together, which compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(row.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for row in column]


def _asked(batch: int, part_bits: int, hashes: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Sorted hashes, as steps from one to the next, and their values; cut into parts by their first bits."""
    part = (hashes >> np.uint64(64 - part_bits)).astype(np.int32)
    at = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
    cut = lambda column: pa.array([_packed(v) for v in np.split(column, at[1:])[:len(at)]], pa.binary())
    steps = np.diff(hashes, prepend=np.uint64(0))
    steps[at] = hashes[at]
    return pa.RecordBatch.from_pydict({"batch": np.full(len(at), batch), "part": part[at], "hashes": cut(steps)}
                                      | {name: cut(column) for name, column in values.items()})


def _hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(the hashes of all rows that ``_asked`` made, where the rows after the first begin)."""
    rows = [np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(table.column("hashes"), np.uint64)]
    return np.concatenate(rows), np.cumsum([len(r) for r in rows])[:-1]


def _answers(table: pa.Table, at: np.ndarray, **values: np.ndarray) -> pa.Table:
    return pa.table({"batch": table.column("batch"), "part": table.column("part")} | {
        name: pa.array([_packed(v) for v in np.split(column, at)], pa.binary()) for name, column in values.items()})


def _ask_words(part_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, words in zip(batch.column("batch").to_pylist(), batch.column("words")):
                yield _asked(number, part_bits, np.sort(_keys(_restored(words).column("word"))))
    return run


def _look_up(asked: pa.Table, words: pa.Table) -> pa.Table:
    """Count and spelling of each word that the batches ask for, in the order they ask."""
    hashes, at = _hashes(asked)
    keys = words.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    row = order[np.searchsorted(keys[order], hashes)]
    return _answers(asked, at, seen=words.column("n").to_numpy()[row], cost=words.column("cost").to_numpy()[row])


def _ask_grams(part_bits: int, turn: int):
    """The distinct word n-grams of each batch that have their turn, with their counts in training."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, texts, words in zip(*(batch.column(c) for c in ("batch", "texts", "words"))):
                texts = _restored(texts)
                _, begin, ends, grams = _word_grams(texts, _keys(_restored(words).column("word")))
                train = np.repeat(texts.column("train").to_numpy().astype(float), np.diff(begin))[np.concatenate(ends)]
                grams = np.concatenate(grams)
                due = (grams >> np.uint64(32)) * np.uint64(TURNS) >> np.uint64(32) == turn
                grams, code = np.unique(grams[due], return_inverse=True)
                n = np.bincount(code, train[due], len(grams)).astype(np.float32)
                yield _asked(number.as_py(), part_bits, grams, n=n)
    return run


def _count(asked: pa.Table) -> pa.Table:
    """How often training holds each n-gram that the batches ask for, in the order they ask."""
    hashes, at = _hashes(asked)
    _, code = np.unique(hashes, return_inverse=True)
    counts = np.bincount(code, np.concatenate(_unpacked(asked.column("n"), np.float32)))
    return _answers(asked, at, counts=counts[code].astype(np.float32))


def _score_texts(distinct: int, tokens: int):
    """Score the texts of a batch, given the answers to all that it asked."""
    # A word's frequency is smoothed by its spelling, which counts as much as one observation of
    # every distinct word. Long unseen words are too unlikely for anything but logarithms.
    weight = float(max(distinct, 1))

    def run(coded: pa.Table, answers: pa.Table) -> pa.Table:
        texts, keys = _restored(coded.column("texts")[0]), _keys(_restored(coded.column("words")[0]).column("word"))
        answers = answers.sort_by([("part", "ascending"), ("turn", "ascending")])
        found = lambda name, kind: np.concatenate(
            [np.zeros(0, kind), *_unpacked(answers.column(name).drop_null(), kind)])
        order = np.argsort(keys)
        seen, spelling = np.zeros(len(keys)), np.zeros(len(keys))
        seen[order], spelling[order] = found("seen", np.int64), log10_of(found("cost", np.int64))
        score = np.where(seen > 0, np.log10(seen + weight * 10.0 ** spelling), np.log10(weight) + spelling)
        score = (score - np.log10(tokens + weight)) * np.log(10)
        word, begin, ends, grams = _word_grams(texts, keys)
        _, code = np.unique(np.concatenate(grams), return_inverse=True)
        counts = found("counts", np.float32)[code].astype(float)
        chance, shorter = score[word], seen[word]
        counts = np.split(counts, np.cumsum([len(e) for e in ends])[:-1])
        for context_weight, end, n in zip(CONTEXT_WEIGHTS, ends, counts):
            context = np.roll(shorter, 1)
            if len(end) == len(word):
                context[begin[:-1]] = seen[-1]  # as many texts begin as end
            with np.errstate(divide="ignore"):
                chance[end] = (np.logaddexp(np.log(n), np.log(context_weight) + chance[end])
                               - np.log(context[end] + context_weight))
            shorter = np.zeros(len(word))
            shorter[end] = n
        total = lambda values: np.add.reduceat(values, begin[:-1])
        return pa.table({"id": texts.column("id"), "train": texts.column("train"), "n_tokens": np.diff(begin),
                         "n_known": total((seen > 0).astype(np.int64)[word]),
                         "base": total(np.log10(seen + SMOOTHING)[word]), "score": total(chance) / np.log(10)})
    return run


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under two models learned from the rows where ``train`` holds.

    A text is its words, with A-Z in lower case, and then one end. ``base_score`` takes words by
    their smoothed frequency alone and takes all words that training did not see for one word.
    ``score`` takes each word after the two before it, and backs off to shorter contexts, to the
    word's frequency and to its spelling, with up to five characters of context. Also returns
    ``id``, ``train``, ``n_tokens`` (ends included), ``n_known`` (tokens seen in training) and
    ``train_tokens``. One row comes out per row in, null ids and repeated rows included; a null
    text is empty; other columns are ignored. Without training rows all characters are equally
    likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    coded = materialize(texts.mapInArrow(
        _code, "batch long, tokens long, distinct long, texts binary, words binary"), "coded")
    counted = materialize(coded.select("words").mapInArrow(_words, "word string, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    size = counted.agg(F.count("*").alias("all"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
                       F.count_if(F.col("n") > 0).alias("distinct")).first()

    parts = -(-max(size["all"], 1) // WORDS_PER_PART)
    vocabulary = counted.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int"))
    grams = vocabulary.groupBy("part").applyInArrow(_grams, "part int, gram long, n long")
    nearest = F.shiftright("gram", SYMBOL_BITS * (ORDER + 1 - LEAST_CONTEXT))
    answers = grams.repartition(nearest).mapInArrow(_answer, "part int, gram long, cost int")
    spellings = materialize(vocabulary.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _spell, "key long, n long, cost long"), "spellings")
    release_shuffles(spark)

    # Batches ask for what they need by hash and get the answers in the same order.
    asks = coded.agg(F.coalesce(F.sum("distinct"), F.lit(0)).alias("words"),
                     F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).first()
    part_bits = max(5, (asks["words"] // GRAMS_PER_PART).bit_length())
    asked = coded.select("batch", "words").mapInArrow(_ask_words(part_bits), "batch long, part int, hashes binary")
    by_part = spellings.withColumn("part", F.shiftrightunsigned("key", 64 - part_bits).cast("int"))
    found = [materialize(asked.groupBy("part").cogroup(by_part.groupBy("part")).applyInArrow(
        _look_up, "batch long, part int, seen binary, cost binary"), "words")]
    part_bits = max(5, (asks["tokens"] * (WORD_ORDER - 1) // GRAMS_PER_PART).bit_length())
    for turn in range(TURNS):
        release_shuffles(spark)
        asked = coded.select("batch", "texts", "words").mapInArrow(
            _ask_grams(part_bits, turn), "batch long, part int, hashes binary, n binary")
        found.append(materialize(asked.groupBy("part").applyInArrow(_count, "batch long, part int, counts binary"),
                                 "contexts"))
    release_shuffles(spark)
    answers = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     (f.withColumn("turn", F.lit(i)) for i, f in enumerate(found)))
    found = coded.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _score_texts(size["distinct"], size["tokens"]),
        "id long, train boolean, n_tokens long, n_known long, base double, score double")
    scale = float(np.log10(size["tokens"] + SMOOTHING * (size["distinct"] + 1)))
    return found.select("id", "train", "n_tokens", "n_known", F.lit(size["tokens"]).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from nine tenths of the documents."""
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    scored = score_texts(read_table(spark, folder, "documents"), train)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
