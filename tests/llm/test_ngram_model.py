import re
import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from samples import documents, odd_texts
from strata.llm.ngram_model import CONTEXT_WEIGHTS, TURNS, _ask_grams, _hashes, _stored, score_texts, text_scores
from strata.llm.ngram_trie import ORDER, SYMBOL_BITS, SYMBOLS, Increasing, Trie, log10_of, spelled
from strata.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*WORD.findall((text or "").translate(SMALL)), ""]


def by_hand(texts, train):
    counts = Counter(t for i, text in texts.items() if train(i) for t in tokens(text))
    total = sum(counts.values())
    scale = total + 0.1 * (len(counts) + 1)
    return {i: (len(t := tokens(text)), sum(counts[w] > 0 for w in t), total,
                sum(log10((counts[w] + 0.1) / scale) for w in t)) for i, text in texts.items()}


def test_stored_documents(spark, folder):
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    want = by_hand(texts, lambda i: zlib.crc32(str(i).encode()) % 10 != 0)
    rows = text_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    texts = dict(enumerate([*odd_texts(), " Lead ÉÀ lead\v"]))
    docs = documents(spark, list(texts.values()), extra=[(None, "a b", None, None, None)])
    rows = {r.id: r for r in score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    want = by_hand(texts, lambda i: i % 2 == 0)
    for i, r in rows.items():
        assert r.score <= 0
        if i is not None:
            assert (r.n_tokens, r.n_known, r.train_tokens) == want[i][:3] and isclose(r.base_score, want[i][3])
    untaught = score_texts(docs, F.lit(False)).where("id = 1").first()
    assert isclose(untaught.score, -log10(SYMBOLS), abs_tol=1e-3)  # the end alone, as one of all characters
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_order_and_the_spelling_of_new_words_count(spark):
    text = "the small dog chased the old cat over the wet garden wall"
    shuffled = "wall the over dog the cat garden small chased wet old the"
    texts = [text] * 20 + [text, shuffled, text + " chasden", text + " qxzvkjw"]
    got = {r.id: r for r in score_texts(documents(spark, texts), F.col("doc_id") < 20).collect()}
    assert isclose(got[20].base_score, got[21].base_score) and got[20].score > got[21].score + 5
    assert isclose(got[22].base_score, got[23].base_score) and got[22].score > got[23].score + 1


def by_hand_in_context(texts, train, word_chance):
    """Each text's log10 probability from counted words, pairs and triples."""
    counts = Counter()
    for text in (t for i, t in enumerate(texts) if train(i)):
        words = ["<start>", *tokens(text)]
        counts.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for text in texts:
        words, total = ["<start>", *tokens(text)], 0
        for i in range(1, len(words)):
            p = word_chance[words[i]]
            for n in (2, 3)[:i]:
                gram = tuple(words[i - n + 1:i + 1])
                weight = CONTEXT_WEIGHTS[n - 2]
                p = (counts[gram] + weight * p) / (counts[gram[:-1]] + weight)
            total += log10(p)
        out.append(total)
    return out


def test_contexts_match_counts_by_hand(spark):
    texts = ["a b a b c", "b a b", "", "c c c a b", "a b c", "b c a"]
    got = [r.score for r in score_texts(documents(spark, texts), F.col("doc_id") < 4).orderBy("id").collect()]
    n = Counter(t for text in texts[:4] for t in tokens(text))
    data, at = np.frombuffer(b"abc", np.uint8), np.array([0, 1, 2, 3, 3])
    grams, starts = spelled(data, at)
    costs = Trie(grams, np.repeat([n["a"], n["b"], n["c"], n[""]], np.diff(starts))).costs(grams)
    spelling = 10.0 ** log10_of(np.add.reduceat(costs, starts[:-1]))
    chance = {w: (n[w] + 4 * s) / (n.total() + 4) for w, s in zip(["a", "b", "c", ""], spelling)}
    assert np.allclose(got, by_hand_in_context(texts, lambda i: i < 4, chance), atol=1e-4)


def test_probabilities_after_any_context_sum_to_one():
    words = [b"banana", b"band", b"", b"an", "é".encode(), b"bananas"]
    data, at = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    grams, starts = spelled(data, at)
    trie = Trie(grams, np.repeat([5, 3, 9, 2, 1, 0], np.diff(starts)))
    for context in {int(g) >> SYMBOL_BITS for g in grams}:
        every = (context << SYMBOL_BITS) + np.arange(1, SYMBOLS + 1)
        assert isclose((10.0 ** log10_of(trie.costs(every))).sum(), 1, abs_tol=2e-3)
    unseen = np.array([(300 << SYMBOL_BITS * ORDER) + 5])
    assert isclose(log10_of(trie.costs(unseen))[0], -log10(SYMBOLS), abs_tol=1e-3)


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (1000, 50), (5000, 10 ** 12)])
def test_increasing_sequences(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top, n))
    kept = Increasing(values)
    assert kept[np.arange(n)].tolist() == values.tolist()
    asked = np.r_[values, values + 1]
    place = kept.find(asked, np.zeros(2 * n, int), np.full(2 * n, n))
    assert ((place >= 0) == np.isin(asked, values)).all()
    assert (values[place[place >= 0]] == asked[place >= 0]).all()


def test_batches_ask_for_a_share_of_their_ngrams_at_a_time():
    words = [f"w{i}" for i in range(300)]
    codes = np.random.default_rng(1).integers(0, 300, 20_000).astype(np.uint32)
    texts = pa.RecordBatch.from_pydict({"id": [1], "train": [True], "codes": pa.array([codes])})
    batch = pa.RecordBatch.from_pydict({"batch": [7], "texts": [_stored(texts)], "words": [_stored(
        pa.RecordBatch.from_pydict({"word": [*words, ""], "n": [1] * 301}))]})
    asked = [pa.Table.from_batches(_ask_grams(5, turn)(iter([batch]))) for turn in range(TURNS)]
    hashes = [_hashes(table)[0] for table in asked]
    tokens = ["<start>", *codes.tolist(), ""]
    distinct = {tuple(tokens[i:i + n]) for n in (2, 3) for i in range(len(tokens) - n + 1)}
    assert len(set(np.concatenate(hashes).tolist())) == sum(map(len, hashes)) == len(distinct)
    assert max(table.nbytes for table in asked) < 0.4 * sum(table.nbytes for table in asked)
