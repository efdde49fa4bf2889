import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from samples import documents, odd_texts, prose
from strata.llm.packing import _encoders, pack_documents, packed_documents
from strata.llm.patterns import nonnegative_least_squares, plan_packing
from strata.llm.token_counts import count_tokens, document_token_counts
from strata.tables import read_table

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Every character up to U+024F between letters, digits and white space, and special strings.
SCRIPTS = ["".join(f"a{chr(c)}b 1{chr(c)}{chr(c)} {chr(c)}\n" for c in range(lo, lo + 64)) for lo in range(0, 0x250, 64)]
SPECIAL = ["x<|endoftext|>y <|endoftext|>", "<|startoftext|> it'ś ΑΣ ςΣ İ", "we'll   \t go\n\n  "]


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(spark, folder):
    texts = odd_texts() + SCRIPTS + SPECIAL
    tokenizer = Tokenizer.from_file(WORDS)
    got = {r.id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, texts), WORDS).collect()}
    assert got == {i: (len((t or "").encode()), len(ids(tokenizer, t))) for i, t in enumerate(texts)}
    stored = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    for r in document_token_counts(spark, folder).collect():
        assert r.n_tokens == len(ids(tokenizer, stored[r.doc_id]))
        assert r.over_limit == (r.n_tokens > 2048)
    assert count_tokens(documents(spark, texts).limit(0), WORDS).count() == 0


def test_both_encoders_agree():
    with open(BYTES, encoding="utf-8") as f:
        fast, exact = _encoders(f.read())
    for text in [t or "" for t in odd_texts()] + SCRIPTS + SPECIAL:
        assert fast(text).tolist() == exact(text).tolist()


def check_packing(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(BYTES)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r[0]].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        want, at = [*ids(tokenizer, texts[i]), 0], 0
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.ids_crc32 == zlib.crc32(np.array(want[at:at + r.length], "<u4").tobytes())
            assert r.length == capacity or k == 0
            at += r.length
        assert at == len(want)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_every_piece_has_one_place(spark, folder):
    texts = dict(enumerate(odd_texts() + SPECIAL + [prose(9, 3000), prose(10, 900)]))
    docs = documents(spark, list(texts.values()))
    for capacity in (64, 2048):
        check_packing(pack_documents(docs, BYTES, capacity=capacity).collect(), texts, capacity)
    stored = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    rows = packed_documents(spark, folder).collect()
    assert check_packing(rows, stored, 2048) <= 1.02 * sum(r.length for r in rows) / 2048 + 1
    assert pack_documents(docs.limit(0), BYTES).count() == 0


def test_repeated_rows_and_null_ids_are_packed(spark):
    docs = documents(spark, ["a b c"], extra=[(0, "a b c", None, None, None), (None, "a b c", None, None, None)])
    rows = pack_documents(docs, BYTES).collect()
    assert len(rows) == 3 and len({(r.sequence_id, r.offset) for r in rows}) == 3


@pytest.mark.parametrize("n", [0, 1, 40, 20_000])
def test_plans_use_every_document_and_waste_little(n):
    rng = np.random.default_rng(n)
    lengths = np.where(rng.random(n) < 0.4, rng.integers(1, 200, n), rng.integers(1, 2049, n))
    counts = np.bincount(lengths, minlength=2049)
    slots, sequences = plan_packing(counts)
    used = np.zeros(2049, int)
    for s in slots:
        assert s.rank == used[s.length]
        used[s.length] += s.count
    assert (used == counts).all()
    assert sequences <= 1.01 * lengths.sum() / 2048 + 2


def test_least_squares_keeps_signs():
    x = nonnegative_least_squares(np.array([[1.0, 1, 0], [0, 1, 1], [1, 0, 0]]), np.array([3.0, 5, 1]))
    assert np.allclose(x, [1, 2, 3])
    assert (nonnegative_least_squares(np.eye(2), np.array([-1.0, 2])) == [0, 2]).all()


def test_long_runs_of_blanks_are_packed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    pieces = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).collect()
    assert sum(p["length"] for p in pieces) == len(ids) + 1
