"""Byte-pair encoding against the tokenizer library and a plain merge loop."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.merge_tree import Merges, PairEncoder, decode_ids, encode_texts, merge_long, merge_rows, round_trips

# Made-up texts with odd white space, scripts, specials and long runs.
ODD_TEXTS = [
    "", " ", "a", "  a\n b  ", "don't we'll 'S", "x<|endoftext|> y<|endoftext|><|endoftext|>", "<|endoftext", "tab\t x\r\n\r\ny",
    "a\u00a0 b\u3000c \u200b d\u2028e\x1c f\x85g", "naïve Ελληνικά русский 漢字かな 😀👩\u200d👩\u200d👧 \u0301", "\x00 a\x00b", "1234567 ½ ²³ ٣٤ Ⅷ",
    "!!!??? ...\n\n\n   end", "ab" * 3000, "=" * 5000 + " x", " " * 20000 + "z", "\n" * 3001,
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_merges_like_a_scan_for_the_lowest_rank():
    rng = random.Random(5)
    for _ in range(400):
        merges, new = {}, 4
        for _ in range(rng.randrange(12)):
            if merges.setdefault((rng.randrange(new), rng.randrange(new)), new) == new:
                new += 1
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        starts = [[rng.randrange(4) for _ in range(rng.randrange(2, 40))] for _ in range(5)]
        rows = merge_rows(np.array([s + [-1] * (40 - len(s)) for s in starts]), Merges(merges))
        for start, row in zip(starts, rows):
            ids = list(start)
            while pairs := [(ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]:
                _, i = min(pairs)
                ids[i:i + 2] = [merges[ids[i], ids[i + 1]]]
            assert [i for i in row if i >= 0] == merge_long(start, Merges(merges)) == ids


def test_encodes_and_decodes_like_the_library(path):
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = PairEncoder(f.read())
    rng = random.Random(7)
    alphabet = " \n\t\r'saté1٣!<|>\u00a0\u200b\u3000▁漢😀\x1c\x85"
    mixed = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)]
    texts = ODD_TEXTS + mixed
    for text, encoded in zip(texts * 2, encoder.encode(texts[::-1])[::-1] + encoder.encode(texts)):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoded, "<u4").tolist() == ids, repr(text[:80])
        assert encoder.decode(encoded) == library.decode(ids, skip_special_tokens=False)
    cut = library.encode("漢", add_special_tokens=False).ids[:1]  # half a character
    assert encoder.decode(np.array(cut, "<u4").tobytes()) == library.decode(cut)


def test_odd_rows(spark, path):
    rows = [(1, None, 9), (None, "a b", 9), (2, "a b", 9), (2, "a b", 9), (3, " " * 300_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    out = decode_ids(encode_texts(docs, path), path).collect()
    assert sorted((r["id"] or 0, r["text"]) for r in out) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert encode_texts(docs.limit(0), path).count() == 0


def test_documents_match_the_library(spark, folder, path):
    import hashlib
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = round_trips(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
