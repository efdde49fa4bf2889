"""Token alignment against a plain version that encodes every whole text."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import token_alignment
from strata.llm.merge_tree import byte_letters
from strata.llm.perfect_hash import PerfectHash
from strata.llm.token_alignment import align_tokens


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(texts: list[str | None], files) -> list[tuple]:
    """Each text's groups, token and link counts, from whole texts and byte offsets."""
    a, b, letters = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_letters()
    a.encode_special_tokens = True

    def piece_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece[:3] == "<0x" else piece.replace("▁", " ").encode()

    results, holders = [], Counter()
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        first = a.encode(" " + (text or ""), add_special_tokens=False)
        second = b.encode(text or "")
        b_bytes = [piece_bytes(b.id_to_piece(i)) for i in second]
        if text and b"".join(b_bytes) == whole:
            ends_a = np.cumsum([len([letters[c] for c in t]) for t in first.tokens])
            ends_b = np.cumsum([len(p) for p in b_bytes])
            common = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
            groups = [([], []) for _ in common]
            for side, ids, ends in (0, first.ids, ends_a), (1, second, ends_b):
                for i, group in zip(ids, np.searchsorted(common, ends)):
                    groups[group][side].append(i)
        links = Counter((i, j) for g, h in groups for i in g for j in h)
        holders.update(links.keys())
        results.append((groups, links))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    return [(";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups),
             sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), sum(links.values()),
             sum(n for p, n in links.items() if holders[p] == most[p[0]]), sum(n * holders[p] for p, n in links.items()))
            for groups, links in results]


def test_perfect_hash_is_minimal():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 60, n))
        assert np.array_equal(np.sort(PerfectHash(keys)(keys)), np.arange(len(keys)))


# Made-up texts with odd white space, scripts, special strings and repeats.
TEXTS = [None, "", " ", "  two  spaces ", "a\nb\n\n c;\r\nd}\r e", "the cat sat", "the cat sat", "The cat<|endoftext|> <s> </s>",
         "mark ▁ inside", "naïve Ελληνικά русский 漢字かな 😀👩\u200d👩", "\t tab \x00 nul\u3000wide", "=" * 700 + " " * 900, "\n"]


@pytest.mark.parametrize("table", [4_000_000, 700])
def test_matches_whole_text_alignment(spark, files, monkeypatch, table):
    monkeypatch.setattr(token_alignment, "LOOKUP_PAIRS", table)
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(" \n\t\r'satTheé1!<>▁漢\u00a0\u2028", k=rng.randrange(40)))
                     for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    rows = {r["id"]: tuple(r[c] for c in ("groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
            for r in align_tokens(docs.repartition(5), *files).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_alignment(texts, files)


def test_empty_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert align_tokens(docs.limit(0), *files).count() == 0
    assert [r["count_sum"] for r in align_tokens(docs, *files).collect()] == [6, 6, 6]


def test_documents_match(spark, folder, files):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r["id"]: tuple(r)[1:] for r in align_tokens(spark.createDataFrame(rows), *files).collect()}
    assert [found[r["doc_id"]] for r in rows] == plain_alignment([r["text"] for r in rows], files)
