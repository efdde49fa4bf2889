import hashlib
import re

import pytest

from samples import documents, odd_texts
from strata.llm.cover_dedup import COVER, PERIOD, remove_repeated_words, repeated_passages
from strata.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window=50):
    """The definition, window by window: (words, removed, kept text) of each (id, text)."""
    first, split = {}, {}
    for i, text in rows:
        split[i] = WORD.findall(text or "")
        for p in range(len(split[i]) - window + 1):
            key = tuple(split[i][p:p + window])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, words in split.items():
        gone = set()
        for p in range(len(words) - window + 1):
            if first[tuple(words[p:p + window])] < i:
                gone.update(range(p, p + window))
        out[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    return out


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_odd_texts_match_the_definition(spark):
    texts = odd_texts()
    got = {r.id: (r.n_words, sum(s.length for s in r.removed), r.kept_text)
           for r in remove_repeated_words(documents(spark, texts)).collect()}
    assert got == by_hand(enumerate(texts))


def test_stored_documents_match_the_definition(spark, folder):
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in by_hand(rows).items()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, folder).collect()}
    assert got == want
    assert sum(gone for _, gone, _ in want.values()) > 0


def test_null_ids_repeated_rows_and_empty_tables(spark):
    base = odd_texts()[0]
    docs = documents(spark, [base, base], extra=[(None, base, None, None, None), (1, base, None, None, None)])
    got = sorted((r.id is None, r.id or 0, len(r.kept_text)) for r in remove_repeated_words(docs).collect())
    assert got == [(False, 0, len(base)), (False, 1, 0), (False, 1, 0), (True, 0, len(base))]
    assert remove_repeated_words(docs.limit(0)).count() == 0


def test_short_windows_are_refused(spark):
    with pytest.raises(ValueError):
        remove_repeated_words(documents(spark, ["a"]), window=10)
