import hashlib

import numpy as np
import pyarrow as pa
import pytest

from samples import documents, odd_texts, prose
from strata.llm import bwt_dedup
from strata.llm.bwt_dedup import GRAM_BYTES, _merge_pieces, equal_windows, remove_repeated_bytes, repeated_strings
from strata.llm.bwt_merge import merge, transform
from strata.tables import read_table


def by_hand(rows, window=50):
    """The definition, string by string: (bytes, removed, runs, kept bytes) of each (id, text)."""
    first, data = {}, {i: (text or "").encode() for i, text in rows}
    for i, text in data.items():
        for p in range(len(text) - window + 1):
            key = text[p:p + window]
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - window + 1):
            if first[text[p:p + window]] < i:
                gone[p:p + window] = True
        out[i] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()),
                  bytes(b for b, g in zip(text, gone) if not g))
    return out


def ended(*strings: bytes) -> np.ndarray:
    return np.concatenate([np.r_[np.frombuffer(s, np.uint8), np.uint8(0)] for s in strings])


def test_a_transform_sorts_all_suffixes():
    text = ended(b"banana", b"", b"ananas")
    found = transform(text)
    ends = np.flatnonzero(text == 0)
    strings = [bytes(text[p:ends[ends >= p][0]]) for p in found.suffixes]
    assert strings == sorted(strings)
    assert found.before.tolist() == text[found.suffixes - 1].tolist()


def test_merging_finds_exactly_the_repeated_prefixes():
    shards = [ended(b"banana", b"ananas"), ended(b"bandana"), ended(b"an", b"nan", b"banana")]
    text = np.concatenate(shards)
    for depth in (1, 2, 3, 6, 9):
        groups = {}
        for p in range(len(text) - depth + 1):
            if (text[p:p + depth] > 0).all():
                groups.setdefault(bytes(text[p:p + depth]), set()).add(p)
        suffixes, block = merge([transform(s) for s in shards], depth)
        got = [set(suffixes[block == b].tolist()) for b in np.unique(block)]
        assert got == [groups[g] for g in sorted(groups) if len(groups[g]) > 1]


def test_equal_windows_get_their_least_owner():
    shards = [ended(b"abcdef"), ended(b"xbcdey", b"cdef")]
    owner = np.r_[np.full(7, 5), np.full(7, 3), np.full(5, 9)]
    least = equal_windows(shards, owner, 4)
    assert least[:3].tolist() == [5, 3, 5] and least[7:10].tolist() == [3, 3, 3] and least[14] == 5


def test_odd_texts_match_the_definition(spark):
    texts = odd_texts()
    got = {r.id: (r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept))
           for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    assert got == by_hand(enumerate(texts))


def test_a_gram_with_many_pieces_is_not_held_in_one_task():
    n, taken = 1000, []

    def batches():
        for k in range(3 * GRAM_BYTES // (60 * n)):
            taken.append(k)
            ids = np.arange(k * n, (k + 1) * n)
            yield pa.record_batch({"anchor": np.full(n, 7), "code": ids, "gram_at": np.full(n, 20, np.int32),
                                   "piece": pa.array([b"%020d" % i + b"f" * 40 for i in ids]), "first": ids, "last": ids})

    next(_merge_pieces(50)(batches()))
    assert len(taken) * n * 60 < 2 * GRAM_BYTES


def test_a_common_footer_after_differing_texts_matches_the_definition(spark):
    footer = " All rights reserved by the makers of this page, 2020"
    texts = [prose(i % 250, 12) + f" {i % 7}" + footer[i % 3:] for i in range(600)]
    got = {r.id: (r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept))
           for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    assert got == by_hand(enumerate(texts))


@pytest.mark.parametrize("gram_bytes, counted", [(GRAM_BYTES, False), (200, True)])
def test_only_pieces_of_very_large_grams_are_counted_by_windows(spark, monkeypatch, gram_bytes, counted):
    seen, count = [], bwt_dedup._count_windows
    monkeypatch.setattr(bwt_dedup, "GRAM_BYTES", gram_bytes)
    monkeypatch.setattr(bwt_dedup, "_count_windows", lambda pieces, window: (
        seen.append(pieces.count()), count(pieces, window))[1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that grams span tasks
    texts = [prose(i % 250, 12) + f" {i % 7} All rights reserved by the makers of this page" for i in range(600)]
    try:
        got = {r.id: (r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept))
               for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == by_hand(enumerate(texts)) and (sum(seen) > 0) == counted


def test_stored_documents_match_the_definition(spark, folder):
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    want = {i: (n, gone, runs, hashlib.sha256(kept).hexdigest()) for i, (n, gone, runs, kept) in by_hand(rows).items()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in repeated_strings(spark, folder).collect()}
    assert got == want


def test_null_ids_repeated_rows_text_output_and_empty_tables(spark):
    base = odd_texts()[0]
    docs = documents(spark, [base, base], extra=[(None, base, None, None, None), (1, base, None, None, None)])
    got = sorted((r.id is None, r.id or 0, r.kept) for r in remove_repeated_bytes(docs, as_text=True).collect())
    assert got == [(False, 0, base), (False, 1, ""), (False, 1, ""), (True, 0, base)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_bytes(docs, window=20)
