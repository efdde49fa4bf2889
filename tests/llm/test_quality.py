import re
from collections import Counter

import numpy as np

from samples import documents, odd_texts
from strata.llm.quality import document_quality, judge_quality, measure_texts, posteriors
from strata.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up repeated lines and symbols, to exercise the counts.
MARKED = ["one two\none two\n\n\n one two\none two", "# a | b\n<x> $5 & 100%\n# a | b", "a b a b a b a", "\n\n", "a\r\na\r\na"]


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {p for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for p in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(again))


def test_measures_match_their_definitions(spark, folder):
    texts = odd_texts() + MARKED
    got = {r.id: tuple(r)[1:6] for r in measure_texts(documents(spark, texts)).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}
    stored = {r.doc_id: by_hand(r.text) for r in read_table(spark, folder, "documents").collect()}
    for r in document_quality(spark, folder).collect():
        assert tuple(r)[1:6] == stored[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_posteriors_recover_reliable_rules():
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    right = np.stack([rng.random(20_000) < p for p in (0.95, 0.9, 0.85, 0.6)], axis=1)
    votes = np.where(right, good[:, None], ~good[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.3] = -1
    patterns, code, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    share = posteriors(patterns, counts)[code.ravel()]
    assert ((share >= 0.5) == good).mean() > 0.93
    trusting = posteriors(patterns, counts)[(patterns == [1, -1, -1, -1]).all(axis=1)]
    doubtful = posteriors(patterns, counts)[(patterns == [-1, -1, -1, 1]).all(axis=1)]
    assert trusting > doubtful


def test_verdicts_agree_with_labels(spark, folder):
    sf = folder.replace("sf0.001", "sf0.1")
    rows = (document_quality(spark, sf).join(read_table(spark, sf, "labels"), "doc_id")
            .where("not base_failed").groupBy("quality", "kept").count().collect())
    n = {(r["quality"], r["kept"]): r["count"] for r in rows}
    assert n[1, True] > 0.99 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] > 0.9 * (n[0, False] + n.get((0, True), 0))


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b"], extra=[(0, "a b", None, None, None), (None, None, None, None, None)])
    assert judge_quality(docs).count() == 3
    assert judge_quality(docs.limit(0)).count() == 0
