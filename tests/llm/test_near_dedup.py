from collections import Counter
from math import log

import numpy as np
import pyarrow as pa

from samples import documents, odd_texts, prose
from strata.llm import near_dedup
from strata.llm.components import connected_components
from strata.llm.near_dedup import group_near_copies, near_copy_classes
from strata.llm.spans import flat_text
from strata.llm.weighted_minhash import (FREQUENCY_ROWS, may_be_alike, outlines, read_shingles, similarities,
                                         weighted_samples)
from strata.tables import read_table


def shingles(text):
    w = (text or "").encode().split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def by_hand(texts, least=0.8):
    """Compare all pairs; classes are joined links."""
    bags = {i: shingles(t) for i, t in texts.items()}
    distinct = {t or "": i for i, t in texts.items()}
    seen = Counter(s for i in distinct.values() for s in bags[i])
    idf = {s: 1 + log((len(distinct) + 1) / (n + 1)) for s, n in seen.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where = {}
    for i in sorted(texts):
        for s in bags[i] or [None]:
            where.setdefault(s, []).append(i)
    for i, j in {(i, j) for ids in where.values() for i in ids for j in ids if i < j}:
        a, b = bags[i], bags[j]
        low, high = (sum(pick(a[s], b[s]) * idf[s] for s in a | b) for pick in (min, max))
        if (texts[i] or "") == (texts[j] or "") or high and max(low / high, len(a.keys() & b.keys()) / len(a.keys() | b.keys())) >= least:
            root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in texts}


def test_stored_documents_match_all_pairs(spark, folder):
    for sf in (folder, folder.replace("sf0.001", "sf0.01")):
        texts = {r.doc_id: r.text for r in read_table(spark, sf, "documents").collect()}
        got = {r.doc_id: r.class_id for r in near_copy_classes(spark, sf).collect()}
        want = by_hand(texts)
        differ = [i for i in texts if got[i] != want[i]]
        assert len(differ) <= 0.002 * len(texts)  # similarities next to the limit, and chance
        assert len(set(want.values())) < len(texts)


def test_a_chain_and_a_star_of_edits_are_one_class(spark):
    base = prose(1, 400).split()
    star = [" ".join([*base[:5 * i], "edited", *base[5 * i + 1:]]) for i in range(70)]
    chain, words = [], prose(2, 400).split()
    for i in range(12):
        words = [*words[:30 * i], f"changed{i}", *words[30 * i + 1:]]
        chain.append(" ".join(words))
    texts = [*chain, *star, prose(3, 100), None, "", " "]
    got = {r.id: r.class_id for r in group_near_copies(documents(spark, texts)).collect()}
    assert {got[i] for i in range(12)} == {0} and {got[i] for i in range(12, 82)} == {12}
    assert got[82] == 82 and got[83] == got[84] == 83 and got[85] == 85


def test_edits_of_a_text_that_fill_a_third_of_the_rows_are_one_class(spark):
    base, edits = prose(7, 404).split(), []
    for i in range(100):
        words = list(base)
        words[10 + i % 30:400:50] = [f"new{i}x{k}" for k in range(8)]  # 40 of 400 shingles change
        edits.append(" ".join(words))
    texts = [" ".join(base), *edits, *(prose(1000 + i, 60) for i in range(200))]
    got = {r.id: r.class_id for r in group_near_copies(documents(spark, texts)).collect()}
    assert {got[i] for i in range(101)} == {0} and all(got[i] == i for i in range(101, 301))


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(), extra=[(None, "a", None, None, None), (0, odd_texts()[0], None, None, None)])
    got = [(r.id, r.class_id) for r in group_near_copies(docs).collect()]
    assert len(got) == len(odd_texts()) + 2 and (None, None) in got and got.count((0, 0)) == 2
    assert group_near_copies(docs.limit(0)).count() == 0


def test_samples_agree_as_often_as_texts_are_alike():
    base = prose(5, 800).split()
    texts = [" ".join(base[:800 - cut]) for cut in (0, 100, 300, 500)]
    found = read_shingles(*flat_text(pa.array(texts)))
    idf = np.random.default_rng(1).uniform(1, 9, FREQUENCY_ROWS).astype(np.float32)
    samples = weighted_samples(found, idf, 4, samples=4000)
    one = read_shingles(*flat_text(pa.array([texts[0]] * 3)))
    alike = similarities(one, read_shingles(*flat_text(pa.array(texts[1:]))), idf, 3)
    assert np.allclose((samples[1:] == samples[0]).mean(axis=1), alike, atol=0.04)


def test_outlines_keep_pairs_that_are_alike_and_drop_unlike_ones():
    base, texts = prose(9, 150).split(), []
    for i in range(120):  # made-up edits of one text, many of them just less alike than the limit
        words = list(base)
        for k in range(1 + i % 5):
            words[(37 * i + 29 * k) % 150] = f"new{i}x{k}"
        texts.append(" ".join(words))
    found = read_shingles(*flat_text(pa.array(texts)))
    idf = np.random.default_rng(1).uniform(1, 9, FREQUENCY_ROWS).astype(np.float32)
    bits, amounts = outlines(found, idf, 120)
    bits = bits.view(np.uint64)
    u, v = np.triu_indices(120, 1)
    side = lambda rows: read_shingles(*flat_text(pa.array([texts[i] for i in rows])))
    likeness = similarities(side(u), side(v), idf, len(u), plain=True)
    kept = may_be_alike(bits[u], bits[v], amounts[u] + amounts[v], 0.8)
    assert (likeness >= 0.8).any() and kept[likeness >= 0.8].all()
    assert (likeness < 0.65).any() and kept[likeness < 0.65].mean() < 0.01


def test_pairs_of_a_cut_bucket_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL_TEXTS", 4)
    monkeypatch.setattr(near_dedup, "DIFFERENT_BITS", -1)  # no pair is linked through a central text
    base = prose(8, 300).split()
    texts = [" ".join([*base[:9 * i], "edited", *base[9 * i + 1:]]) for i in range(30)]
    got = {r.id: r.class_id for r in group_near_copies(documents(spark, [*texts, prose(3, 300)])).collect()}
    assert got == {i: 0 for i in range(30)} | {30: 30}


def test_components_of_a_long_path_and_a_star(spark):
    rows = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 900), (900, 5)] + [(500, 501 + i) for i in range(50)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(rows, "u long, v long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {5: 5, 900: 5} | {i: 500 for i in range(500, 551)}
