import hashlib
import re

from samples import documents, odd_texts, prose
from strata.llm.phrase_index import benchmark_leaks, find_phrases
from strata.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(SMALL))


def by_hand(rows, items, size=10):
    phrases = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            phrases.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    lengths = {len(p) for p in phrases}
    out = {}
    for i, text in rows:
        w, hit, found = split(text), set(), set()
        for n in lengths:
            for p in range(len(w) - n + 1):
                if tuple(w[p:p + n]) in phrases:
                    hit.update(range(p, p + n))
                    found |= phrases[tuple(w[p:p + n])]
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def test_stored_tables_match_the_definition(spark, folder):
    for sf in (folder, folder.replace("sf0.001", "sf0.01")):
        rows = [(r.doc_id, r.text) for r in read_table(spark, sf, "documents").collect()]
        items = [(r.item_id, r.text) for r in read_table(spark, sf, "benchmark").collect()]
        got = {r.doc_id: tuple(r)[1:6] for r in benchmark_leaks(spark, sf).collect()}
        assert got == by_hand(rows, items)
        assert any(r[4] for r in got.values())


def test_odd_texts_and_items(spark):
    words = prose(1, 300).split()
    items = [(1, " ".join(words[20:45])), (2, "HA, ha! ha"), (3, None), (4, " .. "), (None, "ha ha"),
             (5, "Naïve CAFÉ ünï"), (6, " ".join(words[20:45])), (11, "日本語"), (1, "x" * 400)]
    texts = [*odd_texts(), "naïve cafÉ ünï", "Naïve cafÉ ünï...", "-".join(words[20:30]).upper(), words[30]]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: (r.n_words, {(m.item, m.start, m.length) for m in r.matches})
           for r in find_phrases(documents(spark, texts), table).collect()}
    want = by_hand(enumerate(texts), [i for i in items if i[0] is not None])
    for i, (n, found) in got.items():
        hit = {p for _, start, length in found for p in range(start, start + length)}
        assert (n, len(hit), len({item for item, _, _ in found})) == want[i][:3]
    assert find_phrases(documents(spark, texts), table.limit(0)).where("size(matches) > 0").count() == 0
    assert find_phrases(documents(spark, texts).limit(0), table).count() == 0


def test_proximity_finds_reordered_words(spark):
    table = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    texts = ["x alpha gamma beta delta y", "x alpha beta gamma delta", "alpha beta gamma", "delta " + "x " * 9 + "alpha beta gamma"]
    found = find_phrases(documents(spark, texts), table, slack=2).collect()
    assert {r.id: {m.exact for m in r.matches} for r in found} == {0: {False}, 1: {True}, 2: set(), 3: set()}
