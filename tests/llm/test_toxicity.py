import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F
from samples import documents, odd_texts, prose
from strata.llm.recurrent import STRIDE, WINDOW, gradient, read_words, start_weights, text_logits, windows
from strata.llm.spans import flat_text
from strata.llm.toxicity import toxicity, toxicity_scores, train_toxicity
from strata.tables import read_table


def test_gradient_matches_differences():
    texts = flat_text(pa.array(["you odd thing of the " * 20, "a b c dé", "", prose(1, 60)]))
    words = read_words(*texts)
    text, begin = windows(words.first)
    known = words.hashes[::2]
    w = {k: v.astype(np.float64) for k, v in start_weights(known, np.zeros(len(known)), 1).items()}
    labels = np.array([1.0, 0, 0, 1])[text]
    _, g = gradient(w, known, words, text, begin, labels)
    for k in w:
        i = np.unravel_index(np.argmax(np.abs(g[k])), g[k].shape)
        sides = []
        for step in (0.01, -0.02):
            w[k][i] += step
            sides.append(gradient(w, known, words, text, begin, labels)[0])
        w[k][i] += 0.01
        assert np.isclose(g[k][i], (sides[0] - sides[1]) / 0.02, rtol=0.01, atol=1e-7), k


def test_windows_overlap_and_cover_every_word():
    text, begin = windows(np.array([0, 0, 1, 1 + WINDOW, 2 + 2 * WINDOW, 500]))
    assert text.tolist()[:3] == [0, 1, 2] and STRIDE < WINDOW
    for t, end in enumerate([0, 1, 1 + WINDOW, 2 + 2 * WINDOW, 500]):
        own = begin[text == t]
        assert own[-1] + WINDOW >= end and (np.diff(own) == STRIDE).all()


def test_a_text_scores_alike_alone_and_in_company():
    texts = [t or "" for t in odd_texts()]
    known = read_words(*flat_text(pa.array(texts))).hashes[::3]
    w = start_weights(known, np.ones(len(known)), 5)
    together = text_logits(w, known, *flat_text(pa.array(texts)))
    alone = [text_logits(w, known, *flat_text(pa.array([t])))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-4)


def test_held_out_accuracy(spark, folder):
    sf = folder.replace("sf0.001", "sf0.1")
    rows = (toxicity_scores(spark, sf).where("held_out").join(read_table(spark, sf, "labels"), "doc_id")
            .select("score", "predicted", "toxic").toPandas())
    toxic = rows.toxic == 1
    assert rows.predicted[toxic].mean() > 0.95 and rows.predicted[~toxic].mean() < 0.02


def test_odd_rows_and_labels(spark):
    docs = documents(spark, odd_texts(), extra=[(None, "x", None, None, None)])
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    for given in (labels, labels.limit(0), labels.withColumn("toxic", F.col("doc_id") % 2)):
        model = train_toxicity(docs, given, steps=5)
        scores = [r[0] for r in docs.select(toxicity(spark, model, F.col("text"))).collect()]
        assert len(scores) == len(odd_texts()) + 1 and all(0 <= s <= 1 for s in scores)
