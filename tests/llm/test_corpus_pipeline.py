from pyspark.sql import functions as F

import corpus_pipeline
from samples import documents, odd_texts
from strata.session import materialize
from strata.tables import read_table


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    sf = folder.replace("sf0.001", "sf0.01")
    docs = read_table(spark, sf, "documents")
    columns, counts = docs.schema.simpleString(), [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf), name)
        assert docs.schema.simpleString() == columns
        counts.append(docs.count())
    raw, fit, single, cut, clean = counts
    assert raw > fit > single == cut > clean > 0.6 * raw
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf)
    assert packed.select("doc_id").distinct().count() == clean


def test_odd_rows_and_clashing_columns_pass_all_stages_after_training(spark, folder):
    texts = odd_texts()
    docs = documents(spark, texts, extra=[(None, texts[0], "xx", "made up", 5), (0, texts[0], "xx", "made up", 5)])
    docs = docs.select("*", *(F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(c)
                              for c in ("id", "kept", "removed", "n_bytes", "carried_0", "other_3", "class_id", "matches")))
    columns = docs.schema.simpleString()
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.schema.simpleString() == columns
        rows = docs.collect()
        assert all(r.id == f"id of {'none' if r.doc_id is None else r.doc_id}" for r in rows)
        ids = [r.doc_id for r in rows]
        assert ids.count(0) == 2 and ids.count(None) == 1 and 4 not in ids  # 4 is a copy of 0
        assert [r.text for r in rows if r.doc_id == 1] == [None] and 2 not in ids  # both have no words
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == set(ids)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0
