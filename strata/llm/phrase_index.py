"""Finding benchmark passages in documents through a positional inverted index.

The index holds (term, document, position) postings of training text, but only for the terms a
search needs: each phrase is looked up by its rarest term. Moving a posting back by the term's
offset in the phrase gives the one place where the phrase can start; the words there decide.
Everything is DataFrame expressions, and the documents are never shuffled for a small benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize
from ..tables import read_table
from .repeats import BROADCAST_BYTES, pick

PHRASE_WORDS = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of a-z, 0-9 and all characters beyond ASCII, once A-Z are lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text; only A-Z change case. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)  # lower() is the faster way for pure ASCII
    small = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(small, BETWEEN_WORDS), "")


def phrases_of(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """(item, phrase): every run of ``size`` words; a shorter text is one phrase."""
    own = items.select(F.col(f"`{item_col}`").cast("string").alias("item"), words(F.col(f"`{text_col}`")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (own.where("size(w) > 0 and item is not null")
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("phrase"))
            .distinct())


def postings(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``terms`` joined to their (id, position) postings; positions count from 1."""
    found = texts.select("id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return (found.join(broadcast_if_small(terms, BROADCAST_BYTES), "term")
            .withColumn("position", F.col("position") + 1))


def find_phrases(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, slack: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """Where phrases of ``items`` occur in each document.

    Returns one row per input row: ``id``, ``n_words`` and ``matches``, an array of (item, start,
    length, exact). An exact match is the phrase word for word from word ``start`` (counted from
    1). With ``slack`` above 0 there are also proximity matches: every word of the phrase lies
    within ``slack`` words of the phrase's place, in any order.

    Documents with a null id are searched for nothing and have no matches; repeated rows of one
    document get equal results. Items without an id or without words are ignored. Item ids are
    compared as strings.
    """
    texts = pick(docs, id_col, text_col)
    phrases = materialize(
        phrases_of(items, item_col, item_text_col, size)
        .withColumns({"code": F.xxhash64("phrase"), "length": F.size("phrase")}), "phrases")
    places = phrases.select("item", "code", "length", "phrase", F.posexplode("phrase").alias("offset", "term"))
    terms = materialize(places.select("term").distinct(), "terms")
    counts = materialize(postings(texts, terms).groupBy("term").count(), "frequencies")
    rarest = (places.join(broadcast_if_small(counts, BROADCAST_BYTES), "term", "left")
              .groupBy("item", "code", "length", "phrase")
              .agg(F.min_by(F.struct("term", "offset"), F.struct(F.coalesce("count", F.lit(0)), "offset")).alias("t"))
              .select("item", "code", "length", "phrase", "t.term", "t.offset"))
    if not slack:
        rarest = rarest.drop("phrase")
    rarest = materialize(rarest, "rarest")
    start = F.col("position") - F.col("offset")
    places_found = (postings(texts, rarest).withColumn("start", start).where(F.lit(slack > 0) | (start >= 1))
                    .groupBy("id").agg(F.collect_set(F.struct(
                        "item", "start", "length", "code", *(["phrase"] if slack else []))).alias("candidates")))
    candidates = materialize(places_found, "candidates")

    n, w = F.col("n_words"), F.col("w")

    def exact(c: Column) -> Column:
        inside = (c["start"] >= 1) & (c["start"] + c["length"] - 1 <= n)
        return F.when(inside, F.xxhash64(F.slice(w, F.greatest(c["start"], F.lit(1)), c["length"])) == c["code"]
                      ).otherwise(False)

    def near(c: Column) -> Column:
        first = F.greatest(c["start"] - slack, F.lit(1))
        around = F.slice(w, first, F.greatest(c["start"] + c["length"] + slack - first, F.lit(0)))
        return F.size(F.array_except(c["phrase"], around)) == 0

    matches = F.transform("candidates", lambda c: F.struct(
        c["item"].alias("item"), c["start"].alias("start"), c["length"].alias("length"), exact(c).alias("exact"),
        (near(c) if slack else F.lit(False)).alias("near")))
    kept = F.transform(F.filter(matches, lambda m: m["exact"] | m["near"]), lambda m: m.dropFields("near"))
    return (texts.join(candidates, "id", "left")
            .withColumn("w", words(F.col("text"))).withColumn("n_words", F.size("w"))
            .select("id", F.col("n_words").cast("long"), F.coalesce(kept, F.array()).alias("matches")))


def matched_words(matches: Column) -> Column:
    """How many words of the document lie inside one of the matches."""
    places = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages, and which benchmark items they are from."""
    found = find_phrases(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return (found.withColumns({"n_hit": matched_words(F.col("matches")), "items": items})
            .select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
