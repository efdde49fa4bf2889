"""Document quality from weak rules that vote or abstain.

No single rule decides. Each reads one measurement of a text and votes good, bad or nothing;
how far each vote can be trusted is estimated from how the rules agree over the whole corpus,
by expectation maximisation over the counts of vote patterns. A document is kept when its
posterior probability of being good is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..tables import read_table
from .repeats import covered, pick
from .spans import SPACES, mix, span_hashes, text_slices, window_starts, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_letters", "n_digits", "n_plain_words", "n_sentence_ends")  # plain: letters, then at most one other character
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


class Rule(NamedTuple):
    """Votes good up to ``good`` and bad from ``bad`` on; in between it abstains.

    ``value`` is an expression over the measures. A rule with no ``good`` never praises.
    """

    value: str
    good: float | None
    bad: float


RULES: Mapping[str, Rule] = {
    "plain_words": Rule("1 - try_divide(n_plain_words, n_words)", 0.15, 0.4),
    "sentences": Rule("try_divide(n_words, n_sentence_ends)", 40, 200),
    "symbols": Rule("try_divide(n_symbols, n_words)", None, 0.3),
    "repeated_words": Rule("try_divide(n_repeat_words, n_words)", None, 0.5),
    "repeated_lines": Rule("try_divide(n_dup_lines, n_lines)", None, 0.5),
    "capitals": Rule("try_divide(n_capitals, n_letters)", None, 0.5),
    "digits": Rule("try_divide(n_digits, word_chars)", None, 0.3),
    "word_length": Rule("abs(try_divide(word_chars, n_words) - 6.5)", None, 6.0),
}


def _per_document(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][at])


def _counts(keys: np.ndarray) -> np.ndarray:
    """How often each entry's value occurs."""
    if not len(keys):
        return np.zeros(0, np.int64)
    _, code, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[code]


def _first_seen(keys: np.ndarray) -> np.ndarray:
    out = np.zeros(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = True
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.uint64(0x9E3779B97F4A7C15)
    capital, small = (np.isin(np.arange(256), np.arange(a, a + 26)) for a in (65, 97))
    letter = capital | small | (np.arange(256) > 127) | np.isin(np.arange(256), list(b"'-"))
    digit, ends = np.isin(np.arange(256), np.arange(48, 58)), np.isin(np.arange(256), list(b".!?"))
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            own = np.arange(1, last - first + 1, dtype=np.uint64) * salt  # keeps documents apart in one hash
            starts, stops, at = word_spans(data, offsets)
            words = span_hashes(data, starts, stops)
            begin = np.flatnonzero(window_starts(at, REPEAT_WINDOW))
            doc = np.searchsorted(at, begin, side="right") - 1
            again = begin[_counts(mix(span_hashes(words, begin, begin + REPEAT_WINDOW) + own[doc])) > 1]

            cuts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
            cuts = cuts[cuts < len(data)]
            after = np.r_[cuts[1:], len(data)].astype(np.int64)
            full = np.searchsorted(starts, after) > np.searchsorted(starts, cuts)  # lines with a word
            cuts, after = cuts[full], after[full]
            doc = np.searchsorted(offsets, cuts, side="right") - 1
            lines = mix(span_hashes(data, cuts, after - (data[after - 1] == 10)) + own[doc])
            line_at = np.searchsorted(cuts, offsets)

            n_lines = np.diff(line_at)
            marks = np.r_[0, np.cumsum(~letter[data])]
            columns = {
                "n_words": np.diff(at),
                "word_chars": _per_document(((data & 0xC0) != 0x80) & ~SPACES[data], offsets),
                "n_symbols": _per_document(SYMBOLS[data], offsets),
                "n_dup_lines": n_lines - _per_document(_first_seen(lines), line_at),
                "n_repeat_words": _per_document(covered(again, again + REPEAT_WINDOW, len(starts)), at),
                "n_lines": n_lines,
                "n_capitals": _per_document(capital[data], offsets),
                "n_letters": _per_document((capital | small)[data], offsets),
                "n_digits": _per_document(digit[data], offsets),
                "n_plain_words": _per_document(marks[np.maximum(stops - 1, starts + 1)] == marks[starts], at),
                "n_sentence_ends": _per_document(ends[data[stops - 1]] if len(stops) else stops, at),
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, last - first), *(pa.array(columns[m].astype(np.int64)) for m in MEASURES)],
                ["id", *MEASURES])


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the counts in ``MEASURES`` for every whole text, one row per input row."""
    ship_package(docs.sparkSession)
    return pick(docs, id_col, text_col).mapInArrow(
        _measure, ", ".join(["id long", *(f"{m} long" for m in MEASURES)]))


def vote(rule: Rule) -> Column:
    """1 for good, 0 for bad, -1 for no vote."""
    value = F.expr(rule.value)
    good = F.lit(False) if rule.good is None else value <= rule.good
    return F.coalesce(F.when(value >= rule.bad, 0).when(good, 1), F.lit(-1)).cast("int")


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """The probability of good for each vote pattern, from how often each pattern occurs.

    Every rule has its own chance of each vote given a good and given a bad document; rules are
    taken as independent given the class. The final odds count only votes: that a rule abstains
    helps to find the classes, but is no reason to reject a document. The start takes every vote to be
    right nine times in ten, which also fixes which of the two classes is the good one.
    """
    if not len(votes):
        return np.zeros(0)
    cast = np.stack([votes == v for v in (0, 1, -1)]).astype(float)  # vote, pattern, rule
    share = 1 / (1 + 9.0 ** (2 * cast[0].sum(axis=1) - cast[1].mean(axis=1) - 1))
    for _ in range(rounds):
        odds, voted_odds = 0.0, 0.0
        for sign, weight in ((1, counts * share), (-1, counts * (1 - share))):
            chance = np.einsum("p,vpr->vr", weight, cast) + 0.1
            logs = np.log(chance / chance.sum(axis=0))
            prior = np.log(weight.sum() + 1)
            odds = odds + sign * (prior + np.einsum("vpr,vr->p", cast, logs))
            voted_odds = voted_odds + sign * (prior + np.einsum("vpr,vr->p", cast[:2], logs[:2]))
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        done = np.abs(new - share).max() < 1e-9
        share = new
        if done:
            break
    return 1 / (1 + np.exp(-np.clip(voted_odds, -500, 500)))


def judge_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES, least: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, votes and the posterior probability ``p_good`` of every document.

    ``good`` is ``p_good >= least``. Only the counts of distinct vote patterns reach the driver,
    at most three to the power of the number of rules. A null or empty text has no words; every
    rule abstains on it and it gets the prior. One row comes out per row in; other columns are
    ignored.
    """
    spark = docs.sparkSession
    names = [f"vote_{name}" for name in rules]
    voted = materialize(measure_texts(docs, id_col, text_col)
                        .withColumns({n: vote(r) for n, r in zip(names, rules.values())}), "votes")
    patterns = voted.groupBy(*names).count().collect()
    votes = np.array([[r[n] for n in names] for r in patterns]).reshape(len(patterns), len(names))
    found = posteriors(votes, np.array([r["count"] for r in patterns], float))
    table = spark.createDataFrame([(*map(int, v), float(p)) for v, p in zip(votes, found)],
                                  ", ".join([*(f"{n} int" for n in names), "p_good double"]))
    return voted.join(F.broadcast(table), names, "left").withColumn("good", F.col("p_good") >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the plain measures, whether they already fail it, and whether it is kept."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words")
                                                 > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good")
