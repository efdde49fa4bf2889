"""A next-character baseline for language models over encoded corpora.

The odds of a character after another are smoothed counts of the training ids. Only the table of
distinct pairs, at most the square of the alphabet, is kept; every loss is a sum over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_counts(rows: DataFrame) -> DataFrame:
    """``(split, a, b, n)``: how often id ``b`` follows ``a`` within a row's ``ids``."""
    following = F.arrays_zip(F.slice("ids", 1, F.size("ids") - 1).alias("a"), F.slice("ids", 2, F.size("ids")).alias("b"))
    pairs = rows.where(F.size("ids") > 1).select("split", F.explode(following).alias("pair"))
    return pairs.groupBy("split", "pair.a", "pair.b").agg(F.count("*").alias("n"))


def next_odds(counts: DataFrame) -> DataFrame:
    """``(a, b, n, total)`` of the training pairs; ``total`` pairs start with ``a``."""
    train = counts.where("split = 'train'")
    totals = train.groupBy("a").agg(F.sum("n").alias("total"))
    return train.join(totals, "a").select("a", "b", "n", "total")


def probability(n: Column, total: Column, symbols: int) -> Column:
    """Odds of a next character seen ``n`` times among ``total``, with one added to every count."""
    return (F.coalesce(n, F.lit(0)) + 1) / (F.coalesce(total, F.lit(0)) + F.lit(symbols))


def bigram_losses(counts: DataFrame, symbols: int) -> DataFrame:
    """Pairs, pairs never seen in training, mean negative log odds and perplexity per split.

    Both splits always have a row; one without pairs has no loss.
    """
    train = next_odds(counts)
    totals = train.select("a", "total").distinct()
    scored = (counts.select("split", "a", "b", F.col("n").alias("times"))
              .join(train.select("a", "b", "n"), ["a", "b"], "left").join(totals, "a", "left"))
    loss = -F.log(probability(F.col("n"), F.col("total"), symbols)) * F.col("times")
    sums = scored.groupBy("split").agg(F.sum("times").alias("pairs"), F.sum(loss).alias("loss"),
                                       F.sum(F.when(F.col("n").isNull(), F.col("times"))).alias("unseen"))
    splits = counts.sparkSession.createDataFrame([("train",), ("val",)], "split string")
    mean = F.col("loss") / F.col("pairs")
    return splits.join(F.broadcast(sums), "split", "left").select(  # two rows at most
        "split", F.coalesce("pairs", F.lit(0)).alias("pairs"), F.coalesce("unseen", F.lit(0)).alias("unseen"),
        mean.alias("loss"), F.exp(mean).alias("perplexity"))
