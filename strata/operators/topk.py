"""First k rows per group without gathering a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int,
                      salts: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, with a ``_rank`` column.

    Two levels: each group is first split into ``salts`` hashed slices that keep only
    their own first k rows, so the final window per group sees at most ``k * salts``
    rows even when one group holds a third of the table.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*cols)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*cols)
    return pre.withColumn("_rank", F.row_number().over(w2)).where(F.col("_rank") <= k)
