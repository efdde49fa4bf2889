"""Seeded draws derived from the row itself.

A draw is the first 13 hex digits of ``md5("seed:stream:key")``, plus 0.5, over
2^52: a uniform number in (0, 1) that does not depend on partitioning or task retries,
and that any SQL engine with md5 can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def uniform_draw(seed: Column, stream: Column, key: Column) -> Column:
    """Uniform draw in (0, 1) for ``seed:stream:key``."""
    text = F.concat_ws(":", seed.cast("string"), stream.cast("string"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def draw_index(seed: Column, stream: Column, key: Column, n: Column | int) -> Column:
    """Integer draw in ``[0, n)``."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.floor(uniform_draw(seed, stream, key) * n_col).cast("long")


def hash_order(seed: Column, stream: Column, key: Column) -> Column:
    """A 52-bit integer usable as a seeded shuffle order (ties broken by the key)."""
    text = F.concat_ws(":", seed.cast("string"), stream.cast("string"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
