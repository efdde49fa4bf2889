"""Per-series window operators. A series is one key, ordered by time, and every
frame counts rows, not calendar steps.

All functions return Column expressions over one ``WindowSpec`` so that several of
them share a single exchange and sort when used in one ``select``/``withColumns``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: Sequence[str] | str) -> WindowSpec:
    """``Window.partitionBy(keys).orderBy(order)``."""
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rolling_mean(x: Column | str, n: int, w: WindowSpec) -> Column:
    """Trailing mean of ``n`` rows; NULL unless all ``n`` values are present.

    A frame whose values are all equal returns that value itself, so a flat series
    never shows a last-bit difference between two window lengths.
    """
    x = _col(x)
    frame = w.rowsBetween(1 - n, 0)
    lo, hi = F.min(x).over(frame), F.max(x).over(frame)
    return F.when(F.count(x).over(frame) == n,
                  F.when(lo == hi, lo).otherwise(F.avg(x).over(frame)))


def forward_fill(x: Column | str, w: WindowSpec) -> Column:
    """Last non-null value up to the current row (leading NULLs stay NULL)."""
    return F.last(_col(x), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def pct_change(x: Column | str, periods: int, w: WindowSpec, fill: bool = True) -> Column:
    """``x / x[-periods] - 1``; NULL on a missing operand or a zero divisor.

    With ``fill`` gaps are carried forward first (the long-standing pandas default);
    ``fill=False`` compares raw values.
    """
    f = forward_fill(x, w) if fill else _col(x)
    return F.try_divide(f, F.lag(f, periods).over(w)) - F.lit(1.0)


def series_diff(x: Column | str, w: WindowSpec, periods: int = 1) -> Column:
    """``x - x[-periods]`` with no filling."""
    x = _col(x)
    return x - F.lag(x, periods).over(w)


def rose_above(flag: Column | str, w: WindowSpec) -> Column:
    """True where ``flag`` holds now but not on the previous row (false on row one)."""
    flag = _col(flag)
    return flag & ~F.coalesce(F.lag(flag).over(w), F.lit(True))


def central_gradient(x: Column | str, w: WindowSpec, scale: float = 1.0) -> Column:
    """NumPy-style gradient with unit spacing: central inside, one-sided at the ends.

    Ends are found by row position, not by NULL neighbours; a one-row series gives NULL.
    """
    x = _col(x)
    rn = F.row_number().over(w)
    n = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev, nxt = F.lag(x).over(w), F.lead(x).over(w)
    grad = (F.when(n == 1, F.lit(None).cast("double"))
            .when(rn == 1, nxt - x)
            .when(rn == n, x - prev)
            .otherwise((nxt - prev) / F.lit(2.0)))
    return grad if scale == 1.0 else grad * F.lit(scale)


def running_sum(x: Column | str, w: WindowSpec) -> Column:
    """Sum of ``x`` from the first row up to and including the current one."""
    return F.sum(_col(x)).over(w.rowsBetween(Window.unboundedPreceding, 0))


def strict_flag(predicate: Column) -> Column:
    """A comparison chain where NULL counts as false; never NULL."""
    return F.coalesce(predicate, F.lit(False))
