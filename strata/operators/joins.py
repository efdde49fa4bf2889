"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import plan_size_bytes

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when Catalyst estimates it below ``max_bytes``.

    Above the bound the frame is returned unchanged, so the planner falls back to a
    shuffle (sort-merge) join instead of shipping a growing table to every executor.
    """
    size = plan_size_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
