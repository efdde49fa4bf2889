"""Arrow columns in small parts, so that a worker never holds the results of a whole batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """One list per row; all rows have the same number type."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def parts(column: pa.Array, sizes: np.ndarray, most: int) -> Iterator[pa.Array]:
    """``column`` cut so that the ``sizes`` in a part add up to at most ``most`` (or one value is larger)."""
    ends, first = np.r_[0, np.cumsum(sizes)], 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield column.slice(first, last - first)
        first = last
