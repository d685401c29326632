"""Text columns as flat NumPy buffers inside Arrow batch functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the n + 1 offsets of its rows; null is empty."""
    if not pa.types.is_large_binary(column.type):
        if not pa.types.is_binary(column.type):
            column = column.cast(pa.large_string())
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text, or one longer row.

    This bounds the memory of per-byte arrays whatever the length of the texts.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = flat_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(at, at[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (xor-shift and odd multipliers), in place where possible."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


FACTOR = 0x9FB21C651E98DF25
_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """factor ** 0 .. factor ** (n - 1), modulo 2 ** 64."""
    if factor not in _powers or len(_powers[factor]) < n:
        steps = np.full(max(n, 1 << 20), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps)
    return _powers[factor][:n]


class Windows:
    """Hashes of any stretch of tokens, from running sums of token * FACTOR ** place."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * powers(FACTOR, len(tokens)), out=self.sums[1:])
        self.back = powers(pow(FACTOR, -1, 1 << 64), len(tokens) + 1)

    def of_length(self, length: int) -> np.ndarray:
        """One hash for every stretch of ``length`` tokens."""
        n = max(len(self.sums) - length, 0)
        return self._spread((self.sums[length:] - self.sums[:n]) * self.back[:n])

    def between(self, first: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """Hashes of the stretches from ``first`` up to ``end``."""
        return self._spread((self.sums[end] - self.sums[first]) * self.back[first])

    @staticmethod
    def _spread(values: np.ndarray) -> np.ndarray:
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        return values
