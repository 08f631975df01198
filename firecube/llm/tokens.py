"""Words of whole Arrow batches as numbers, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: int, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of text each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(lengths):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, in order, and the number of words of each text.

    Words are separated by ASCII white space; NULL has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts) if lower else texts)
    found = lists.flatten()
    offsets = np.frombuffer(found.buffers()[1], dtype=np.int64)[found.offset:found.offset + len(found) + 1]
    lengths = np.diff(offsets)
    kept = lengths > 0
    before = np.concatenate([[0], np.cumsum(kept)])
    edges = lists.offsets.to_numpy()
    counts = before[edges[1:] - edges[0]] - before[edges[:-1] - edges[0]]
    lengths, starts = lengths[kept], (offsets[:-1] - offsets[0])[kept]
    if not len(starts):
        return np.empty(0, np.uint64), counts
    data = np.frombuffer(found.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP | np.uint64(1)))
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], starts)
    return mix(sums), counts
