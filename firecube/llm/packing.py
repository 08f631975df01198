"""Packing tokenized documents into training sequences of one length.

Full windows are cut from long documents first.  What remains is dealt over
windows by multiway differencing (Karmarkar and Karp): partial partitions wait
in a heap by the imbalance between their fullest and emptiest window, and the
two least balanced ones are merged with opposing imbalances, until one near-equal
partition is left.  While its fullest window exceeds the capacity, the
differencing runs again with more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.llm.byte_pairs import byte_pairs, default_vocabulary, read_model

LENGTH = 1024
# The id that ends a document.
END = 0
# Windows that are balanced together: more leave less padding and take more work.
TOGETHER = 384
# One remainder in so many is cut into ever smaller halves, which even out the windows; the others stay whole.
CUT_ONE_IN = 4
LEAST_PIECE = 4
# A task's sequences are numbered from its own multiple of this.
TASK_STEP = 1 << 33

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each size, such that the windows' sums are near equal."""
    n = len(sizes)
    if not n:
        return np.zeros(0, dtype=np.int64)
    sums: dict[int, np.ndarray] = {}
    merged: list[tuple[int, int, np.ndarray]] = []
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)

    def take(i: int) -> np.ndarray:
        """Sums of a partial partition, fullest window first."""
        if i >= n:
            return sums.pop(i)
        alone = np.zeros(windows, dtype=np.int64)
        alone[0] = sizes[i]
        return alone

    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = take(a) + take(b)[::-1]
        order = np.argsort(-both, kind="stable")
        merged.append((a, b, order.astype(np.int32)))
        key = n + len(merged) - 1
        sums[key] = both[order]
        heapq.heappush(heap, (int(sums[key][-1] - sums[key][0]), key))

    # Walk back from the last merge: each passes the final windows of its places on to its two parts.
    places = {heap[0][1]: np.arange(windows)}
    for key in range(n + len(merged) - 1, n - 1, -1):
        a, b, order = merged[key - n]
        final = np.empty(windows, dtype=np.int64)
        final[order] = places.pop(key)
        places[a], places[b] = final, final[::-1]
    return np.array([places[i][0] for i in range(n)])


def fill_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """``balance`` over the fewest windows found in which no sum exceeds ``capacity``; no size may."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        window = balance(sizes, windows)
        if not len(window) or np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += 1


def cut_remainder(start: int, size: int, whole: bool) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a remainder: one, or halves of what is left."""
    pieces = []
    while not whole and size > LEAST_PIECE:
        half = size - size // 2
        pieces.append((start, half))
        start, size = start + half, size - half
    return [*pieces, (start, size)]


def pack_stream(documents: Iterator[tuple[int | None, np.ndarray]], length: int, first_sequence: int) -> Iterator[list[tuple]]:
    """Blocks of packed pieces (as ``PIECES``) of (key, ids) pairs; only the remainders of one block are held."""
    sequence, seen, held, rows, kept, free = first_sequence, 0, 0, [], [], 0

    def settle() -> None:
        nonlocal sequence, held
        window = fill_windows([p[2] for p in kept], length)
        used: dict[int, int] = {}
        for (key, start, size, ids, total), w in zip(kept, window.tolist()):
            rows.append((key, start, size, ids, total, sequence + w, used.get(w, 0)))
            used[w] = used.get(w, 0) + size
        sequence += int(window.max(initial=-1)) + 1
        held = 0
        kept.clear()

    for key, ids in documents:
        data, total = ids.astype("<u4").tobytes(), len(ids)
        full = total - total % length
        for start in range(0, full, length):
            rows.append((key, start, length, data[4 * start:4 * (start + length)], total, sequence, 0))
            sequence += 1
            free += length
            if free >= TOGETHER * length:
                yield rows
                rows, free = [], 0
        if total > full:
            seen += 1
            for start, size in cut_remainder(full, total - full, whole=seen % CUT_ONE_IN > 0):
                kept.append((key, start, size, data[4 * start:4 * (start + size)], total))
            held += total - full
        if held >= TOGETHER * length:
            settle()
            yield rows
            rows, free = [], 0
    settle()
    yield rows


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """The pieces of all texts of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens.

    A document is its token ids and the id 0 that ends it; NULL and empty texts
    are that id alone.  Each row is a piece: its document, start and length in
    tokens, ids (binary, little-endian 32-bit), the document's token count, its
    sequence and its offset there.  Sequences are filled from 0 without gaps;
    together, the pieces hold every id once.  Repeated rows are documents of
    their own, other columns are ignored, and an empty table has no pieces.
    Rows are packed where they are read, so nothing is shuffled.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(vocabulary or default_vocabulary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(model.value)
        documents = ((key.as_py(), np.append(encoder.encode(text.as_py() or ""), np.uint32(END)))
                     for batch in batches for key, text in zip(batch.column(0), batch.column(1)))
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.binary() if n == "ids" else pa.int64() for n in names]
        for rows in pack_stream(documents, length, TaskContext.get().partitionId() * TASK_STEP):
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
