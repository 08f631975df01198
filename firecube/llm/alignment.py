"""Alignment of two tokenizers over the same texts.

A byte-level encoder and a piece encoder cut each text into tokens whose bytes
are the same.  Where both end a token at one byte, a group of tokens ends.
Groups are found by pointer jumping: every token points to the token farthest
to the right that it overlaps, and all pointers are doubled together until each
reaches the last token of its group.

Tokens of one group are linked.  How many documents hold a pair of linked ids
is counted over the whole corpus.  Documents are aligned in blocks; a block
brings each of its pairs to the count once, however many documents share it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firecube.llm.byte_pairs import BytePairs, byte_pairs, default_vocabulary, read_model
from firecube.llm.columns import LARGE_ROWS, stage

# Characters of the texts that are aligned together; a longer text is a block of its own.
BLOCK_CHARS = 2_000_000


def default_pieces() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Encodes texts to SentencePiece ids and knows each piece's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        self.bytes = [bytes([int(self._model.id_to_piece(i)[3:5], 16)]) if self._model.is_byte(i)
                      else self._model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.byte_lengths = np.array([len(b) for b in self.bytes])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The encoder of a model file's content, built once per Python process."""
    return Pieces(model)


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, numbered from 0, for two rising lists of token ends with the same last end."""
    n = len(ends_a)
    # The farthest token that a token overlaps holds its last byte.  Of two that end together, the second list's is the last.
    after_a = n + np.searchsorted(ends_b, ends_a)
    over = np.searchsorted(ends_a, ends_b)
    last = ends_a[over] == ends_b
    ahead = np.concatenate([after_a, np.where(last, n + np.arange(len(ends_b)), over)])
    while True:
        further = ahead[ahead]
        if np.array_equal(further, ahead):
            break
        ahead = further
    group = np.cumsum(last) - 1
    found = group[ahead - n]
    return found[:n], found[n:]


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; runs may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


@dataclass
class Aligned:
    """Aligned texts: token ids, their text and their group, and how many tokens and groups each text has."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    n_groups: np.ndarray

    def written(self) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        width = int(max(self.a.max(initial=0), self.b.max(initial=0))) + 1
        table = np.array([f"{i}{mark}" for mark in ",|;" for i in range(width)], dtype=object)
        last_a, last_b = np.diff(self.group_a, append=-1) != 0, np.diff(self.group_b, append=-1) != 0
        order = np.argsort(np.concatenate([2 * self.group_a, 2 * self.group_b + 1]), kind="stable")
        marked = np.concatenate([self.a + width * last_a, self.b + 2 * width * last_b])[order]
        tokens = table[marked].tolist()
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(tokens[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, links): the distinct pairs ``a << 32 | b`` of linked ids of each text, and how often they are linked."""
        if not len(self.a):
            return (np.zeros(0, dtype=np.int64),) * 3
        # Repeated ids inside a group count as one with its number, so long groups of equal tokens stay small.
        in_a, times_a = np.unique((self.group_a << 32) + self.a, return_counts=True)
        in_b, times_b = np.unique((self.group_b << 32) + self.b, return_counts=True)
        partners = np.bincount(in_b >> 32)
        n = partners[in_a >> 32]
        one = np.repeat(np.arange(len(in_a)), n)
        other = np.arange(len(one)) - np.repeat(_starts(n) - _starts(partners)[in_a >> 32], n)
        pair = ((in_a[one] & 0xFFFFFFFF) << 32) + (in_b[other] & 0xFFFFFFFF)
        text = np.repeat(np.arange(len(self.n_groups)), self.n_groups)[in_a[one] >> 32]
        order = np.lexsort((pair, text))
        pair, text, times = pair[order], text[order], (times_a[one] * times_b[other])[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(pair) != 0) | (np.diff(text) != 0)]))
        return text[first], pair[first], np.add.reduceat(times, first)


def align(texts: list[str | None], byte_encoder: BytePairs, piece_encoder: Pieces) -> Aligned:
    """Align the tokens of ``texts``.

    Both encoders see a text with a space before it.  NULL and empty texts, and
    texts that one of the encoders does not restore byte for byte, have no tokens.
    """
    none = np.zeros(0, dtype=np.uint32)
    encoded = []
    for text in texts:
        whole = f" {text or ''}"
        a, b = (byte_encoder.encode(whole), piece_encoder.encode(text)) if text else (none, none)
        same = byte_encoder.decode(a) == piece_encoder.decode(b) == whole.encode()
        encoded.append((a, b) if same else (none, none))
    a, b = (np.concatenate([none, *side]).astype(np.int64) for side in zip(*encoded)) if encoded else (none, none)
    n_a, n_b = (np.array([len(e[i]) for e in encoded], dtype=np.int64) for i in (0, 1))
    if not len(a):
        return Aligned(a, b, n_a, n_b, a, b, n_a)
    group_a, group_b = token_groups(np.cumsum(byte_encoder.byte_lengths[a]), np.cumsum(piece_encoder.byte_lengths[b]))
    return Aligned(a, b, n_a, n_b, group_a, group_b, _sums(np.diff(group_a, prepend=-1), n_a))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Keys and texts in blocks of at most ``BLOCK_CHARS`` characters, or of one text."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            if texts and size + len(text or "") > BLOCK_CHARS:
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(key.as_py())
            texts.append(text)
            size += len(text or "")
    if texts:
        yield keys, texts


def aligned_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """(doc_id, groups): the token groups of each text of ``docs`` (doc_id, text), written as ``a1,a2|b1;a3|b2,b3``.

    Tokens are ids in the order of the text: those of the byte-level vocabulary
    before the bar, those of the piece model after it.
    """
    files = _broadcast(docs.sparkSession, vocabulary, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_pairs(files.value[0]), pieces(files.value[1])
        for keys, texts in _blocks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(keys, pa.int64()), "groups": align(texts, *encoders).written()})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, groups string")


def _broadcast(spark: SparkSession, vocabulary: str | None, model: str | None):
    """The contents of the two model files, a few MB, for every task."""
    return spark.sparkContext.broadcast((read_model(vocabulary or default_vocabulary()), read_model(model or default_pieces())))


DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("groups_sha256", pa.string()), ("n_pairs", pa.int32())])
# Linked pairs of a block, with the documents that hold them; then, for each document, which of them it has, and how often.
BLOCK = pa.schema([("block", pa.int64()), ("documents", pa.list_(DOCUMENT)), ("pair", pa.list_(pa.int64())),
                   ("n_docs", pa.list_(pa.int32())), ("held", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def alignment_statistics(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of each text of ``docs`` (doc_id, text) line up, and how usual that is in the corpus.

    Returns doc_id, n_a and n_b (tokens of the byte-level and of the piece
    encoder), n_groups, n_links (pairs of tokens that share a group), n_best
    (links whose pair of ids is held by as many documents as any pair of the
    byte-level id), count_sum (documents that hold the pair, summed over links)
    and groups_sha256, the digest of the groups as ``aligned_tokens`` writes them.
    NULL, empty and not restorable texts have zeros and an empty digest.
    Repeated rows are documents of their own, other columns are ignored, and an
    empty table gives no rows.
    """
    files = _broadcast(docs.sparkSession, vocabulary, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_pairs(files.value[0]), pieces(files.value[1])
        first = TaskContext.get().partitionId() << 32
        for number, (keys, texts) in enumerate(_blocks(batches)):
            block = align(texts, *encoders)
            digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in block.written()]
            text, pair, times = block.links()
            shared, held, n_docs = np.unique(pair, return_inverse=True, return_counts=True)
            rows = zip(keys, block.n_a.tolist(), block.n_b.tolist(), block.n_groups.tolist(), digests,
                       np.bincount(text, minlength=len(keys)).tolist())
            names = [f.name for f in DOCUMENT]
            yield pa.RecordBatch.from_pydict({
                "block": [first + number], "documents": [[dict(zip(names, r)) for r in rows]], "pair": [shared],
                "n_docs": [n_docs.astype(np.int32)], "held": [held.astype(np.int32)], "times": [times.astype(np.int32)]}, BLOCK)

    blocks = stage(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, from_arrow_schema(BLOCK)), "aligned-blocks", **LARGE_ROWS)
    each = blocks.select("block", F.posexplode(F.arrays_zip("pair", "n_docs")).alias("place", "p")).select(
        "block", "place", "p.pair", "p.n_docs")
    counts = each.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("highest"))
    rated = counts.withColumn("a", F.shiftright("pair", 32)).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = each.join(rated, "pair").select(F.col("block").alias("_block"), "place", "n", "best")

    def sum_up(answer: pa.Table, block: pa.Table) -> pa.Table:
        """The statistics of a block's documents, from how usual each of its pairs is."""
        documents = block["documents"].combine_chunks().flatten()
        columns = {f.name: documents.field(i) for i, f in enumerate(documents.type)}
        sizes = columns.pop("n_pairs").to_numpy()
        held, times = (block[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("held", "times"))
        n, best = np.zeros(len(answer), np.int64), np.zeros(len(answer), np.int64)
        place = answer["place"].to_numpy()
        n[place], best[place] = answer["n"].to_numpy(), answer["best"].to_numpy()
        return pa.table(columns | {"n_links": _sums(times, sizes), "n_best": _sums(times * best[held], sizes),
                                   "count_sum": _sums(times * n[held], sizes)})

    # Blocks meet their answers one at a time, so a task holds a single block however many it gets.
    summed = answers.groupBy("_block").cogroup(blocks.select("block", "documents", "held", "times").groupBy("block")).applyInArrow(
        sum_up, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                "n_links bigint, n_best bigint, count_sum bigint")
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment statistics of every document."""
    return alignment_statistics(spark.read.parquet(f"{folder}/documents.parquet"))
