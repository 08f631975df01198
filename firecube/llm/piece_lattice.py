"""SentencePiece encoding and decoding of whole texts.

A word is a lattice of pieces, and the path with the best score wins.  Tasks
search the lattices of many distinct words at once and keep the ids of words
that they met before, so texts are encoded where they are read and nothing is
shuffled.  Decoding restores the texts exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from firecube.llm.columns import put_back, set_aside
from firecube.llm.tokens import slices

SPACE = "▁"
# A word is a run of characters with the spaces before it; line feeds stand alone.
WORD = r"\x20{0,16}[^\x20\n]{1,48}|\x20{1,16}|\n"
# Characters of the longest piece that is tried.
PIECE_CHARS = 16
# Encoded words that a task keeps at most, about 20 MB.
FREQUENT = 1 << 17
# Words whose lattices are searched at once.
BLOCK = 1 << 13
# Cost of a character that no piece covers, written as its bytes.
BYTES_SCORE = -20.0


@cache
def _processor(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def scored_pieces(model: str) -> dict[str, tuple[int, float]]:
    """Id and score of the ordinary pieces of a model.

    Scores are log-probabilities.  A model that stores merge ranks instead
    (whole numbers) gets those of Zipf's law for its ranks.
    """
    sp = _processor(model)
    ids = [i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    scores = [sp.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        from math import log

        scores = [-log(2.0 - s) for s in scores]
    return {sp.id_to_piece(i): (i, float(s)) for i, s in zip(ids, scores)}


class Pieces(NamedTuple):
    """The pieces as a tree of prefixes: ``steps`` (prefix and next character, sorted) lead to the prefixes ``to``.

    ``ids`` and ``scores`` are those of each prefix; one that is no piece has -1 and the cost of bytes.
    """

    steps: np.ndarray
    to: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    first_byte: int


def piece_tree(pieces: dict[str, tuple[int, float]], first_byte: int) -> Pieces:
    """The tree of all pieces up to the longest length that is tried."""
    tried = {p: v for p, v in pieces.items() if 0 < len(p) <= PIECE_CHARS}
    prefixes = {p: i for i, p in enumerate(dict.fromkeys(chain([""], (p[:k] for p in tried for k in range(1, len(p) + 1)))))}
    # The last step is above all others, so every search ends at a step.
    steps = np.array([*((prefixes[p[:-1]] << 21) + ord(p[-1]) for p in prefixes if p), 1 << 62], dtype=np.int64)
    order = np.argsort(steps)
    ids, scores = zip(*(tried.get(p, (-1, BYTES_SCORE)) for p in prefixes))
    return Pieces(steps[order], order + 1, np.array(ids), np.array(scores), first_byte)


def encode_words(words: list[str], pieces: Pieces) -> list[bytes]:
    """The ids (32 bits each) of every word, by the best path through its lattice.

    Of equal paths to a position, the one with the longest last piece wins.
    """
    joined = "".join(w + "\n" for w in words)
    chars = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    inside = np.ones(len(chars), dtype=bool)
    inside[ends] = False
    # A text may hold the mark that pieces use for spaces.  No piece has the
    # noncharacter that stands in for it here, so it is written as bytes.
    sought = np.where(chars == ord(" "), ord(SPACE), np.where(chars == ord(SPACE), 0xFFFF, chars))

    # Edges of the lattices: the pieces that begin at each character, or the character itself.
    at = np.flatnonzero(inside)
    left = np.repeat(ends, lengths) - at
    prefix, edges = np.zeros(len(at), dtype=np.int64), []
    for size in range(1, PIECE_CHARS + 1):
        step = (prefix << 21) + sought[at + size - 1]
        place = np.searchsorted(pieces.steps, step)
        prefix = np.where(pieces.steps[place] == step, pieces.to[place], 0)
        kept = np.flatnonzero(pieces.ids[prefix] >= 0) if size > 1 else slice(None)
        edges.append((at[kept], at[kept] + size, prefix[kept]))
        more = np.flatnonzero((prefix > 0) & (left > size))
        at, left, prefix = at[more], left[more], prefix[more]
    begin, end, prefix = (np.concatenate(column) for column in zip(*edges))
    # Edges into a position follow all those into earlier positions of the word.
    depth = end - np.repeat(starts, lengths + 1)[end]
    order = np.argsort((depth * len(chars) + end) * (PIECE_CHARS + 1) + begin - end + PIECE_CHARS)
    begin, end, depth, prefix = begin[order], end[order], depth[order], prefix[order]
    ids, scores = pieces.ids[prefix], pieces.scores[prefix]
    best, last = np.zeros(len(chars)), np.zeros(len(chars), dtype=np.int64)
    bounds = np.searchsorted(depth, np.arange(1, lengths.max(initial=0) + 2))
    for low, high in zip(bounds[:-1], bounds[1:]):
        score, to = best[begin[low:high]] + scores[low:high], end[low:high]
        groups = np.flatnonzero(np.diff(to, prepend=-1))
        top = np.maximum.reduceat(score, groups)
        winners = np.flatnonzero(score == np.repeat(top, np.diff(groups, append=high - low)))
        winners = winners[np.diff(to[winners], prepend=-1) > 0]
        best[to[winners]], last[to[winners]] = top, winners + low

    # Back from the end of each word; ids are put where their piece begins.
    path, to = [], ends[lengths > 0]
    first = starts[lengths > 0]
    while len(to):
        path.append(last[to])
        to = begin[path[-1]]
        to, first = to[to > first], first[to > first]
    path = np.concatenate(path) if path else np.empty(0, np.int64)
    data = np.frombuffer(joined.encode(), dtype=np.uint8)
    offsets = np.flatnonzero((data & 0xC0) != 0x80)
    found = np.full(len(data), -1, dtype=np.int32)
    found[offsets[begin[path]]] = ids[path]
    as_bytes = np.zeros(len(chars), dtype=bool)
    as_bytes[begin[path][ids[path] < 0]] = True
    spelled = np.repeat(as_bytes, np.diff(offsets, append=len(data)))
    found[spelled] = data[spelled].astype(np.int32) + pieces.first_byte
    edge = np.concatenate([[0], np.cumsum(found >= 0)[offsets[ends]]]) * 4 if len(words) else [0]
    packed = found[found >= 0].tobytes()
    return [packed[a:b] for a, b in zip(edge[:-1], edge[1:])]


def encode_texts(docs: DataFrame, model: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole ``text``.

    A space is put before the first word, as the model expects.  NULL and
    empty texts have no ids.  Repeated rows are encoded alike.  Each task
    keeps the ids of the first ``frequent`` words that it meets.
    """
    model = model or default_model()
    tree = docs.sparkSession.sparkContext.broadcast(
        tuple(piece_tree(scored_pieces(model), _processor(model).piece_to_id("<0x00>"))))
    columns = docs.columns
    text = columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces, known = re.compile(WORD), Pieces(*tree.value), {}
        for rows in (part for batch in batches for part in slices(batch, text)):
            texts = [split.findall(" " + value) if value else [] for value in rows.column(text).to_pylist()]
            room = max(0, frequent - len(known))
            new = list(set(chain.from_iterable(texts)).difference(known))
            for i in range(0, len(new), BLOCK):
                known.update(zip(new[i:i + BLOCK], encode_words(new[i:i + BLOCK], pieces)))
            found = [b"".join(map(known.__getitem__, words)) for words in texts]
            for word in new[room:]:
                del known[word]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(found), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(pa.array(ends), values)], [*columns, "ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for."""
    sp = _processor(model or default_model())
    parts = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode()
             for i, p in ((i, sp.id_to_piece(i)) for i in range(sp.get_piece_size()))]
    columns = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                texts = [b"".join([parts[i] for i in ids or ()])[1:].decode("utf-8", "replace") for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), pa.array(texts, pa.string())], [*columns, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))


def encode_rows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the piece ids of every text in ``ids``; if a column has that name, in ``piece_ids``."""
    encoded = encode_texts(set_aside(docs, "text"))
    name = "piece_ids" if "ids" in docs.columns else "ids"
    return encoded.select(*put_back(encoded, docs, "text"), encoded["ids"].alias(name))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
