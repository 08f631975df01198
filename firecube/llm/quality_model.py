"""A quality score for texts, learned from labelled documents.

Random indexing gives every word a vector: the sum of fixed sparse random
vectors of the words around it, over the whole corpus.  A document is the mean
of its word vectors.  A small two-layer network turns it into a score, and a
temperature fitted on rows that the training did not see makes the score a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.llm.columns import stage
from firecube.llm.tokens import slices, word_hashes

# Words are grouped into hash classes, so the table of vectors has a fixed size.
CLASS_BITS = 13
CLASSES = 1 << CLASS_BITS
DIMENSIONS = 24
WINDOW = 2
# Labelled rows that the network is fitted on at most, drawn by hash.
TRAIN_ROWS = 20_000


def _classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash class of every word in order, and words per text; punctuation marks are words of their own."""
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([!-/:-@\[-`{-~])", r" \1 ")
    hashes, counts = word_hashes(apart, lower=False)
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64), counts


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs per class: its sparse random vector."""
    rng = np.random.default_rng(5)
    return rng.integers(0, DIMENSIONS, (2, CLASSES)), rng.choice([-1.0, 1.0], (2, CLASSES))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Normalized context vectors of all word classes, from every text of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        table = np.zeros(CLASSES * DIMENSIONS)
        for batch in batches:
            for part in slices(batch, 0):
                word, counts = _classes(part.column(0))
                row = np.repeat(np.arange(len(counts)), counts)
                for step in range(1, WINDOW + 1):
                    near = row[step:] == row[:-step]
                    left, right = word[:-step][near], word[step:][near]
                    for a, b in ((left, right), (right, left)):
                        for k in range(2):
                            table += np.bincount(a * DIMENSIONS + places[k][b], signs[k][b], len(table))
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(table[used])], ["cell", "x"])

    cells = docs.mapInArrow(count, "cell int, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    table = np.zeros(CLASSES * DIMENSIONS)
    table[cells["cell"].to_numpy(int)] = cells["x"].to_numpy(float)
    table = table.reshape(CLASSES, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool_documents(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, x) for ``docs`` (doc_id, text): mean word vector, length and share of distinct words."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                word, counts = _classes(part.column(1))
                x = np.zeros((len(counts), DIMENSIONS + 2), np.float32)
                some = np.flatnonzero(counts)
                if len(some):
                    starts = (np.cumsum(counts) - counts)[some]
                    x[some, :DIMENSIONS] = np.add.reduceat(vectors[word], starts, axis=0) / counts[some, None]
                    row = np.repeat(np.arange(len(counts)), counts)
                    seen = np.sort((row << CLASS_BITS) | word)
                    first = np.concatenate([[True], seen[1:] != seen[:-1]])
                    x[:, -1] = np.bincount(seen[first] >> CLASS_BITS, minlength=len(counts)) / np.maximum(counts, 1)
                x[:, -2] = np.log1p(counts)
                offsets = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.reshape(-1)))], ["doc_id", "x"])

    return docs.mapInArrow(pool, "doc_id bigint, x array<float>")


class Network:
    """Two layers, trained with Adam on the log loss and calibrated by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3):
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        x, y = x[order].astype(float), y[order].astype(float)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        x = (x - self.mean) / self.scale
        held = max(1, len(x) // 5) if len(x) > 10 else 0
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        self._fit(x[held:], y[held:], epochs, rng)
        if held:
            z = self._logit(x[:held])
            losses = {t: np.logaddexp(0, -np.where(y[:held] > 0.5, z, -z) / t).mean() for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)

    def _logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(x @ a + b) @ c + d

    def _fit(self, x: np.ndarray, y: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                a, b, c, d = self.weights
                h = np.tanh(x[rows] @ a + b)
                error = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - y[rows]) / max(1, len(rows))
                back = np.outer(error, c) * (1 - h ** 2)
                step += 1
                for i, g in enumerate([x[rows].T @ back + 1e-4 * a, back.sum(0), h.T @ error + 1e-4 * c, error.sum(keepdims=True)]):
                    first[i] += 0.1 * (g - first[i])
                    second[i] += 0.001 * (g * g - second[i])
                    rate = 0.005 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                    self.weights[i] = self.weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each line of ``x``."""
        z = self._logit((x - self.mean) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(pooled: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Network | None:
    """Fit on at most about ``rows`` rows of ``labels`` (doc_id, label), drawn by hash; None without labels."""
    known = labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 20)) < int(rows / total * (1 << 20)))
    sample = pooled.join(known, "doc_id").select("doc_id", "x", "label").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    return Network(np.stack(sample["x"]), sample["label"].to_numpy()) if len(sample) else None


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, label).

    Only the text enters the score.  NULL and empty texts are scored as texts
    of no words; without any label every score is 0.5.
    """
    pooled = stage(pool_documents(docs.select("doc_id", "text"), word_vectors(docs.select("text"))), "pooled")
    model = train(pooled, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, DIMENSIONS + 2)
            scores = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return pooled.mapInArrow(score, "doc_id bigint, score double")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the documents, by checksum of their id, is never learned from."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
