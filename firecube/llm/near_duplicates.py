"""Near-duplicate documents by weighted sampling of their shingles.

Five-word shingles weigh their count in the text times the mean inverse
document frequency of their words.  Improved consistent weighted sampling
draws from each text samples that two texts share as often as their weighted
Jaccard similarity says.  Samples form bands; texts with an equal band are
candidates, and each candidate pair is checked by its exact weighted Jaccard
similarity.  Frequencies are those of words, not of whole shingles: a large
group of copies would otherwise make its own shingles frequent, and what the
copies share would weigh less than what sets them apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firecube.llm.columns import put_back, set_aside, stage
from firecube.llm.components import connected_components
from firecube.llm.tokens import mix, slices, word_hashes

WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8, a pair shares at least one of 12 bands of 4 samples with
# probability 0.998; at 0.9 with 0.999997.
BANDS = 12
ROWS = 4
# Leaders that a band of several classes offers at first; four times as many each further time.
LEADERS = 8
# Word frequencies are counted per hash class; the table has a fixed size.
CLASS_BITS = 16
# So are those of shingles, among the texts that share a band.
SHINGLE_BITS = 18
REACH = ("weight_left", "weight", "shingles_left", "shingles")


def document_frequency(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per hash class of words, over all texts of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << CLASS_BITS) + 1, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                hashes, counts = word_hashes(part.column(0))
                row = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
                seen = np.sort((row << CLASS_BITS) | (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64))
                first = np.ones(len(seen), bool)
                first[1:] = seen[1:] != seen[:-1]
                table[:-1] += np.bincount(seen[first] & ((1 << CLASS_BITS) - 1), minlength=1 << CLASS_BITS)
                table[-1] += len(counts)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(table[used])], ["c", "n"])

    rows = docs.mapInArrow(count, "c int, n bigint").groupBy("c").agg(F.sum("n").alias("n")).toPandas()
    table = np.ones((1 << CLASS_BITS) + 1)
    table[rows["c"].to_numpy(int)] = rows["n"].to_numpy(float)
    return np.log1p(table[-1] / table[:-1]).astype(np.float32)


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of every distinct shingle, sorted by text and hash.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    hashes, counts = word_hashes(texts)
    row = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))
    at = np.flatnonzero((left >= WORDS) | (left == counts[row]))
    weight = idf[(hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)]
    code = np.zeros(len(at), np.uint64)
    total = np.zeros(len(at), np.float32)
    for k in range(WORDS):
        there = left[at] > k
        place = np.minimum(at + k, max(len(hashes) - 1, 0))
        code += np.where(there, hashes[place] * np.uint64(2 * k + 0x9E3779B97F4A7C15), np.uint64(k))
        total += np.where(there, weight[place], np.float32(0))
    total /= np.minimum(left[at], WORDS)
    code = (row[at].astype(np.uint64) << np.uint64(48)) | (mix(code) >> np.uint64(16))
    order = np.argsort(code)
    code, total = code[order], total[order]
    starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.empty(0, int)
    times = np.diff(np.concatenate([starts, [len(code)]]))
    code = code[starts]
    return (code >> np.uint64(48)).astype(np.int64), code, (total[starts] * times).astype(np.float32)


@cache
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """65,536 quantiles of the Gamma(2, 1) distribution, and their logarithms."""
    x = np.concatenate([np.geomspace(1e-6, 0.1, 20_000), np.linspace(0.1, 25, 400_000)[1:]])
    q = np.interp((np.arange(65_536) + 0.5) / 65_536, 1 - (1 + x) * np.exp(-x), x)
    return q.astype(np.float32), np.log(q).astype(np.float32)


def sample_bands(row: np.ndarray, code: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have shingles, and the band hashes of each (one line per text).

    For each sample, every shingle draws r, c ~ Gamma(2, 1) and b ~ U(0, 1)
    from its own hash; the shingle with the smallest
    ln c - r * (floor(ln weight / r + b) - b + 1) is the sample.  That value
    depends on the shingle and its quantized weight alone, so it also serves
    as the sample's identity.
    """
    starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    gamma, log_gamma = _gamma()
    log_weight = np.log(weight)
    shingle = mix(code << np.uint64(16))
    bands = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        joined = np.full(len(starts), band, np.uint64)
        for k in range(ROWS):
            z = (shingle + np.uint64(band * ROWS + k + 1)) * np.uint64(0xD6E8FEB86659FD93)
            z ^= z >> np.uint64(32)
            z *= np.uint64(0xD6E8FEB86659FD93)
            part = z.view(np.uint16).reshape(-1, 4)
            r = gamma[part[:, 3]]
            b = part[:, 2] * np.float32(1 / 65_536)
            value = log_gamma[part[:, 1]] - r * (np.floor(log_weight / r + b) - b + np.float32(1))
            least = np.minimum.reduceat(value, starts)
            joined = mix(joined + least.view(np.uint32).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        bands[:, band] = joined
    return row[starts], bands


def band_table(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """(doc_id, key, bands) for ``docs`` (doc_id, key, text); texts without words have no bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, 1 << 18):
                offsets = np.zeros(part.num_rows + 1, np.int32)
                values = np.empty(0, np.int64)
                row, code, weight = weighted_shingles(part.column(2), idf)
                if len(row):
                    texts, bands = sample_bands(row, code, weight)
                    offsets[texts + 1] = BANDS
                    values = bands.reshape(-1).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["doc_id", "key", "bands"])

    return docs.mapInArrow(sign, "doc_id bigint, key string, bands array<bigint>")


def similar_pairs(pairs: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (a, b, text_a, text_b) whose Jaccard similarity reaches the threshold.

    The similarity is weighted; a pair that reaches the threshold when every
    distinct shingle counts once is similar too.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                (row_a, a, wa), (row_b, b, wb) = (weighted_shingles(part.column(c), idf) for c in (2, 3))
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                n = part.num_rows
                both = np.bincount(row_a[i], np.minimum(wa[i], wb[j]), n)
                every = np.bincount(row_a, wa, n) + np.bincount(row_b, wb, n) - both
                shared = np.bincount(row_a[i], minlength=n)
                distinct = np.bincount(row_a, minlength=n) + np.bincount(row_b, minlength=n) - shared
                good = pa.array((both >= (similarity - 1e-6) * every) | (shared >= similarity * distinct))
                yield part.select(["a", "b"]).filter(good)

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a string, b string")


def shingle_ranks(texts: DataFrame, idf: np.ndarray) -> np.ndarray:
    """How common the shingles of each hash class are in ``texts`` (node, text), from 0 to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SHINGLE_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                _, code, _ = weighted_shingles(part.column(1), idf)
                table += np.bincount(_shingle_class(code), minlength=len(table))
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(table[used])], ["c", "n"])

    rows = texts.select("node", "text").mapInArrow(count, "c int, n bigint").groupBy("c").agg(F.sum("n").alias("n")).toPandas()
    ranks = np.zeros(1 << SHINGLE_BITS, np.uint8)
    ranks[rows["c"].to_numpy(int)] = np.minimum(8 * np.log2(rows["n"].to_numpy(float)), 255)
    return ranks


def _shingle_class(code: np.ndarray) -> np.ndarray:
    """The hash class of shingles, whose hash fills the lower 48 bits of ``code``."""
    return ((code >> np.uint64(48 - SHINGLE_BITS)) & np.uint64((1 << SHINGLE_BITS) - 1)).astype(np.int64)


def rarest_shingles(row: np.ndarray, code: np.ndarray, weight: np.ndarray, ranks: np.ndarray,
                    similarity: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of the shingles that a text must share one of with every similar text, and their ``REACH``.

    Shingles are ordered from rare to common, alike for all texts.  The first
    one that two similar texts share is followed by all others they share, so
    what follows it weighs at least ``similarity`` of either text.  Shingles
    with less behind them, such as those of a common passage, can be left out.
    The reach is the weight from a shingle on and that of the whole text, then
    the same with every shingle counting once.
    """
    hashes = code & np.uint64((1 << 48) - 1)
    order = np.lexsort((hashes, ranks[_shingle_class(code)], row))
    sorted_row, needed, reach = row[order], np.zeros(len(order), bool), []
    for value in (weight[order].astype(np.float64), np.ones(len(order))):
        total = np.bincount(sorted_row, value)
        ends = np.cumsum(total)
        behind = ends[sorted_row] - np.cumsum(value) + value
        needed |= behind >= (similarity - 1e-4) * total[sorted_row]
        reach += [behind, total[sorted_row]]
    return order[needed], [x[needed] for x in reach]


def central_texts(texts: DataFrame, idf: np.ndarray, ranks: np.ndarray) -> DataFrame:
    """(node, rank) for ``texts`` (node, text), the lower the more common the shingles of a text are.

    In a group of edited copies the original ranks first: it has none of the
    edits, so it is similar to more of the copies than they are to each other.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                row, code, _ = weighted_shingles(part.column(1), idf)
                total = np.bincount(row, ranks[_shingle_class(code)], part.num_rows)
                mean = total / np.maximum(np.bincount(row, minlength=part.num_rows), 1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(-mean)], ["node", "rank"])

    return texts.select("node", "text").mapInArrow(measure, "node string, rank double")


def rare_shingle_table(texts: DataFrame, idf: np.ndarray, ranks: np.ndarray, similarity: float) -> DataFrame:
    """(node, band, ``REACH``) for ``texts`` (node, text): similar texts share a band, which is the hash of a rare shingle."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                row, code, weight = weighted_shingles(part.column(1), idf)
                at, reach = rarest_shingles(row, code, weight, ranks, similarity)
                hashes = (code[at] & np.uint64((1 << 48) - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row[at])), pa.array(hashes), *map(pa.array, reach)], ["node", "band", *REACH])

    return texts.select("node", "text").mapInArrow(choose, "node string, band bigint, " + ", ".join(f"{c} double" for c in REACH))


def _within_reach(a: Sequence[Column], b: Sequence[Column], similarity: float) -> Column:
    """Whether two texts can be similar if they share nothing before a shingle; ``a`` and ``b`` hold their ``REACH``."""
    share = similarity / (1 + similarity) * (1 - 1e-4)
    by_weight, by_count = (F.least(a[i], b[i]) >= share * (a[i + 1] + b[i + 1]) for i in (0, 2))
    return by_weight | by_count


def _comparable(bands: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``bands`` that can still be similar to a text of another class in their band.

    A text with too many rare shingles of its own is similar to none, not even
    to the smallest text of the band.
    """
    least = bands.groupBy("band").agg(F.min("weight").alias("w"), F.min("shingles").alias("n"))
    own = [F.col(c) for c in REACH]
    smallest = [own[0], F.greatest("w", similarity * own[1]), own[2], F.greatest("n", similarity * own[3])]
    return _mixed(bands.join(least, "band").where(_within_reach(own, smallest, similarity)).drop("w", "n"))


def _first_pairs(bands: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text and the leader of each of its bands, the member of lowest rank.

    Texts rank alike in all bands, so copies mostly share one leader.
    """
    leads = bands.groupBy("band").agg(F.min(F.struct("rank", "node"))["node"].alias("lead"))
    return (bands.join(leads, "band").where("node <> lead")
            .select(F.greatest("node", "lead").alias("a"), F.least("node", "lead").alias("b")).distinct())


def _mixed(bands: DataFrame) -> DataFrame:
    """The rows of ``bands`` (band, node, class) whose band still holds more than one class."""
    several = bands.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x <> y").select("band")
    return bands.join(several, "band")


def _leaders(bands: DataFrame, n: int) -> DataFrame:
    """(band, lead, lead_class, and its ``REACH``): ``n`` texts of each band, taken from its classes in turn.

    Both ranks are limited before the shuffle, so a band of any size sends
    each task a bounded number of rows.
    """
    in_class = Window.partitionBy("band", "class").orderBy("rank", "node")
    in_band = Window.partitionBy("band").orderBy("i", "rank", "class")
    first = bands.withColumn("i", F.row_number().over(in_class)).where(F.col("i") <= n)
    first = first.withColumn("j", F.row_number().over(in_band)).where(F.col("j") <= n)
    return first.select("band", F.col("node").alias("lead"), F.col("class").alias("lead_class"), *[F.col(c).alias(f"lead_{c}") for c in REACH])


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, key, class) for every row of ``docs`` (doc_id, text); near copies share a class.

    Equal texts, NULL counting as empty, are one node.  Every text is first
    compared with one leader of each of its bands, and links join classes.
    Texts whose bands still hold several classes often have just a passage in
    common.  They are grouped anew by their rarest shingles, which similar
    texts share and such texts do not.  Each of these groups offers further
    leaders, which are compared with the members of other classes, until every
    pair in it has been compared or is in one class.  So the work grows with
    the members of a group of copies, not with its pairs, and no link is lost.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.md5(text).alias("key"), text.alias("text"))
    idf = document_frequency(keyed.select("text"))
    signed = stage(band_table(keyed, idf), "bands")
    nodes = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    exploded = nodes.select(F.col("key").alias("node"), F.col("doc_id"), F.explode("bands").alias("band"))
    shared = exploded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    bands = stage(exploded.join(shared, "band"), "shared-bands")
    wanted = bands.select(F.col("node").alias("key"), "doc_id").distinct()
    found = keyed.join(wanted, (keyed["key"] == wanted["key"]) & keyed["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    texts = stage(found.select(F.col("key").alias("node"), "text").dropDuplicates(["node"]), "candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        pairs = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        return stage(similar_pairs(pairs, idf, similarity), "near-pairs")

    ranks = shingle_ranks(texts, idf)
    central = stage(central_texts(texts, idf, ranks), "central")
    links = linked(_first_pairs(bands.join(central, "node")))
    classes = connected_components(links).select("node", F.col("component").alias("class"))
    classed = bands.select("band", "node").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    unsettled = stage(_mixed(classed).select("node", "class").distinct().join(central, "node"), "unsettled")
    rare = rare_shingle_table(texts.join(unsettled, "node", "left_semi"), idf, ranks, similarity)
    rest, turn = stage(_comparable(rare.join(unsettled, "node"), similarity), "open-bands"), 0
    while not rest.isEmpty():
        leads = stage(_leaders(rest, LEADERS << 2 * turn), "leaders")
        near = _within_reach([F.col(c) for c in REACH], [F.col(f"lead_{c}") for c in REACH], similarity)
        pairs = rest.join(leads, "band").where(F.expr("class <> lead_class") & near)
        pairs = pairs.select(F.greatest("node", "lead").alias("a"), F.least("node", "lead").alias("b")).distinct()
        more = linked(pairs)
        links = links.unionByName(more)
        if not more.isEmpty():
            rest = _merge(rest, more)
        # Leaders have met every other class of their band.
        rest = rest.join(leads.select("band", F.col("lead").alias("node")), ["band", "node"], "left_anti")
        rest, turn = stage(_comparable(rest, similarity), "open-bands"), turn + 1
    classes = stage(connected_components(links), "classes")
    out = signed.select("doc_id", "key")
    return (out.join(classes.select(F.col("node").alias("key"), "component"), "key", "left")
            .select("doc_id", "key", F.coalesce("component", "key").alias("class")))


def _merge(bands: DataFrame, links: DataFrame) -> DataFrame:
    """``bands`` (band, node, class, ...) with classes that ``links`` (a, b) connect made one."""
    own = bands.select("node", "class").distinct()
    ends = links.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    merged = connected_components(ends).toDF("class", "merged")
    return bands.join(merged, "class", "left").withColumn("class", F.coalesce("merged", "class")).drop("merged")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document: the smallest doc_id among its near copies, and their number."""
    found = stage(near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")), "members")
    sizes = found.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return found.join(sizes, "class").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies, the one with the smallest doc_id.

    A NULL text counts as empty, a NULL doc_id comes last.  Columns, whatever
    their names, are unchanged.
    """
    found = near_duplicate_classes(docs.select("doc_id", "text"))
    first = found.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("x"))
    first = first.select(F.col("x.doc_id").alias("_id"), F.col("x.key").alias("_kept"))
    keyed = set_aside(docs, "doc_id", "text").withColumn("_key", F.md5(F.coalesce("text", F.lit(""))))
    kept = keyed.join(first, (keyed["_key"] == first["_kept"]) & keyed["doc_id"].eqNullSafe(first["_id"]), "left_semi")
    kept = kept.dropDuplicates(["_key", "doc_id"])
    return kept.select(*put_back(kept, docs, "doc_id", "text"))
