"""Document fingerprints from the informative terms of a text.

Terms that occur in neither too many nor too few documents carry the topic of
a text and survive small edits.  The distinct terms inside that band are
sorted and hashed once as a whole and once for each of several random subsets
of the lexicon, so an edit changes some of the hashes but rarely all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.llm.columns import let, words

# Terms are grouped into this many hash classes; document frequency is counted
# per class, so the table has the same size for every corpus (one byte each).
CLASSES = 1 << 18
# Share of all documents that a term of the lexicon may occur in.
BAND = (0.0, 0.1)
# A subset of the lexicon holds the terms whose hash leaves a remainder when
# divided by a prime.  Small subsets survive large edits of long texts, large
# subsets are the ones that short texts still fill.
SUBSETS = tuple((prime, rest) for prime, n in ((7, 2), (31, 6), (127, 12), (509, 12)) for rest in range(n))
EMPTY = "0"


def term_hashes(text: Column) -> Column:
    """64-bit hash of every distinct lower-case word, sorted."""
    return F.sort_array(F.array_distinct(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))))


def build_lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> bytes:
    """One byte per hash class: 1 if its share of documents lies in ``band``.

    Counts every document.  The driver receives at most ``CLASSES`` counts,
    whatever the size of the corpus.
    """
    present = F.array_distinct(F.transform(term_hashes(F.col(text)), lambda h: F.pmod(h, F.lit(CLASSES)).cast("int")))
    counts = docs.select(F.explode(present).alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    total = docs.count()
    table = bytearray(CLASSES)
    for row in counts.where((F.col("n") > band[0] * total) & (F.col("n") <= max(1, band[1] * total))).select("c").collect():
        table[row["c"]] = 1
    return bytes(table)


def fingerprint(text: Column, lexicon: bytes) -> Column:
    """The hashes of the whole term list and of every lexicon subset, joined by ``-``.

    Equal texts have equal fingerprints.  A text without any term of the
    lexicon is fingerprinted by all of its words; a text without words (empty
    or NULL) has only empty subsets.
    """
    table = F.lit(lexicon)

    def subset(terms: Column, prime: int, rest: int) -> Column:
        return F.filter(terms, lambda t: F.pmod(t, F.lit(prime)) == rest)

    def hashed(terms: Column) -> Column:
        parts = [terms] + [subset(terms, *s) for s in SUBSETS]
        return F.concat_ws("-", *[let(p, lambda x: F.when(F.size(x) == 0, F.lit(EMPTY)).otherwise(
            F.lpad(F.hex(F.xxhash64(x)), 16, "0"))) for p in parts])

    def in_lexicon(terms: Column) -> Column:
        return F.filter(terms, lambda t: F.substring(table, F.pmod(t, F.lit(CLASSES)).cast("int") + 1, F.lit(1)) == F.lit(b"\x01"))

    return let(term_hashes(F.coalesce(text, F.lit(""))), lambda every: let(
        in_lexicon(every), lambda known: hashed(F.when(F.size(known) > 0, known).otherwise(every))))


def likeness(a: Column, b: Column) -> Column:
    """Share of subsets with equal hashes among those that either text fills; equal fingerprints give 1."""
    pairs = F.arrays_zip(F.split(a, "-").alias("a"), F.split(b, "-").alias("b"))
    filled = F.filter(pairs, lambda x: (x["a"] != EMPTY) | (x["b"] != EMPTY))
    share = let(filled, lambda f: F.size(F.filter(f, lambda x: x["a"] == x["b"])) / F.greatest(F.size(f), F.lit(1)))
    return F.when(a == b, F.lit(1.0)).otherwise(share)


def fingerprint_documents(docs: DataFrame, text: str = "text", lexicon: bytes | None = None) -> DataFrame:
    """``docs`` with a ``fingerprint`` column; the lexicon is built from ``docs`` unless given."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text), lexicon or build_lexicon(docs, text)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
