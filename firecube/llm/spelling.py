"""Spelling variants: words one letter apart, and the common form behind a rare one.

Words that differ by one inserted, deleted or replaced letter have letter
multisets that differ in at most two places, and share their first or their
second half.  Each multiset is read as a binary vector whose places are dealt
over a few parts.  Two vectors that differ in at most d places agree on all
parts but some d, so the hashes of every choice of remaining parts, each with
one half of the word, are exact signatures: near words always share one.
An equality join finds the words that do, and the edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecube.llm.columns import stage

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Parts over which the places of a letter multiset are dealt.
PARTS = 3
# Letters that one numpy step holds.
STEP_LETTERS = 1 << 21
LONG_WORD = 256

# Words of one length may differ in two places; a word and one that is a letter
# longer differ in one.  Roles keep the two apart, and the shorter from the longer.
SAME, SHORTER, LONGER = range(3)
ROLES = [SAME] * (2 * math.comb(PARTS, 2)) + [SHORTER] * (2 * PARTS) + [LONGER] * (2 * PARTS)


def letter_runs(text: Column) -> Column:
    """The runs of letters of a text in order, with A-Z in lower case; none for NULL."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(RUN), F.lit(0))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that sums of them tell multisets apart."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_signatures(words: list[str]) -> np.ndarray:
    """One row of signatures per word, in the order of ``ROLES``; no word may be empty."""
    lengths = np.array([len(w) for w in words])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - starts[owner]

    # A place of the vector is a letter with how often it came before in the word.
    order = np.lexsort((codes, owner))
    letter = codes[order]
    first = np.concatenate([[True], (np.diff(letter) != 0) | (np.diff(owner[order]) != 0)])
    index = np.arange(len(codes))
    before = index - np.maximum.accumulate(np.where(first, index, 0))
    marks, part = _mix((letter << 32) + before), (letter + before) % PARTS
    sums = np.stack([np.add.reduceat(np.where(part == p, marks, np.uint64(0)), starts) for p in range(PARTS)])
    total = sums.sum(axis=0, dtype=np.uint64)

    def halves(length: np.ndarray) -> list[np.ndarray]:
        """Hashes of the first ``length // 2`` letters and of as many last ones as complete ``length``."""
        head, tail = (length // 2)[owner], (length - length // 2)[owner]
        back = lengths[owner] - 1 - place
        return [np.add.reduceat(np.where(place < head, _mix((codes << 32) + place), np.uint64(0)), starts),
                np.add.reduceat(np.where(back < tail, _mix((codes << 32) + back), np.uint64(0)), starts) + np.uint64(1)]

    def signatures(dropped: int, tag: int, length: np.ndarray) -> Iterator[np.ndarray]:
        for half in halves(length):
            for parts in combinations(range(PARTS), dropped):
                rest = total - sums[list(parts)].sum(axis=0, dtype=np.uint64)
                salt = _mix(np.array([sum(1 << p for p in parts) + (tag << PARTS)]))
                yield _mix(_mix(rest + salt) + _mix(length) + _mix(half))

    return np.stack([*signatures(2, 0, lengths), *signatures(1, 1, lengths), *signatures(1, 1, lengths - 1)], axis=1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        steps = np.cumsum([len(w) for w in words]) // STEP_LETTERS
        for rows in np.split(np.arange(len(words)), np.flatnonzero(np.diff(steps)) + 1):
            if len(rows):
                marks = word_signatures([words[i] for i in rows]).astype(np.int64)
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * marks.shape[1])
                part = batch.slice(rows[0], len(rows))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(marks.ravel()))], ["word", "n", "marks"])


def one_letter_apart(a: Column, b: Column) -> Column:
    """Whether two words, the second no shorter than the first, differ by one inserted, deleted or replaced letter."""
    def halving(same: Column, bit: Column) -> Column:
        step = F.pow(F.lit(2), bit).cast("int")
        equal = F.substring(a, same + 1, step) == F.substring(b, same + 1, step)
        return F.when((same + step <= F.length(a)) & equal, same + step).otherwise(same)

    # Letters before the first difference, found by steps of halving size.
    bits = F.sequence(F.floor(F.log2(F.length(a))).cast("int"), F.lit(0), F.lit(-1))
    same = F.aggregate(bits, F.lit(0), halving)
    rest = F.substring(b, same + 2, F.length(b))
    differ = rest == F.substring(a, same + 1 + (F.length(a) == F.length(b)).cast("int"), F.length(a))
    # The built-in distance is faster for ordinary words and takes the square of a long word's length.
    return F.when(F.length(a) <= LONG_WORD, F.levenshtein(a, b, 1) == 1).otherwise((a != b) & differ)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n) of distinct words exactly one letter apart, in both directions.

    ``words`` holds each word once, with its count ``n``.
    """
    signed = words.select("word", "n").mapInArrow(_sign, "word string, n bigint, marks array<bigint>")
    roles = F.array(*[F.lit(r).cast("tinyint") for r in ROLES])
    rows = signed.select("word", "n", F.posexplode("marks").alias("_i", "mark")).select(
        "mark", "word", "n", F.get(roles, F.col("_i")).alias("role"))
    a, b = rows.alias("a"), rows.alias("b")
    ordered = (((F.col("a.role") == SAME) & (F.col("b.role") == SAME) & (F.col("a.word") < F.col("b.word")))
               | ((F.col("a.role") == SHORTER) & (F.col("b.role") == LONGER)))
    # A few bytes of words become many rows of signatures, so sizes of files would mislead a broadcast.
    pairs = a.hint("merge").join(b, (F.col("a.mark") == F.col("b.mark")) & ordered
                   & one_letter_apart(F.col("a.word"), F.col("b.word")))
    one, two = F.struct("a.word", "a.n"), F.struct("b.word", "b.n")
    return pairs.select(one.alias("one"), two.alias("two")).distinct().select(F.inline(F.array(
        F.struct("one.word", "one.n", F.col("two.word").alias("near"), F.col("two.n").alias("near_n")),
        F.struct("two.word", "two.n", F.col("one.word").alias("near"), F.col("one.n").alias("near_n")))))


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the end of each chain of forms, of at most ``longest`` steps.

    Every pass doubles the steps that a root lies ahead.
    """
    ahead = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ahead = stage(ahead.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "word-roots")
    return ahead


def spelling_forms(occurrences: DataFrame, letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The frequent words of ``occurrences`` (word, one row each time it occurs) with their common forms.

    Words need ``letters`` letters and ``least`` occurrences; NULL and shorter
    words are left out.  ``form`` is the most frequent word one letter away
    (among equals the first in code-point order) if it is at least ``ratio``
    times as frequent, else NULL.  ``root`` follows forms to the last and is
    the word itself where there is none.  Returns word, form, root, n,
    n_near (words one letter away) and form_n.  No rows give no rows, and
    other columns are ignored.
    """
    counted = occurrences.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stage(counted.where(F.col("n") >= least), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    common = -F.col("_best.less") >= ratio * F.col("n")
    found = stage(near.select("word", "n_near", F.when(common, F.col("_best.near")).alias("form"),
                              F.when(common, -F.col("_best.less")).alias("form_n")), "spelling-near")
    # Each form is ``ratio`` times as frequent as the one before, which bounds a chain.
    top = words.agg(F.max("n")).first()[0] or 1
    roots = last_forms(found.where("form is not null"), longest=int(math.log(top, ratio)) + 1)
    return (words.join(found, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
