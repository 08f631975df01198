"""Heuristic quality rules over whole texts, as one projection.

A table of thresholds is compiled into a single Spark expression.  Every
metric comes from built-in functions, so the whole rule set runs inside one
scan of the documents, without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.llm.columns import let, put_back, set_aside, words

SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine ist mit nicht sich und von zu "
    "au des du en est et il la le les ne pas que qui un une "
    "como con de del el es las los no para por se su y"
).split()


class Threshold(NamedTuple):
    """Reject a text whose ``metric`` is below ``low`` or above ``high``; texts under ``min_words`` are exempt."""

    metric: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


# Limits for running prose.  Ratios are per word, except the share of
# repeated lines, which is per line with a word.
PROSE = (
    Threshold("n_words", low=50),
    Threshold("repeat_share", high=0.5),
    Threshold("mean_word_length", low=2, high=15),
    Threshold("symbol_ratio", high=0.25),
    Threshold("stop_word_ratio", low=0.02, min_words=50),
    Threshold("dup_line_share", high=0.6),
    Threshold("exclaimed_share", high=0.5),
)
# The two limits that a text must always meet.
BASE = PROSE[:2]


def repeated_window_words(tokens: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in ``tokens``.

    Windows are sorted by their hash, so equal ones are neighbours; the words
    that the repeated windows cover are then counted once each.
    """

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - size)
        return F.sort_array(F.transform(at, lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(size)]).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, j: x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(size), F.coalesce(F.get(p, j + 1) - x, F.lit(size))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    found = let(tokens, lambda w: let(windows(w), lambda s: let(
        F.sort_array(F.transform(repeated(s), lambda x: x["i"])), covered)))
    return F.when(F.size(tokens) < size, F.lit(0).cast("bigint")).otherwise(found)


def text_metrics(text: Column) -> Column:
    """A struct of counts over one whole text; NULL counts as a text without words.

    ``word_chars`` counts code points inside words; ``n_dup_lines`` counts
    lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("lines"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
            F.size(F.filter(w, lambda x: x.endswith("!!"))).cast("bigint").alias("n_exclaimed"),
        )

    return let(words(text), counts)


def ratios(m: Column) -> dict[str, Column]:
    """The metrics that thresholds may name, from the struct of :func:`text_metrics`."""
    per_word = F.greatest(m["n_words"], F.lit(1))
    return {
        "n_words": m["n_words"],
        "mean_word_length": m["word_chars"] / per_word,
        "symbol_ratio": m["n_symbols"] / per_word,
        "stop_word_ratio": m["n_stop_words"] / per_word,
        "exclaimed_share": m["n_exclaimed"] / per_word,
        "repeat_share": m["n_repeat_words"] / per_word,
        "dup_line_share": m["lines"]["dup"] / F.greatest(m["lines"]["n"], F.lit(1)),
    }


def compile_rules(rules: Sequence[Threshold], m: Column) -> Column:
    """One boolean expression: true for a text that breaks any of the rules."""
    known = ratios(m)
    broken = F.lit(False)
    for r in rules:
        value = known[r.metric]
        outside = F.lit(False)
        if r.low is not None:
            outside = outside | (value < r.low)
        if r.high is not None:
            outside = outside | (value > r.high)
        broken = broken | (outside & (m["n_words"] >= r.min_words))
    return broken


def score_rules(docs: DataFrame, text: str = "text", rules: Sequence[Threshold] = PROSE,
                base: Sequence[Threshold] = BASE) -> DataFrame:
    """Add ``_metrics``, ``base_failed`` and ``kept`` to every row.

    A NULL or empty text has no words and fails the length rule.  Repeated
    rows are judged alike, one by one.
    """
    out = docs.withColumn("_metrics", text_metrics(F.col(text)))
    m = F.col("_metrics")
    return (out.withColumn("base_failed", compile_rules(base, m))
            .withColumn("kept", ~F.col("base_failed") & ~compile_rules(rules, m)))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the prose rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    m = F.col("_metrics")
    return score_rules(docs).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["lines"]["dup"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), "base_failed", "kept")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that pass the prose rules; its columns, whatever their names, are unchanged."""
    kept = score_rules(set_aside(docs, "text")).where("kept")
    return kept.select(*put_back(kept, docs, "text"))
