"""Secrets in a corpus, told apart by who else holds them.

Patterns find credentials in every text.  The hash of each found value is then
counted over the whole corpus by distinct owner and distinct repository.  A
value that many owners hold is a copied example; one that few owners hold
looks like a live credential.  The same counts decide about bare tokens, which
no pattern can tell from other random strings: they count as secrets only when
they belong to few owners.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.llm.columns import let, put_back, row_key, running_total, set_aside, stage

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:string>"


class Pattern(NamedTuple):
    """Matches of ``regex`` whose ``group`` has at least ``length`` characters."""

    kind: str
    regex: str
    group: int = 0
    length: int = 1


# Credentials that their form gives away.
CERTAIN = (
    Pattern("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Pattern("access", r"AKIA[A-Z0-9]{14,}"),
    Pattern("hex", r"[0-9a-f]{16,}"),
    Pattern("key_block", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----"),
)
# Random-looking strings with upper case, lower case and digits; ownership decides.
BARE = Pattern("bare", r"\b(?=[A-Za-z_-]{0,40}[0-9])(?=[a-z0-9_-]{0,40}[A-Z])(?=[A-Z0-9_-]{0,40}[a-z])[A-Za-z0-9_-]{24,}")
# A value that this many owners hold is an example that people copy.
EXAMPLE_OWNERS = 5


def find_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Non-overlapping matches, left to right, as spans in code points (end exclusive).

    Splitting the text at the matches gives the gaps between them; the running
    total of gap and match lengths gives every position.
    """
    regex = F.lit(pattern.regex)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(pattern.group)) if pattern.group else found

    def spans(m: Column, v: Column, gaps: Column) -> Column:
        steps = F.transform(m, lambda x, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(m, i - 1)), F.lit(0)))
        return let(running_total(steps), lambda starts: F.transform(m, lambda x, i: F.struct(
            F.get(starts, i).alias("start"), F.lit(rank).alias("rank"), F.lit(pattern.kind).alias("kind"),
            (F.get(starts, i) + F.length(x)).alias("end"), F.get(v, i).alias("value"))))

    located = let(found, lambda m: let(values, lambda v: let(
        F.split(text, pattern.regex, -1), lambda gaps: spans(m, v, gaps))))
    long_enough = F.filter(located, lambda x: F.length(x["value"]) >= pattern.length)
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern.regex), long_enough.cast(f"array<{SPAN}>")).otherwise(none)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def ownership(values: DataFrame) -> DataFrame:
    """Distinct owners and repositories per ``value`` (columns value, owner, repository).

    Three partial aggregations; a value in a third of all rows is combined
    where it is read, before anything moves.  NULL owners count as one owner.
    """
    known = values.select("value", F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"),
                          F.coalesce(F.col("repository").cast("string"), F.lit("")).alias("repository"))
    return (known.distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))


def scan_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document with the secrets found in its text.

    Returns ``key`` (see :func:`scan_key`), the repository column, ``certain``
    (spans of the certain patterns, by start), ``live`` (spans of any pattern
    whose value fewer than ``example_owners`` owners hold).  NULL texts hold
    nothing; repeated rows give repeated results with the same key.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    certain = F.sort_array(F.concat(*[find_spans(body, p, i) for i, p in enumerate(CERTAIN)]))
    hashed = lambda spans: F.transform(spans, lambda x: x.withField("value", F.md5(x["value"])))
    found = stage(docs.select(
        scan_key(docs, text, owner, repository).alias("key"), F.col(repository).alias("repository"),
        F.col(owner).alias("owner"), hashed(certain).alias("certain"),
        hashed(find_spans(body, BARE, len(CERTAIN))).alias("bare")), "secrets")
    each = found.select("key", "repository", "owner", F.explode(F.concat("certain", "bare")).alias("span"))
    counts = ownership(each.select(F.col("span.value").alias("value"), "owner", "repository"))
    few = counts.where(F.col("owners") < example_owners).select("value")
    live = (each.select("key", "span", F.col("span.value").alias("value")).join(few, "value")
            .groupBy("key").agg(F.sort_array(F.collect_set("span")).alias("live")))
    return (found.select("key", "repository", "certain").join(live, "key", "left")
            .withColumn("live", F.coalesce("live", F.array().cast(f"array<{SPAN}>"))))


def scan_key(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id") -> Column:
    """The key that links a document to its row of :func:`scan_secrets`."""
    return row_key(docs[repository], docs[owner], docs[text])


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in every document; ``n_live`` counts those that few owners hold."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("certain", lambda x: x["rank"] < 3)
    count = lambda kind: F.size(F.filter("certain", lambda x: x["kind"] == kind)).cast("bigint")
    every = F.sort_array(F.array_union("certain", "live"))
    return found.select(
        F.col("repository").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(every).alias("spans"), F.size("live").cast("bigint").alias("n_live"),
        (F.size(every) - F.size("live")).cast("bigint").alias("n_copied"))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans get one mask."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        kept = F.substring(text, acc["at"].cast("int") + 1, (x["start"] - acc["at"]).cast("int"))
        fresh = F.struct(x["end"].alias("at"), F.concat(acc["out"], kept, F.lit(mask)).alias("out"))
        longer = F.struct(F.greatest(acc["at"], x["end"]).alias("at"), acc["out"].alias("out"))
        return F.when(x["start"] >= acc["at"], fresh).otherwise(longer)

    return F.aggregate(spans, start, step,
                       lambda acc: F.concat(acc["out"], F.substring(text, acc["at"].cast("int") + 1, F.length(text))))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with live-looking secrets masked in the text; no row is dropped, copied examples stay.

    All other columns, whatever their names, are unchanged.
    """
    used = ("doc_id", "text", "source")
    own = set_aside(docs, *used)
    live = scan_secrets(own).where(F.size("live") > 0).select("key", "live").dropDuplicates(["key"])
    keyed = own.withColumn("_key", scan_key(own))
    text = F.when(F.col("live").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("live")))
    joined = keyed.join(live, keyed["_key"] == live["key"], "left").withColumn("text", text)
    return joined.select(*put_back(joined, docs, *used))
