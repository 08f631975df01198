"""Mix the sources of a corpus to target weights.

Every source has an exact target in words.  Its documents are permuted by a
hash and cut into blocks of that order; a splitting tree then deals the blocks
that each source contributes over the output shards, drawing every split from
the multivariate hypergeometric distribution.  A shard receives disjoint runs
of permuted blocks and shuffles them locally.  What a row contributes follows
from its own hash and one small row per source, so texts never move to decide.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firecube.llm.columns import let, put_back, set_aside, stage, words

# Hash blocks per source; a power of two.
BLOCK_BITS = 12
BLOCKS = 1 << BLOCK_BITS
SHARDS = 32
WEIGHTS = (3.0, 1.0, 2.0)
# Only documents above this share of their source are cut to meet its target.
LARGE = 0.001


def word_targets(sizes: np.ndarray, weights: np.ndarray, share: float, cap: float) -> np.ndarray:
    """Split ``share`` of all words by weight; no source exceeds ``cap`` times its size.

    What capped sources cannot take is shared again by weight among the rest,
    until no target is above its cap.
    """
    limit = cap * sizes
    target = np.zeros(len(sizes))
    open_ = sizes > 0
    left = min(share * sizes.sum(), limit.sum())
    while open_.any():
        fair = np.where(open_, left * weights / weights[open_].sum(), 0)
        full = open_ & (fair >= limit)
        if not full.any():
            target[open_] = fair[open_]
            break
        target[full] = limit[full]
        left -= limit[full].sum()
        open_ &= ~full
    return target


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) that each shard (columns) gets; rows sum to ``quotas``.

    The shards are halved recursively.  Each half receives its part of all
    blocks as a random draw without replacement, so shards are equally large
    and their mix varies no more than chance demands.
    """
    rng = np.random.default_rng(seed)
    out = np.zeros((len(quotas), shards), dtype=np.int64)

    def split(q: np.ndarray, lo: int, hi: int) -> None:
        if hi - lo == 1:
            out[:, lo] = q
            return
        mid = (lo + hi) // 2
        left = rng.multivariate_hypergeometric(q, int(q.sum()) * (mid - lo) // (hi - lo), method="marginals")
        split(left, lo, mid)
        split(q - left, mid, hi)

    split(quotas.astype(np.int64), 0, shards)
    return out


def _order(columns: Sequence[Column], seed: int) -> Column:
    """A non-negative 63-bit hash that permutes the rows of a source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def _cut_points(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the hash up to which documents give one more copy, and the share that the ones at it give.

    They give all or nothing, whichever is nearer to the target, unless they are a large part of the source.
    """
    block = F.shiftright("order", 63 - BLOCK_BITS)
    w = Window.partitionBy("source").orderBy("block")
    totals = sized.groupBy("source", block.alias("block")).agg(F.sum("size").alias("words"))
    crossed = (totals.join(F.broadcast(plan), totals["source"].eqNullSafe(plan["name"]))
               .withColumn("before", F.sum("words").over(w) - F.col("words"))
               .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
               .select("name", "source_size", F.col("block").alias("cut"), "before", "rest"))
    inside = (sized.join(F.broadcast(crossed), sized["source"].eqNullSafe(crossed["name"]) & (block == F.col("cut")))
              .groupBy("source", "source_size", "order", "before", "rest").agg(F.sum("size").alias("words")))
    v = Window.partitionBy("source").orderBy("order")
    share = (F.col("rest") - F.col("ahead")) / F.col("words")
    return (inside.withColumn("ahead", F.col("before") + F.sum("words").over(v) - F.col("words"))
            .where((F.col("ahead") < F.col("rest")) & (F.col("ahead") + F.col("words") >= F.col("rest")))
            .select("source", "order", F.when(F.col("words") > LARGE * F.col("source_size"), share)
                    .otherwise(F.round(share)).alias("share")))


def plan_mixture(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                 weights: Sequence[float] = WEIGHTS, share: float = 1.5, cap: float = 2.0,
                 shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """``docs`` with what each row gives to the mixture.

    Adds ``_size`` (words), ``_source_size``, ``_target`` and ``_copies``, an
    array of (shard, words, place) with one entry per copy taken.  Sources in
    code-point order, NULL last, repeat the given weights.  Documents are taken
    whole; only one that is a large part of its source gives a part of its words.  Rows
    without words give nothing.  The driver holds one row per source.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    order = _order([F.col(key), size], seed)
    sized = stage(docs.select(F.col(source).alias("source"), size.alias("size"), order.alias("order")), "mixing")
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] if r["source"] is not None else ""))
    sizes = np.array([r["size"] for r in rows], dtype=float)
    target = word_targets(sizes, np.resize(np.array(weights, dtype=float), len(rows)), share, cap)
    whole = np.floor(np.divide(target, sizes, out=np.zeros(len(rows)), where=sizes > 0) + 1e-12)
    rest = np.rint(target - whole * sizes)
    blocks = np.rint(np.divide(target, sizes, out=np.zeros(len(rows)), where=sizes > 0) * BLOCKS)
    dealt = np.cumsum(split_quotas(blocks, shards, seed), axis=1)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(r["source"], int(r["size"]), float(t), int(c), int(q), [int(x) for x in d])
         for r, t, c, q, d in zip(rows, target, whole, rest, dealt, strict=True)],
        "name string, source_size bigint, target double, whole int, rest bigint, dealt array<bigint>")
    cuts = {r["source"]: (r["order"], r["share"]) for r in _cut_points(sized, plan.where("rest > 0").select("name", "source_size", "rest")).collect()}
    plan = spark.createDataFrame(
        [(*r, *cuts.get(r["name"], (-1, 0.0))) for r in plan.collect()],
        "_name string, _source_size bigint, _target double, _whole int, _rest bigint, _dealt array<bigint>, _cut bigint, _share double")

    extra = (F.when(F.col("_order") < F.col("_cut"), F.col("_size"))
             .when(F.col("_order") == F.col("_cut"), F.rint(F.col("_size") * F.col("_share")).cast("bigint"))
             .otherwise(F.lit(0).cast("bigint")))
    block = F.shiftright("_order", 63 - BLOCK_BITS)

    def copy(taken: Column, i: Column) -> Column:
        at = i * BLOCKS + block
        shard = F.least(F.size(F.filter("_dealt", lambda d: d <= at)), F.lit(shards - 1))
        return F.struct(shard.alias("shard"), taken.alias("words"), F.xxhash64(F.lit(seed + 1), "_order", i).alias("place"))

    taken = F.concat(F.array_repeat("_size", F.col("_whole")), F.array(extra))
    out = docs.withColumn("_size", size).withColumn("_order", order)
    out = out.join(F.broadcast(plan), out[source].eqNullSafe(plan["_name"]), "left")
    copies = F.filter(F.transform(taken, copy), lambda c: c["words"] > 0)
    return out.withColumn("_copies", copies).drop("_name", "_whole", "_rest", "_dealt", "_cut", "_share", "_order")


def draw_mixture(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixture itself: one row per copy, its shard in ``_shard``, shuffled inside the shard.

    A document that gives a part of its words is cut after them, its white
    space turned into single spaces.
    """
    planned = plan_mixture(docs, text=text, **options).withColumn("_copy", F.explode("_copies"))
    part = let(words(F.col(text)), lambda w: F.array_join(F.slice(w, 1, F.col("_copy.words").cast("int")), " "))
    cut = F.when(F.col("_copy.words") < F.col("_size"), part).otherwise(F.col(text))
    return (planned.withColumn(text, cut).withColumn("_shard", F.col("_copy.shard"))
            .withColumn("_place", F.col("_copy.place"))
            .repartition(F.col("_shard"), F.pmod("_place", F.lit(64)))
            .sortWithinPartitions("_shard", "_place")
            .select(*docs.columns, "_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    taken = F.aggregate("_copies", F.lit(0).cast("bigint"), lambda acc, c: acc + c["words"])
    return plan_mixture(docs).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), taken.alias("taken"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture of ``docs``; rows repeat where a source counts more than once.

    Columns, whatever their names, are unchanged, but ``n_chars`` follows a cut text.
    """
    used = ("doc_id", "text", "source")
    mixed = draw_mixture(set_aside(docs, *used))
    mixed = mixed.select(*put_back(mixed, docs, *used))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else mixed
