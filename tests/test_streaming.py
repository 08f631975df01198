"""Streaming ingest: batch boundaries and restarts do not change the result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from firecube.streaming.ingest import daily_fire_counts, daily_table, fire_ingest, fire_table
from tests.compare import assert_same_rows


def _split(spark, sf, folder, parts):
    raw = spark.read.parquet(os.path.join(sf, "fire_detections.parquet"))
    bucket = F.abs(F.xxhash64(*raw.columns)) % parts
    for i in range(parts):
        raw.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _land(src_dirs, landing):
    os.makedirs(landing, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(landing, f"f{i}-{name}"))


def test_batches_and_restart_give_the_same_table(spark, sf0001, scratch_dir):
    parts = _split(spark, sf0001, os.path.join(scratch_dir, "split"), 3)
    one_go = os.path.join(scratch_dir, "all")
    _land(parts, one_go)
    fire_ingest(spark, one_go, os.path.join(scratch_dir, "t1"), os.path.join(scratch_dir, "c1"))
    whole = fire_table(spark, os.path.join(scratch_dir, "t1"))

    landing = os.path.join(scratch_dir, "landing")
    _land(parts[:2], landing)
    target, ckpt = os.path.join(scratch_dir, "t2"), os.path.join(scratch_dir, "c2")
    fire_ingest(spark, landing, target, ckpt, files_per_batch=1)
    _land(parts[2:], landing + "-late")
    for name in os.listdir(landing + "-late"):
        os.link(os.path.join(landing + "-late", name), os.path.join(landing, name))
    fire_ingest(spark, landing, target, ckpt, files_per_batch=1)   # restart on the same checkpoint
    split = fire_table(spark, target)
    assert_same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in whole.collect()], "ingest")
    assert whole.count() > 0


def test_daily_counts_survive_restart(spark, sf0001, scratch_dir):
    parts = _split(spark, sf0001, os.path.join(scratch_dir, "split"), 2)
    landing = os.path.join(scratch_dir, "landing")
    _land(parts[:1], landing)
    target, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    daily_fire_counts(spark, landing, target, ckpt)
    daily_fire_counts(spark, landing, target, ckpt)                 # nothing new: nothing counted twice
    _land(parts[1:], landing + "-2")
    for name in os.listdir(landing + "-2"):
        os.link(os.path.join(landing + "-2", name), os.path.join(landing, name))
    daily_fire_counts(spark, landing, target, ckpt)
    got = daily_table(spark, target)
    from firecube.plans.cleaning import clean_fires

    want = (clean_fires(spark.read.parquet(os.path.join(sf0001, "fire_detections.parquet")))
            .where("data_hora is not null")
            .groupBy(F.to_date("data_hora").alias("dia"), "sigla_uf")
            .agg(F.count(F.lit(1)).alias("n_focos"), F.sum("potencia_radiativa_fogo").alias("soma_potencia")))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "daily")


def test_compact_snapshot_equals_table(spark, sf0001, scratch_dir):
    from firecube.streaming.ingest import compact

    landing = os.path.join(scratch_dir, "landing")
    _land(_split(spark, sf0001, os.path.join(scratch_dir, "split"), 2), landing)
    target = os.path.join(scratch_dir, "t")
    fire_ingest(spark, landing, target, os.path.join(scratch_dir, "c"), files_per_batch=1)
    table = fire_table(spark, target)
    snap = compact(spark, table, os.path.join(scratch_dir, "snapshot"))
    assert snap.exceptAll(table).count() == 0 and table.exceptAll(snap).count() == 0
