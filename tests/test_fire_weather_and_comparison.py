"""Weather before fires, screened deliveries, compared builds and table layouts on small literal tables."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from firecube.plans.maintenance import cluster_table
from firecube.plans.prevailing import weather_before_fire
from firecube.plans.schemas import RAW_FIRES
from firecube.plans.screening import screen_delivery, split_delivery
from firecube.plans.warehouse import build_warehouse
from firecube.session import new_work_dir
from tests.literal import at, fire, raw_sources, reading


def test_weather_before_fire_equals_brute_force(spark):
    rnd, start = random.Random(3), at(2023, 12, 25, 0, 0)
    places = [("1100015", "AX"), ("1200013", "BQ"), ("1300011", "CJ")]
    # The third municipality has no readings; readings have gaps of days and hold NULLs.
    weather = [reading(start + timedelta(hours=6 * h), code=c, uf=u, temp=rnd.choice([None, float(h)]))
               for c, u in places[:2] for h in rnd.sample(range(60), 12)]
    fires = [fire(start + timedelta(minutes=rnd.randrange(-2000, 26_000)), code=c, uf=u, frp=float(i))
             for i, (c, u) in enumerate(rnd.choices(places, k=150))] + [fire(start, code="NA"), fire(None)]
    fires += [fire(weather[0][3], code=weather[0][2], uf=weather[0][1], frp=999.0)]    # at the minute of a reading
    wh = build_warehouse(spark, raw_sources(spark, fires, weather))
    got = weather_before_fire(wh).join(wh.dim_data, "id_data").join(wh.dim_local_queimada, "id_local").collect()
    want = {}
    for f in fires:
        past = [w for w in weather if f[2] and w[2] == f[5] and w[3] <= f[2]]
        last = max(past, key=lambda w: w[3], default=None)
        want[f[2], f[5]] = (last[3], (f[2] - last[3]) // timedelta(minutes=1), last[10]) if last else (None, None, None)
    assert len(got) == len({(f[2], f[5]) for f in fires if f[2] and f[5] != "NA"})
    for r in got:
        assert (r.hora_leitura, r.idade_minutos, r.temperatura) == want[r.date_time_iso, str(r.id_municipio)]


def test_screening_splits_a_delivery(spark):
    t = at(2024, 12, 1, 3, 0)
    rows = [fire(t), fire(t), fire(t, dry=-999.0, risk=-999.0), fire(t, frp=None, rain=None),
            fire(None, bioma=None, uf="", code="12a", lat=None, lon=0.0, dry=-1.0, rain=-999.0, risk=math.nan, frp=-11.0),
            fire(t, bioma="cerrado"), fire(t, bioma="cerrado"), fire(t, uf="AX ", lat=math.nan)]
    delivery = spark.createDataFrame(rows, RAW_FIRES)
    root = new_work_dir(spark, "test-screening")
    held = split_delivery(delivery, f"{root}/accepted", f"{root}/held")
    everything = "data_hora,bioma,sigla_uf,id_municipio,latitude,longitude,dias_sem_chuva,precipitacao,risco_fogo,potencia_radiativa_fogo"
    assert sorted(r.falhas for r in held.collect()) == ["bioma", "bioma", everything, "sigla_uf,latitude"]
    accepted = spark.read.parquet(f"{root}/accepted")
    assert accepted.schema == delivery.schema and accepted.count() == 4
    assert accepted.unionAll(held.drop("falhas")).exceptAll(delivery).count() == 0
    assert screen_delivery(delivery.limit(0)).count() == 0


def test_either_key_skips_files(spark):
    rows = spark.range(64_000).select((F.rand(1) * 8000).cast("int").alias("id_data"), (F.rand(2) * 5000).cast("int").alias("id_local"), "id")
    rows = rows.unionByName(spark.createDataFrame([(None, None, 1), (5, None, 2)], "id_data int, id_local int, id bigint"))
    target = new_work_dir(spark, "test-layout")
    cluster_table(rows, target, ["id_data", "id_local"], 16, max_records_per_file=3000, interleave=True)
    files = [pq.ParquetFile(p.removeprefix("file:")) for p in spark.read.parquet(target).inputFiles()]
    assert sum(f.metadata.num_rows for f in files) == rows.count() and max(f.metadata.num_rows for f in files) <= 3000
    for column, low, high in [(0, 4000, 4080), (1, 3000, 3100)]:    # about a month, a small state
        spans = [[f.metadata.row_group(g).column(column).statistics for g in range(f.num_row_groups)] for f in files]
        read = sum(any(s.min <= high and s.max >= low for s in groups) for groups in spans)
        assert read * 3 <= len(files), (column, read, len(files))
