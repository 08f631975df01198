"""From raw documents to encoded training text.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables, and returns a DataFrame.  ``run`` writes every
stage to the shared folder, so a restart or a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firecube.llm.columns import stage
from firecube.llm.mixing import mix_sources
from firecube.llm.near_duplicates import drop_near_duplicates
from firecube.llm.piece_lattice import encode_rows
from firecube.llm.quality_rules import drop_low_quality
from firecube.llm.secrets import mask_live_secrets

STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_live_secrets),
    ("source mixture", mix_sources),
    ("piece encoding", encode_rows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
