"""The warehouse in an external relational database, over JDBC.

Loading truncates each table instead of dropping it, so the database's own
DDL, keys and grants survive; dimensions go before the facts that reference
them.  Reading back splits a table into parallel ranges of its integer key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from firecube.plans.schemas import WAREHOUSE_TABLES
from firecube.plans.warehouse import Warehouse
from firecube.sources.readers import read_jdbc
from firecube.sources.sinks import JDBC_BATCH_ROWS, write_jdbc

# Integer key of each table, used to split parallel reads.
TABLE_KEYS = {
    "dim_data": "id_data",
    "dim_horario_clima": "id_horario",
    "dim_horario_queimada": "id_horario",
    "dim_local_clima": "id_local",
    "dim_local_queimada": "id_local",
    "fct_queimada": "id_data",
    "fct_clima": "id_data",
}


def load_warehouse(wh: Warehouse, url: str, properties: Mapping[str, str], schema: str | None = None,
                   batch_rows: int = JDBC_BATCH_ROWS, writers: int | None = None) -> dict[str, int]:
    """Bulk-load the seven tables (truncate, then insert in batches).

    ``writers`` caps the number of concurrent connections by coalescing each
    table to that many partitions.  Returns the rows sent per table.
    """
    sent = {}
    for name in WAREHOUSE_TABLES:
        df = wh.tables()[name]
        if writers:
            df = df.coalesce(writers)
        target = f"{schema}.{name}" if schema else name
        write_jdbc(df, url, target, "overwrite", properties, batch_rows)
        sent[name] = df.count()
    return sent


def read_table(spark: SparkSession, url: str, name: str, properties: Mapping[str, str],
               partitions: int = 8, schema: str | None = None) -> DataFrame:
    """Read one table back in ``partitions`` parallel ranges of its key."""
    table = f"{schema}.{name}" if schema else name
    key = TABLE_KEYS[name]
    bounds = read_jdbc(spark, url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) b",
                       properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return read_jdbc(spark, url, table, properties=properties)
    return read_jdbc(spark, url, table, partition_column=key, lower_bound=int(bounds["lo"]),
                     upper_bound=int(bounds["hi"]) + 1, num_partitions=partitions, properties=properties)
