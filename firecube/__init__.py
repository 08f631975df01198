"""firecube: a dimensional warehouse and OLAP toolkit on Spark DataFrames.

Layers, from the bottom up:

* ``functions`` -- column expressions (calendar parts, seasons, code parsing).
* ``operators`` -- schema-independent ``DataFrame -> DataFrame`` building blocks:
  dense surrogate keys, lookups, deduplication, grouping sets, drill-across,
  pivots, statistics and data-quality rules.
* ``sources`` -- readers, writers and job specs.
* ``plans`` -- the fire / weather warehouse built from those blocks: cleaning,
  dimensions, facts, OLAP queries, audits, incremental loads and maintenance.
* ``streaming`` -- continuous ingest with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
