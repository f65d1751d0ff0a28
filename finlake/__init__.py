"""finlake: a company-fundamentals warehouse built on Spark DataFrames.

Landed provider data (daily price bars, financial-statement cells, company
profile payloads, a universe file and index constituent pages) is merged by
key, staged into typed tables, and turned into trailing-twelve-month
snapshots, valuation and profitability ratios, year-over-year growth,
capital-structure breakdowns, sector benchmarks and data-quality reports.

Layers:

* ``finlake.functions``  column expressions (names, ratios, labels, rounding)
* ``finlake.operators``  generic DataFrame operators (keyed merge, as-of join,
  pivots and unpivots, ranking, peer statistics, checks)
* ``finlake.sources``    landing tables, universe file, payloads, HTML pages, sinks
* ``finlake.plans``      the warehouse's tables as compositions of operators
* ``finlake.streaming``  file-arrival driven merges with Structured Streaming
* ``finlake.jobs``       one function per published table, reading a landing root
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
