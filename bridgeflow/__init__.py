"""bridgeflow: Spark-native analytics for cross-chain transfer data.

The package turns raw warehouse extracts of a cross-chain gateway (token
transfers, message life-cycle events, token prices, chain and token
reference tables) into curated tables, overview figures, chart tables,
graph measures and streaming aggregates, all as Spark DataFrame plans.

Layout:

* ``sources``   reading raw files with declared schemas, bound-parameter SQL,
                the warehouse (JDBC) reader.
* ``functions`` column expressions shared by every job (UTC calendar
                buckets, name normalisation, JSON fields, safe ratios).
* ``operators`` DataFrame-in / DataFrame-out building blocks: curation,
                pricing, aggregations, flows, chart shapes, messages.
* ``graph``     graph jobs on edge tables (PageRank, components, ...).
* ``plans``     jobs that write stored tables (curated load, incremental
                refresh, merge, dashboard refresh).
* ``streaming`` Structured Streaming jobs over the raw feeds.
* ``reports``   one function per named report, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
