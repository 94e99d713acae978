"""Rebuilding every chart table of the overview dashboard in one run.

The raw tables are read once with their declared schemas: the curated
transfers (valued) and the kept message events are materialised in the
checkpoint folder, and every chart table is computed from those.  Each
chart table is written to ``<out>/<name>``; a table whose write completed
(``_SUCCESS`` present) is skipped on a rerun, so a restart after a stop
only rebuilds what is missing and ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.graph import algorithms
from bridgeflow.operators import flows, messages, overview
from bridgeflow.sources.files import is_complete
from bridgeflow.tables import TransferData


def chart_builders(d: TransferData) -> dict[str, Callable[[], DataFrame]]:
    """The dashboard's chart tables, each with its default parameters."""
    def route_flows():
        return flows.route_flows(d.valued_transfers)

    return {
        "overview_kpis": lambda: overview.kpis(d.valued_transfers),
        "volume_series": lambda: overview.volume_series(d.valued_transfers, "day"),
        "volume_series_filled": lambda: overview.volume_series_filled(d.valued_transfers, d.chains),
        "top_chains_with_other": lambda: overview.top_destinations_with_other(d.valued_transfers, d.chains),
        "route_flows": route_flows,
        "sankey_nodes": lambda: flows.sankey_nodes(route_flows(), d.chains),
        "sankey_links": lambda: flows.sankey_links(route_flows(), flows.sankey_nodes(route_flows(), d.chains)),
        "route_heatmap_cells": lambda: flows.heatmap_cells(route_flows(), d.chains),
        "status_mix": lambda: overview.status_mix(d.valid_transfers),
        "message_delay_stats": lambda: messages.delay_stats(messages.first_execution(d.kept_events)),
        "chain_net_flow": lambda: flows.net_flow(d.valued_transfers),
        "chain_pagerank": lambda: algorithms.pagerank(flows.chain_edges(route_flows(), loops=False), weight="n")
        .select(F.col("node").alias("chain_id"), "rank"),
    }


def refresh_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every chart table below ``out_dir``; return (name, rows) per table."""
    d = TransferData(spark, data_dir)
    builders = chart_builders(d)
    pending = [name for name in builders if not is_complete(spark, f"{out_dir}/{name}")]
    if pending:
        d.materialize(["valued_transfers", "kept_events"])
    for name in pending:
        builders[name]().write.mode("overwrite").parquet(f"{out_dir}/{name}")
    rows = [(name, spark.read.parquet(f"{out_dir}/{name}").count()) for name in builders]
    return spark.createDataFrame(rows, "name string, rows bigint")
