"""Every report with a stated SQL equivalent agrees with DuckDB on the sf0.01 sample."""

from __future__ import annotations

import pytest

from bridgeflow import reports
from bridgeflow.graph import duckdb_statements as graph_sql
from bridgeflow.operators import (
    backlog,
    curated,
    delivery_times,
    flows,
    journeys,
    messages,
    overview,
    pricing,
    quality,
    revisions,
    shortfalls,
    trends,
)
from bridgeflow.plans import refresh, route_store
from bridgeflow.streaming import duckdb_statements as stream_sql
from compare import diff, duck_connection

CASES = {
    "load_transfers": (reports.load_transfers, curated.LOAD_TRANSFERS_SQL),
    "quarantine_transfers": (reports.quarantine_transfers, curated.QUARANTINE_TRANSFERS_SQL),
    "latest_transfer_status": (reports.latest_transfer_status, curated.LATEST_TRANSFER_STATUS_SQL),
    "load_prices": (reports.load_prices, pricing.LOAD_PRICES_SQL),
    "value_transfers_usd": (reports.value_transfers_usd, pricing.VALUE_TRANSFERS_USD_SQL),
    "load_message_events": (reports.load_message_events, messages.LOAD_MESSAGE_EVENTS_SQL),
    "overview_kpis": (reports.overview_kpis, overview.OVERVIEW_KPIS_SQL),
    "volume_series": (reports.volume_series, overview.VOLUME_SERIES_SQL),
    "cumulative_volume": (reports.cumulative_volume, overview.CUMULATIVE_VOLUME_SQL),
    "moving_average_volume": (reports.moving_average_volume, overview.MOVING_AVERAGE_VOLUME_SQL),
    "period_change": (reports.period_change, overview.PERIOD_CHANGE_SQL),
    "kpi_period_delta": (reports.kpi_period_delta, overview.KPI_PERIOD_DELTA_SQL),
    "volume_share": (reports.volume_share, overview.VOLUME_SHARE_SQL),
    "top_chains_with_other": (reports.top_chains_with_other, overview.TOP_CHAINS_WITH_OTHER_SQL),
    "top_tokens_per_chain": (reports.top_tokens_per_chain, overview.TOP_TOKENS_PER_CHAIN_SQL),
    "top_senders_share": (reports.top_senders_share, overview.TOP_SENDERS_SHARE_SQL),
    "usd_value_histogram": (reports.usd_value_histogram, overview.USD_VALUE_HISTOGRAM_SQL),
    "size_bands": (reports.size_bands, overview.SIZE_BANDS_SQL),
    "usd_quantiles_exact": (reports.usd_quantiles_exact, overview.USD_QUANTILES_EXACT_SQL),
    "status_mix": (reports.status_mix, overview.STATUS_MIX_SQL),
    "activity_heatmap": (reports.activity_heatmap, overview.ACTIVITY_HEATMAP_SQL),
    "new_returning_senders": (reports.new_returning_senders, overview.NEW_RETURNING_SENDERS_SQL),
    "sender_cohort_retention": (reports.sender_cohort_retention, overview.SENDER_COHORT_RETENTION_SQL),
    "route_flows": (reports.route_flows, flows.ROUTE_FLOWS_SQL),
    "route_matrix": (reports.route_matrix, flows.ROUTE_MATRIX_SQL),
    "route_subtotals": (reports.route_subtotals, flows.ROUTE_SUBTOTALS_SQL),
    "chain_metrics_long": (reports.chain_metrics_long, flows.CHAIN_METRICS_LONG_SQL),
    "token_bridge_balance": (reports.token_bridge_balance, flows.TOKEN_BRIDGE_BALANCE_SQL),
    "fee_revenue_by_route": (reports.fee_revenue_by_route, flows.FEE_REVENUE_BY_ROUTE_SQL),
    "route_changes": (reports.route_changes, flows.ROUTE_CHANGES_SQL),
    "chain_degrees": (reports.chain_degrees, flows.CHAIN_DEGREES_SQL),
    "chain_graph_summary": (reports.chain_graph_summary, flows.CHAIN_GRAPH_SUMMARY_SQL),
    "route_reciprocity": (reports.route_reciprocity, flows.ROUTE_RECIPROCITY_SQL),
    "sankey_links": (reports.sankey_links, flows.SANKEY_LINKS_SQL),
    "route_heatmap_cells": (reports.route_heatmap_cells, flows.ROUTE_HEATMAP_CELLS_SQL),
    "daily_volume_wide": (reports.daily_volume_wide, flows.DAILY_VOLUME_WIDE_SQL),
    "dashboard_filter": (reports.dashboard_filter, flows.DASHBOARD_FILTER_SQL),
    "transfers_by_bound_parameters": (reports.transfers_by_bound_parameters, flows.TRANSFERS_BY_BOUND_PARAMETERS_SQL),
    "stack_activity": (reports.stack_activity, messages.STACK_ACTIVITY_SQL),
    "message_detail_fields": (reports.message_detail_fields, messages.MESSAGE_DETAIL_FIELDS_SQL),
    "message_delay_stats": (reports.message_delay_stats, messages.MESSAGE_DELAY_STATS_SQL),
    "stuck_messages": (reports.stuck_messages, messages.STUCK_MESSAGES_SQL),
    "orphan_executions": (reports.orphan_executions, messages.ORPHAN_EXECUTIONS_SQL),
    "gas_paid_by_route": (reports.gas_paid_by_route, messages.GAS_PAID_BY_ROUTE_SQL),
    "data_quality_daily": (reports.data_quality_daily, quality.DATA_QUALITY_DAILY_SQL),
    "price_coverage": (reports.price_coverage, quality.PRICE_COVERAGE_SQL),
    "token_price_gaps": (reports.token_price_gaps, quality.TOKEN_PRICE_GAPS_SQL),
    "route_concentration": (reports.route_concentration, flows.ROUTE_CONCENTRATION_SQL),
    "stablecoin_route_share": (reports.stablecoin_route_share, flows.STABLECOIN_ROUTE_SHARE_SQL),
    "daily_volume_anomalies": (reports.daily_volume_anomalies, trends.DAILY_VOLUME_ANOMALIES_SQL),
    "volume_trend_fit": (reports.volume_trend_fit, trends.VOLUME_TREND_FIT_SQL),
    "transit_journeys": (reports.transit_journeys, journeys.TRANSIT_JOURNEYS_SQL),
    "stored_route_report": (reports.stored_route_report, route_store.STORED_ROUTE_REPORT_SQL),
    "message_retry_recovery": (reports.message_retry_recovery, messages.MESSAGE_RETRY_RECOVERY_SQL),
    "application_usage": (reports.application_usage, messages.APPLICATION_USAGE_SQL),
    "delivery_time_estimates": (reports.delivery_time_estimates, delivery_times.DELIVERY_TIME_ESTIMATES_SQL),
    "delivery_estimate_quality": (reports.delivery_estimate_quality, delivery_times.DELIVERY_ESTIMATE_QUALITY_SQL),
    "message_backlog": (reports.message_backlog, backlog.MESSAGE_BACKLOG_SQL),
    "bridge_shortfalls": (reports.bridge_shortfalls, shortfalls.BRIDGE_SHORTFALLS_SQL),
    "figure_revisions": (reports.figure_revisions, revisions.FIGURE_REVISIONS_SQL),
    "volume_change_drivers": (reports.volume_change_drivers, trends.VOLUME_CHANGE_DRIVERS_SQL),
    "chain_scorecard": (reports.chain_scorecard, graph_sql.CHAIN_SCORECARD_SQL),
    "merge_transfer_batch": (reports.merge_transfer_batch, curated.MERGE_TRANSFER_BATCH_SQL),
    "refresh_daily_route_stats": (reports.refresh_daily_route_stats, refresh.DAILY_ROUTE_STATS_SQL),
    "address_degree_distribution": (reports.address_degree_distribution, graph_sql.ADDRESS_DEGREE_DISTRIBUTION_SQL),
    "address_triangles": (reports.address_triangles, graph_sql.ADDRESS_TRIANGLES_SQL),
    "chain_pagerank": (reports.chain_pagerank, graph_sql.CHAIN_PAGERANK_SQL),
    "address_hops": (reports.address_hops, graph_sql.ADDRESS_HOPS_SQL),
    "address_communities": (reports.address_communities, graph_sql.ADDRESS_COMMUNITIES_SQL),
    "fastest_message_paths": (reports.fastest_message_paths, graph_sql.FASTEST_MESSAGE_PATHS_SQL),
    "stream_daily_route_volume": (reports.stream_daily_route_volume, stream_sql.STREAM_DAILY_ROUTE_VOLUME_SQL),
    "stream_sender_sessions": (reports.stream_sender_sessions, stream_sql.STREAM_SENDER_SESSIONS_SQL),
    "stream_message_completion": (reports.stream_message_completion, stream_sql.STREAM_MESSAGE_COMPLETION_SQL),
    "stream_stuck_message_alerts": (reports.stream_stuck_message_alerts, stream_sql.STREAM_STUCK_MESSAGE_ALERTS_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, duck, name):
    fn, sql = CASES[name]
    problems = diff(fn(spark, sf001), duck, sql)
    assert not problems, problems
