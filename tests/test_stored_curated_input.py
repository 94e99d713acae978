"""Reports over the stored curated table equal reports over raw files, and prune day partitions."""

from __future__ import annotations

from bridgeflow.operators import flows, overview
from bridgeflow.plans.refresh import write_curated
from bridgeflow.tables import TransferData
from compare import diff, duck_connection


def test_time_bounded_reports_read_only_their_days(spark, sf001, tmp_path):
    raw = TransferData(spark, sf001)
    table = str(tmp_path / "curated")
    write_curated(raw.valid_transfers, raw.quarantine, table, str(tmp_path / "q"))
    stored = TransferData(spark, sf001, curated_table=table)
    duck = duck_connection(sf001)
    filtered = flows.dashboard_filter(stored.valid_transfers, stored.aliases)
    assert not diff(filtered, duck, flows.DASHBOARD_FILTER_SQL)
    plan = filtered._sc._jvm.PythonSQLUtils.explainString(filtered._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(block_day" in plan and "block_day#" in plan
    assert not diff(overview.kpi_delta(stored.valued_transfers), duck, overview.KPI_PERIOD_DELTA_SQL)
    assert not diff(flows.route_changes(stored.valid_transfers), duck, flows.ROUTE_CHANGES_SQL)
    assert not diff(flows.route_flows(stored.valued_transfers), duck, flows.ROUTE_FLOWS_SQL)
