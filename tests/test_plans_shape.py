"""Physical plans: reference tables broadcast, no Python in batch reports, unused raw columns pruned."""

from __future__ import annotations

import re

import pytest

from bridgeflow import reports


def _plan(df) -> str:
    df.collect()
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["route_flows", "overview_kpis", "status_mix", "message_delay_stats",
                                  "data_quality_daily", "value_transfers_usd"])
def test_batch_reports_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_reference_tables_are_broadcast_and_columns_pruned(spark, sf001):
    plan = _plan(reports.route_flows(spark, sf001))
    assert "BroadcastHashJoin" in plan
    scans = re.findall(r"Scan parquet.*?ReadSchema: (struct<[^\n]*>)", plan, re.S)
    transfer_scans = [s for s in scans if "tx_hash" in s and "amount_raw" in s]
    assert transfer_scans
    for schema in transfer_scans:
        # the report needs neither the memo nor the block number nor the deposit address
        assert "memo" not in schema and "block_number" not in schema and "deposit_address" not in schema


def test_current_delivery_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(reports.load_transfers(spark, sf001))
    # a per-key group limit runs on each task before the exchange
    assert plan.count("WindowGroupLimit") >= 2
