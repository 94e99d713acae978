"""Every report runs on the sample with nulls, repeated rows and repeated keys, and keeps its columns."""

from __future__ import annotations

import inspect
import os

import pytest

from bridgeflow import reports
from rawdata import write_tables

NAMES = sorted(
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == "bridgeflow.reports" and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name != "merged_view"
)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def empty_feeds(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", NAMES)
def test_report_runs_on_odd_rows(spark, odd, name):
    df = getattr(reports, name)(spark, odd)
    columns = df.columns
    rows = df.collect()
    assert len(columns) == len(set(columns))
    assert all(len(r) == len(columns) for r in rows)


@pytest.mark.parametrize("name", NAMES)
def test_report_runs_on_empty_feeds(spark, empty_feeds, name):
    rows = getattr(reports, name)(spark, empty_feeds).collect()
    one_row = {"overview_kpis", "chain_graph_summary"}
    if name in one_row:
        assert len(rows) == 1
    if name == "overview_kpis":
        assert (rows[0].transfers, rows[0].usd_volume, rows[0].median_usd, rows[0].success_rate) == (0, 0.0, None, None)
    if name == "chain_graph_summary":
        assert (rows[0].nodes, rows[0].edges, rows[0].density, rows[0].mean_out_degree) == (0, 0, None, None)
    if name == "route_heatmap_cells":
        assert len(rows) == 3 * 3 and all(r.transfers == 0 for r in rows)
