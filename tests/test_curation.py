"""Curation rules on hand-made rows: current delivery, name resolution, quarantine reasons."""

from __future__ import annotations

import pytest

from bridgeflow import reports
from bridgeflow.sources.files import SchemaMismatch, read_declared
from bridgeflow.sources.schemas import TOKEN_TRANSFERS
from rawdata import transfer, ts, write_tables

# made-up deliveries covering every validation outcome
ROWS = [
    transfer("t1", 0, ts(2, 10), " Alpha ", "BETA", "0xAbC", "cosmos1r", "uusdx", 5_000_000, "Pending", ts(2, 10, 5)),
    transfer("t1", 0, ts(2, 10), " Alpha ", "BETA", "0xAbC", "cosmos1r", "uusdx", 5_000_000, " EXECUTED", ts(2, 11)),
    transfer("t2", 0, ts(3, 1), "beta", "alpha", "cosmos1s", "0xdef", "weth", 2 * 10**18, "failed", ts(3, 2)),
    transfer("t2", 0, ts(3, 1), "beta", "alpha", "cosmos1s", "0xdef", "weth", 2 * 10**18, "failed", ts(3, 2)),
    transfer("t3", 0, ts(4), None, "beta", "0x1", "x", "uusdx", 10, "executed", ts(4, 1)),
    transfer("t4", 0, ts(4), "alpha", "devnet-7", "0x1", "x", "uusdx", 10, "executed", ts(4, 1)),
    transfer("t5", 0, ts(4), "alpha", "beta", "0x1", "x", "nope", 10, "executed", ts(4, 1)),
    transfer("t6", 0, ts(4), "alpha", "beta", "0x1", "x", None, 10, "executed", ts(4, 1)),
    transfer("t7", 0, ts(4), "alpha", "beta", "0x1", "x", "uusdx", None, "executed", ts(4, 1)),
    transfer("t8", 0, ts(4), "alpha", "beta", "0x1", "x", "uusdx", 0, "executed", ts(4, 1)),
    transfer("t9", 0, ts(5), "alpha", "beta", "0x1", "x", "uusdx", 7, "approved", ts(5, 1)),
    transfer("t9", 0, ts(5), None, "beta", "0x1", "x", "uusdx", 7, "executed", ts(5, 3)),
    transfer("t10", 1, ts(6), "ALPHA-MAIN", "gamma-main", "0x2", "x", "uusdx", 1_500_000, "Refunded", ts(6, 1)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("curation")), transfers=ROWS)


def test_valid_current_rows(spark, folder):
    rows = {(r.tx_hash, r.log_index): r for r in reports.load_transfers(spark, folder).collect()}
    assert set(rows) == {("t1", 0), ("t2", 0), ("t10", 1)}
    t1 = rows[("t1", 0)]
    assert (t1.source_chain_id, t1.destination_chain_id, t1.status, t1.amount) == (1, 2, "executed", 5.0)
    assert t1.sender_key == "0xabc" and t1.symbol == "USDX"
    assert rows[("t2", 0)].amount == 2.0
    assert (rows[("t10", 1)].source_chain_id, rows[("t10", 1)].destination_chain_id) == (1, 3)


def test_quarantine_reasons_and_counts(spark, folder):
    q = {r.tx_hash: r.reason for r in reports.quarantine_transfers(spark, folder).collect()}
    assert q == {
        "t3": "source_chain_unknown", "t4": "destination_chain_unknown", "t5": "token_unknown",
        "t6": "token_unknown", "t7": "amount_missing", "t8": "amount_not_positive",
        # the latest delivery decides: t9 was valid first, its current row is not
        "t9": "source_chain_unknown",
    }
    distinct = len({(r[0], r[1]) for r in ROWS})
    assert len(q) + reports.load_transfers(spark, folder).count() == distinct


def test_latest_status_counts_deliveries(spark, folder):
    rows = {r.tx_hash: r for r in reports.latest_transfer_status(spark, folder).collect()}
    assert (rows["t1"].status, rows["t1"].first_status, rows["t1"].deliveries) == ("executed", "pending", 2)
    assert (rows["t2"].deliveries, rows["t2"].distinct_deliveries) == (2, 1)


def test_missing_declared_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "broken.parquet")
    spark.createDataFrame([("a", 1)], "tx_hash string, log_index int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, TOKEN_TRANSFERS)


def test_rerun_writes_the_same_table(spark, folder, tmp_path):
    table = str(tmp_path / "curated")
    first = reports.write_curated_transfers(spark, folder, table, str(tmp_path / "q")).collect()
    second = reports.write_curated_transfers(spark, folder, table, str(tmp_path / "q")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_bound_parameters_cannot_change_the_query(spark, folder):
    ok = reports.transfers_by_bound_parameters(spark, folder, " ALPHA", "beta", "2025-01-01", "2025-02-01").collect()
    assert [(r.symbol, r.transfers) for r in ok] == [("USDX", 1)]
    for bad in ["alpha' OR '1'='1", "alpha); DROP TABLE x; --", "nowhere"]:
        assert reports.transfers_by_bound_parameters(spark, folder, bad, "beta").count() == 0
