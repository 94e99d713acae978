"""Reports on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import pytest

from bridgeflow import reports
from rawdata import event, price, transfer, ts, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Made-up transfers: two senders (one written in two cases), one deposit address used twice."""
    def sent(tx, day, src, dst, sender, denom, amount, deposit=None):
        return transfer(tx, 0, ts(day), src, dst, sender, "0xr", denom, amount, "executed", ts(day, 1),
                        transfer_type="deposit_address" if deposit else "send_token", deposit_address=deposit)

    transfers = [
        sent("0x1", 2, "alpha", "beta", "0xA", "uusdx", 10_000_000),
        sent("0x2", 3, "Alpha-Main", "beta", "0xa", "uusdx", 30_000_000, "0xD1"),
        sent("0x3", 4, "alpha", "gamma", "0xb", "uusdx", 2_000_000, "0xd1"),
        sent("0x4", 4, "beta", "alpha", "0xb", "weth", 10**18, "0xd2"),
        sent("0x5", 4, "alpha", "beta", "0xb", "uusdx", 0, "0xd2"),
    ]
    events = [
        event(1, "m1", "called", ts(1, month=2)), event(2, "m1", "executed", ts(1, 0, 0, 40, month=2)),
        event(3, "m2", "called", ts(1, 1, month=2)), event(4, "m2", "executed", ts(1, 1, 1, 20, month=2)),
        event(5, "m3", "called", ts(2, month=2)), event(6, "m4", "called", ts(3, month=2)),
        # an earlier execution of m2 that is loaded a day late
        event(7, "m2", "executed", ts(1, 1, 0, 20, month=2), tx_hash="late", ingested_at=ts(2, 12, month=2)),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("values")), transfers=transfers, events=events,
                        prices=[price("USDX", ts(1), 1.0), price("WETH", ts(1), 2000.0)])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_breakdown_by_chain_and_token(spark, data):
    got = reports.breakdown_by_chain_token(spark, data).select(
        "source_chain_id", "symbol", "transfers", "usd_volume", "senders", "mean_usd")
    assert rows(got) == [(1, "USDX", 3, 42.0, 2, 14.0), (2, "WETH", 1, 2000.0, 1, 2000.0)]


def test_names_of_both_ends(spark, data):
    assert rows(reports.enrich_chain_names(spark, data)) == [
        (1, 2, "alpha", "evm", True, "beta", "cosmos", True, 2, 40.0),
        (1, 3, "alpha", "evm", True, "gamma", "evm", False, 1, 2.0),
        (2, 1, "beta", "cosmos", True, "alpha", "evm", True, 1, 2000.0)]


def test_deposit_addresses_used_again(spark, data):
    got = reports.deposit_address_reuse(spark, data).select("deposit_address", "transfers", "senders")
    assert rows(got) == [("0xd1", 2, 2)]


def test_delivery_times_use_only_what_was_loaded_before_the_day(spark, data):
    got = {r.message_id: (r.eta_p50_seconds, round(r.eta_p90_seconds, 6) if r.eta_p90_seconds else None)
           for r in reports.delivery_time_estimates(spark, data).collect()}
    # until 3 February m2 is known to have taken 80 seconds, then 20
    assert got == {"m1": (None, None), "m2": (None, None), "m3": (60.0, 76.0), "m4": (30.0, 38.0)}
