"""Figures of any period from stored daily summaries, compared with exact ones over the transfers."""

from __future__ import annotations

from bridgeflow.plans import audience, route_store
from bridgeflow.sources.schemas import RAW_SCHEMAS
from bridgeflow.tables import TransferData
from rawdata import price, transfer, ts, write_tables

PERIODS = [("2025-01-10", "2025-01-20", "2025-01-01", "2025-01-10"), ("2025-01-01", "2025-02-01", "2025-01-05", "2025-01-06"),
           ("2025-03-01", "2025-04-01", "2025-01-01", "2025-02-01")]


def made_up_transfers():
    """6,000 transfers of 3,500 made-up senders; one chain has most of them."""
    for i in range(6000):
        day = 1 + i * 5 % 28
        yield transfer(f"t{i}", 0, ts(day, i % 24), "alpha" if i % 5 else "gamma", "beta", f"0x{i * 31 % 3500}", "0xto", "uusdx",
                       1_000_000 * (1 + i * 13 % 997), "executed", ts(day, i % 24))


def check(transfers, summaries, period):
    start, end, earlier_start, earlier_end = period
    rows = transfers.read("transfers").collect()
    now = [r for r in rows if start <= str(r.day) < end]
    before = [r for r in rows if earlier_start <= str(r.day) < earlier_end]
    report = {r.source_chain_id: r for r in audience.audience_report(summaries, *period).collect()}
    assert set(report) == {r.source_chain_id for r in now} | {None}
    for chain, found in report.items():
        mine = [r for r in now if chain in (None, r.source_chain_id)]
        senders = {r.sender_key for r in mine}
        earlier = {r.sender_key for r in before if chain in (None, r.source_chain_id)}
        assert found.transfers == len(mine)
        assert abs(found.senders - len(senders)) <= max(3, 0.05 * len(senders))
        assert abs(found.returning - len(senders & earlier)) <= max(3, 0.05 * len(senders | earlier))
        sizes = [r.usd_value for r in mine if r.usd_value is not None]
        for share, size in ((0.5, found.p50_usd), (0.95, found.p95_usd)):
            if not sizes:
                assert size is None
                continue
            assert size in sizes
            assert sum(s < size for s in sizes) <= (share + 0.01) * len(sizes)
            assert sum(s <= size for s in sizes) >= (share - 0.01) * len(sizes)


def test_any_period_is_right_also_after_late_deliveries(spark, scratch):
    folder = write_tables(spark, f"{scratch}/raw", transfers=made_up_transfers(), prices=[price("USDX", ts(3), 1.0)])
    transfers = route_store.route_store(spark, f"{scratch}/transfers")
    summaries = audience.audience_store(spark, f"{scratch}/summaries")
    route_store.update_from_files(TransferData(spark, folder), transfers)
    assert len(audience.update_summaries(transfers, summaries)) == 28
    for period in PERIODS:
        check(transfers, summaries, period)

    late = [transfer("t0", 0, ts(15), "gamma", "beta", "0xnew", "0xto", "uusdx", 5_000_000, "executed", ts(30)),  # moved, changed
            transfer("t4", 0, ts(21), "nowhere", "beta", "0x1", "0xto", "uusdx", 5_000_000, "executed", ts(30))]   # no longer valid
    spark.createDataFrame(late, RAW_SCHEMAS["token_transfers"]).write.mode("append").parquet(f"{folder}/token_transfers.parquet")
    route_store.update_from_files(TransferData(spark, folder), transfers)
    assert {day.day for day in audience.update_summaries(transfers, summaries)} == {1, 15, 21}
    assert audience.update_summaries(transfers, summaries) == set()
    for period in PERIODS:
        check(transfers, summaries, period)
