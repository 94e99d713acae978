"""Stored tables after moved and emptied days, and errors instead of silent gaps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from rawdata import price, transfer, ts, write_tables

from bridgeflow import reports
from bridgeflow.functions.jsonfields import json_fields
from bridgeflow.operators import trends
from bridgeflow.plans import merge, refresh
from bridgeflow.sources.files import read_or_none
from bridgeflow.tables import TransferData


def sent(tx, day, ingested, amount=5_000_000, dst="beta", month=1):
    return transfer(tx, 0, ts(day, month=month), "alpha", dst, "0xA", "0xB", "uusdx", amount, "executed", ingested)


def tables(spark, folder, *transfers):
    return write_tables(spark, str(folder), transfers, [price("USDX", ts(1), 1.0)])


def test_later_delivery_on_another_day_replaces_the_first(spark, tmp_path):
    data = TransferData(spark, tables(spark, tmp_path / "raw", sent("t1", 3, ts(3)), sent("t1", 4, ts(9)), sent("t2", 3, ts(3))))
    target, arrived = str(tmp_path / "merged"), F.col("ingested_at")
    first, second = data.raw_transfers.where(arrived < ts(5)), data.raw_transfers.where(arrived >= ts(5))
    for batch in (first, second, second, first):  # replays change nothing
        merge.merge_deliveries(batch, target)
    stored = merge.stored_current(spark, target).select("tx_hash", F.dayofmonth("block_time")).collect()
    assert sorted(map(tuple, stored)) == [("t1", 4), ("t2", 3)]


def test_refresh_equals_a_rebuild_when_days_move_and_empty(spark, tmp_path):
    rows = [sent("t1", 3, ts(3)), sent("t2", 5, ts(5)), sent("t3", 7, ts(7)),
            sent("t1", 4, ts(20)),  # leaves day 3 empty
            sent("t2", 5, ts(20), amount=0)]  # no longer valid: day 5 is empty
    data = TransferData(spark, tables(spark, tmp_path / "raw", *rows))
    inputs = data.raw_transfers, data.aliases, data.tokens, data.clean_prices
    step, whole = str(tmp_path / "step"), str(tmp_path / "whole")
    refresh.refresh_daily_route_stats(*inputs, step, ts(10))
    refresh.refresh_daily_route_stats(*inputs, step)
    refresh.refresh_daily_route_stats(*inputs, whole)
    found = [sorted(map(tuple, refresh.stored_daily_route_stats(spark, t).collect())) for t in (step, whole)]
    assert found[0] == found[1] and len(found[0]) == 2


def test_missing_and_unfinished_tables_are_not_read_as_empty(spark, tmp_path):
    raw = tables(spark, tmp_path / "raw", sent("t1", 3, ts(3)))
    with pytest.raises(AnalysisException):
        TransferData(spark, raw, curated_table=str(tmp_path / "mistyped")).valid_transfers.count()
    half = str(tmp_path / "half")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert read_or_none(spark, half) is None
    spark.range(5).write.mode("overwrite").parquet(half)
    assert read_or_none(spark, half).count() == 5


def test_files_that_land_later_are_read(spark, tmp_path):
    raw = tables(spark, tmp_path / "raw", sent("t1", 3, ts(3)))
    assert reports.latest_transfer_status(spark, raw).count() == 1
    TransferData(spark, tables(spark, tmp_path / "more", sent("t2", 3, ts(3)))).raw_transfers.write.mode("append").parquet(
        f"{raw}/token_transfers.parquet")
    assert reports.latest_transfer_status(spark, raw).count() == 2


def test_json_that_is_not_quite_valid_gives_nulls(spark):
    texts = ['{"n": 5, "s": "a}"}', "{'n': 5}", '{"n": 7} junk', '{"n": 7} {"n": 8}', '{"n": 7', "", None, '{"n": "x", "s": "b"} ']
    fields = {"n": T.LongType(), "s": T.StringType()}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_fields("t", fields).alias("f")).select(
        "f.n", "f.s").collect()
    assert [tuple(r) for r in rows] == [(5, "a}")] + [(None, None)] * 6 + [(None, "b")]


def test_trend_keeps_every_route_and_forecast_follows_the_data(spark, tmp_path):
    rows = [sent(f"t{d}-{i}", d, ts(d, month=8), month=8) for d in range(1, 29) for i in range(d % 7 + 1)]
    valid = TransferData(spark, tables(spark, tmp_path / "raw", *rows)).valid_transfers
    fit = trends.trend_fit(valid).collect()
    assert [(r.slope, r.intercept, r.r2) for r in fit] == [(0, 0, None)]
    forecast = {str(r.day): r.forecast_transfers for r in trends.forecast_routes(valid, horizon_days=7).collect()}
    assert sorted(forecast) == ["2025-08-29", "2025-08-30", "2025-08-31", *(f"2025-09-0{d}" for d in range(1, 5))]
    # the weekly pattern goes on: closer than the plain mean of four a day
    error = sum(abs(n - (1 + k % 7 + 1 if k % 7 < 6 else 1)) for k, (_, n) in enumerate(sorted(forecast.items())))
    assert error < sum(abs(4 - n) for n in range(1, 8))


def test_refresh_takes_up_late_and_withdrawn_prices(spark, tmp_path):
    """Made-up prices: one arrives late, one is withdrawn; days valued with neither stay as they are."""
    rows = [transfer(f"0x{day}", 0, ts(day), "alpha", "beta", "0xs", "r", "uusdx", 5_000_000, "executed", ts(day, 1))
            for day in (2, 4, 6, 8)]
    table = str(tmp_path / "table")

    def refreshed(name, prices):
        d = TransferData(spark, write_tables(spark, str(tmp_path / name), transfers=rows, prices=prices))
        result = refresh.refresh_daily_route_stats(d.raw_transfers, d.aliases, d.tokens, d.clean_prices, table)
        stored = refresh.stored_daily_route_stats(spark, table).select("block_day", "usd_volume").collect()
        return result["days_written"], [r.usd_volume for r in sorted(stored)]

    first, late, last = price("USDX", ts(1), 1.0), price("USDX", ts(3), 2.0), price("USDX", ts(7), 3.0)
    assert refreshed("a", [first, last]) == (4, [5.0, 5.0, 5.0, 15.0])
    assert refreshed("b", [first, late, last]) == (2, [5.0, 10.0, 10.0, 15.0])
    assert refreshed("c", [first, late, last]) == (0, [5.0, 10.0, 10.0, 15.0])
    assert refreshed("d", [first, late]) == (1, [5.0, 10.0, 10.0, 10.0])
