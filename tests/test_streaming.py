"""Streaming jobs end with the batch result whatever the micro-batch sizes, and survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bridgeflow import reports
from bridgeflow.sources.files import read_raw
from bridgeflow.sources.schemas import MESSAGE_EVENTS, TOKEN_TRANSFERS
from bridgeflow.streaming import jobs
from bridgeflow.streaming import duckdb_statements as stream_sql
from bridgeflow.streaming.sinks import read_feed
from compare import diff, duck_connection
from rawdata import transfer, ts, write_tables


def split_feed(spark, data_dir, table, order_col, out, parts):
    """Land a raw table as ``parts`` files in arrival order (file names sort by arrival)."""
    df = read_raw(spark, data_dir, table)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{out}/part={i:03d}")
    # the stream source reads plain files of one folder, oldest first
    files = []
    for i in range(1, parts + 1):
        folder = f"{out}/part={i:03d}"
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                files.append(f"{folder}/{f}")
    feed = f"{out}/feed"
    os.makedirs(feed)
    for i, f in enumerate(files):
        os.link(f, f"{feed}/{i:05d}.parquet")
        os.utime(f"{feed}/{i:05d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return feed


@pytest.fixture(scope="module")
def transfer_feed(spark, sf0001, tmp_path_factory):
    return split_feed(spark, sf0001, "token_transfers", "ingested_at", str(tmp_path_factory.mktemp("tfeed")), 6)


@pytest.fixture(scope="module")
def event_feed(spark, sf0001, tmp_path_factory):
    return split_feed(spark, sf0001, "message_events", "ingested_at", str(tmp_path_factory.mktemp("efeed")), 5)


@pytest.fixture(scope="module")
def duck(sf0001):
    return duck_connection(sf0001)


def _valid(spark, sf0001, feed, per_trigger):
    d = reports._data(spark, sf0001)
    return jobs.valid_first_arrivals(read_feed(spark, feed, TOKEN_TRANSFERS, per_trigger), d.aliases, d.tokens)


@pytest.mark.parametrize("per_trigger", [1, 4])
def test_daily_route_volume_equals_batch(spark, sf0001, transfer_feed, duck, tmp_path, per_trigger):
    out = jobs.daily_route_volume(_valid(spark, sf0001, transfer_feed, per_trigger), str(tmp_path / "o"),
                                  str(tmp_path / "c"))
    assert not diff(out, duck, stream_sql.STREAM_DAILY_ROUTE_VOLUME_SQL)


def test_sliding_hourly_and_sessions_equal_batch(spark, sf0001, transfer_feed, duck, tmp_path):
    v = _valid(spark, sf0001, transfer_feed, 1)
    hourly = jobs.sliding_hourly_volume(v, str(tmp_path / "h"), str(tmp_path / "hc"))
    assert not diff(hourly, duck, stream_sql.STREAM_SLIDING_HOURLY_VOLUME_SQL)
    v = _valid(spark, sf0001, transfer_feed, 2)
    sessions = jobs.sender_sessions(v, str(tmp_path / "s"), str(tmp_path / "sc"))
    assert not diff(sessions, duck, stream_sql.STREAM_SENDER_SESSIONS_SQL)


@pytest.mark.parametrize("first_valid", [True, False])
def test_first_arrival_decides_within_one_batch(spark, tmp_path, first_valid):
    """Made-up deliveries of one transfer, the later one stored first; only the earlier one counts."""
    amounts = (5_000_000, 0) if first_valid else (0, 5_000_000)
    rows = [transfer("0xa", 0, ts(1), "alpha", "beta", "0xs", "r", "uusdx", amount, "executed", ts(day))
            for day, amount in ((3, amounts[1]), (2, amounts[0]), (4, amounts[1]))]
    data = write_tables(spark, str(tmp_path / "raw"), transfers=rows)
    got = [(r.transfers, r.amount) for r in reports.stream_daily_route_volume(spark, data).collect()]
    assert got == ([(1, 5.0)] if first_valid else [])


def test_restart_does_not_double_count(spark, sf0001, transfer_feed, duck, tmp_path):
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    files = sorted(os.listdir(transfer_feed))
    for f in files[:3]:
        os.link(f"{transfer_feed}/{f}", f"{partial}/{f}")
    out, ckpt = str(tmp_path / "o"), str(tmp_path / "c")
    jobs.daily_route_volume(_valid(spark, sf0001, partial, 1), out, ckpt)
    for f in files[3:]:
        os.link(f"{transfer_feed}/{f}", f"{partial}/{f}")
    final = jobs.daily_route_volume(_valid(spark, sf0001, partial, 1), out, ckpt)
    assert not diff(final, duck, stream_sql.STREAM_DAILY_ROUTE_VOLUME_SQL)


def _dedup_brute_force(rows, window_us):
    last = {}
    out = set()
    for tx, li, status, ing in sorted(rows, key=lambda r: r[3]):
        prev = last.get((tx, li))
        if prev is None or prev < ing - window_us:
            out.add((tx, li, status, ing))
            last[(tx, li)] = ing
    return out


def test_dedup_deliveries_rule(spark, sf0001, transfer_feed, tmp_path):
    feed = read_feed(spark, transfer_feed, TOKEN_TRANSFERS, 2)
    got = jobs.dedup_deliveries(feed, str(tmp_path / "o"), str(tmp_path / "c"))
    got_rows = {(r.tx_hash, r.log_index, r.status, r.ing) for r in
                got.select("*", F.unix_micros("ingested_at").alias("ing")).collect()}
    raw = read_raw(spark, sf0001, "token_transfers").select(
        "tx_hash", "log_index", "status", F.unix_micros("ingested_at").alias("ing")).collect()
    assert got_rows == _dedup_brute_force([tuple(r) for r in raw], 86_400_000_000)


def test_rules_over_earlier_rows_run_on_whole_batches(spark, sf0001, transfer_feed, event_feed, tmp_path, monkeypatch):
    """No Python call for each key: they take most of the time once keys are many."""
    def refuse(*args):
        raise AssertionError("state by key in Python")

    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", refuse)
    jobs.dedup_deliveries(read_feed(spark, transfer_feed, TOKEN_TRANSFERS), str(tmp_path / "d"), str(tmp_path / "dc"))
    jobs.sender_sessions(_valid(spark, sf0001, transfer_feed, None), str(tmp_path / "s"), str(tmp_path / "sc"))
    jobs.stuck_message_alerts(read_feed(spark, event_feed, MESSAGE_EVENTS), str(tmp_path / "a"), str(tmp_path / "ac"))


def test_late_transfers_merge_stored_sessions(spark, tmp_path):
    """Made-up transfers: those of each later micro-batch fall between and after the sessions stored before."""
    minute, start = 60_000_000, 1_750_000_000_000_000
    batches = [[0, 50, 200], [25, 210], [75, 76, 400], [100, 230]]
    schema = "sender_key string, m long"
    folder = str(tmp_path / "in")
    for i, minutes in enumerate(batches):
        spark.createDataFrame([("s", m) for m in minutes] + [("other", minutes[0])], schema).coalesce(1).write.mode("append").parquet(folder)
        feed = spark.readStream.schema(schema).parquet(folder).select(
            "sender_key", F.timestamp_micros(F.col("m") * minute + start).alias("block_time"))
        got = jobs.sender_sessions(feed, str(tmp_path / "o"), str(tmp_path / "c")).where("sender_key = 's'").select(
            F.unix_micros("session_start"), F.unix_micros("session_end"), "transfers").collect()
        points = [(start + m * minute,) * 2 + (1,) for of in batches[:i + 1] for m in of]
        expected = jobs._merge_sessions(points, 30 * minute)
        assert sorted(map(tuple, got)) == [(a, b + 30 * minute, n) for a, b, n in expected]


def test_message_streams_equal_batch(spark, sf0001, event_feed, duck, tmp_path):
    done = jobs.message_completion(read_feed(spark, event_feed, MESSAGE_EVENTS, 1), str(tmp_path / "m"),
                                   str(tmp_path / "mc"))
    assert not diff(done, duck, stream_sql.STREAM_MESSAGE_COMPLETION_SQL)
    alerts = jobs.stuck_message_alerts(read_feed(spark, event_feed, MESSAGE_EVENTS, 1), str(tmp_path / "a"),
                                       str(tmp_path / "ac"))
    assert not diff(alerts, duck, stream_sql.STREAM_STUCK_MESSAGE_ALERTS_SQL)


def test_latest_status_upsert_equals_curated(spark, sf0001, duck):
    assert not diff(reports.stream_latest_status_upsert(spark, sf0001), duck,
                    stream_sql.STREAM_LATEST_STATUS_UPSERT_SQL)


def test_session_merge_rule():
    gap = 30 * 60 * 1_000_000
    spans = [(0, 0, 1), (gap, gap, 1), (3 * gap, 3 * gap, 1), (2 * gap + 1, 2 * gap + 1, 1), (10 * gap, 11 * gap, 4)]
    assert jobs._merge_sessions(spans, gap) == [(0, gap, 2), (2 * gap + 1, 3 * gap, 2), (10 * gap, 11 * gap, 4)]
