"""The stored route tables equal a rebuild from the raw tables, whatever arrived in which order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bridgeflow.plans import route_store
from bridgeflow.sources.schemas import RAW_SCHEMAS
from bridgeflow.tables import TransferData
from rawdata import event, price, transfer, ts, write_tables

PERIOD = ("2025-01-01", "2025-02-01")


def add(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows_of(report):
    return sorted(map(tuple, report.collect()), key=str)


def rebuilt(spark, folder, scratch, name):
    store = route_store.route_store(spark, f"{scratch}/{name}")
    route_store.update_from_files(TransferData(spark, folder), store)
    return rows_of(route_store.route_report(store, *PERIOD))


def move(tx, day, arrived, src="alpha", dst="beta", status="executed"):
    return transfer(tx, 0, ts(day), src, dst, f"0x{tx}", "0xto", "uusdx", 5_000_000, status, ts(arrived))


@pytest.fixture()
def stored(spark, scratch):
    folder = write_tables(
        spark, f"{scratch}/raw",
        transfers=[move("a", 2, 2), move("b", 3, 3), move("c", 9, 9), move("d", 9, 9, dst="gamma")],
        prices=[price("USDX", ts(1), 1.0), price("USDX", ts(8), 2.0)],
        events=[event(1, "m1", "called", ts(4)), event(2, "m2", "called", ts(5), dst="nowhere")])
    store = route_store.route_store(spark, f"{scratch}/store")
    assert route_store.update_from_files(TransferData(spark, folder), store) == 1
    return folder, store


def test_equals_a_rebuild_after_changed_moved_and_invalid_rows(spark, scratch, stored):
    folder, store = stored
    before = rows_of(route_store.route_report(store, *PERIOD))
    assert before == rebuilt(spark, folder, scratch, "first")
    add(spark, folder, "token_transfers", [
        move("a", 6, 7),                      # moved to another day
        move("b", 3, 7, src="nowhere"),       # no longer valid
        move("d", 9, 8, status="refunded"),   # arrives last, but is older than what is stored
        move("e", 4, 1)])                     # a late file with an old load time
    add(spark, folder, "message_events", [event(3, "m1", "executed", ts(4, 1), ingested_at=ts(9)), event(4, "m3", "called", ts(2))])
    assert route_store.update_from_files(TransferData(spark, folder), store) == 2
    after = rows_of(route_store.route_report(store, *PERIOD))
    assert after != before and after == rebuilt(spark, folder, scratch, "second")
    assert {r.tx_hash: r.day.day for r in store.read("transfers").collect()} == {"a": 6, "c": 9, "d": 9, "e": 4}
    assert route_store.update_from_files(TransferData(spark, folder), store) == 2  # nothing new


def test_late_prices_reach_stored_days(spark, scratch, stored):
    folder, store = stored
    add(spark, folder, "token_prices", [price("USDX", ts(2, 1), 5.0), price("USDX", ts(8), 7.0, "oracle_south")])
    add(spark, folder, "token_transfers", [move("z", 20, 20)])
    route_store.update_from_files(TransferData(spark, folder), store)
    prices = {r.tx_hash: r.price_usd for r in store.read("transfers").collect()}
    assert prices == {"a": 1.0, "b": 5.0, "c": 7.0, "d": 7.0, "z": 7.0}


def test_a_stop_before_the_manifest_changes_nothing(spark, scratch, stored, monkeypatch):
    folder, store = stored
    before = rows_of(route_store.route_report(store, *PERIOD))
    add(spark, folder, "token_transfers", [move("a", 6, 7), move("f", 2, 8)])

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(type(store), "write_manifest", stops)
        route_store.update_from_files(TransferData(spark, folder), store)
    assert rows_of(route_store.route_report(store, *PERIOD)) == before
    route_store.update_from_files(TransferData(spark, folder), store)
    assert rows_of(route_store.route_report(store, *PERIOD)) == rebuilt(spark, folder, scratch, "third")


def test_only_days_of_the_period_are_read(stored):
    _, store = stored
    files = store.read("transfers", {ts(9).date()}).select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all("day=2025-01-09" in r.f for r in files)


def test_new_rows_are_added_without_rewriting_their_day(spark, stored):
    folder, store = stored
    before = store.files()[1]
    add(spark, folder, "token_transfers", [move("g", 2, 20)])
    route_store.update_from_files(TransferData(spark, folder), store)
    after = store.files()[1]
    assert all(set(folders) <= set(after[key]) for key, folders in before.items())
    assert {r.tx_hash for r in store.read("transfers").where(F.dayofmonth("day") == 2).collect()} == {"a", "g"}


@pytest.fixture()
def many_changes(spark, monkeypatch):
    """More changed transfers than every task may be given, as in a large delivery."""
    monkeypatch.setattr(route_store, "MOST_NUMBERS", 0)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    yield
    spark.conf.set(limit, before)


def test_many_changes_equal_a_rebuild(spark, scratch, stored, many_changes):
    folder, store = stored
    add(spark, folder, "token_transfers", [move("a", 6, 7), move("b", 3, 7, src="nowhere"), move("d", 9, 8, status="refunded"),
                                           move("e", 4, 1)])
    route_store.update_from_files(TransferData(spark, folder), store)
    assert rows_of(route_store.route_report(store, *PERIOD)) == rebuilt(spark, folder, scratch, "many")
    assert {r.tx_hash: r.day.day for r in store.read("transfers").collect()} == {"a": 6, "c": 9, "d": 9, "e": 4}


def test_many_changes_are_shuffled_once_to_find_the_latest_deliveries(spark, stored, many_changes):
    deliveries = TransferData(spark, stored[0]).raw_transfers
    numbers = deliveries.select(route_store.number_of(*route_store.TRANSFER_KEY))
    found = route_store.current_transfers(deliveries, numbers)
    assert {r.tx_hash for r in found.collect()} == {"a", "b", "c", "d"}
    plan = route_store.current_transfers(deliveries, numbers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2, plan  # the deliveries and the numbers
