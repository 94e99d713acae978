"""Stored-table plans (merge, incremental refresh, dashboard) and approximate sketches."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bridgeflow import reports
from bridgeflow.functions.timeparts import utc_instant
from bridgeflow.operators.curated import MERGE_TRANSFER_BATCH_SQL
from bridgeflow.operators.sketches import heavy_hitters
from bridgeflow.plans import merge, refresh
from bridgeflow.plans.dashboard import refresh_dashboard
from compare import diff, duck_connection


@pytest.fixture(scope="module")
def duck(sf0001):
    return duck_connection(sf0001)


@pytest.mark.parametrize("cutoff", ["2025-02-01", "2025-06-15"])
def test_merge_equals_rebuild_and_is_idempotent(spark, sf0001, duck, tmp_path, cutoff):
    raw = reports._data(spark, sf0001).raw_transfers
    target = str(tmp_path / "t")
    t = F.col("ingested_at")
    merge.merge_deliveries(raw.where(t < utc_instant(cutoff)), target, buckets=2)
    batch = raw.where(t >= utc_instant(cutoff))
    merge.merge_deliveries(batch, target, buckets=2)
    assert not diff(reports.merged_view(spark, sf0001, target), duck, MERGE_TRANSFER_BATCH_SQL)
    merge.merge_deliveries(batch, target, buckets=2)
    assert not diff(reports.merged_view(spark, sf0001, target), duck, MERGE_TRANSFER_BATCH_SQL)


def _partition_mtimes(table):
    out = {}
    for name in os.listdir(table):
        if name.startswith("block_day="):
            files = [f for f in os.listdir(f"{table}/{name}") if f.endswith(".parquet")]
            out[name] = {f: os.path.getmtime(f"{table}/{name}/{f}") for f in files}
    return out


def test_refresh_rewrites_only_touched_days(spark, sf0001, duck, tmp_path):
    d = reports._data(spark, sf0001)
    table = str(tmp_path / "daily")
    refresh.refresh_daily_route_stats(d.raw_transfers, d.aliases, d.tokens, d.clean_prices, table, "2025-06-01")
    before = _partition_mtimes(table)
    late = d.raw_transfers.where(F.col("ingested_at") > utc_instant("2025-06-01"))
    touched = {f"block_day={r[0]}" for r in late.select(F.to_date(F.col("block_time")).alias("d")).distinct()
               .collect()}
    result = refresh.refresh_daily_route_stats(d.raw_transfers, d.aliases, d.tokens, d.clean_prices, table)
    after = _partition_mtimes(table)
    assert result["days_written"] == len(touched)
    for part, files in before.items():
        if part not in touched:
            assert after[part] == files, part
    stored = refresh.stored_daily_route_stats(spark, table)
    assert not diff(stored.select("block_day", "source_chain_id", "destination_chain_id", "symbol", "transfers",
                                  "successes", "amount", "usd_volume", "senders"), duck,
                    refresh.DAILY_ROUTE_STATS_SQL)


def test_dashboard_refresh_skips_stored_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "dash")
    first = {r.name: r.rows for r in refresh_dashboard(spark, sf0001, out).collect()}
    assert len(first) == 12 and first["route_heatmap_cells"] == 32 * 32
    stamp = os.path.getmtime(f"{out}/route_flows/_SUCCESS")
    second = {r.name: r.rows for r in refresh_dashboard(spark, sf0001, out).collect()}
    assert second == first
    assert os.path.getmtime(f"{out}/route_flows/_SUCCESS") == stamp


def test_heavy_hitters_guarantee(spark):
    rng = np.random.default_rng(11)
    # one item holds a third of all rows, a few are medium, the rest is a long tail
    items = ["hot"] * 30000 + [f"m{i}" for i in range(10) for _ in range(900)] + \
        [f"t{i}" for i in rng.integers(0, 20000, size=51000)]
    df = spark.createDataFrame([(x,) for x in items], "s string").repartition(13)
    phi = 0.005
    got = {r.item: r.est_count for r in heavy_hitters(df, "s", phi).collect()}
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    n = len(items)
    for item, c in exact.items():
        if c >= phi * n:
            assert item in got
        if c < phi * n / 2:
            assert item not in got
    for item, est in got.items():
        assert exact[item] <= est <= exact[item] + phi * n / 2


def test_hll_daily_senders_within_bounds(spark, sf001):
    approx = reports.approx_daily_senders(spark, sf001)
    valid = reports._data(spark, sf001).valid_transfers
    exact = (valid.groupBy("block_day", "source_chain_id").agg(F.count_distinct("sender_key").alias("e"))
             .unionByName(valid.groupBy(F.lit(None).cast("date").alias("block_day"), "source_chain_id")
                          .agg(F.count_distinct("sender_key").alias("e")))
             .unionByName(valid.groupBy(F.lit(None).cast("date").alias("block_day"),
                                        F.lit(None).cast("long").alias("source_chain_id"))
                          .agg(F.count_distinct("sender_key").alias("e"))))
    joined = approx.join(exact, [approx.block_day.eqNullSafe(exact.block_day),
                                 approx.source_chain_id.eqNullSafe(exact.source_chain_id)])
    rows = joined.select("approx_senders", "e").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        allowed = 3 if r.e < 60 else 0.05 * r.e
        assert abs(r.approx_senders - r.e) <= allowed


def test_failure_model_beats_chance_on_held_out_messages(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from bridgeflow.operators import failure_model

    feats = failure_model.message_features(reports._data(spark, sf001).kept_events).checkpoint(eager=True)
    train, test = feats.randomSplit([0.7, 0.3], seed=42)
    model = failure_model.fit_failure_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.5
    scores = failure_model.score_messages(model, feats)
    assert scores.count() == feats.count()
    assert scores.where((F.col("p_never_executed") < 0) | (F.col("p_never_executed") > 1)).count() == 0


def test_forecast_is_non_negative_and_covers_horizon(spark, sf001):
    fc = reports.route_volume_forecast(spark, sf001)
    per_route = fc.groupBy("source_chain_id", "destination_chain_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("forecast_transfers").alias("low"), F.min("day").alias("first"))
    rows = per_route.collect()
    assert rows and all(r.days == 14 and r.low >= 0 and str(r.first) == "2025-07-01" for r in rows)
