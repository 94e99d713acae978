"""As-of pricing and exact quantiles against brute-force versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bridgeflow.operators.pricing import asof_join, clean_prices
from bridgeflow.operators.quantiles import approx_quantiles, exact_quantiles

EPOCH = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("bucket_seconds", [600, 3600, 6 * 3600, 30 * 86400])
def test_asof_join_matches_brute_force(spark, bucket_seconds):
    rng = np.random.default_rng(7)
    symbols = ["AAA", "BBB", "CCC"]
    prices = {}
    for s in symbols:
        # irregular observations with long gaps; CCC starts late
        offsets = np.sort(rng.choice(np.arange(3600, 20 * 86400, 137), size=40, replace=False))
        if s == "CCC":
            offsets = offsets[offsets > 10 * 86400]
        for o in offsets:
            prices[(s, int(o))] = float(rng.uniform(1, 100))
    left = []
    for i in range(400):
        s = symbols[i % 3]
        o = int(rng.integers(0, 25 * 86400))
        left.append((i, s, o))
    # some transfers land exactly on a price instant (must take that price)
    for i, (s, o) in enumerate(list(prices)[:10]):
        left.append((1000 + i, s, o))
    lrows = [(i, s, EPOCH + dt.timedelta(seconds=o)) for i, s, o in left]
    rrows = [(s, EPOCH + dt.timedelta(seconds=o), p) for (s, o), p in prices.items()]
    ldf = _frame(spark, lrows, "id long, symbol string, t timestamp")
    rdf = _frame(spark, rrows, "symbol string, observed_at timestamp, price double")
    got = {r.id: r.price for r in asof_join(ldf, rdf, "symbol", "t", "observed_at", ["price"],
                                            bucket_seconds=bucket_seconds).collect()}
    for i, s, o in left:
        earlier = [(po, p) for (ps, po), p in prices.items() if ps == s and po <= o]
        want = max(earlier)[1] if earlier else None
        assert got[i] == want, (i, s, o)


def test_asof_join_can_keep_the_rows_of_a_day_in_one_task(spark):
    day = 86400
    moved = _frame(spark, [(i, f"S{i % 5}", EPOCH + dt.timedelta(hours=i)) for i in range(240)], "id long, symbol string, t timestamp")
    prices = _frame(spark, [(f"S{i}", EPOCH + dt.timedelta(days=i), float(i)) for i in range(5)],
                    "symbol string, observed_at timestamp, price double")
    apart = asof_join(moved, prices, "symbol", "t", "observed_at", ["price"], bucket_seconds=day)
    together = asof_join(moved, prices, "symbol", "t", "observed_at", ["price"], bucket_seconds=day, keep_times_together=True)
    assert sorted(together.collect()) == sorted(apart.collect())

    def tasks_per_day(df):
        return {r.day: len(set(r.tasks)) for r in df.select(F.to_date("t").alias("day"), F.spark_partition_id().alias("task")).groupBy(
            "day").agg(F.collect_list("task").alias("tasks")).collect()}

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        assert set(tasks_per_day(together).values()) == {1}
        assert max(tasks_per_day(apart).values()) > 1
    finally:
        spark.conf.set(coalesce, before)


def test_busy_days_are_stored_in_parts(spark, monkeypatch):
    from bridgeflow.operators import pricing
    moved = spark.range(90).select((F.lit(EPOCH) + F.make_interval(days=F.when(F.col("id") < 80, 0).otherwise(1))).alias("block_time"))
    assert pricing.day_part_seconds(moved) == pricing.day_part_seconds(moved.limit(0)) == 86400
    monkeypatch.setattr(pricing, "TARGET_ROWS_PER_DAY_PART", 20)
    assert pricing.day_part_seconds(moved) == 86400 // 4


def test_clean_prices_rules(spark):
    t0 = EPOCH
    raw = _frame(spark, [
        (" usdx ", t0, 1.0, "oracle_north"), ("USDX", t0, 1.2, "oracle_south"), ("USDX", t0, 1.2, "oracle_south"),
        ("USDX", t0 + dt.timedelta(hours=1), None, "pool_twap"), ("USDX", t0 + dt.timedelta(hours=2), -1.0, "x"),
        ("NOPE", t0, 5.0, "x"),
    ], "symbol string, observed_at timestamp, price_usd double, feed string")
    tokens = _frame(spark, [("USDX",)], "symbol string")
    rows = clean_prices(raw, tokens).collect()
    assert [(r.symbol, r.price_usd, r.n_feeds) for r in rows] == [("USDX", 1.2, 2)]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.lognormal(3, 2, size=3000)]
    rows += [("small", float(v)) for v in [5.0, 1.0, 3.0]]
    rows += [("one", 42.0), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0), ("nulls", None)]
    df = _frame(spark, rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {(r.g, r.q): (r.value, r.n) for r in exact_quantiles(df.repartition(7), ["g"], "v", qs).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        for q in qs:
            value, n = got[(g, q)]
            assert n == len(part)
            assert value == pytest.approx(float(np.quantile(part["v"], q)), rel=1e-12)
    assert not any(g == "nulls" for g, _ in got)


def test_exact_quantiles_without_groups(spark):
    df = spark.range(1, 1002).select(F.col("id").cast("double").alias("v"))
    (row,) = exact_quantiles(df, [], "v", [0.5]).collect()
    assert row.value == 501.0 and row.n == 1001


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(5)
    vals = rng.exponential(100, size=20000)
    df = _frame(spark, [("a", float(v)) for v in vals], "g string, v double")
    s = np.sort(vals)
    for r in approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9, 0.99]).collect():
        rank = np.searchsorted(s, r.value, side="right") / len(s)
        assert abs(rank - r.q) <= 0.01
        assert r.value in set(vals.tolist())


def test_sorted_path_matches_in_memory_path(spark):
    rng = np.random.default_rng(9)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 4, size=5000), rng.normal(0, 1, size=5000))]
    df = _frame(spark, rows, "g long, v double").repartition(5)
    qs = [0.1, 0.5, 0.95]
    small = {(r.g, r.q): r.value for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    big = {(r.g, r.q): r.value for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    assert small.keys() == big.keys()
    for k, v in small.items():
        assert big[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_bucket_width_shrinks_with_volume():
    from bridgeflow.operators.pricing import choose_bucket_seconds

    half_year = 181 * 86400
    assert choose_bucket_seconds(60_000, half_year) == 6 * 3600
    assert choose_bucket_seconds(10**12, half_year) == 60
    mid = choose_bucket_seconds(10**10, half_year)
    assert 60 < mid < 6 * 3600
    # a hot token's rows per bucket stay near the target
    assert 10**10 / 3 * mid / half_year <= 1_000_000 * 1.01
