"""Data-quality views of the raw feed and of pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.text import norm_key, safe_ratio
from bridgeflow.functions.timeparts import MICROS_PER_DAY, utc_day
from bridgeflow.operators.curated import CURATED_CTE
from bridgeflow.operators.pricing import CLEAN_PRICES_CTE, VALUED_CTE
from bridgeflow.operators.quantiles import exact_quantiles


def data_quality_daily(raw: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per UTC ingest day: rows, exact repeats, status updates, late rows, quarantined.

    Rows are first folded to one row per delivery (tx_hash, log_index,
    ingested_at) with their copy count; a delivery is an update when the same
    transfer was delivered at an earlier instant.  Deliveries of one transfer
    are few, so the per-transfer window has small partitions.
    """
    late = (F.unix_micros("ingested_at") - F.unix_micros("block_time")) > F.lit(MICROS_PER_DAY)
    deliveries = raw.groupBy("tx_hash", "log_index", "ingested_at").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late"))
    first = F.min("ingested_at").over(Window.partitionBy("tx_hash", "log_index"))
    per_day = deliveries.select("*", first.alias("_first")).groupBy(utc_day("ingested_at").alias("ingest_day")).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("exact_repeats"),
        F.sum(F.when(F.col("ingested_at") > F.col("_first"), F.col("_n")).otherwise(0)).cast("long").alias("updates"),
        F.sum("_late").cast("long").alias("late"))
    q = quarantine.groupBy(utc_day("ingested_at").alias("ingest_day")).agg(F.count(F.lit(1)).alias("quarantined"))
    return per_day.join(q, "ingest_day", "left").select(
        "ingest_day", "rows", "exact_repeats", "updates", "late",
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"))


def deposit_address_reuse(valid: DataFrame) -> DataFrame:
    """Deposit addresses used for two or more transfers, with senders and first/last use."""
    dep = valid.where((F.col("transfer_type") == "deposit_address") & F.col("deposit_address").isNotNull())
    return dep.groupBy(norm_key("deposit_address").alias("deposit_address")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("sender_key").alias("senders"),
        F.min("block_time").alias("first_used"),
        F.max("block_time").alias("last_used"),
    ).where(F.col("transfers") >= 2)


def price_coverage(valued: DataFrame) -> DataFrame:
    """Share of transfers priced per token and the age of the prices used."""
    per = valued.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count("price_usd").alias("priced"),
        F.max("price_age_seconds").alias("max_age_seconds"))
    med = exact_quantiles(valued.where(F.col("price_usd").isNotNull()), ["symbol"], "price_age_seconds", [0.5])
    return per.join(med.select("symbol", F.col("value").alias("median_age_seconds")), "symbol", "left").select(
        "symbol", "transfers", "priced", safe_ratio(F.col("priced"), F.col("transfers")).alias("priced_share"),
        "median_age_seconds", "max_age_seconds")


DATA_QUALITY_DAILY_SQL = "WITH " + CURATED_CTE + """,
d AS (SELECT tx_hash, log_index, ingested_at, count(*) AS n,
             count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(block_time) > 86400000000) AS late
      FROM token_transfers GROUP BY 1, 2, 3),
f AS (SELECT *, min(ingested_at) OVER (PARTITION BY tx_hash, log_index) AS first_at FROM d),
per AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day, sum(n)::BIGINT AS rows,
               sum(n - 1)::BIGINT AS exact_repeats,
               sum(CASE WHEN ingested_at > first_at THEN n ELSE 0 END)::BIGINT AS updates, sum(late)::BIGINT AS late
        FROM f GROUP BY 1),
q AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day, count(*) AS quarantined
      FROM resolved WHERE reason IS NOT NULL GROUP BY 1)
SELECT per.*, coalesce(q.quarantined, 0) AS quarantined FROM per LEFT JOIN q USING (ingest_day)
"""

DEPOSIT_ADDRESS_REUSE_SQL = "WITH " + CURATED_CTE + """
SELECT lower(trim(deposit_address)) AS deposit_address, count(*) AS transfers, count(DISTINCT sender_key) AS senders,
       min(block_time) AS first_used, max(block_time) AS last_used
FROM valid WHERE transfer_type = 'deposit_address' AND deposit_address IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

PRICE_COVERAGE_SQL = "WITH " + CURATED_CTE + "," + VALUED_CTE + """
SELECT symbol, count(*) AS transfers, count(price_usd) AS priced, count(price_usd) / count(*) AS priced_share,
       quantile_cont(price_age_seconds, 0.5) FILTER (WHERE price_usd IS NOT NULL) AS median_age_seconds,
       max(price_age_seconds) AS max_age_seconds
FROM valued GROUP BY symbol
"""


def price_gaps(prices: DataFrame) -> DataFrame:
    """Health of each token's clean price feed: observations, span, gaps between them.

    Gaps are computed without a window over a token's whole history: inside
    each (token, UTC day) a lag window gives the gaps, and the gap into a day
    comes from a small (token, day) table of first and last observations,
    windowed per token.  Output per token: observations, first and last
    observed_at, longest gap and mean gap in seconds.
    """
    p = prices.select("symbol", "observed_at", utc_day("observed_at").alias("_d"),
                      F.unix_micros("observed_at").alias("_us"))
    inner = p.select("symbol", (F.col("_us") - F.lag("_us").over(
        Window.partitionBy("symbol", "_d").orderBy("_us"))).alias("_gap"))
    days = p.groupBy("symbol", "_d").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    across = days.select("symbol", (F.col("_first") - F.lag("_last").over(
        Window.partitionBy("symbol").orderBy("_d"))).alias("_gap"))
    gaps = inner.unionByName(across).where(F.col("_gap").isNotNull())
    per_gap = gaps.groupBy("symbol").agg(
        (F.max("_gap") / F.lit(1_000_000.0)).alias("max_gap_seconds"),
        (F.avg("_gap") / F.lit(1_000_000.0)).alias("mean_gap_seconds"))
    per = p.groupBy("symbol").agg(F.count(F.lit(1)).alias("observations"), F.min("observed_at").alias("first_at"),
                                  F.max("observed_at").alias("last_at"))
    return per.join(per_gap, "symbol", "left").select(
        "symbol", "observations", "first_at", "last_at", "max_gap_seconds", "mean_gap_seconds")


TOKEN_PRICE_GAPS_SQL = "WITH " + CLEAN_PRICES_CTE + """,
g AS (SELECT symbol, observed_at,
             epoch_us(observed_at) - epoch_us(lag(observed_at) OVER (PARTITION BY symbol ORDER BY observed_at)) AS gap
      FROM prices)
SELECT symbol, count(*) AS observations, min(observed_at) AS first_at, max(observed_at) AS last_at,
       max(gap) / 1000000.0 AS max_gap_seconds, avg(gap) / 1000000.0 AS mean_gap_seconds
FROM g GROUP BY symbol
"""
