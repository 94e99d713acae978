"""Curation of the raw transfer feed: current rows, resolution, validation.

The raw feed holds one row per *delivery* of a transfer: a transfer first
arrives in flight and later again with its final status, and some rows are
exact repeats.  The current state of a transfer is its latest delivery.  A
current transfer is valid when both chain names resolve, its token is known
and its raw amount is positive; invalid ones go to a quarantine table with
the first reason that applies, so no row disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.text import norm_key
from bridgeflow.functions.timeparts import utc_day
from bridgeflow.operators.dimensions import resolve_chain

TRANSFER_KEY = ["tx_hash", "log_index"]

# Columns of the curated transfer table, in stored order.
CURATED_COLUMNS = [
    "tx_hash", "log_index", "block_time", "block_day", "source_chain_id", "destination_chain_id",
    "sender_key", "recipient", "symbol", "amount", "fee", "transfer_type", "status", "ingested_at",
]

# Kept alongside the curated columns for reports that need them.
EXTRA_COLUMNS = ["deposit_address"]

# Schema of the stored curated table (partition column block_day last).
STORED_SCHEMA = T.StructType([
    T.StructField("tx_hash", T.StringType()), T.StructField("log_index", T.IntegerType()),
    T.StructField("block_time", T.TimestampType()), T.StructField("source_chain_id", T.LongType()),
    T.StructField("destination_chain_id", T.LongType()), T.StructField("sender_key", T.StringType()),
    T.StructField("recipient", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("fee", T.DoubleType()),
    T.StructField("transfer_type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("deposit_address", T.StringType()),
    T.StructField("block_day", T.DateType())])

QUARANTINE_COLUMNS = [
    "tx_hash", "log_index", "reason", "raw_source_chain", "raw_destination_chain", "raw_denom", "ingested_at",
]

# Quarantine reasons, in the order they are tested.
REASONS = [
    "source_chain_unknown",
    "destination_chain_unknown",
    "token_unknown",
    "amount_missing",
    "amount_not_positive",
]


def latest_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key.

    Written as ``row_number() = 1`` so Spark plans a per-key group limit: each
    task keeps one row per key before the shuffle, so repeated deliveries are
    collapsed map-side.  Keys are small groups (a few deliveries), so the
    shuffle on the key is free of skew.  Rows tied on the order column are
    exact copies in this feed, so the pick among them does not matter.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_transfers(raw: DataFrame) -> DataFrame:
    """The latest delivery of every (tx_hash, log_index)."""
    return latest_per_key(raw, TRANSFER_KEY, "ingested_at")


def resolve_transfers(current: DataFrame, aliases: DataFrame, tokens: DataFrame) -> DataFrame:
    """Attach chain ids, token, normalised fields and the quarantine reason.

    ``aliases`` and ``tokens`` are small reference tables (already marked for
    broadcast by the caller after a size check), so both lookups are map-side.
    """
    df = resolve_chain(current, aliases, "source_chain", "source_chain_id")
    df = resolve_chain(df, aliases, "destination_chain", "destination_chain_id")
    tok = tokens.select(
        F.col("denom").alias("_denom"), F.col("symbol"), F.col("decimals"), F.col("token_id"),
    )
    df = df.join(tok, F.col("denom") == F.col("_denom"), "left").drop("_denom")
    scale = F.pow(F.lit(10.0), F.col("decimals"))
    reason = (
        F.when(F.col("source_chain_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("destination_chain_id").isNull(), F.lit(REASONS[1]))
        .when(F.col("token_id").isNull(), F.lit(REASONS[2]))
        .when(F.col("amount_raw").isNull(), F.lit(REASONS[3]))
        .when(F.col("amount_raw") <= 0, F.lit(REASONS[4]))
    )
    return df.select(
        "*",
        utc_day("block_time").alias("block_day"),
        norm_key("sender").alias("sender_key"),
        (F.col("amount_raw").cast("double") / scale).alias("amount"),
        (F.col("fee_raw").cast("double") / scale).alias("fee"),
        norm_key("status").alias("status_norm"),
        reason.alias("reason"),
    )


def valid_transfers(resolved: DataFrame) -> DataFrame:
    """Curated rows of valid current transfers (one per transfer)."""
    return (resolved.where(F.col("reason").isNull())
            .drop("status").withColumnRenamed("status_norm", "status")
            .select(*CURATED_COLUMNS, *EXTRA_COLUMNS))


def quarantine_transfers(resolved: DataFrame) -> DataFrame:
    """Current transfers failing validation, with the first failing reason."""
    return resolved.where(F.col("reason").isNotNull()).select(
        "tx_hash", "log_index", "reason",
        F.col("source_chain").alias("raw_source_chain"),
        F.col("destination_chain").alias("raw_destination_chain"),
        F.col("denom").alias("raw_denom"),
        "ingested_at",
    )


def latest_transfer_status(raw: DataFrame) -> DataFrame:
    """Per (tx_hash, log_index): latest and first status and delivery counts.

    One hash aggregation with partial (map-side) combine: ``max_by``/``min_by``
    pick the statuses of the latest and earliest delivery without a sort.
    """
    return raw.groupBy(*TRANSFER_KEY).agg(
        F.max_by(norm_key("status"), F.col("ingested_at")).alias("status"),
        F.min_by(norm_key("status"), F.col("ingested_at")).alias("first_status"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("ingested_at").alias("distinct_deliveries"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


# DuckDB statements that state the same rules over the raw tables, used as
# independent checks.  CURATED_CTE defines: aliases, cur, resolved, valid.
CURATED_CTE = """
aliases AS (
  SELECT alias, min(chain_id) AS chain_id FROM (
    SELECT chain_id, lower(trim(unnest(list_prepend(chain_name, coalesce(aliases, [])))) ) AS alias FROM chains)
  WHERE alias IS NOT NULL GROUP BY alias),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY ingested_at DESC) AS rn
    FROM token_transfers) WHERE rn = 1),
resolved AS (
  SELECT c.*, s.chain_id AS source_chain_id, d.chain_id AS destination_chain_id,
         t.symbol, t.decimals, t.token_id,
         CASE WHEN s.chain_id IS NULL THEN 'source_chain_unknown'
              WHEN d.chain_id IS NULL THEN 'destination_chain_unknown'
              WHEN t.token_id IS NULL THEN 'token_unknown'
              WHEN c.amount_raw IS NULL THEN 'amount_missing'
              WHEN c.amount_raw <= 0 THEN 'amount_not_positive' END AS reason
  FROM cur c
  LEFT JOIN aliases s ON s.alias = lower(trim(c.source_chain))
  LEFT JOIN aliases d ON d.alias = lower(trim(c.destination_chain))
  LEFT JOIN tokens t ON t.denom = c.denom),
valid AS (
  SELECT tx_hash, log_index, block_time, CAST(timezone('UTC', block_time) AS DATE) AS block_day,
         source_chain_id, destination_chain_id, lower(trim(sender)) AS sender_key, recipient, symbol,
         CAST(amount_raw AS DOUBLE) / power(10.0, decimals) AS amount,
         CAST(fee_raw AS DOUBLE) / power(10.0, decimals) AS fee,
         transfer_type, lower(trim(status)) AS status, ingested_at, deposit_address
  FROM resolved WHERE reason IS NULL)
"""

LOAD_TRANSFERS_SQL = "WITH " + CURATED_CTE + """
SELECT tx_hash, log_index, block_time, block_day, source_chain_id, destination_chain_id, sender_key,
       recipient, symbol, amount, fee, transfer_type, status, ingested_at FROM valid
"""

QUARANTINE_TRANSFERS_SQL = "WITH " + CURATED_CTE + """
SELECT tx_hash, log_index, reason, source_chain AS raw_source_chain,
       destination_chain AS raw_destination_chain, denom AS raw_denom, ingested_at
FROM resolved WHERE reason IS NOT NULL
"""

LATEST_TRANSFER_STATUS_SQL = """
SELECT tx_hash, log_index,
       arg_max(lower(trim(status)), ingested_at) AS status,
       arg_min(lower(trim(status)), ingested_at) AS first_status,
       count(*) AS deliveries, count(DISTINCT ingested_at) AS distinct_deliveries,
       max(ingested_at) AS last_ingested_at
FROM token_transfers GROUP BY tx_hash, log_index
"""

MERGE_TRANSFER_BATCH_SQL = "WITH " + CURATED_CTE + """
SELECT tx_hash, log_index, status, amount, source_chain_id, destination_chain_id, ingested_at FROM valid
"""
