"""Times when more of a bridged token had left a chain than had ever arrived there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.timeparts import MICROS_PER_HOUR
from bridgeflow.graph.algorithms import cut
from bridgeflow.operators.curated import CURATED_CTE

HOLDING = ["chain_id", "symbol"]


def running_sum(rows: DataFrame, value, name: str) -> DataFrame:
    """Add the sum of ``value`` over this and all earlier rows of the same chain and token.

    A busy token is added up hour by hour: sums of whole hours first, then the
    rows within each hour, so no task gets the whole history.
    """
    rows = rows.withColumn("_v", value)
    hours = rows.groupBy(*HOLDING, "hour").agg(F.sum("_v").alias("_of_hour"))
    earlier = Window.partitionBy(*HOLDING).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*HOLDING, "hour", F.coalesce(F.sum("_of_hour").over(earlier), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(*HOLDING, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = (F.col("_earlier") + F.sum("_v").over(within)).cast(value_type(rows))
    return rows.join(hours, [*HOLDING, "hour"]).withColumn(name, total).drop("_v", "_earlier")


def value_type(rows: DataFrame) -> str:
    return "decimal(38,0)" if rows.schema["_v"].dataType.typeName() == "decimal" else "long"


def bridge_shortfalls(resolved: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row per period in which a chain's balance of a bridged token is below zero.

    ``resolved`` are current transfers with their raw amounts, which are added up
    exactly.  Executed transfers between two chains count; a token's own chain
    issues it and has no balance.
    """
    origin = tokens.select("token_id", "origin_chain_id")
    amount = F.col("amount_raw").cast("decimal(38,0)")
    sides = F.explode(F.array(
        F.struct(F.col("destination_chain_id").alias("chain_id"), amount.alias("change")),
        F.struct(F.col("source_chain_id").alias("chain_id"), (-amount).alias("change"))))
    moved = resolved.where(
        F.col("reason").isNull() & (F.col("status_norm") == "executed") & (F.col("source_chain_id") != F.col("destination_chain_id"))
    ).select("token_id", "symbol", "decimals", F.col("block_time").alias("at"), sides.alias("side")).join(origin, "token_id").where(
        ~F.col("side.chain_id").eqNullSafe(F.col("origin_chain_id")))
    changes = cut(moved.groupBy(F.col("side.chain_id").alias("chain_id"), "symbol", "at").agg(
        F.sum("side.change").cast("decimal(38,0)").alias("change"), F.first("decimals").alias("decimals")).withColumn(
        "hour", F.floor(F.unix_micros("at") / F.lit(MICROS_PER_HOUR))))

    balances = running_sum(changes, F.col("change"), "balance")
    short, was_short = F.col("balance") < 0, F.col("balance") - F.col("change") < 0
    low = cut(balances.where(short | was_short).select(
        *HOLDING, "hour", "at", "balance", "decimals", (short & ~was_short).cast("long").alias("starts"), (~short).alias("ends")))
    numbered = running_sum(low, F.col("starts"), "number")
    periods = numbered.groupBy(*HOLDING, "number").agg(
        F.min("at").alias("started_at"), F.max(F.when(F.col("ends"), F.col("at"))).alias("ended_at"),
        F.min(F.struct("balance", "at")).alias("lowest"), F.first("decimals").alias("decimals"))
    return periods.select(
        *HOLDING, "started_at", "ended_at",
        (F.col("lowest.balance").cast("double") / F.pow(F.lit(10.0), F.col("decimals"))).alias("lowest_balance"),
        F.col("lowest.at").alias("lowest_at"))


BRIDGE_SHORTFALLS_SQL = "WITH " + CURATED_CTE + """,
moved AS (
  SELECT r.*, t.origin_chain_id FROM resolved r JOIN tokens t ON t.denom = r.denom
  WHERE reason IS NULL AND lower(trim(status)) = 'executed' AND source_chain_id <> destination_chain_id),
sides AS (
  SELECT destination_chain_id AS chain_id, symbol, decimals, origin_chain_id, block_time, CAST(amount_raw AS HUGEINT) AS change FROM moved
  UNION ALL
  SELECT source_chain_id, symbol, decimals, origin_chain_id, block_time, -CAST(amount_raw AS HUGEINT) FROM moved),
changes AS (
  SELECT chain_id, symbol, decimals, block_time, sum(change) AS change FROM sides
  WHERE chain_id IS DISTINCT FROM origin_chain_id GROUP BY ALL),
balances AS (SELECT *, sum(change) OVER (PARTITION BY chain_id, symbol ORDER BY block_time) AS balance FROM changes),
marked AS (
  SELECT *, balance < 0 AND coalesce(lag(balance) OVER w, 0) >= 0 AS starts,
         balance >= 0 AND coalesce(lag(balance) OVER w, 0) < 0 AS ends
  FROM balances WINDOW w AS (PARTITION BY chain_id, symbol ORDER BY block_time)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY chain_id, symbol ORDER BY block_time) AS number FROM marked)
SELECT chain_id, symbol, min(block_time) AS started_at, max(block_time) FILTER (WHERE ends) AS ended_at,
       CAST(min(balance) AS DOUBLE) / power(10.0, any_value(decimals)) AS lowest_balance,
       arg_min(block_time, (balance, epoch_us(block_time))) AS lowest_at
FROM numbered WHERE number > 0 AND (balance < 0 OR ends) GROUP BY chain_id, symbol, number
"""
