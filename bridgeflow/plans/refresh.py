"""Stored tables behind the dashboard and their incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.timeparts import utc_day, utc_instant
from bridgeflow.operators import curated, pricing
from bridgeflow.operators.curated import CURATED_COLUMNS, EXTRA_COLUMNS, TRANSFER_KEY
from bridgeflow.operators.dimensions import checked_broadcast
from bridgeflow.session import ensure_checkpoint_dir
from bridgeflow.sources.files import is_complete, read_or_none, read_stored

DAILY_ROUTE_STATS_SCHEMA = T.StructType([
    T.StructField("source_chain_id", T.LongType()), T.StructField("destination_chain_id", T.LongType()),
    T.StructField("symbol", T.StringType()), T.StructField("transfers", T.LongType()),
    T.StructField("successes", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("usd_volume", T.DoubleType()), T.StructField("senders", T.LongType()),
    T.StructField("block_day", T.DateType())])


def daily_route_stats(valued: DataFrame) -> DataFrame:
    """Per (block_day, route, token): transfers, successes, amount, USD volume, senders."""
    return valued.groupBy("block_day", "source_chain_id", "destination_chain_id", "symbol").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("status") == "executed").alias("successes"),
        F.sum("amount").alias("amount"),
        F.coalesce(F.sum("usd_value"), F.lit(0.0)).alias("usd_volume"),
        F.count_distinct("sender_key").alias("senders"))


PRICE_STATE_SCHEMA = "symbol string, price_day date, digest decimal(38,0), noted_at timestamp"


def price_digests(prices: DataFrame) -> DataFrame:
    """One small row per token and day that changes with any price observed on it."""
    return prices.groupBy("symbol", utc_day("observed_at").alias("price_day")).agg(
        F.sum(F.xxhash64("observed_at", "price_usd").cast("decimal(38,0)")).alias("digest"))


def changed_prices(prices: DataFrame, noted: DataFrame, last_day) -> tuple[DataFrame, DataFrame]:
    """New digests of the days whose prices differ from those ``noted``, and the days valued with such prices.

    A price is in use until its token's next one, on the next day with a price at the latest.
    """
    before = noted.groupBy("symbol", "price_day").agg(F.max_by("digest", "noted_at").alias("noted"))
    both = price_digests(prices).join(before, ["symbol", "price_day"], "full").where("digest IS NOT NULL OR noted IS NOT NULL")
    changed = both.withColumn("until", F.lead("price_day").over(Window.partitionBy("symbol").orderBy("price_day"))).where(
        ~F.col("digest").eqNullSafe(F.col("noted"))).checkpoint()
    last = F.greatest(F.lit(last_day).cast("date"), "price_day")
    days = changed.select(F.explode(F.sequence("price_day", F.coalesce("until", last))).alias("block_day")).distinct()
    return changed.select("symbol", "price_day", "digest", F.current_timestamp().alias("noted_at")), days


def refresh_daily_route_stats(raw: DataFrame, aliases: DataFrame, tokens: DataFrame, prices: DataFrame,
                              table: str, up_to=None, bucket_seconds: int | None = None) -> dict:
    """Build or refresh the daily route table at ``table``.

    The first run builds every day.  Later runs look only at raw rows that
    arrived (ingested_at) after the previous run's high-water mark, and
    recompute and rewrite just the old and new block days of their transfers, and
    the days valued with prices that have come or changed since; the partitions of
    other days are left untouched.  ``up_to`` limits the rows
    considered to those ingested at or before it (a snapshot time).
    ``bucket_seconds`` is the time bucket of the as-of price join (sized from
    the rows in scope when not given).  Returns {"days_written": n, "high_water": timestamp}.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    if up_to is not None:
        raw = raw.where(F.col("ingested_at") <= utc_instant(up_to))
    state_path = f"{table.rstrip('/')}_refresh_state"
    state = read_or_none(spark, state_path)
    high_water = state.agg(F.max("high_water")).first()[0] if state is not None else None
    mark, last_day = raw.agg(F.max("ingested_at"), F.max(utc_day("block_time"))).first()
    price_path = f"{table.rstrip('/')}_price_state"
    noted = (read_stored(spark, price_path, PRICE_STATE_SCHEMA) if is_complete(spark, price_path)
             else spark.createDataFrame([], PRICE_STATE_SCHEMA))
    new_digests, repriced = changed_prices(prices, noted, last_day)
    scope, days = raw, None
    if high_water is not None:
        arrived = raw.where(F.col("ingested_at") > F.lit(high_water)).select(*TRANSFER_KEY).distinct()
        # old and new days of the arrived transfers, and every delivery that bears on these days
        day = utc_day("block_time")
        moved = raw.join(arrived, TRANSFER_KEY, "left_semi").select(day.alias("block_day"))
        repriced = raw.select(day.alias("block_day")).distinct().join(repriced, "block_day", "left_semi")
        days = moved.union(repriced).distinct().checkpoint()
        concerned = raw.join(checked_broadcast(days), day == F.col("block_day"), "left_semi").select(*TRANSFER_KEY).distinct()
        scope = raw.join(concerned, TRANSFER_KEY, "left_semi")
        if days.isEmpty():
            return {"days_written": 0, "high_water": high_water}
    resolved = curated.resolve_transfers(curated.current_transfers(scope), aliases, tokens)
    width = bucket_seconds or pricing.bucket_seconds_for(scope)
    stats = daily_route_stats(pricing.value_transfers(curated.valid_transfers(resolved), prices, width))
    if days is not None:
        stats = stats.join(days, "block_day", "left_semi").checkpoint()
        # a day that lost its last transfer gets a row without transfers in place of its old ones
        emptied = days.join(stats, "block_day", "left_anti").withColumn("transfers", F.lit(0).cast("long"))
        stats = stats.unionByName(emptied, allowMissingColumns=True)
    (stats.hint("rebalance", "block_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("block_day").parquet(table))
    new_digests.write.mode("append").parquet(price_path)
    spark.createDataFrame([(mark,)], "high_water timestamp").write.mode("append").parquet(state_path)
    written = stats if days is None else days
    return {"days_written": written.select("block_day").distinct().count(), "high_water": mark}


def stored_daily_route_stats(spark: SparkSession, table: str) -> DataFrame:
    """The stored daily route table."""
    return read_stored(spark, table, DAILY_ROUTE_STATS_SCHEMA).where("transfers > 0")


def write_curated(valid: DataFrame, quarantine: DataFrame, table: str, quarantine_table: str) -> None:
    """Write the curated transfer table (partitioned by block_day) and the quarantine table.

    Partitioned writes rebalance rows by the partition column first, so each
    day is written by few tasks (a busy day is split, quiet days combined)
    instead of every task writing a small file into every day.

    Both are replaced as a whole, so a rerun on the same input gives the same
    tables.
    """
    valid.select(*CURATED_COLUMNS, *EXTRA_COLUMNS).hint("rebalance", "block_day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("block_day").parquet(table)
    quarantine.write.mode("overwrite").parquet(quarantine_table)


def write_events(kept: DataFrame, table: str) -> None:
    """Write the curated event table partitioned by the UTC date of event_time."""
    kept.select("*", utc_day("event_time").alias("event_day")).hint("rebalance", "event_day").write \
        .mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_day").parquet(table)


def _daily_route_stats_sql() -> str:
    from bridgeflow.operators.curated import CURATED_CTE
    from bridgeflow.operators.pricing import VALUED_CTE
    return "WITH " + CURATED_CTE + "," + VALUED_CTE + """
SELECT block_day, source_chain_id, destination_chain_id, symbol, count(*) AS transfers,
       count(*) FILTER (WHERE status = 'executed') AS successes, sum(amount) AS amount,
       coalesce(sum(usd_value), 0) AS usd_volume, count(DISTINCT sender_key) AS senders
FROM valued GROUP BY 1, 2, 3, 4
"""


DAILY_ROUTE_STATS_SQL = _daily_route_stats_sql()


def write_partitioned(df: DataFrame, path: str, by: list[str], replace_only_written: bool = True) -> None:
    """Save ``df`` partitioned by ``by``.

    With ``replace_only_written`` (dynamic overwrite) only the partitions
    present in ``df`` are replaced and all others are kept; otherwise the
    whole table is replaced.
    """
    mode = "dynamic" if replace_only_written else "static"
    df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", mode) \
        .partitionBy(*by).parquet(path)
