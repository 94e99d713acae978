"""Upserting raw deliveries into the stored table of current transfers.

A merge only ever adds files: the latest delivery of each transfer in the
batch.  Reading keeps the latest delivery per transfer over all batches, so a
later delivery wins wherever its block day lies, and replaying a batch or
running it again after a stop changes nothing.  The curated view (valid
transfers only) is derived with the usual resolution rules, so a transfer whose
latest delivery is invalid disappears from the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.timeparts import utc_day
from bridgeflow.operators.curated import TRANSFER_KEY, latest_per_key
from bridgeflow.sources.files import read_stored
from bridgeflow.sources.schemas import TOKEN_TRANSFERS

PARTITIONS = ["block_day", "_bucket"]


def merge_deliveries(batch: DataFrame, target: str, buckets: int = 1) -> None:
    """Add raw deliveries to the current-transfer table at ``target``."""
    latest_per_key(batch, TRANSFER_KEY, "ingested_at").select(
        "*", utc_day("block_time").alias("block_day"),
        F.pmod(F.xxhash64(*TRANSFER_KEY), F.lit(buckets)).cast("int").alias("_bucket")).hint(
        "rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(target)


STORED_SCHEMA = T.StructType(TOKEN_TRANSFERS.fields + [
    T.StructField("block_day", T.DateType()), T.StructField("_bucket", T.IntegerType())])


def stored_current(spark: SparkSession, target: str) -> DataFrame:
    """The stored current transfers (raw columns) of a merge target."""
    stored = read_stored(spark, target, STORED_SCHEMA).drop("_bucket", "block_day")
    return latest_per_key(stored, TRANSFER_KEY, "ingested_at")
