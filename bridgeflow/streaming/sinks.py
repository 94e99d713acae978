"""Stream sources and an idempotent upsert sink for Structured Streaming jobs.

Aggregating streams run in *update* mode: every micro-batch emits the rows
whose value changed.  ``upsert_sink`` stores each micro-batch under its own
``batch_id`` folder, overwriting that folder when a batch is replayed after
a restart, so replays never double count.  ``read_upserts`` returns, per key,
the row of the latest batch, without tombstones (rows flagged ``_deleted``).
This gives a final table equal to the batch result even for windows the
watermark has not closed yet when the input ends, which an append-mode sink
would never emit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.sources.files import read_stream_output

def read_feed(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
              fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the feed files at ``path`` (a folder or one file).

    Files are taken oldest first, so a feed landed as files in arrival order
    is read in arrival order.  A single file is streamed through its folder
    with a name filter, since a stream source needs a folder.
    """
    files = spark.read.format(fmt).schema(schema).load(path).inputFiles()
    base = path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + base[-1]) and len(base) == 2:
        return reader.option("pathGlobFilter", base[-1]).load(base[0])
    return reader.load(path)


def upsert_sink(output_path: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
    return write


def carried_sink(output_path: str, schema: T.StructType, step: Callable[[DataFrame, DataFrame], DataFrame],
                 last_only: bool = False):
    """Like ``upsert_sink``, for rules that also need rows which earlier micro-batches stored.

    ``step`` gets the micro-batch and the output of all earlier ones (or of the
    one before only), with their ``batch_id``, and returns the rows to store.  A
    replay reads the same earlier output, as later folders do not count.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_stream_output(batch.sparkSession, output_path, T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
        n = F.col("batch_id")
        rows = step(batch, stored.where(n == batch_id - 1 if last_only else n < batch_id))
        rows.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
    return write


def latest_upserts(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of each key the row of the latest micro-batch, tombstones removed."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")
    if "_deleted" in latest.columns:
        latest = latest.where(~F.col("_deleted")).drop("_deleted")
    return latest


def read_upserts(spark: SparkSession, output_path: str, key: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Latest row per key over all stored micro-batches, tombstones removed."""
    df = spark.read.parquet(output_path) if schema is None else read_stream_output(spark, output_path, schema)
    if "batch_id" not in df.columns:  # no batch stored yet
        return df
    return latest_upserts(df, key)


def run_available(query_builder, checkpoint: str, query_name: str | None = None):
    """Start a query with the available-now trigger and wait until it has read all input."""
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
