"""Structured Streaming jobs over the raw transfer and message feeds.

Every job reads its feed as a stream (files oldest first), keeps state
bounded by an event-time watermark, checkpoints to a folder below the
session's checkpoint folder, and can be stopped and restarted at any point
without double counting: sinks are either Spark's exactly-once file sink or
``upsert_sink``, which overwrites a replayed micro-batch.

Where Spark's built-in operators give the wanted semantics they are used
(windows, watermark deduplication, stream-stream interval joins).  Watermark
deduplication keeps any row of a micro-batch, so each micro-batch is first
reduced to the earliest delivery of a key.  Three
rules have no built-in form: exact "suppress re-deliveries within a day of the
last emitted one", sessions that can still merge when late rows arrive (Spark's
session window has no update mode), and alerts that fire when the watermark
passes a per-message deadline.  They run as joinless queries on each micro-batch
together with the rows of earlier ones that can still matter, which
``carried_sink`` reads back from what the stream has stored.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.sources.files import read_stream_output
from bridgeflow.functions.text import norm_key
from bridgeflow.functions.timeparts import MICROS_PER_SECOND, whole_seconds_between
from bridgeflow.operators.dimensions import resolve_chain
from bridgeflow.streaming.sinks import carried_sink, latest_upserts, read_upserts, run_available, upsert_sink

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


# shared stream steps -----------------------------------------------------------

DELIVERY_KEY = ["tx_hash", "log_index"]


def _earliest_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row with the smallest ``ingested_at`` of each transfer key."""
    held, rows, kept = [], 0, 0

    def reduced() -> pa.Table:
        table = pa.Table.from_batches(held).sort_by("ingested_at")
        return table.filter(pa.array(~table.select(DELIVERY_KEY).to_pandas().duplicated()))

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > 2 * kept + 100_000:  # repeats go in time, so that few are held
            held = reduced().to_batches()
            rows = kept = sum(b.num_rows for b in held)
    if held:
        yield from reduced().to_batches()


def valid_first_arrivals(feed: DataFrame, aliases: DataFrame, tokens: DataFrame,
                         delay: str = "14 days") -> DataFrame:
    """First arrival of every transfer key, kept when valid by the curation rules.

    Of the deliveries in one micro-batch the one with the smallest ``ingested_at``
    goes on, valid or not; later micro-batches hold later deliveries, which are
    dropped.  The watermark on block_time bounds the deduplication state: a key is
    forgotten once the watermark passes its block_time plus ``delay``.
    """
    needed = feed.select(*DELIVERY_KEY, "block_time", "ingested_at", "source_chain", "destination_chain", "sender",
                         "denom", "amount_raw")
    earliest = needed.repartition(*DELIVERY_KEY).mapInArrow(_earliest_deliveries, needed.schema)
    first = earliest.withWatermark("block_time", delay).dropDuplicatesWithinWatermark(DELIVERY_KEY)
    df = resolve_chain(first, aliases, "source_chain", "source_chain_id")
    df = resolve_chain(df, aliases, "destination_chain", "destination_chain_id")
    tok = tokens.select(F.col("denom").alias("_denom"), "symbol", "decimals")
    df = df.join(tok, F.col("denom") == F.col("_denom"), "inner")
    return df.where(F.col("source_chain_id").isNotNull() & F.col("destination_chain_id").isNotNull()
                    & (F.col("amount_raw") > 0)).select(
        "tx_hash", "log_index", "block_time", "source_chain_id", "destination_chain_id", "symbol",
        norm_key("sender").alias("sender_key"),
        (F.col("amount_raw").cast("double") / F.pow(F.lit(10.0), F.col("decimals"))).alias("amount"))


# windowed counts ---------------------------------------------------------------

DAILY_ROUTE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("source_chain_id", T.LongType()), T.StructField("destination_chain_id", T.LongType()),
    T.StructField("transfers", T.LongType()), T.StructField("amount", T.DoubleType())])


def daily_route_volume(valid: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Daily transfers and amount per route; returns the final table after the run."""
    spark = valid.sparkSession
    agg = valid.groupBy(F.window("block_time", "1 day").alias("w"), "source_chain_id", "destination_chain_id").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "source_chain_id", "destination_chain_id", "transfers", "amount")
    run_available(out.writeStream.outputMode("update").foreachBatch(upsert_sink(output)), checkpoint)
    return read_upserts(spark, output, ["window_start", "source_chain_id", "destination_chain_id"], DAILY_ROUTE_SCHEMA)


SLIDING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("source_chain_id", T.LongType()), T.StructField("transfers", T.LongType()),
    T.StructField("senders", T.LongType())])


def sliding_hourly_volume(valid: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """One-hour windows every 15 minutes per source chain: transfers and distinct senders.

    Distinct senders are exact: the window state keeps the set of senders of
    that (window, chain), which the watermark drops when the window closes.
    """
    spark = valid.sparkSession
    agg = valid.groupBy(F.window("block_time", "1 hour", "15 minutes").alias("w"), "source_chain_id").agg(
        F.count(F.lit(1)).alias("transfers"), F.size(F.collect_set("sender_key")).cast("long").alias("senders"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "source_chain_id", "transfers", "senders")
    run_available(out.writeStream.outputMode("update").foreachBatch(upsert_sink(output)), checkpoint)
    return read_upserts(spark, output, ["window_start", "source_chain_id"], SLIDING_SCHEMA)


# sessions ---------------------------------------------------------------------

SESSION_OUT = T.StructType([
    T.StructField("sender_key", T.StringType()), T.StructField("session_start_us", T.LongType()),
    T.StructField("last_us", T.LongType()), T.StructField("transfers", T.LongType()),
    T.StructField("_deleted", T.BooleanType())])
SESSION_KEY = ["sender_key", "session_start_us"]


def _merge_sessions(spans: list[tuple[int, int, int]], gap_us: int) -> list[tuple[int, int, int]]:
    """The session rule for the (start, last, count) spans of one sender: merge those with gaps of at most ``gap_us``."""
    if not spans:
        return []
    arr = np.asarray(spans, dtype=np.int64)
    arr = arr[np.lexsort((arr[:, 1], arr[:, 0]))]
    starts, lasts, counts = arr[:, 0], arr[:, 1], arr[:, 2]
    reach = np.maximum.accumulate(lasts)
    new = np.ones(len(arr), dtype=bool)
    new[1:] = starts[1:] - reach[:-1] > gap_us
    heads = np.flatnonzero(new)
    return list(zip(starts[heads].tolist(), np.maximum.reduceat(lasts, heads).tolist(),
                    np.add.reduceat(counts, heads).tolist()))


def _changed_sessions(points: DataFrame, stored: DataFrame, gap_us: int) -> DataFrame:
    """Sessions that new ``points`` (sender_key, t_us) begin, extend or merge, and those that are gone by it.

    ``stored`` has the versions of sessions of earlier micro-batches.
    """
    # only sessions that end no earlier than a gap before the first new point can change
    first = points.agg(F.min("t_us")).first()[0]
    if first is None:
        return points.sparkSession.createDataFrame([], SESSION_OUT)
    known = latest_upserts(stored.where(F.col("last_us") >= first - gap_us), SESSION_KEY)
    spans = points.select("sender_key", F.col("t_us").alias("start"), F.col("t_us").alias("last"), F.lit(1).cast("long").alias("n"),
                          F.lit(False).alias("old")).unionByName(
        known.select("sender_key", F.col("session_start_us").alias("start"), F.col("last_us").alias("last"),
                     F.col("transfers").alias("n"), F.lit(True).alias("old")))
    by_start = Window.partitionBy("sender_key").orderBy("start", "last")
    reach = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") - reach > gap_us, F.lit(True))
    sessions = spans.withColumn("_begins", begins).withColumn("_session", F.count_if("_begins").over(
        by_start.rowsBetween(Window.unboundedPreceding, 0))).groupBy("sender_key", "_session").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n"), F.bool_and("old").alias("_same"),
        F.collect_list(F.when(F.col("old"), F.struct("start", "last", "n"))).alias("_old")).where("not _same")
    gone = F.filter("_old", lambda s: s["start"] != F.col("start"))
    rows = F.concat(F.array(F.struct("start", "last", "n", F.lit(False).alias("gone"))),
                    F.transform(gone, lambda s: F.struct(s["start"].alias("start"), s["last"].alias("last"), s["n"].alias("n"),
                                                         F.lit(True).alias("gone"))))
    return sessions.select("sender_key", F.explode(rows).alias("s")).select(
        "sender_key", F.col("s.start").alias("session_start_us"), F.col("s.last").alias("last_us"), F.col("s.n").alias("transfers"),
        F.col("s.gone").alias("_deleted"))


SESSIONS_SCHEMA = T.StructType([
    T.StructField("sender_key", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("transfers", T.LongType())])


def sender_sessions(valid: DataFrame, output: str, checkpoint: str, gap_minutes: int = 30) -> DataFrame:
    """Per sender, sessions of transfers with gaps of at most ``gap_minutes``.

    Each session is emitted whenever it changes (and withdrawn when a late row
    merges it into another); the final table holds session_start, session_end
    (last transfer + gap) and transfers.  A micro-batch looks back no further
    than a gap before its earliest transfer, which the watermark bounds.
    """
    spark = valid.sparkSession
    gap_us = gap_minutes * MICROS_PER_MINUTE
    points = valid.select("sender_key", F.unix_micros("block_time").alias("t_us"))
    sink = carried_sink(output, SESSION_OUT, lambda batch, stored: _changed_sessions(batch, stored, gap_us))
    run_available(points.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    final = read_upserts(spark, output, SESSION_KEY, T.StructType(SESSION_OUT.fields[:4]))
    return final.select(
        "sender_key", F.timestamp_micros("session_start_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + F.lit(gap_us)).alias("session_end"), "transfers")


# re-delivery suppression ------------------------------------------------------------

DEDUP_OUT = T.StructType([
    T.StructField("tx_hash", T.StringType()), T.StructField("log_index", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("ing_us", T.LongType())])


def _new_deliveries(rows: DataFrame, stored: DataFrame, window_us: int) -> DataFrame:
    """Rows to emit, given those that earlier micro-batches emitted (``stored``)."""
    first = rows.agg(F.min("ing_us")).first()[0]
    if first is None:
        return rows
    recent = stored.where(F.col("ing_us") >= first - window_us)
    both = rows.withColumn("_out", F.lit(False)).unionByName(recent.select(*rows.columns, F.lit(True).alias("_out")))
    by_key = both.groupBy(*DELIVERY_KEY).agg(
        F.max(F.when(F.col("_out"), F.col("ing_us"))).alias("_last"),
        F.sort_array(F.collect_list(F.when(~F.col("_out"), F.struct("ing_us", "status")))).alias("_new"))

    def go_on(done, row):
        waits = done["last"] >= row["ing_us"] - window_us
        return F.when(F.coalesce(waits, F.lit(False)), done).otherwise(F.struct(
            row["ing_us"].alias("last"), F.concat(done["rows"], F.array(row)).alias("rows")))

    none_yet = F.struct(F.col("_last").alias("last"), F.array().cast("array<struct<ing_us:bigint,status:string>>").alias("rows"))
    return by_key.select(*DELIVERY_KEY, F.explode(F.aggregate("_new", none_yet, go_on)["rows"]).alias("_row")).select(
        *DELIVERY_KEY, "_row.status", "_row.ing_us")


def dedup_deliveries(feed: DataFrame, output: str, checkpoint: str, window: str = "1 day") -> DataFrame:
    """Emit each delivery unless one of the same key was emitted within ``window`` before it.

    Exact repeats never come out twice; a status update arriving more than a
    day after the last emitted delivery comes out again.  The output itself says
    what was emitted: a micro-batch reads those of its rows that are at most
    ``window`` older than its own.  A replayed micro-batch replaces its output.
    """
    spark = feed.sparkSession
    window_us = _interval_us(window)
    rows = feed.select("tx_hash", "log_index", "status", F.unix_micros("ingested_at").alias("ing_us"))
    sink = carried_sink(output, DEDUP_OUT, lambda batch, stored: _new_deliveries(batch, stored, window_us))
    run_available(rows.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    stored = read_stream_output(spark, output, DEDUP_OUT)
    return stored.select("tx_hash", "log_index", "status", F.timestamp_micros("ing_us").alias("ingested_at"))


def _interval_us(text: str) -> int:
    amount, unit = text.split()
    unit = unit.rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(amount) * scale * MICROS_PER_SECOND)


# message streams -------------------------------------------------------------------

def _distinct_events(feed: DataFrame, delay: str) -> DataFrame:
    return (feed.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["message_id", "event_kind", "tx_hash", "event_time"]))


COMPLETION_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("called_at", T.TimestampType()),
    T.StructField("executed_at", T.TimestampType()), T.StructField("delay_seconds", T.LongType())])


def message_completion(feed: DataFrame, output: str, checkpoint: str, limit: str = "24 hours",
                       delay: str = "14 days") -> DataFrame:
    """Stream-stream interval join of calls with executions within ``limit``.

    Pairs are emitted with their delay as executions arrive (exactly-once file
    sink); calls are stored too, so the final view gives per message its earliest call,
    its earliest paired execution and the delay between them.
    """
    spark = feed.sparkSession
    events = _distinct_events(feed, delay)
    calls = events.where(F.col("event_kind") == "called").select(
        "message_id", F.col("event_time").alias("called_at"))
    execs = events.where(F.col("event_kind") == "executed").select(
        F.col("message_id").alias("_mid"), F.col("event_time").alias("executed_at"))
    pairs = calls.join(execs, F.expr(
        f"_mid = message_id AND executed_at > called_at AND executed_at <= called_at + INTERVAL {limit}"), "inner")
    run_available(pairs.select("message_id", "called_at", "executed_at", whole_seconds_between("called_at", "executed_at")
                               .alias("delay_seconds")).writeStream.outputMode("append")
                  .format("parquet").option("path", f"{output}/pairs"), f"{checkpoint}/pairs")
    run_available(calls.writeStream.outputMode("append").format("parquet").option("path", f"{output}/calls"),
                  f"{checkpoint}/calls")
    p = read_stream_output(spark, f"{output}/pairs", COMPLETION_SCHEMA)
    c = read_stream_output(spark, f"{output}/calls", T.StructType(COMPLETION_SCHEMA.fields[0:2]))
    first_exec = p.groupBy("message_id").agg(F.min("executed_at").alias("executed_at"))
    first_call = c.groupBy("message_id").agg(F.min("called_at").alias("called_at"))
    return first_exec.join(first_call, "message_id").select(
        "message_id", "called_at", "executed_at",
        whole_seconds_between("called_at", "executed_at").alias("delay_seconds"))


ALERT_LOG = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("events", T.ArrayType(T.StructType([
        T.StructField("t", T.LongType()), T.StructField("stage", T.IntegerType()), T.StructField("kind", T.StringType())]))),
    T.StructField("called_us", T.LongType()), T.StructField("deadline_us", T.LongType()),
    T.StructField("last_kind_before_deadline", T.StringType()), T.StructField("seen_us", T.LongType()),
    T.StructField("waiting", T.BooleanType())])

# order of life-cycle stages, to break ties between events at one instant
_STAGES = ["called", "gas_paid", "approved", "error", "executed"]


def _alerts_and_waiting(rows: DataFrame, stored: DataFrame, deadline_us: int, delay_us: int) -> DataFrame:
    """Messages whose alert fires now, and those that still wait for the watermark, with their events.

    ``rows``: new events (message_id, kind, t); ``stored``: what the micro-batch before left waiting.
    """
    before, new = stored.agg(F.max("seen_us")).first()[0], rows.agg(F.max("t")).first()[0]
    if before is None and new is None:
        return rows.sparkSession.createDataFrame([], ALERT_LOG)
    seen = max(t for t in (before, new) if t is not None)
    # as in Spark: that of the micro-batches before, in whole milliseconds
    watermark = 0 if before is None else (before - delay_us) // 1000 * 1000
    stage = F.coalesce(*(F.when(F.col("kind") == k, i) for i, k in enumerate(_STAGES)), F.lit(9))
    events = rows.select("message_id", F.struct("t", stage.alias("stage"), "kind").alias("event")).unionByName(
        stored.select("message_id", F.explode("events").alias("event")))
    messages = events.groupBy("message_id").agg(F.collect_set("event").alias("events"), F.max("event.t").alias("_latest"), F.min(
        F.when(F.col("event.kind") == "called", F.col("event.t"))).alias("called_us")).withColumn(
        "deadline_us", F.col("called_us") + deadline_us)
    in_time = F.filter("events", lambda e: e["t"] <= F.col("deadline_us"))
    late = ~F.exists(in_time, lambda e: e["kind"] == "executed")
    waiting = F.coalesce(F.col("deadline_us"), F.col("_latest")) > watermark
    return messages.withColumn("waiting", waiting).where(F.col("waiting") | (F.col("called_us").isNotNull() & late)).select(
        "message_id", "events", "called_us", "deadline_us", F.array_max(in_time)["kind"].alias("last_kind_before_deadline"),
        F.lit(seen).alias("seen_us"), "waiting")


ALERTS_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("called_at", T.TimestampType()),
    T.StructField("deadline", T.TimestampType()), T.StructField("last_kind_before_deadline", T.StringType())])


def stuck_message_alerts(feed: DataFrame, output: str, checkpoint: str, deadline: str = "6 hours",
                         delay: str = "2 days") -> DataFrame:
    """Alert once the watermark passes call + ``deadline`` without an execution by then.

    What waits are the few distinct events of each message, until the alert
    decision is made (or, for messages whose call never came, until the
    watermark passes their latest event).
    """
    spark = feed.sparkSession
    deadline_us, delay_us = _interval_us(deadline), _interval_us(delay)
    rows = _distinct_events(feed, delay).select(
        "message_id", F.col("event_kind").alias("kind"), F.unix_micros("event_time").alias("t"))
    sink = carried_sink(output, ALERT_LOG, lambda batch, stored: _alerts_and_waiting(
        batch, stored.where("waiting"), deadline_us, delay_us), last_only=True)
    run_available(rows.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    stored = read_stream_output(spark, output, ALERT_LOG).where("not waiting")
    return stored.select("message_id", F.timestamp_micros("called_us").alias("called_at"),
                         F.timestamp_micros("deadline_us").alias("deadline"), "last_kind_before_deadline")
