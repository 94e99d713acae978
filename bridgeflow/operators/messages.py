"""Life-cycle events of cross-chain contract calls ("messages").

All per-message work shuffles once on ``message_id``: the raw events are
hash-partitioned by message, and the repeat removal (finer key), the
per-message chain resolution and the per-message aggregates all reuse that
partitioning.  Messages are small groups (a handful of events), so the
shuffle carries no skew even though one contract sends a tenth of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.jsonfields import json_fields
from bridgeflow.functions.text import norm_key
from bridgeflow.functions.timeparts import hours_between, month_start, utc_day, whole_seconds_between
from bridgeflow.operators.dimensions import resolve_chain

EVENT_KEY = ["message_id", "event_kind", "tx_hash", "event_time"]

KEPT_EVENT_COLUMNS = [
    "event_id", "message_id", "event_kind", "event_time", "chain_id", "message_source_chain_id",
    "message_destination_chain_id", "sender", "destination_contract", "tx_hash", "gas_paid_raw",
    "details", "ingested_at",
]

DETAIL_FIELDS = {
    "payload_bytes": T.LongType(),
    "gas_used": T.LongType(),
    "payload_hash": T.StringType(),
    "gas_token": T.StringType(),
    "error": T.StringType(),
}

# Order of life-cycle stages, used to break ties between events at one instant.
STAGE_ORDER = ["called", "gas_paid", "approved", "error", "executed"]


def kept_events(raw: DataFrame, aliases: DataFrame, partitions: int | None = None) -> DataFrame:
    """Drop repeated deliveries and resolve chain names, one row per event.

    Events equal on (message_id, event_kind, tx_hash, event_time) are one
    event; the row with the smallest event_id stays.  ``chain_id`` resolves
    the event's own chain; the message's source and destination chain ids are
    taken from its earliest kept event whose name resolves.
    """
    df = resolve_chain(raw, aliases, "chain", "chain_id")
    df = resolve_chain(df, aliases, "source_chain", "_src_id")
    df = resolve_chain(df, aliases, "destination_chain", "_dst_id")
    df = df.repartition(partitions, "message_id") if partitions else df.repartition("message_id")
    w_dup = Window.partitionBy(*EVENT_KEY).orderBy("event_id")
    kept = df.withColumn("_rn", F.row_number().over(w_dup)).where(F.col("_rn") == 1).drop("_rn")
    w_msg = Window.partitionBy("message_id")
    kept = kept.select(
        "*",
        F.min_by("_src_id", F.when(F.col("_src_id").isNotNull(), F.col("event_id"))).over(w_msg)
        .alias("message_source_chain_id"),
        F.min_by("_dst_id", F.when(F.col("_dst_id").isNotNull(), F.col("event_id"))).over(w_msg)
        .alias("message_destination_chain_id"),
    )
    return kept.select(*KEPT_EVENT_COLUMNS)


def detail_fields(events: DataFrame) -> DataFrame:
    """Typed fields of the JSON ``details``; bad or missing JSON gives nulls."""
    parsed = json_fields("details", DETAIL_FIELDS)
    return events.select(
        "event_id", "event_kind",
        *[parsed[name].alias(name) for name in DETAIL_FIELDS],
    )


def first_execution(events: DataFrame, limit_seconds: int = 24 * 3600) -> DataFrame:
    """Pair each called message with its first execution within ``limit_seconds``.

    One row per message with a called event (earliest call).  executed_at is
    the earliest executed event with called_at < t <= called_at + limit; calls
    without one stay with nulls.  error_before tells whether an error event
    falls after the call and before the execution (or at any time after the
    call when unmatched).  All of it is a per-message window plus one
    aggregation on the same partitioning: no join.
    """
    w = Window.partitionBy("message_id")
    kind = F.col("event_kind")
    t = F.col("event_time")
    with_call = events.select(
        "message_id", "event_kind", "event_time", "message_source_chain_id", "message_destination_chain_id",
        F.min(F.when(kind == "called", t)).over(w).alias("called_at"),
    ).where(F.col("called_at").isNotNull())
    deadline = F.col("called_at") + F.make_dt_interval(secs=F.lit(limit_seconds))
    in_limit = (kind == "executed") & (t > F.col("called_at")) & (t <= deadline)
    with_exec = with_call.select(
        "*", F.min(F.when(in_limit, t)).over(w).alias("executed_at"))
    err = (kind == "error") & (t > F.col("called_at")) & (
        F.col("executed_at").isNull() | (t < F.col("executed_at")))
    out = with_exec.groupBy("message_id").agg(
        F.first("message_source_chain_id").alias("source_chain_id"),
        F.first("message_destination_chain_id").alias("destination_chain_id"),
        F.first("called_at").alias("called_at"),
        F.first("executed_at").alias("executed_at"),
        F.max(err).alias("error_before"),
    )
    return out.select(
        "message_id", "source_chain_id", "destination_chain_id", "called_at", "executed_at",
        whole_seconds_between("called_at", "executed_at").alias("delay_seconds"),
        F.coalesce(F.col("error_before"), F.lit(False)).alias("error_before"),
    )


def delay_stats(pairs: DataFrame) -> DataFrame:
    """Per route: calls, matched, match rate, p50/p95 delay, calls with an error.

    Exact continuous percentiles: delays are whole seconds within the match
    limit, so each group's percentile state holds at most one entry per
    distinct second of the limit, however many messages a route carries.
    """
    matched = F.col("executed_at").isNotNull()
    d = F.when(matched, F.col("delay_seconds").cast("double"))
    return pairs.groupBy("source_chain_id", "destination_chain_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(matched).alias("matched"),
        (F.count_if(matched) / F.count(F.lit(1))).alias("match_rate"),
        F.percentile(d, F.lit(0.5)).alias("p50_seconds"),
        F.percentile(d, F.lit(0.95)).alias("p95_seconds"),
        F.count_if(F.col("error_before")).alias("with_error"),
    )


def retry_recovery(events: DataFrame) -> DataFrame:
    """Per route: messages that hit an error, and how many of them were executed later, and how fast.

    A message recovers with its earliest execution after its first error.
    """
    kind, t = F.col("event_kind"), F.col("event_time")
    failed = events.withColumn("failed_at", F.min(F.when(kind == "error", t)).over(Window.partitionBy("message_id"))).where(
        F.col("failed_at").isNotNull())
    per_message = failed.groupBy("message_id").agg(
        F.first("message_source_chain_id").alias("source_chain_id"),
        F.first("message_destination_chain_id").alias("destination_chain_id"), F.first("failed_at").alias("failed_at"),
        F.min(F.when((kind == "executed") & (t > F.col("failed_at")), t)).alias("recovered_at"))
    seconds = whole_seconds_between("failed_at", "recovered_at").cast("double")
    return per_message.groupBy("source_chain_id", "destination_chain_id").agg(
        F.count("*").alias("failed"), F.count("recovered_at").alias("recovered"),
        (F.count("recovered_at") / F.count("*")).alias("recovery_rate"),
        F.percentile(seconds, F.lit(0.5)).alias("p50_seconds"), F.percentile(seconds, F.lit(0.95)).alias("p95_seconds"))


def application_usage(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls, reach, delivery and errors of each contract, as a caller and as the one called.

    ``calls`` are the messages with their first execution.  The contracts of a
    message are those of its earliest call.
    """
    named = events.where(F.col("event_kind") == "called").groupBy("message_id").agg(F.min_by(
        F.struct(norm_key("sender").alias("caller"), norm_key("destination_contract").alias("called")),
        F.struct("event_time", "event_id")).alias("contracts"))
    sides = F.explode(F.array(*(
        F.struct(F.lit(role).alias("role"), F.col(chain).alias("chain_id"), F.col(f"contracts.{role}").alias("contract"),
                 F.col(f"contracts.{other}").alias("counterpart"))
        for role, other, chain in (("caller", "called", "source_chain_id"), ("called", "caller", "destination_chain_id")))))
    return calls.join(named, "message_id").select("called_at", "executed_at", "error_before", sides.alias("side")).groupBy(
        "side.role", "side.chain_id", "side.contract").agg(
        F.count("*").alias("calls"), F.count_distinct("side.counterpart").alias("counterparts"),
        F.count("executed_at").alias("delivered"), F.count_if("error_before").alias("with_error"),
        F.min("called_at").alias("first_called_at"), F.max("called_at").alias("last_called_at"))


def stuck_messages(events: DataFrame) -> DataFrame:
    """Messages with a call and no execution at all, with their last stage and age.

    Age is measured to the greatest event_time of the whole table (a scalar
    subquery over a partial-combined max).
    """
    stage_rank = F.array_position(F.array(*[F.lit(s) for s in STAGE_ORDER]), F.col("event_kind"))
    per_msg = events.groupBy("message_id").agg(
        F.min(F.when(F.col("event_kind") == "called", F.col("event_time"))).alias("called_at"),
        F.count_if(F.col("event_kind") == "executed").alias("_execs"),
        F.max(F.struct(F.col("event_time"), stage_rank.alias("_r"), F.col("event_kind"))).alias("_last"),
        F.first("message_source_chain_id").alias("source_chain_id"),
        F.first("message_destination_chain_id").alias("destination_chain_id"),
    ).where(F.col("called_at").isNotNull() & (F.col("_execs") == 0))
    end = events.agg(F.max("event_time")).scalar()
    return per_msg.select(
        "message_id", "source_chain_id", "destination_chain_id", "called_at",
        F.col("_last.event_kind").alias("last_stage"),
        F.col("_last.event_time").alias("last_event_at"),
        hours_between("called_at", end).alias("age_hours"),
    )


def orphan_executions(events: DataFrame) -> DataFrame:
    """Executed messages whose call never appears, counted per destination chain."""
    per_msg = events.groupBy("message_id").agg(
        F.count_if(F.col("event_kind") == "called").alias("_calls"),
        F.count_if(F.col("event_kind") == "executed").alias("_execs"),
        F.min(F.when(F.col("event_kind") == "executed", F.col("event_time"))).alias("_first"),
        F.max(F.when(F.col("event_kind") == "executed", F.col("event_time"))).alias("_last"),
        F.first("message_destination_chain_id").alias("destination_chain_id"),
    ).where((F.col("_calls") == 0) & (F.col("_execs") > 0))
    return per_msg.groupBy("destination_chain_id").agg(
        F.count(F.lit(1)).alias("orphans"),
        F.sum("_execs").cast("long").alias("executions"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def gas_by_route(events: DataFrame) -> DataFrame:
    """Prepaid gas, payments, executions and gas used per month and route."""
    fields = json_fields("details", {"gas_used": T.LongType()})
    kind = F.col("event_kind")
    df = events.select(
        month_start(utc_day("event_time")).alias("month"),
        F.col("message_source_chain_id").alias("source_chain_id"),
        F.col("message_destination_chain_id").alias("destination_chain_id"),
        kind, "gas_paid_raw", fields["gas_used"].alias("gas_used"),
    )
    return df.groupBy("month", "source_chain_id", "destination_chain_id").agg(
        F.sum(F.when(kind == "gas_paid", F.col("gas_paid_raw"))).cast("decimal(38,0)").alias("gas_paid_raw"),
        F.count_if((kind == "gas_paid") & F.col("gas_paid_raw").isNotNull()).alias("payments"),
        F.count_if(kind == "executed").alias("executions"),
        F.sum(F.when(kind == "executed", F.col("gas_used"))).cast("long").alias("gas_used"),
    )


def called_messages(events: DataFrame) -> DataFrame:
    """One row per message with a called event: earliest call, chains, lower-cased caller."""
    return events.where(F.col("event_kind") == "called").groupBy("message_id").agg(
        F.min_by(F.struct("event_time", "sender"), F.col("event_time")).alias("_c"),
        F.first("message_source_chain_id").alias("source_chain_id"),
        F.first("message_destination_chain_id").alias("destination_chain_id"),
    ).select("message_id", F.col("_c.event_time").alias("called_at"), "source_chain_id",
             "destination_chain_id", F.lower(F.col("_c.sender")).alias("actor"))


KEPT_EVENTS_CTE = """
ev_aliases AS (
  SELECT alias, min(chain_id) AS chain_id FROM (
    SELECT chain_id, lower(trim(unnest(list_prepend(chain_name, coalesce(aliases, [])))) ) AS alias FROM chains)
  WHERE alias IS NOT NULL GROUP BY alias),
ev_res AS (
  SELECT e.*, c.chain_id, s.chain_id AS src_id, d.chain_id AS dst_id
  FROM message_events e
  LEFT JOIN ev_aliases c ON c.alias = lower(trim(e.chain))
  LEFT JOIN ev_aliases s ON s.alias = lower(trim(e.source_chain))
  LEFT JOIN ev_aliases d ON d.alias = lower(trim(e.destination_chain))),
ev_dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id, event_kind, tx_hash, event_time
                                            ORDER BY event_id) AS rn FROM ev_res) WHERE rn = 1),
kept AS (
  SELECT event_id, message_id, event_kind, event_time, chain_id,
         arg_min(src_id, CASE WHEN src_id IS NOT NULL THEN event_id END) OVER (PARTITION BY message_id)
           AS message_source_chain_id,
         arg_min(dst_id, CASE WHEN dst_id IS NOT NULL THEN event_id END) OVER (PARTITION BY message_id)
           AS message_destination_chain_id,
         sender, destination_contract, tx_hash, gas_paid_raw, details, ingested_at
  FROM ev_dedup)
"""

LOAD_MESSAGE_EVENTS_SQL = "WITH " + KEPT_EVENTS_CTE + "SELECT * FROM kept"

FIRST_EXECUTION_CTE = KEPT_EVENTS_CTE + """,
calls AS (
  SELECT message_id, min(event_time) AS called_at,
         any_value(message_source_chain_id) AS source_chain_id,
         any_value(message_destination_chain_id) AS destination_chain_id
  FROM kept WHERE event_kind = 'called' GROUP BY message_id),
matched AS (
  SELECT c.*, (SELECT min(k.event_time) FROM kept k WHERE k.message_id = c.message_id
                 AND k.event_kind = 'executed' AND k.event_time > c.called_at
                 AND k.event_time <= c.called_at + INTERVAL 24 HOUR) AS executed_at
  FROM calls c),
first_exec AS (
  SELECT m.message_id, m.source_chain_id, m.destination_chain_id, m.called_at, m.executed_at,
         datesub('second', m.called_at, m.executed_at) AS delay_seconds,
         EXISTS (SELECT 1 FROM kept k WHERE k.message_id = m.message_id AND k.event_kind = 'error'
                 AND k.event_time > m.called_at
                 AND (m.executed_at IS NULL OR k.event_time < m.executed_at)) AS error_before
  FROM matched m)
"""

MESSAGE_FIRST_EXECUTION_SQL = "WITH " + FIRST_EXECUTION_CTE + "SELECT * FROM first_exec"

MESSAGE_DELAY_STATS_SQL = "WITH " + FIRST_EXECUTION_CTE + """,
stats AS (
  SELECT source_chain_id, destination_chain_id, count(*) AS calls, count(executed_at) AS matched,
         count(executed_at) / count(*) AS match_rate,
         quantile_cont(CASE WHEN executed_at IS NOT NULL THEN delay_seconds END, 0.5) AS p50_seconds,
         quantile_cont(CASE WHEN executed_at IS NOT NULL THEN delay_seconds END, 0.95) AS p95_seconds,
         count(*) FILTER (WHERE error_before) AS with_error
  FROM first_exec GROUP BY source_chain_id, destination_chain_id)
SELECT * FROM stats
"""

MESSAGE_DETAIL_FIELDS_SQL = "WITH " + KEPT_EVENTS_CTE + """
SELECT event_id, event_kind,
  TRY_CAST(CASE WHEN json_valid(details) THEN json_extract(details, '$.payload_bytes') END AS BIGINT) AS payload_bytes,
  TRY_CAST(CASE WHEN json_valid(details) THEN json_extract(details, '$.gas_used') END AS BIGINT) AS gas_used,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.payload_hash') END AS payload_hash,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.gas_token') END AS gas_token,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.error') END AS error
FROM kept
"""

STUCK_MESSAGES_SQL = "WITH " + KEPT_EVENTS_CTE + """,
per_msg AS (
  SELECT message_id, min(event_time) FILTER (WHERE event_kind = 'called') AS called_at,
         count(*) FILTER (WHERE event_kind = 'executed') AS execs,
         arg_max(event_kind, (epoch_us(event_time), list_position(['called','gas_paid','approved','error','executed'], event_kind))) AS last_stage,
         max(event_time) AS last_event_at,
         any_value(message_source_chain_id) AS source_chain_id,
         any_value(message_destination_chain_id) AS destination_chain_id
  FROM kept GROUP BY message_id)
SELECT message_id, source_chain_id, destination_chain_id, called_at, last_stage, last_event_at,
       epoch_us((SELECT max(event_time) FROM kept) - called_at) / 3600000000.0 AS age_hours
FROM per_msg WHERE called_at IS NOT NULL AND execs = 0
"""

ORPHAN_EXECUTIONS_SQL = "WITH " + KEPT_EVENTS_CTE + """,
per_msg AS (
  SELECT message_id, count(*) FILTER (WHERE event_kind = 'called') AS calls,
         count(*) FILTER (WHERE event_kind = 'executed') AS execs,
         min(event_time) FILTER (WHERE event_kind = 'executed') AS f,
         max(event_time) FILTER (WHERE event_kind = 'executed') AS l,
         any_value(message_destination_chain_id) AS destination_chain_id
  FROM kept GROUP BY message_id)
SELECT destination_chain_id, count(*) AS orphans, sum(execs)::BIGINT AS executions,
       min(f) AS first_seen, max(l) AS last_seen
FROM per_msg WHERE calls = 0 AND execs > 0 GROUP BY destination_chain_id
"""

GAS_PAID_BY_ROUTE_SQL = "WITH " + KEPT_EVENTS_CTE + """
SELECT date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) ::DATE AS month,
       message_source_chain_id AS source_chain_id, message_destination_chain_id AS destination_chain_id,
       CAST(sum(gas_paid_raw) FILTER (WHERE event_kind = 'gas_paid') AS DECIMAL(38,0)) AS gas_paid_raw,
       count(*) FILTER (WHERE event_kind = 'gas_paid' AND gas_paid_raw IS NOT NULL) AS payments,
       count(*) FILTER (WHERE event_kind = 'executed') AS executions,
       CAST(sum(TRY_CAST(CASE WHEN json_valid(details) THEN json_extract(details, '$.gas_used') END AS BIGINT))
            FILTER (WHERE event_kind = 'executed') AS BIGINT) AS gas_used
FROM kept GROUP BY 1, 2, 3
"""


def _stack_activity_sql() -> str:
    from bridgeflow.operators.curated import CURATED_CTE
    return "WITH " + CURATED_CTE + "," + KEPT_EVENTS_CTE + """
SELECT 'transfer' AS kind, tx_hash || '-' || CAST(log_index AS VARCHAR) AS ref, block_time AS at,
       source_chain_id, destination_chain_id, sender_key AS actor, symbol, amount FROM valid
UNION ALL
SELECT 'message', message_id, min(event_time), any_value(message_source_chain_id),
       any_value(message_destination_chain_id), lower(arg_min(sender, event_time)), NULL, NULL
FROM kept WHERE event_kind = 'called' GROUP BY message_id
"""


STACK_ACTIVITY_SQL = _stack_activity_sql()

MESSAGE_RETRY_RECOVERY_SQL = "WITH " + KEPT_EVENTS_CTE + """,
failed AS (
  SELECT message_id, any_value(message_source_chain_id) AS source_chain_id,
         any_value(message_destination_chain_id) AS destination_chain_id, min(event_time) AS failed_at
  FROM kept WHERE event_kind = 'error' GROUP BY message_id),
recovery AS (
  SELECT f.*, (SELECT min(event_time) FROM kept k WHERE k.message_id = f.message_id AND event_kind = 'executed'
               AND event_time > failed_at) AS recovered_at FROM failed f)
SELECT source_chain_id, destination_chain_id, count(*) AS failed, count(recovered_at) AS recovered,
       count(recovered_at) / count(*) AS recovery_rate,
       quantile_cont(CAST(datesub('second', failed_at, recovered_at) AS DOUBLE), 0.5) AS p50_seconds,
       quantile_cont(CAST(datesub('second', failed_at, recovered_at) AS DOUBLE), 0.95) AS p95_seconds
FROM recovery GROUP BY 1, 2
"""

APPLICATION_USAGE_SQL = "WITH " + FIRST_EXECUTION_CTE + """,
named AS (
  SELECT message_id, lower(trim(arg_min(sender, (event_time, event_id)))) AS caller,
         lower(trim(arg_min(destination_contract, (event_time, event_id)))) AS called
  FROM kept WHERE event_kind = 'called' GROUP BY message_id),
sides AS (
  SELECT 'caller' AS role, source_chain_id AS chain_id, caller AS contract, called AS counterpart, f.*
  FROM first_exec f JOIN named USING (message_id)
  UNION ALL
  SELECT 'called', destination_chain_id, called, caller, f.* FROM first_exec f JOIN named USING (message_id))
SELECT role, chain_id, contract, count(*) AS calls, count(DISTINCT counterpart) AS counterparts,
       count(executed_at) AS delivered, count(*) FILTER (WHERE error_before) AS with_error,
       min(called_at) AS first_called_at, max(called_at) AS last_called_at
FROM sides GROUP BY 1, 2, 3
"""
