"""DuckDB statements stating the final results of the streaming jobs.

A streaming job that has read its whole feed must end with these batch
results, whatever the micro-batch sizes: they are independent checks.
"""

from __future__ import annotations

from bridgeflow.operators.curated import CURATED_CTE

# first arrival of every transfer key, kept when valid (same rules as curation)
FIRST_ARRIVAL_CTE = """
fa_aliases AS (
  SELECT alias, min(chain_id) AS chain_id FROM (
    SELECT chain_id, lower(trim(unnest(list_prepend(chain_name, coalesce(aliases, [])))) ) AS alias FROM chains)
  WHERE alias IS NOT NULL GROUP BY alias),
fa AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY ingested_at) AS rn
         FROM token_transfers) WHERE rn = 1),
fv AS (SELECT fa.tx_hash, fa.log_index, fa.block_time, s.chain_id AS source_chain_id,
              d.chain_id AS destination_chain_id, lower(trim(fa.sender)) AS sender_key,
              CAST(fa.amount_raw AS DOUBLE) / power(10.0, t.decimals) AS amount
       FROM fa JOIN fa_aliases s ON s.alias = lower(trim(fa.source_chain))
       JOIN fa_aliases d ON d.alias = lower(trim(fa.destination_chain))
       JOIN tokens t ON t.denom = fa.denom
       WHERE fa.amount_raw > 0)
"""

STREAM_DAILY_ROUTE_VOLUME_SQL = "WITH " + FIRST_ARRIVAL_CTE + """
SELECT timezone('UTC', date_trunc('day', timezone('UTC', block_time))) AS window_start,
       timezone('UTC', date_trunc('day', timezone('UTC', block_time)) + INTERVAL 1 DAY) AS window_end,
       source_chain_id, destination_chain_id, count(*) AS transfers, sum(amount) AS amount
FROM fv GROUP BY 1, 2, 3, 4
"""

STREAM_SLIDING_HOURLY_VOLUME_SQL = "WITH " + FIRST_ARRIVAL_CTE + """,
w AS (SELECT fv.*, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', block_time)) - k * INTERVAL 15 MINUTE AS ws
      FROM fv, range(0, 4) r(k))
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 1 HOUR) AS window_end, source_chain_id,
       count(*) AS transfers, count(DISTINCT sender_key) AS senders
FROM w GROUP BY ws, source_chain_id
"""

STREAM_SENDER_SESSIONS_SQL = "WITH " + FIRST_ARRIVAL_CTE + """,
g AS (SELECT sender_key, block_time,
             CASE WHEN lag(block_time) OVER (PARTITION BY sender_key ORDER BY block_time) IS NULL
                    OR block_time - lag(block_time) OVER (PARTITION BY sender_key ORDER BY block_time)
                       > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM fv),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY sender_key ORDER BY block_time
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT sender_key, min(block_time) AS session_start, max(block_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS transfers
FROM s GROUP BY sender_key, sid
"""

STREAM_LATEST_STATUS_UPSERT_SQL = "WITH " + CURATED_CTE + """
SELECT tx_hash, log_index, status, amount, ingested_at FROM valid
"""

STREAM_MESSAGE_COMPLETION_SQL = """
WITH ev AS (SELECT DISTINCT message_id, event_kind, tx_hash, event_time FROM message_events
            WHERE event_kind IN ('called', 'executed')),
calls AS (SELECT message_id, event_time AS called_at FROM ev WHERE event_kind = 'called'),
execs AS (SELECT message_id, event_time AS executed_at FROM ev WHERE event_kind = 'executed'),
pairs AS (SELECT c.message_id, c.called_at, e.executed_at FROM calls c JOIN execs e
          ON e.message_id = c.message_id AND e.executed_at > c.called_at
         AND e.executed_at <= c.called_at + INTERVAL 24 HOUR),
fe AS (SELECT message_id, min(executed_at) AS executed_at FROM pairs GROUP BY 1),
fc AS (SELECT message_id, min(called_at) AS called_at FROM calls GROUP BY 1)
SELECT message_id, called_at, executed_at, datesub('second', called_at, executed_at) AS delay_seconds
FROM fe JOIN fc USING (message_id)
"""

STREAM_STUCK_MESSAGE_ALERTS_SQL = """
WITH ev AS (SELECT DISTINCT message_id, event_kind, tx_hash, event_time FROM message_events),
wm AS (SELECT max(event_time) - INTERVAL 48 HOUR AS w FROM ev),
calls AS (SELECT message_id, min(event_time) AS called_at, min(event_time) + INTERVAL 6 HOUR AS deadline
          FROM ev WHERE event_kind = 'called' GROUP BY 1),
cand AS (SELECT c.* FROM calls c, wm WHERE c.deadline <= wm.w
         AND NOT EXISTS (SELECT 1 FROM ev e WHERE e.message_id = c.message_id AND e.event_kind = 'executed'
                         AND e.event_time <= c.deadline))
SELECT c.message_id, c.called_at, c.deadline,
       (SELECT arg_max(e.event_kind, (epoch_us(e.event_time),
                list_position(['called', 'gas_paid', 'approved', 'error', 'executed'], e.event_kind)))
        FROM ev e WHERE e.message_id = c.message_id AND e.event_time <= c.deadline) AS last_kind_before_deadline
FROM cand c
"""
