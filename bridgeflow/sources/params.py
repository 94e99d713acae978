"""Saved queries run with bound parameters.

Parameters are passed to ``spark.sql`` as named arguments (``:name``), so a
value is always a literal: text with quotes or SQL in it can only fail to
match, it can never change the statement or the rows it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.functions.timeparts import to_utc_datetime

ROUTE_BY_TOKEN_SQL = """
SELECT t.symbol, count(*) AS transfers, sum(t.amount) AS amount
FROM {transfers} t
WHERE t.source_chain_id = (SELECT min(a.chain_id) FROM {aliases} a WHERE a.alias = lower(trim(:src)))
  AND t.destination_chain_id = (SELECT min(a.chain_id) FROM {aliases} a WHERE a.alias = lower(trim(:dst)))
  AND t.block_time >= :start AND t.block_time < :end
GROUP BY t.symbol
"""


def transfers_by_route(spark: SparkSession, transfers: DataFrame, aliases: DataFrame, src: str, dst: str,
                       start="2025-01-01", end="2025-07-01") -> DataFrame:
    """Transfers and amount per token on one route in [start, end), parameters bound.

    ``src`` and ``dst`` are raw chain names or aliases; a name that resolves
    to no chain yields no rows.  The time range is a plain comparison on
    block_time, so it is pushed to the scan.
    """
    args = {
        "src": str(src),
        "dst": str(dst),
        "start": to_utc_datetime(start),
        "end": to_utc_datetime(end),
    }
    return spark.sql(ROUTE_BY_TOKEN_SQL, args=args, transfers=transfers, aliases=aliases)


def run_bound(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) bound as literals.

    DataFrames passed as keyword arguments are referenced in the text as
    ``{name}``.  Values are never pasted into the text, so a value holding
    quotes or SQL can only fail to match.
    """
    return spark.sql(sql, args=args or {}, **frames)
