"""Clean token prices and value transfers in USD with an as-of join.

Spark SQL has no as-of join.  ``asof_join`` expresses one with a union and a
running ``last(..., ignorenulls)`` window, partitioned by the join key *and a
time bucket* so that no window partition grows with the whole history of a
busy token: a hot token spreads over as many tasks as it has buckets.  Rows
whose bucket holds no earlier price get the latest price of an earlier bucket
through carry rows built from the price side, so the result equals an
unbucketed as-of join exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.operators.dimensions import checked_broadcast
from bridgeflow.functions.text import norm_symbol
from bridgeflow.functions.timeparts import MICROS_PER_SECOND, utc_day, whole_seconds_between

DEFAULT_BUCKET_SECONDS = 6 * 3600
MIN_BUCKET_SECONDS = 60
# rows of one token that one window partition of the as-of join should hold at most
TARGET_ROWS_PER_BUCKET = 1_000_000
# share of all rows a single token is assumed to carry at worst
HOT_KEY_SHARE = 1 / 3
SECONDS_PER_DAY = 24 * 3600
# rows of all tokens that one task should value and store at most
TARGET_ROWS_PER_DAY_PART = 500_000


def choose_bucket_seconds(rows: int, span_seconds: float) -> int:
    """Bucket width for ``asof_join`` so a hot token's bucket stays near the target size.

    With ``rows`` transfers over ``span_seconds`` and one token holding up to
    a third of them, a bucket of width b holds about rows / 3 * b / span rows
    of that token.  The width is clamped to [1 minute, 6 hours].
    """
    if rows <= 0 or span_seconds <= 0:
        return DEFAULT_BUCKET_SECONDS
    width = TARGET_ROWS_PER_BUCKET * span_seconds / (rows * HOT_KEY_SHARE)
    return int(max(MIN_BUCKET_SECONDS, min(DEFAULT_BUCKET_SECONDS, width)))


def bucket_seconds_for(transfers: DataFrame) -> int:
    """Measure rows and time span of ``transfers`` (one column-pruned pass) and pick a width."""
    row = transfers.agg(F.count(F.lit(1)).alias("n"),
                        (F.unix_micros(F.max("block_time")) - F.unix_micros(F.min("block_time"))).alias("us")).first()
    return choose_bucket_seconds(int(row["n"] or 0), float(row["us"] or 0) / 1e6)


def day_part_seconds(transfers: DataFrame) -> int:
    """A whole day, or an equal part of it, in which ``transfers`` has no more rows than one task should value and store."""
    busiest = transfers.groupBy(utc_day("block_time").alias("day")).count().agg(F.max("count")).first()[0] or 1
    halvings = math.ceil(math.log2(max(1.0, busiest / TARGET_ROWS_PER_DAY_PART)))
    return max(MIN_BUCKET_SECONDS, SECONDS_PER_DAY >> halvings)


def clean_prices(raw_prices: DataFrame, tokens: DataFrame) -> DataFrame:
    """One usable price per (symbol, observed_at).

    Keeps positive prices of known symbols (compared trimmed, upper-cased);
    where feeds disagree at one instant the largest price wins.  ``n_feeds``
    counts distinct feeds, so repeated identical rows count once.
    """
    known = tokens.select(F.col("symbol").alias("_known"))
    kept = (raw_prices
            .where(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0))
            .select(norm_symbol("symbol").alias("symbol"), "observed_at", "price_usd", "feed"))
    kept = kept.join(known, F.col("symbol") == F.col("_known"), "left_semi")
    return kept.groupBy("symbol", "observed_at").agg(
        F.max("price_usd").alias("price_usd"),
        F.count_distinct("feed").alias("n_feeds"),
    )


def _bucket(ts_col: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * MICROS_PER_SECOND))


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str,
              values: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
              prefix: str = "", keep_times_together: bool = False) -> DataFrame:
    """Left as-of join: each left row gets the right row with the same ``by``
    and the greatest ``right_time <= left_time`` (nulls when none).

    Output: all left columns, plus ``right_time`` and ``values`` of the match
    (renamed with ``prefix``).  ``right`` must be unique on (by, right_time).

    Plan: left rows, right rows and *carry* rows are unioned and windowed per
    (by, time bucket).  A carry row holds the latest right row of the nearest
    earlier bucket that has right rows; carry rows are made from the right
    side alone (one per key and bucket between two right buckets), so the
    left side is read and shuffled exactly once.  Left rows after a key's
    last right bucket take that key's latest right row from a one-row-per-key
    table.  With ``keep_times_together`` one task has all keys of a time bucket,
    so that the result can be stored by time without being shuffled again.
    """
    match_fields = [right_time, *values]
    match = F.struct(*[F.col(c) for c in match_fields])
    lcols = left.columns
    taken = set(lcols)
    for c in ["_k", "_b", "_t", "_side", "_m", "_hit", "_tk", "_tb", "_tm"]:
        if c in taken:
            raise ValueError(f"left side may not carry a column named {c}")

    lrows = left.select(
        "*", F.col(by).alias("_k"), _bucket(left_time, bucket_seconds).alias("_b"),
        F.col(left_time).alias("_t"), F.lit(1).alias("_side"))
    rrows = right.select(
        F.col(by).alias("_k"), _bucket(right_time, bucket_seconds).alias("_b"),
        F.col(right_time).alias("_t"), F.lit(0).alias("_side"), match.alias("_m"))
    # latest right row per (key, bucket); small: keys x buckets with right rows
    per_bucket = right.groupBy(F.col(by).alias("_k"), _bucket(right_time, bucket_seconds).alias("_b")).agg(
        F.max_by(match, F.col(right_time)).alias("_m"))
    nxt = F.lead("_b").over(Window.partitionBy("_k").orderBy("_b"))
    carry = (per_bucket.select("_k", "_b", "_m", nxt.alias("_next"))
             .where(F.col("_next").isNotNull())
             .select("_k", F.explode(F.sequence(F.col("_b") + 1, F.col("_next"))).alias("_b"),
                     F.lit(-1).alias("_side"), "_m"))
    # carry rows (null time) sort first; right rows before left rows at one instant (<=)
    w = (Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = lrows.unionByName(rrows, allowMissingColumns=True).unionByName(carry, allowMissingColumns=True)
    hits = ((rows.repartition("_b") if keep_times_together else rows)
            .withColumn("_hit", F.last("_m", ignorenulls=True).over(w))
            .where(F.col("_side") == 1))
    tail = per_bucket.groupBy(F.col("_k").alias("_tk")).agg(
        F.max("_b").alias("_tb"), F.max_by("_m", "_b").alias("_tm"))
    joined = hits.join(checked_broadcast(tail), F.col("_k") == F.col("_tk"), "left")
    best = F.coalesce(F.col("_hit"), F.when(F.col("_b") > F.col("_tb"), F.col("_tm"))).alias("_best")
    return joined.select(*lcols, best).select(
        *lcols, *[F.col("_best")[f].alias(prefix + f) for f in match_fields])


def value_transfers(valid: DataFrame, prices: DataFrame,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS, keep_times_together: bool = False) -> DataFrame:
    """Valid transfers with price_usd, usd_value and price_age_seconds.

    The price is the clean price of the transfer's token with the greatest
    observed_at at or before block_time; a transfer without one is kept with
    null price and value.
    """
    p = prices.select("symbol", F.col("observed_at").alias("price_observed_at"), "price_usd")
    out = asof_join(valid, p, "symbol", "block_time", "price_observed_at", ["price_usd"],
                    bucket_seconds=bucket_seconds, keep_times_together=keep_times_together)
    return out.select(
        "*",
        (F.col("amount") * F.col("price_usd")).alias("usd_value"),
        whole_seconds_between("price_observed_at", "block_time").alias("price_age_seconds"),
    )


CLEAN_PRICES_CTE = """
prices AS (
  SELECT upper(trim(symbol)) AS symbol, observed_at, max(price_usd) AS price_usd,
         count(DISTINCT feed) AS n_feeds
  FROM token_prices
  WHERE price_usd > 0 AND upper(trim(symbol)) IN (SELECT symbol FROM tokens)
  GROUP BY 1, 2)
"""

# defines valued: valid transfers with the as-of price (requires CURATED_CTE)
VALUED_CTE = CLEAN_PRICES_CTE + """,
valued AS (
  SELECT v.*, p.price_usd, p.observed_at AS price_observed_at,
         v.amount * p.price_usd AS usd_value,
         datesub('second', p.observed_at, v.block_time) AS price_age_seconds
  FROM valid v ASOF LEFT JOIN prices p ON v.symbol = p.symbol AND v.block_time >= p.observed_at)
"""

LOAD_PRICES_SQL = "WITH " + CLEAN_PRICES_CTE + "SELECT symbol, observed_at, price_usd, n_feeds FROM prices"


def _value_transfers_sql() -> str:
    from bridgeflow.operators.curated import CURATED_CTE
    return "WITH " + CURATED_CTE + "," + VALUED_CTE + """
SELECT tx_hash, log_index, block_time, symbol, amount, price_usd, usd_value, price_age_seconds FROM valued
"""


VALUE_TRANSFERS_USD_SQL = _value_transfers_sql()
