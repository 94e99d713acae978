"""Overview figures and time series over valued transfers.

Every fact-table aggregation here is a hash aggregation with map-side
partial combine.  Windows (running totals, moving averages, lags) only ever
run over already aggregated series (days x chains), never over raw rows.
Calendars for gap filling come from ``sequence`` over a date range crossed
with the fixed chain list; both are bounded by parameters, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.text import safe_ratio
from bridgeflow.functions.timeparts import (
    bucket_start,
    date_lit,
    in_time_range,
    iso_weekday,
    month_start,
    to_utc_datetime,
    utc_hour,
    week_start,
)
from bridgeflow.operators.curated import CURATED_CTE as _CURATED_CTE
from bridgeflow.operators.pricing import VALUED_CTE as _VALUED_CTE
from bridgeflow.operators.quantiles import exact_quantiles
from bridgeflow.functions.constants import constant_table

GRAINS = ["day", "week", "month", "quarter"]

def _transfers():
    return F.count(F.lit(1)).alias("transfers")


def _usd_volume(name: str = "usd_volume"):
    return F.coalesce(F.sum("usd_value"), F.lit(0.0)).alias(name)


def kpis(valued: DataFrame) -> DataFrame:
    """One row of headline figures; the median is exact and skew-safe.

    The five columns the figures need are materialised once (reliable
    checkpoint), so the upstream curation and pricing run once although the
    figures and the median read them in separate passes.
    """
    valued = valued.select("usd_value", "sender_key", "source_chain_id", "destination_chain_id", "status") \
        .checkpoint(eager=True)
    base = valued.agg(
        F.count(F.lit(1)).alias("transfers"),
        _usd_volume(),
        F.count_distinct("sender_key").alias("senders"),
        F.count_distinct("source_chain_id", "destination_chain_id").alias("routes"),
        F.avg("usd_value").alias("mean_usd"),
        safe_ratio(F.count_if(F.col("status") == "executed"), F.count(F.lit(1))).alias("success_rate"),
    )
    median = exact_quantiles(valued, [], "usd_value", [0.5]).select(F.max("value")).scalar()
    return base.select(
        "transfers", "usd_volume", "senders", "routes", "mean_usd", median.alias("median_usd"), "success_rate")


def volume_series(valued: DataFrame, grain: str = "day") -> DataFrame:
    """Transfers, USD volume and senders per calendar bucket and source chain."""
    return valued.groupBy(
        F.lit(grain).alias("grain"),
        bucket_start("block_day", grain).alias("bucket"),
        "source_chain_id",
    ).agg(_transfers(), _usd_volume(), F.count_distinct("sender_key").alias("senders"))


def day_calendar(chains: DataFrame, start, end) -> DataFrame:
    """Every (day, chain_id) for days start..end inclusive and all chains."""
    return chains.select(F.col("chain_id").alias("source_chain_id"),
                         F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day"))


def volume_series_filled(valued: DataFrame, chains: DataFrame, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """Daily transfers and USD volume for every day in range and every chain, zero-filled."""
    daily = (valued.where((F.col("block_day") >= date_lit(start)) & (F.col("block_day") <= date_lit(end)))
             .groupBy(F.col("block_day").alias("day"), "source_chain_id").agg(_transfers(), _usd_volume()))
    cal = day_calendar(chains, start, end)
    return cal.join(daily, ["day", "source_chain_id"], "left").select(
        "day", "source_chain_id",
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("usd_volume", F.lit(0.0)).alias("usd_volume"),
    )


def cumulative(series: DataFrame) -> DataFrame:
    """Running totals per source chain over a daily series."""
    w = Window.partitionBy("source_chain_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        "day", "source_chain_id",
        F.sum("transfers").over(w).cast("long").alias("cum_transfers"),
        F.sum("usd_volume").over(w).alias("cum_usd_volume"),
    )


def moving_average(series: DataFrame, n: int = 7) -> DataFrame:
    """Trailing n-day mean of usd_volume, null for the first n-1 days."""
    order = Window.partitionBy("source_chain_id").orderBy("day")
    frame = order.rowsBetween(-(n - 1), 0)
    return series.select(
        "day", "source_chain_id", "usd_volume",
        F.when(F.row_number().over(order) >= n, F.avg("usd_volume").over(frame)).alias("ma_usd_volume"),
    )


def weekly_change(valued: DataFrame, chains: DataFrame, start="2024-12-30", end="2025-06-30") -> DataFrame:
    """Weekly USD volume per chain (zero-filled) against the previous week."""
    weekly = valued.groupBy(week_start("block_day").alias("week"), "source_chain_id").agg(_usd_volume())
    cal = chains.select(F.col("chain_id").alias("source_chain_id"), F.explode(
        F.sequence(week_start(date_lit(start)), date_lit(end), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    filled = cal.join(weekly, ["week", "source_chain_id"], "left").select(
        "week", "source_chain_id", F.coalesce("usd_volume", F.lit(0.0)).alias("usd_volume"))
    prev = F.lag("usd_volume").over(Window.partitionBy("source_chain_id").orderBy("week"))
    return filled.select("*", prev.alias("prev_usd_volume")).select(
        "week", "source_chain_id", "usd_volume", "prev_usd_volume",
        (F.col("usd_volume") - F.col("prev_usd_volume")).alias("abs_change"),
        safe_ratio(F.col("usd_volume") - F.col("prev_usd_volume"), F.col("prev_usd_volume")).alias("pct_change"),
    )


def kpi_delta(valued: DataFrame, as_of="2025-07-01T00:00:00", n_days: int = 30) -> DataFrame:
    """Transfers, USD volume, senders and routes: last n days vs the n days before.

    A single pass with conditional aggregates; the scan only reads the two
    windows (the time filter is pushed to the source).
    """
    end_at = to_utc_datetime(as_of)
    mid_at = end_at - dt.timedelta(days=n_days)
    start_at = mid_at - dt.timedelta(days=n_days)
    cur = in_time_range(mid_at, end_at)
    sel = valued.where(in_time_range(start_at, end_at)).select(
        "sender_key", "usd_value", "source_chain_id", "destination_chain_id",
        F.when(cur, F.lit("current")).otherwise(F.lit("previous")).alias("_w"))
    agg = sel.groupBy().agg(*[
        e for w in ["current", "previous"] for e in (
            F.count_if(F.col("_w") == w).cast("double").alias(f"transfers_{w}"),
            F.coalesce(F.sum(F.when(F.col("_w") == w, F.col("usd_value"))), F.lit(0.0)).alias(f"usd_volume_{w}"),
            F.count_distinct(F.when(F.col("_w") == w, F.col("sender_key"))).cast("double").alias(f"senders_{w}"),
            F.count_distinct(F.when(F.col("_w") == w, F.struct("source_chain_id", "destination_chain_id")))
            .cast("double").alias(f"routes_{w}"),
        )
    ])
    metrics = ["transfers", "usd_volume", "senders", "routes"]
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_current").alias("current"),
                 F.col(f"{m}_previous").alias("previous")) for m in metrics])).alias("r")).select("r.*")
    return stacked.select(
        "metric", "current", "previous",
        (F.col("current") - F.col("previous")).alias("change"),
        safe_ratio(F.col("current") - F.col("previous"), F.col("previous")).alias("pct_change"),
    )


def breakdown(valued: DataFrame, dims: list[str]) -> DataFrame:
    """Transfers, USD volume, senders and mean value per dimension set."""
    return valued.groupBy(*dims).agg(
        _transfers(), _usd_volume(), F.count_distinct("sender_key").alias("senders"), F.avg("usd_value").alias("mean_usd"))


def volume_share(valued: DataFrame) -> DataFrame:
    """Route USD volume with its share within the source chain and overall."""
    routes = valued.groupBy("source_chain_id", "destination_chain_id").agg(_usd_volume())
    w_src = Window.partitionBy("source_chain_id")
    w_all = Window.partitionBy()
    return routes.select(
        "source_chain_id", "destination_chain_id", "usd_volume",
        safe_ratio(F.col("usd_volume"), F.sum("usd_volume").over(w_src)).alias("share_in_source"),
        safe_ratio(F.col("usd_volume"), F.sum("usd_volume").over(w_all)).alias("share_overall"),
    )


def top_destinations_with_other(valued: DataFrame, chains: DataFrame, k: int = 8) -> DataFrame:
    """Top k destination chains by USD volume and one 'Other' row for the rest.

    The ranking runs over the aggregated table (one row per chain), so the
    global window is over at most the number of chains.
    """
    per = valued.groupBy(F.col("destination_chain_id").alias("chain_id")).agg(_transfers(), _usd_volume())
    rank = F.row_number().over(Window.orderBy(F.col("usd_volume").desc(), F.col("chain_id").asc()))
    ranked = per.select("*", rank.alias("rank")).join(chains.select("chain_id", "chain_name"), "chain_id", "left")
    top = ranked.where(F.col("rank") <= k).select(
        F.col("chain_name").alias("label"), F.col("rank").cast("int"), "transfers", "usd_volume")
    rest = ranked.where(F.col("rank") > k).groupBy().agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transfers").cast("long").alias("transfers"),
        F.sum("usd_volume").alias("usd_volume"),
    ).where(F.col("_n") > 0).select(
        F.lit("Other").alias("label"), F.lit(k + 1).cast("int").alias("rank"), "transfers", "usd_volume")
    return top.unionByName(rest)


def top_tokens_per_chain(valued: DataFrame, k: int = 5) -> DataFrame:
    """The k tokens with most USD volume leaving each source chain.

    ``row_number() <= k`` per chain lets Spark keep only the top rows per
    group before the final sort.
    """
    per = valued.groupBy("source_chain_id", "symbol").agg(_usd_volume(), _transfers())
    w = Window.partitionBy("source_chain_id").orderBy(F.col("usd_volume").desc(), F.col("symbol").asc())
    return per.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k).select(
        "source_chain_id", F.col("rank").cast("int"), "symbol", "usd_volume", "transfers")


def top_senders_share(valued: DataFrame, k: int = 20) -> DataFrame:
    """Largest senders by USD volume, their share of all volume, routes and tokens used."""
    per = valued.groupBy(F.col("sender_key").alias("sender")).agg(
        _transfers(), _usd_volume(),
        F.count_distinct("source_chain_id", "destination_chain_id").alias("routes"),
        F.count_distinct("symbol").alias("tokens"),
    )
    total = per.agg(F.sum("usd_volume")).scalar()
    # distributed top-k (each task keeps its k best, then one merge), then rank
    # the k survivors; no window over all senders
    best = per.orderBy(F.col("usd_volume").desc(), F.col("sender").asc()).limit(k)
    w = Window.orderBy(F.col("usd_volume").desc(), F.col("sender").asc())
    top = best.select(
        F.row_number().over(w).cast("int").alias("rank"), "sender", "transfers", "usd_volume",
        safe_ratio(F.col("usd_volume"), total).alias("share"), "routes", "tokens")
    cum = F.sum("share").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return top.select("*", cum.alias("cum_share"))


def log_histogram(valued: DataFrame, lo: float = -2.0, hi: float = 8.0, n: int = 20) -> DataFrame:
    """Counts of log10(usd_value) in n fixed-width bins plus two open ends."""
    width = (hi - lo) / n
    x = F.log10(F.col("usd_value"))
    b = (F.when(x < lo, F.lit(0)).when(x >= hi, F.lit(n + 1))
         .otherwise(F.least(F.lit(n), F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1)))
    counts = valued.where(F.col("usd_value") > 0).groupBy(b.cast("int").alias("bin")).agg(_transfers())
    spark = valued.sparkSession
    bins = constant_table(
        spark, [("bin", "int"), ("bin_low", "double"), ("bin_high", "double")],
        [(i, None if i == 0 else lo + (i - 1) * width, None if i == n + 1 else lo + i * width) for i in range(n + 2)])
    return bins.join(counts, "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"))


# Named size bands of USD value used by the dashboard: (band, lower edge inclusive).
SIZE_BANDS = [("dust", None), ("small", 10.0), ("medium", 1_000.0), ("large", 100_000.0), ("whale", 10_000_000.0)]


def size_bands(valued: DataFrame) -> DataFrame:
    """Transfers, volume, senders and volume share per named size band."""
    v = F.col("usd_value")
    band = F.when(v.isNull(), F.lit("unpriced"))
    for name, edge in reversed(SIZE_BANDS[1:]):
        band = band.when(v >= edge, F.lit(name))
    band = band.otherwise(F.lit(SIZE_BANDS[0][0]))
    per = valued.groupBy(band.alias("band")).agg(
        _transfers(), _usd_volume(), F.count_distinct("sender_key").alias("senders"))
    names = ["unpriced"] + [b for b, _ in SIZE_BANDS]
    all_bands = constant_table(valued.sparkSession, [("band", "string"), ("_o", "int")],
                               [(b, i) for i, b in enumerate(names)])
    filled = all_bands.join(per, "band", "left").select(
        "band", "_o",
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("usd_volume", F.lit(0.0)).alias("usd_volume"),
        F.coalesce("senders", F.lit(0)).cast("long").alias("senders"))
    total = F.sum(F.when(F.col("band") != "unpriced", F.col("usd_volume"))).over(Window.partitionBy())
    return filled.select("band", "transfers", "usd_volume", "senders",
                         safe_ratio(F.col("usd_volume"), total).alias("share_of_volume"))


STATUSES = ["executed", "failed", "refunded", "approved", "pending"]


def status_mix(valid: DataFrame) -> DataFrame:
    """Counts per status and success rate per month and source chain."""
    s = F.col("status")
    per = valid.groupBy(month_start("block_day").alias("month"), "source_chain_id").agg(
        *[F.count_if(s == st).alias(st) for st in STATUSES],
        F.count_if(~s.isin(*STATUSES) | s.isNull()).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )
    return per.select("*", safe_ratio(F.col("executed"), F.col("executed") + F.col("failed") + F.col("refunded"))
                      .alias("success_rate"))


def weekday_hour_grid(valid: DataFrame) -> DataFrame:
    """Transfers and senders per (weekday, hour) in UTC, all 168 cells."""
    per = valid.groupBy(iso_weekday("block_day").alias("weekday"), utc_hour("block_time").alias("hour")).agg(
        _transfers(), F.count_distinct("sender_key").alias("senders"))
    cells = constant_table(valid.sparkSession, [("weekday", "int"), ("hour", "int")],
                           [(d, h) for d in range(1, 8) for h in range(24)])
    return cells.join(per, ["weekday", "hour"], "left").select(
        "weekday", "hour",
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("senders", F.lit(0)).cast("long").alias("senders"))


def first_seen(valid: DataFrame) -> DataFrame:
    """Earliest block_day per sender (one partial-combined aggregation)."""
    return valid.groupBy("sender_key").agg(F.min("block_day").alias("_first_day"))


def new_returning(valid: DataFrame) -> DataFrame:
    """Active, new and returning senders per Monday week."""
    active = valid.select(week_start("block_day").alias("week"), "sender_key").distinct()
    firsts = first_seen(valid).select("sender_key", week_start("_first_day").alias("_first_week"))
    joined = active.join(firsts, "sender_key")
    return joined.groupBy("week").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("week") == F.col("_first_week")).alias("new_senders"),
    ).select("week", "active", "new_senders", (F.col("active") - F.col("new_senders")).alias("returning"))


def cohort_retention(valid: DataFrame) -> DataFrame:
    """Monthly cohorts by first month and senders active again k months later."""
    active = valid.select(month_start("block_day").alias("month"), "sender_key").distinct()
    firsts = first_seen(valid).select("sender_key", month_start("_first_day").alias("cohort"))
    joined = active.join(firsts, "sender_key").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"), "sender_key")
    per = joined.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per.join(sizes, "cohort").select(
        "cohort", "month_offset", "active", "cohort_size",
        safe_ratio(F.col("active"), F.col("cohort_size")).alias("retention"))


def approx_senders(valid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct senders per (day, chain), per chain and overall.

    Daily HyperLogLog sketches are built once; the per-chain and overall rows
    merge those sketches (``hll_union_agg``) without rescanning transfers, and
    the stored sketches can be merged into any coarser grain later.
    """
    daily = valid.groupBy("block_day", "source_chain_id").agg(
        F.hll_sketch_agg("sender_key", lg_config_k).alias("sketch"))
    per_chain = daily.groupBy("source_chain_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    overall = daily.groupBy().agg(F.hll_union_agg("sketch").alias("sketch"))
    rows = (daily.select("block_day", "source_chain_id", "sketch")
            .unionByName(per_chain.select(F.lit(None).cast("date").alias("block_day"), "source_chain_id", "sketch"))
            .unionByName(overall.select(F.lit(None).cast("date").alias("block_day"),
                                        F.lit(None).cast("long").alias("source_chain_id"), "sketch")))
    return rows.select("block_day", "source_chain_id", F.hll_sketch_estimate("sketch").alias("approx_senders"))


# DuckDB statements stating the same rules over the raw tables, used as
# independent checks of the reports above.
def _valued_sql(body: str) -> str:
    return "WITH " + _CURATED_CTE + "," + _VALUED_CTE + body


def _valid_sql(body: str) -> str:
    return "WITH " + _CURATED_CTE + body


OVERVIEW_KPIS_SQL = _valued_sql("""
SELECT count(*) AS transfers, coalesce(sum(usd_value), 0) AS usd_volume,
       count(DISTINCT sender_key) AS senders,
       count(DISTINCT (source_chain_id, destination_chain_id)) AS routes,
       avg(usd_value) AS mean_usd, quantile_cont(usd_value, 0.5) AS median_usd,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status = 'executed') / count(*) END AS success_rate
FROM valued
""")

VOLUME_SERIES_SQL = _valued_sql("""
SELECT 'day' AS grain, block_day AS bucket, source_chain_id, count(*) AS transfers,
       coalesce(sum(usd_value), 0) AS usd_volume, count(DISTINCT sender_key) AS senders
FROM valued GROUP BY block_day, source_chain_id
""")

_FILLED = """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT block_day AS day, source_chain_id, count(*) AS transfers, coalesce(sum(usd_value), 0) AS usd_volume
          FROM valued GROUP BY 1, 2),
filled AS (
  SELECT days.day, c.chain_id AS source_chain_id, coalesce(daily.transfers, 0) AS transfers,
         coalesce(daily.usd_volume, 0.0) AS usd_volume
  FROM days CROSS JOIN chains c
  LEFT JOIN daily ON daily.day = days.day AND daily.source_chain_id = c.chain_id)
"""

VOLUME_SERIES_FILLED_SQL = _valued_sql(_FILLED + "SELECT * FROM filled")

CUMULATIVE_VOLUME_SQL = _valued_sql(_FILLED + """
SELECT day, source_chain_id,
       CAST(sum(transfers) OVER (PARTITION BY source_chain_id ORDER BY day) AS BIGINT) AS cum_transfers,
       sum(usd_volume) OVER (PARTITION BY source_chain_id ORDER BY day) AS cum_usd_volume
FROM filled
""")

MOVING_AVERAGE_VOLUME_SQL = _valued_sql(_FILLED + """
SELECT day, source_chain_id, usd_volume,
       CASE WHEN row_number() OVER w >= 7 THEN avg(usd_volume) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END
         AS ma_usd_volume
FROM filled WINDOW w AS (PARTITION BY source_chain_id ORDER BY day)
""")

PERIOD_CHANGE_SQL = _valued_sql(""",
weeks AS (SELECT CAST(d AS DATE) AS week FROM range(DATE '2024-12-30', DATE '2025-07-01', INTERVAL 7 DAY) t(d)),
wk AS (SELECT CAST(date_trunc('week', block_day) AS DATE) AS week, source_chain_id,
              coalesce(sum(usd_value), 0) AS usd_volume FROM valued GROUP BY 1, 2),
filled AS (SELECT weeks.week, c.chain_id AS source_chain_id, coalesce(wk.usd_volume, 0.0) AS usd_volume
           FROM weeks CROSS JOIN chains c LEFT JOIN wk ON wk.week = weeks.week AND wk.source_chain_id = c.chain_id),
lagged AS (SELECT *, lag(usd_volume) OVER (PARTITION BY source_chain_id ORDER BY week) AS prev_usd_volume FROM filled)
SELECT week, source_chain_id, usd_volume, prev_usd_volume, usd_volume - prev_usd_volume AS abs_change,
       CASE WHEN prev_usd_volume <> 0 THEN (usd_volume - prev_usd_volume) / prev_usd_volume END AS pct_change
FROM lagged
""")

KPI_PERIOD_DELTA_SQL = _valued_sql(""",
w AS (SELECT *, CASE WHEN block_time >= TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 'current' ELSE 'previous' END AS win
      FROM valued WHERE block_time >= TIMESTAMPTZ '2025-05-02 00:00:00+00'
                    AND block_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
m AS (
  SELECT 'transfers' AS metric, count(*) FILTER (WHERE win = 'current')::DOUBLE AS current,
         count(*) FILTER (WHERE win = 'previous')::DOUBLE AS previous FROM w
  UNION ALL SELECT 'usd_volume', coalesce(sum(usd_value) FILTER (WHERE win = 'current'), 0),
         coalesce(sum(usd_value) FILTER (WHERE win = 'previous'), 0) FROM w
  UNION ALL SELECT 'senders', count(DISTINCT sender_key) FILTER (WHERE win = 'current'),
         count(DISTINCT sender_key) FILTER (WHERE win = 'previous') FROM w
  UNION ALL SELECT 'routes', count(DISTINCT (source_chain_id, destination_chain_id)) FILTER (WHERE win = 'current'),
         count(DISTINCT (source_chain_id, destination_chain_id)) FILTER (WHERE win = 'previous') FROM w)
SELECT metric, current, previous, current - previous AS change,
       CASE WHEN previous <> 0 THEN (current - previous) / previous END AS pct_change FROM m
""")

BREAKDOWN_BY_CHAIN_TOKEN_SQL = _valued_sql("""
SELECT source_chain_id, symbol, count(*) AS transfers, coalesce(sum(usd_value), 0) AS usd_volume,
       count(DISTINCT sender_key) AS senders, avg(usd_value) AS mean_usd
FROM valued GROUP BY 1, 2
""")

VOLUME_SHARE_SQL = _valued_sql(""",
r AS (SELECT source_chain_id, destination_chain_id, coalesce(sum(usd_value), 0) AS usd_volume FROM valued GROUP BY 1, 2)
SELECT *, CASE WHEN sum(usd_volume) OVER (PARTITION BY source_chain_id) <> 0
               THEN usd_volume / sum(usd_volume) OVER (PARTITION BY source_chain_id) END AS share_in_source,
          CASE WHEN sum(usd_volume) OVER () <> 0 THEN usd_volume / sum(usd_volume) OVER () END AS share_overall
FROM r
""")

TOP_CHAINS_WITH_OTHER_SQL = _valued_sql(""",
per AS (SELECT destination_chain_id AS chain_id, count(*) AS transfers, coalesce(sum(usd_value), 0) AS usd_volume
        FROM valued GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY usd_volume DESC, chain_id) AS rnk FROM per)
SELECT c.chain_name AS label, CAST(rnk AS INTEGER) AS rank, transfers, usd_volume
FROM ranked LEFT JOIN chains c USING (chain_id) WHERE rnk <= 8
UNION ALL
SELECT 'Other', 9, sum(transfers)::BIGINT, sum(usd_volume) FROM ranked WHERE rnk > 8 HAVING count(*) > 0
""")

TOP_TOKENS_PER_CHAIN_SQL = _valued_sql(""",
per AS (SELECT source_chain_id, symbol, coalesce(sum(usd_value), 0) AS usd_volume, count(*) AS transfers
        FROM valued GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_chain_id ORDER BY usd_volume DESC, symbol) AS rnk FROM per)
SELECT source_chain_id, CAST(rnk AS INTEGER) AS rank, symbol, usd_volume, transfers FROM ranked WHERE rnk <= 5
""")

TOP_SENDERS_SHARE_SQL = _valued_sql(""",
per AS (SELECT sender_key AS sender, count(*) AS transfers, coalesce(sum(usd_value), 0) AS usd_volume,
               count(DISTINCT (source_chain_id, destination_chain_id)) AS routes, count(DISTINCT symbol) AS tokens
        FROM valued GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY usd_volume DESC, sender) AS rnk,
                  usd_volume / sum(usd_volume) OVER () AS share FROM per)
SELECT CAST(rnk AS INTEGER) AS rank, sender, transfers, usd_volume, share, routes, tokens,
       sum(share) OVER (ORDER BY rnk) AS cum_share
FROM ranked WHERE rnk <= 20
""")

USD_VALUE_HISTOGRAM_SQL = _valued_sql(""",
b AS (SELECT CASE WHEN log10(usd_value) < -2 THEN 0 WHEN log10(usd_value) >= 8 THEN 21
                  ELSE least(20, CAST(floor((log10(usd_value) + 2) / 0.5) AS INTEGER) + 1) END AS bin
      FROM valued WHERE usd_value > 0),
bins AS (SELECT CAST(i AS INTEGER) AS bin,
                CASE WHEN i > 0 THEN -2 + (i - 1) * 0.5 END AS bin_low,
                CASE WHEN i < 21 THEN -2 + i * 0.5 END AS bin_high FROM range(0, 22) t(i))
SELECT bins.bin, bin_low, bin_high, count(b.bin) AS transfers FROM bins LEFT JOIN b USING (bin)
GROUP BY bins.bin, bin_low, bin_high
""")

SIZE_BANDS_SQL = _valued_sql(""",
b AS (SELECT *, CASE WHEN usd_value IS NULL THEN 'unpriced' WHEN usd_value >= 10000000 THEN 'whale'
                     WHEN usd_value >= 100000 THEN 'large' WHEN usd_value >= 1000 THEN 'medium'
                     WHEN usd_value >= 10 THEN 'small' ELSE 'dust' END AS band FROM valued),
names AS (SELECT unnest(['unpriced', 'dust', 'small', 'medium', 'large', 'whale']) AS band),
per AS (SELECT names.band, count(b.band) AS transfers, coalesce(sum(b.usd_value), 0) AS usd_volume,
               count(DISTINCT b.sender_key) AS senders
        FROM names LEFT JOIN b USING (band) GROUP BY names.band)
SELECT band, transfers, usd_volume, senders,
       CASE WHEN sum(usd_volume) FILTER (WHERE band <> 'unpriced') OVER () <> 0
            THEN usd_volume / sum(usd_volume) FILTER (WHERE band <> 'unpriced') OVER () END AS share_of_volume
FROM per
""")

USD_QUANTILES_EXACT_SQL = _valued_sql("""
SELECT destination_chain_id, unnest([0.25, 0.5, 0.9, 0.99]) AS q,
       unnest(quantile_cont(usd_value, [0.25, 0.5, 0.9, 0.99])) AS value, count(*) AS n
FROM valued WHERE usd_value IS NOT NULL GROUP BY destination_chain_id
""")

STATUS_MIX_SQL = _valid_sql("""
SELECT CAST(date_trunc('month', block_day) AS DATE) AS month, source_chain_id,
       count(*) FILTER (WHERE status = 'executed') AS executed, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'refunded') AS refunded, count(*) FILTER (WHERE status = 'approved') AS approved,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('executed','failed','refunded','approved','pending'))
         AS other,
       count(*) AS total,
       CASE WHEN count(*) FILTER (WHERE status IN ('executed','failed','refunded')) > 0 THEN
         count(*) FILTER (WHERE status = 'executed') / count(*) FILTER (WHERE status IN ('executed','failed','refunded'))
       END AS success_rate
FROM valid GROUP BY 1, 2
""")

ACTIVITY_HEATMAP_SQL = _valid_sql(""",
cells AS (SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) a(d), range(0, 24) b(h)),
per AS (SELECT isodow(timezone('UTC', block_time)) AS weekday, hour(timezone('UTC', block_time)) AS hour,
               count(*) AS transfers, count(DISTINCT sender_key) AS senders FROM valid GROUP BY 1, 2)
SELECT cells.weekday, cells.hour, coalesce(transfers, 0) AS transfers, coalesce(senders, 0) AS senders
FROM cells LEFT JOIN per ON per.weekday = cells.weekday AND per.hour = cells.hour
""")

NEW_RETURNING_SENDERS_SQL = _valid_sql(""",
f AS (SELECT sender_key, CAST(date_trunc('week', min(block_day)) AS DATE) AS first_week FROM valid GROUP BY 1),
a AS (SELECT DISTINCT CAST(date_trunc('week', block_day) AS DATE) AS week, sender_key FROM valid)
SELECT week, count(*) AS active, count(*) FILTER (WHERE week = first_week) AS new_senders,
       count(*) - count(*) FILTER (WHERE week = first_week) AS returning
FROM a JOIN f USING (sender_key) GROUP BY week
""")

SENDER_COHORT_RETENTION_SQL = _valid_sql(""",
f AS (SELECT sender_key, CAST(date_trunc('month', min(block_day)) AS DATE) AS cohort FROM valid GROUP BY 1),
a AS (SELECT DISTINCT CAST(date_trunc('month', block_day) AS DATE) AS month, sender_key FROM valid),
per AS (SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS month_offset, count(*) AS active
        FROM a JOIN f USING (sender_key) GROUP BY 1, 2),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, month_offset, active, cohort_size, active / cohort_size AS retention FROM per JOIN sizes USING (cohort)
""")
