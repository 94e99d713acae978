"""Trends over daily series: anomalies, linear trend fits and forecasts.

Series are aggregated first (route x day, or chain x day), so windows and
per-route fits run over tables bounded by routes x days, not by transfers.
Least-squares fits use closed-form sums, so days without transfers need no
rows: they add nothing to the sums of y, t*y and y^2.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.timeparts import date_lit, in_time_range, to_date
from bridgeflow.operators.curated import CURATED_CTE
from bridgeflow.operators.overview import _FILLED, _valued_sql

ROUTE = ["source_chain_id", "destination_chain_id"]


def volume_anomalies(series: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose USD volume is >= threshold standard deviations off the trailing window.

    Baseline = the ``window_days`` preceding rows of the gap-filled daily
    series (the day itself excluded); population standard deviation.
    """
    order = Window.partitionBy("source_chain_id").orderBy("day")
    frame = order.rowsBetween(-window_days, -1)
    enough = F.count("usd_volume").over(frame) >= window_days
    stats = series.select(
        "day", "source_chain_id", "usd_volume",
        F.when(enough, F.avg("usd_volume").over(frame)).alias("baseline_mean"),
        F.when(enough, F.stddev_pop("usd_volume").over(frame)).alias("baseline_std"))
    z = F.when(F.col("baseline_std") != 0, (F.col("usd_volume") - F.col("baseline_mean")) / F.col("baseline_std"))
    return stats.select("*", z.alias("z")).where(F.abs(F.col("z")) >= threshold)


def change_drivers(valued: DataFrame, before: tuple, after: tuple) -> DataFrame:
    """Split the change of USD volume between two periods by its causes, per source chain and token.

    The number of transfers changes first, at the old size and price, then the
    size, then the price, so the three effects add up to the whole change.
    Where a period has no transfers, the whole change is one of their number.
    """
    figures = []
    for i, (start, end) in enumerate((before, after)):
        inside = in_time_range(start, end)
        figures += [F.count_if(inside).alias(f"n{i}"), F.sum(F.when(inside, F.col("amount"))).alias(f"amount{i}"),
                    F.coalesce(F.sum(F.when(inside, F.col("usd_value"))), F.lit(0.0)).alias(f"usd{i}")]
    either = in_time_range(*before) | in_time_range(*after)
    sums = valued.where(F.col("usd_value").isNotNull() & either).groupBy("source_chain_id", "symbol").agg(*figures)
    n0, n1, size0, size1 = F.col("n0"), F.col("n1"), F.col("amount0") / F.col("n0"), F.col("amount1") / F.col("n1")
    price0, price1 = F.col("usd0") / F.col("amount0"), F.col("usd1") / F.col("amount1")
    both = (n0 > 0) & (n1 > 0)
    return sums.select(
        "source_chain_id", "symbol", F.col("usd0").alias("usd_before"), F.col("usd1").alias("usd_after"),
        F.round(F.when(both, (n1 - n0) * size0 * price0).otherwise(F.col("usd1") - F.col("usd0")), 2).alias("count_effect"),
        F.round(F.when(both, n1 * (size1 - size0) * price0).otherwise(0.0), 2).alias("size_effect"),
        F.round(F.when(both, n1 * size1 * (price1 - price0)).otherwise(0.0), 2).alias("price_effect"))


def _day_index(start):
    return F.datediff(F.col("block_day"), date_lit(start))


def trend_fit(valid: DataFrame, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """Least-squares line y = intercept + slope * t of daily transfers per route.

    t = 0..n-1 for every day from ``start`` to ``end`` (zero for days without
    transfers); r2 = 1 - SSE/SST, null when SST = 0.
    """
    n = (to_date(end) - to_date(start)).days + 1
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    t = _day_index(start)
    inside = (F.col("block_day") >= date_lit(start)) & (F.col("block_day") <= date_lit(end))
    # routes whose transfers all lie outside the range stay, as a line of zeros
    daily = valid.groupBy(*ROUTE, t.alias("t")).agg(F.count_if(inside).cast("double").alias("y"))
    sums = daily.groupBy(*ROUTE).agg(
        F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"), F.sum(F.col("y") * F.col("y")).alias("syy"))
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    fit = sums.select("*", slope.alias("slope")).select(
        "*", ((F.col("sy") - F.col("slope") * F.lit(st)) / F.lit(n)).alias("intercept"))
    a, b = F.col("intercept"), F.col("slope")
    sse = (F.col("syy") - 2 * a * F.col("sy") - 2 * b * F.col("sty") + F.lit(n) * a * a
           + 2 * a * b * F.lit(st) + b * b * F.lit(stt))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.lit(n)
    return fit.select(*ROUTE, "slope", "intercept",
                      F.when(sst > 1e-12, F.lit(1.0) - sse / sst).alias("r2"))


def forecast_routes(valid: DataFrame, horizon_days: int = 14, min_transfers: int = 14) -> DataFrame:
    """Forecast daily transfers per busy route for the next ``horizon_days``.

    The history reaches from the first to the last day in the data, and the
    forecast starts on the day after.  Model per route: a least-squares trend
    times a day-of-week factor (mean of that weekday / overall mean), floored
    at zero.  Busy routes are those with at
    least ``min_transfers`` transfers in the history.  Everything is an
    aggregation over route x day, so it scales with routes, not transfers.
    """
    start_d, end_d = valid.agg(F.min("block_day"), F.max("block_day")).first()
    if start_d is None:
        start_d = end_d = dt.date(1970, 1, 1)  # no transfers, no routes to forecast
    n = max((end_d - start_d).days + 1, 2)
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    daily = valid.groupBy(*ROUTE, _day_index(start_d).alias("t")).agg(F.count(F.lit(1)).cast("double").alias("y"))
    sums = daily.groupBy(*ROUTE).agg(F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    busy = sums.where(F.col("sy") >= min_transfers)
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    fit = busy.select(*ROUTE, "sy", slope.alias("slope")).select(
        *ROUTE, "slope", ((F.col("sy") - F.col("slope") * F.lit(st)) / F.lit(n)).alias("intercept"),
        (F.col("sy") / F.lit(n)).alias("mean"))
    # weekday factor: total of that weekday over the history / (mean * number of such days)
    dow = F.pmod(F.col("t") + F.lit(start_d.weekday()), F.lit(7))
    per_dow = daily.groupBy(*ROUTE, dow.alias("dow")).agg(F.sum("y").alias("dow_sum"))
    days_per_dow = {d: sum(1 for t in range(n) if (t + start_d.weekday()) % 7 == d) for d in range(7)}
    dow_count = F.element_at(F.array(*[F.lit(float(days_per_dow[d])) for d in range(7)]), F.col("dow") + 1)
    grid = fit.select("*", F.explode(F.sequence(F.lit(n), F.lit(n + horizon_days - 1))).alias("t")).select(
        "*", F.pmod(F.col("t") + F.lit(start_d.weekday()), F.lit(7)).alias("dow"))
    with_dow = grid.join(per_dow, ROUTE + ["dow"], "left")
    factor = F.when(F.col("mean") > 0,
                    F.coalesce(F.col("dow_sum"), F.lit(0.0)) / (F.col("mean") * dow_count)).otherwise(F.lit(1.0))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    return with_dow.select(
        *ROUTE,
        F.date_add(date_lit(start_d), F.col("t")).alias("day"),
        F.greatest(F.lit(0.0), trend * factor).alias("forecast_transfers"),
        F.greatest(F.lit(0.0), trend).alias("trend_transfers"),
    )


DAILY_VOLUME_ANOMALIES_SQL = _valued_sql(_FILLED + """,
s AS (SELECT day, source_chain_id, usd_volume,
             CASE WHEN count(usd_volume) OVER w = 28 THEN avg(usd_volume) OVER w END AS baseline_mean,
             CASE WHEN count(usd_volume) OVER w = 28 THEN stddev_pop(usd_volume) OVER w END AS baseline_std
      FROM filled WINDOW w AS (PARTITION BY source_chain_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN baseline_std <> 0 THEN (usd_volume - baseline_mean) / baseline_std END AS z FROM s)
SELECT * FROM z WHERE abs(z) >= 3
""")

VOLUME_TREND_FIT_SQL = "WITH " + CURATED_CTE + """,
routes AS (SELECT DISTINCT source_chain_id, destination_chain_id FROM valid
           WHERE block_day BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
days AS (SELECT CAST(t AS DOUBLE) AS t FROM range(0, 181) r(t)),
daily AS (SELECT source_chain_id, destination_chain_id, datediff('day', DATE '2025-01-01', block_day) AS t,
                 count(*) AS y FROM valid WHERE block_day BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
          GROUP BY 1, 2, 3),
full_ AS (SELECT r.source_chain_id, r.destination_chain_id, d.t, coalesce(daily.y, 0)::DOUBLE AS y
          FROM routes r CROSS JOIN days d
          LEFT JOIN daily ON daily.source_chain_id = r.source_chain_id
                         AND daily.destination_chain_id = r.destination_chain_id AND daily.t = d.t),
fit AS (SELECT source_chain_id, destination_chain_id, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
               var_pop(y) AS vy FROM full_ GROUP BY 1, 2)
SELECT f.source_chain_id, f.destination_chain_id, slope, intercept,
       CASE WHEN vy > 1e-12 THEN 1 - sum((y - intercept - slope * t) ^ 2) / sum((y - avg_y) ^ 2) END AS r2
FROM fit f JOIN (SELECT *, avg(y) OVER (PARTITION BY source_chain_id, destination_chain_id) AS avg_y FROM full_) x
  USING (source_chain_id, destination_chain_id)
GROUP BY f.source_chain_id, f.destination_chain_id, slope, intercept, vy
"""

VOLUME_CHANGE_DRIVERS_SQL = _valued_sql("""
, periods AS (
  SELECT source_chain_id, symbol, amount, usd_value,
         CASE WHEN block_time >= TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 1 ELSE 0 END AS period
  FROM valued WHERE usd_value IS NOT NULL AND block_time >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
   AND block_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
sums AS (
  SELECT source_chain_id, symbol, period, count(*) AS n, avg(amount) AS s, sum(usd_value) / sum(amount) AS p, sum(usd_value) AS usd
  FROM periods GROUP BY ALL)
SELECT source_chain_id, symbol, coalesce(a.usd, 0) AS usd_before, coalesce(b.usd, 0) AS usd_after,
       round(coalesce((b.n - a.n) * a.s * a.p, coalesce(b.usd, 0) - coalesce(a.usd, 0)), 2) AS count_effect,
       round(coalesce(b.n * (b.s - a.s) * a.p, 0), 2) AS size_effect,
       round(coalesce(b.n * b.s * (b.p - a.p), 0), 2) AS price_effect
FROM (SELECT * FROM sums WHERE period = 0) a FULL JOIN (SELECT * FROM sums WHERE period = 1) b USING (source_chain_id, symbol)
""")
