"""Exact and approximate quantiles per group, safe for very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so one big group (a third of all rows, say) must fit in
one task's memory.  ``exact_quantiles`` instead range-partitions the data on
(group, value), which splits a big group over many tasks, numbers rows inside
each sorted partition, and derives each row's rank within its group from
small per-partition counts.  Only the rows at the needed ranks are picked
out; no group is ever gathered in one place.

The numbered, sorted data is checkpointed (reliably, in the checkpoint
folder) so partition numbers and positions stay fixed between the counting
pass and the picking pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.session import ensure_checkpoint_dir

def exact_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float]) -> DataFrame:
    """Continuous quantiles (linear interpolation) of ``value`` per group.

    For m sorted values v[0..m-1] and position p = q (m - 1):
    v[floor p] + (p - floor p) (v[ceil p] - v[floor p]).  Null values are
    ignored; groups without values give no rows.  Output: ``by``, q, value, n.

    Rows are range-partitioned by group and value, so a group of any size
    spreads over many tasks.
    """
    data = df.select(*[F.col(c) for c in by], F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    spark = data.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = data.repartitionByRange(*by, "_v").sortWithinPartitions(*by, "_v")
    indexed = ordered.select(
        *by, "_v",
        F.spark_partition_id().alias("_p"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint(eager=True)

    parts = indexed.groupBy("_p", *by).agg(F.count(F.lit(1)).alias("_c"), F.min("_id").alias("_first"))
    w_before = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    parts = parts.select(
        "*",
        F.coalesce(F.sum("_c").over(w_before), F.lit(0)).alias("_off"),
        F.sum("_c").over(w_all).alias("_m"),
    )
    groups = parts.select(*by, "_m").distinct()
    targets = groups.select(*by, "_m", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")).select(
        *by, "q", "_m",
        (F.col("q") * (F.col("_m") - 1)).alias("_pos"),
    ).select(
        "*",
        F.floor("_pos").cast("long").alias("_lo"),
        F.ceil("_pos").cast("long").alias("_hi"),
    )
    ranks = targets.select(*by, F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    g = [f"_g{i}" for i in range(len(by))]
    pr = parts.select(*[F.col(c).alias(a) for c, a in zip(by, g)], "_p", "_c", "_first", "_off")
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(by, g)] + [
        F.col("_rank") >= F.col("_off"), F.col("_rank") < F.col("_off") + F.col("_c")]
    located = ranks.join(pr, cond, "inner").select(
        *by, "_rank", "_p", (F.col("_first") + F.col("_rank") - F.col("_off")).alias("_id"))
    picked = located.join(indexed.select("_p", "_id", "_v"), ["_p", "_id"], "inner").select(*by, "_rank", "_v")

    lo = picked.select(*[F.col(c).alias(a) for c, a in zip(by, g)], F.col("_rank").alias("_rlo"),
                       F.col("_v").alias("_vlo"))
    hi = picked.select(*[F.col(c).alias(a) for c, a in zip(by, g)], F.col("_rank").alias("_rhi"),
                       F.col("_v").alias("_vhi"))

    def key(other, rank_col, target_col):
        return [F.col(c).eqNullSafe(other[a]) for c, a in zip(by, g)] + [F.col(target_col) == other[rank_col]]

    out = (targets
           .join(lo, key(lo, "_rlo", "_lo"), "left").drop(*g)
           .join(hi, key(hi, "_rhi", "_hi"), "left").drop(*g))
    frac = F.col("_pos") - F.col("_lo")
    return out.select(
        *by, "q",
        (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
        F.col("_m").alias("n"),
    )


def approx_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with bounded memory per group.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation map-side); with accuracy A the rank error is at most about
    1/A of the group size, and every answer is an actual value of the group.
    """
    data = df.where(F.col(value).isNotNull())
    agg = data.groupBy(*by).agg(
        F.percentile_approx(F.col(value).cast("double"), [float(q) for q in qs], accuracy).alias("_vals"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        *by,
        F.posexplode(F.col("_vals")).alias("_i", "value"), "n",
    ).select(*by, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "value", "n")
