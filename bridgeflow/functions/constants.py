"""Small constant tables built from literals inside the JVM plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_table(spark: SparkSession, columns: list[tuple[str, str]], rows: list[tuple]) -> DataFrame:
    """A DataFrame of ``rows`` with ``columns`` given as (name, type) pairs.

    Built as an array of literal structs exploded over a one-row range, so the
    rows are part of the plan (no Python-side data source) and the planner
    sees a tiny relation.
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in columns])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
