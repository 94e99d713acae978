"""Small reference tables: size-checked broadcast and chain-name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.functions.text import norm_key

# Upper bound on rows for a table that is shipped whole to every task.
MAX_BROADCAST_ROWS = 200_000


_SIZE_CHECKS: dict[tuple, bool] = {}


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, cache_key: tuple | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unmarked, so the planner falls back to a shuffle join (and adaptive
    execution may still broadcast it if its runtime size turns out small).
    ``cache_key`` (for example the source path) lets repeated reads of the
    same stored table in one application reuse the answer.
    """
    key = None
    if cache_key is not None:
        key = (df.sparkSession.sparkContext.applicationId, max_rows) + tuple(cache_key)
    small = _SIZE_CHECKS.get(key) if key else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key:
            _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def chain_aliases(chains: DataFrame) -> DataFrame:
    """(alias, chain_id) for every spelling that names a chain.

    A chain is named by its canonical name or any of its aliases, compared
    trimmed and lower-cased.  A spelling claimed by two chains resolves to the
    smaller id, so resolution is deterministic.
    """
    spellings = chains.select(
        "chain_id",
        F.explode(F.array_union(F.array(F.col("chain_name")), F.coalesce(F.col("aliases"), F.array()))).alias("spelling"),
    )
    return (spellings.select(norm_key("spelling").alias("alias"), "chain_id")
            .where(F.col("alias").isNotNull())
            .groupBy("alias").agg(F.min("chain_id").alias("chain_id")))


def resolve_chain(df: DataFrame, aliases: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = chain id named by ``raw_col`` (null when unknown)."""
    lookup = aliases.select(F.col("alias").alias(f"_{out_col}_alias"), F.col("chain_id").alias(out_col))
    return (df.join(lookup, norm_key(raw_col) == F.col(f"_{out_col}_alias"), "left")
            .drop(f"_{out_col}_alias"))
