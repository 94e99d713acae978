"""Combining tables: stacking different kinds of rows, keeping keys found or missing elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_kinds(frames: dict[str, DataFrame], kind_column: str = "kind") -> DataFrame:
    """Stack tables of different shapes into one, tagging each row with its kind.

    Columns are matched by name; a column missing from one table is null in
    its rows.  A plain union: no shuffle.
    """
    tagged = [df.select(F.lit(kind).alias(kind_column), "*") for kind, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def only_in(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right`` (anti join)."""
    return left.join(right.select(*key).distinct(), key, "left_anti")


def also_in(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``left`` whose key appears in ``right`` (semi join; rows are not repeated)."""
    return left.join(right.select(*key).distinct(), key, "left_semi")
