"""Generic helpers: bound SQL, stacking, anti/semi filters, partitioned writes, warehouse options."""

from __future__ import annotations

import os

import pytest

from bridgeflow.operators.combine import also_in, only_in, stack_kinds
from bridgeflow.plans.refresh import write_partitioned
from bridgeflow.sources.params import run_bound
from bridgeflow.sources.warehouse import jdbc_options, lower_case_columns


def test_run_bound_keeps_values_out_of_the_text(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert run_bound(spark, "SELECT v FROM {t} WHERE k = :k", {"k": "a"}, t=df).collect()[0].v == 1
    assert run_bound(spark, "SELECT v FROM {t} WHERE k = :k", {"k": "a' OR '1'='1"}, t=df).count() == 0


def test_stack_kinds_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, 3.5)], "id int, amount double")
    rows = sorted(stack_kinds({"a": a, "b": b}).collect(), key=lambda r: r.id)
    assert [(r.kind, r.id, r.name, r.amount) for r in rows] == [("a", 1, "x", None), ("b", 2, None, 3.5)]


def test_only_in_and_also_in(spark):
    left = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k int")
    right = spark.createDataFrame([(2,), (2,), (4,)], "k int")
    assert sorted(r.k for r in only_in(left, right, ["k"]).collect()) == [1, 3]
    assert sorted(r.k for r in also_in(left, right, ["k"]).collect()) == [2, 2]


def test_write_partitioned_replaces_only_written(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, day string"), path, ["day"])
    write_partitioned(spark.createDataFrame([(3, "d2")], "v int, day string"), path, ["day"])
    got = sorted((r.day, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("d1", 1), ("d2", 3)]
    assert sorted(d for d in os.listdir(path) if d.startswith("day=")) == ["day=d1", "day=d2"]


def test_jdbc_options():
    opts = jdbc_options("jdbc:x://host/db", query="SELECT 1", partition_column="id", lower_bound=0,
                        upper_bound=100, num_partitions=4)
    assert opts["dbtable"] == "(SELECT 1) AS q" and opts["numPartitions"] == "4"
    assert jdbc_options("jdbc:x://host/db", table="t")["dbtable"] == "t"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://host/db")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://host/db", table="t", partition_column="id")


def test_lower_case_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`TX_HASH` int, `Amount` int")
    assert lower_case_columns(df).columns == ["tx_hash", "amount"]
