"""Reading tables or query results from a remote SQL warehouse over JDBC.

Transfer data is often kept in a SQL warehouse.  ``read_warehouse`` reads a
table or a query through Spark's JDBC source: filters and column selections
applied to the returned DataFrame are pushed into the remote statement, and
a numeric or date column can split the read into parallel range queries.
Column names come back lower-cased so downstream code is independent of the
warehouse's identifier case.  The JDBC driver of the warehouse must be on
the Spark classpath; credentials come from the caller (never from code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_options(url: str, table: str | None = None, query: str | None = None, user: str | None = None,
                 password: str | None = None, driver: str | None = None, partition_column: str | None = None,
                 lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                 fetch_size: int = 10_000, extra: dict | None = None) -> dict:
    """Build the option map for ``spark.read.format("jdbc")``.

    Exactly one of ``table`` and ``query`` is given.  A partitioned read needs
    ``partition_column`` with both bounds and ``num_partitions``; Spark then
    issues one range query per partition.  Spark cannot split a ``query``
    read, so a partitioned query is wrapped as a derived table instead.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts: dict[str, str] = {"url": url, "fetchsize": str(fetch_size), "pushDownPredicate": "true",
                            "pushDownAggregate": "true", "pushDownLimit": "true"}
    partitioned = partition_column is not None
    if partitioned and (lower_bound is None or upper_bound is None or not num_partitions):
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    if table is not None:
        opts["dbtable"] = table
    elif partitioned:
        opts["dbtable"] = f"({query}) AS q"
    else:
        opts["query"] = query
    if partitioned:
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in (extra or {}).items()})
    return opts


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (a rename only; no data is touched)."""
    return df.select([F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def read_warehouse(spark: SparkSession, **options) -> DataFrame:
    """Read a warehouse table or query into a DataFrame with lower-cased columns.

    Keyword arguments are those of ``jdbc_options``.  Apply ``where`` and
    ``select`` to the result: Spark pushes them into the remote statement.
    """
    return lower_case_columns(spark.read.format("jdbc").options(**jdbc_options(**options)).load())
