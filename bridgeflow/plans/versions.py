"""Stored tables that change in versions: readers see a whole version or the one before.

An update writes new files for the days that it touches, never over old ones.  A
manifest, one small file written last, then names the files of every day; until
it is there, everyone reads the previous version.  A stop at any point therefore
leaves the tables as they were, and the update can simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.sources.files import read_stream_output

MANIFEST = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("table", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("folder", T.StringType())])


def by_day(rows: DataFrame) -> DataFrame:
    """The same rows, those of a day in one task or a few, so that each day is stored in few files."""
    return rows.hint("rebalance", "day")


class VersionedStore:
    """Tables below ``path``, each with a ``day`` column, that switch to a new version together."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, T.StructType]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas

    def files(self) -> tuple[int, dict[tuple[str, dt.date], list[str]]]:
        """Number of the current version, and the folders of each table and day (a few for each day)."""
        manifests = read_stream_output(self.spark, f"{self.path}/manifest", MANIFEST)
        version = manifests.agg({"version": "max"}).first()[0]
        folders: dict[tuple[str, dt.date], list[str]] = {}
        for r in manifests.where(manifests["version"] == version).where("table is not null").collect() if version else ():
            folders.setdefault((r.table, r.day), []).append(r.folder)
        return version or 0, folders

    def read(self, table: str, days=None) -> DataFrame:
        """The current rows of a table, on all days or the given ones only."""
        wanted: dict[str, list[dt.date]] = {}
        for (name, day), folders in self.files()[1].items():
            if name == table and (days is None or day in days):
                for folder in folders:
                    wanted.setdefault(folder, []).append(day)
        if not wanted:
            return self.spark.createDataFrame([], self.schemas[table])
        stored = self.spark.read.schema(self.schemas[table]).option("basePath", f"{self.path}/data").parquet(
            *(f"{self.path}/data/update={folder}" for folder in wanted))
        # days of a folder that a later version replaced are skipped without being opened
        current = reduce(or_, ((F.col("update") == folder) & F.col("day").isin(of) for folder, of in wanted.items()))
        return stored.where(current).select(*self.schemas[table].fieldNames())

    def commit(self, changes: dict[str, tuple[set[dt.date], DataFrame]], arranged: tuple[str, ...] = ()) -> int:
        """Replace the given days of each table by new rows; rows of other days are added to theirs.

        The new rows of tables named in ``arranged`` lie together by day already.
        """
        version, folders = self.files()
        for table, (days, rows) in changes.items():
            folder = f"{table}-{version + 1}-{uuid.uuid4().hex[:8]}"
            path = f"{self.path}/data/update={folder}"
            rows = rows.select(*self.schemas[table].fieldNames())
            (rows if table in arranged else by_day(rows)).write.partitionBy("day").parquet(path)
            written = read_stream_output(self.spark, path, self.schemas[table]).select("day").distinct().collect()
            for day in days:
                folders.pop((table, day), None)
            for r in written:
                folders.setdefault((table, r.day), []).append(folder)
        self.write_manifest(version + 1, folders)
        return version + 1

    def write_manifest(self, version: int, folders: dict[tuple[str, dt.date], list[str]]) -> None:
        rows = [(version, table, day, folder) for (table, day), many in folders.items() for folder in many]
        self.spark.createDataFrame(rows or [(version, None, None, None)], MANIFEST).coalesce(1).write.mode("append").parquet(
            f"{self.path}/manifest")
