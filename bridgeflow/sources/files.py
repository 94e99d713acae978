"""Reading raw tables from files with a declared schema."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from bridgeflow.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored files do not carry a declared column, or carry it with another type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # timestamps stored without zone normalisation still name an instant in UTC
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps) and isinstance(stored, stamps):
        return True
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, ints) and isinstance(stored, ints):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(declared.elementType, stored.elementType)
    return False


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch when a declared column is missing or of another type."""
    by_name = {f.name.lower(): f for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name.lower() not in by_name]
    if missing:
        raise SchemaMismatch(f"{what}: missing declared columns {missing}")
    wrong = [
        f"{f.name} ({by_name[f.name.lower()].dataType.simpleString()} != {f.dataType.simpleString()})"
        for f in declared.fields
        if not _compatible(f.dataType, by_name[f.name.lower()].dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{what}: columns of another type {wrong}")


_CHECKED: dict[tuple, frozenset] = {}


def _stored_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType:
    return spark.read.format(fmt).load(path).schema


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` after checking the files carry every column.

    The stored schema comes from file metadata (a footer read, no data scan);
    the check is remembered per application and path.
    Reading with the declared schema keeps column types stable across files
    and lets the scan prune unused columns and push filters down.
    """
    key = (spark.sparkContext.applicationId, path, fmt, schema.json())
    stored_ntz = _CHECKED.get(key)
    if stored_ntz is None:
        stored = _stored_schema(spark, path, fmt)
        check_schema(stored, schema, path)
        stamps = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
        stored_ntz = frozenset(f.name for f in stored.fields
                               if f.name in stamps and isinstance(f.dataType, T.TimestampNTZType))
        _CHECKED[key] = stored_ntz
    if not stored_ntz:
        return spark.read.format(fmt).schema(schema).load(path)
    # zone-less timestamps are UTC wall clock: read as stored, then fix the type
    read_schema = T.StructType([
        T.StructField(f.name, T.TimestampNTZType()) if f.name in stored_ntz else f
        for f in schema.fields
    ])
    df = spark.read.format(fmt).schema(read_schema).load(path)
    return df.select([
        F.to_utc_timestamp(F.col(c).cast("timestamp"), spark.conf.get("spark.sql.session.timeZone")).alias(c)
        if c in stored_ntz else F.col(c)
        for c in df.columns
    ])


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` below ``data_dir`` (a ``.parquet`` file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), RAW_SCHEMAS[name])


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files under ``paths`` (name, size, modification time).

    Restartable jobs key their stored state on it, so state written for other
    input files is never resumed.  Only file metadata is read, and only one row
    comes back however many files there are.
    """
    files = spark.read.format("binaryFile").load(sorted(paths))
    total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{total[0]}|{total[1]}".encode()).hexdigest()[:16]


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end (its success marker is there)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException as error:
        if _is_missing(error):
            return False
        raise


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table this library wrote, with the schema it was written with.

    A write of no rows leaves a folder without data files, which reads as an
    empty table.  A path that does not exist is an error.
    """
    return spark.read.schema(schema).parquet(path)


def read_stream_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has written to ``path`` so far; nothing before its first output."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if _is_missing(error):
            return spark.createDataFrame([], schema)
        raise


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None unless it was written to the end."""
    return spark.read.parquet(path) if is_complete(spark, path) else None
