"""Pieces the text operators share: reading, stored steps, row identity, word rules."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.session import stored as stored

#: Blank characters that separate words: space and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file (a few MB), read once on the driver.

    Tasks get the bytes with their code, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def with_row_key(docs: DataFrame) -> DataFrame:
    """Columns ``row`` (the input row as a struct), ``doc_id``, ``text``, ``text_key``.

    Keeping the input in one struct leaves its column names free.  Rows that
    agree in ``doc_id`` and ``text_key`` have equal texts, so a decision about
    one holds for the other and joining on both never mixes up repeated ids.
    """
    return docs.select(F.struct("*").alias("row"), F.col("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64("text").alias("text_key"))


def join_by_row(rows: DataFrame, other: DataFrame, how: str = "left") -> DataFrame:
    """Join ``other`` to rows with the same row key; null ids match each other."""
    other = other.withColumnsRenamed({"doc_id": "other_id", "text_key": "other_key"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_key") == F.col("other_key"))
    return rows.join(other, same, how).drop("other_id", "other_key")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def with_text(row: Column, columns: list[str], text: Column) -> list[Column]:
    """The input's columns out of ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return [new.get(c, row[c]).alias(c) for c in columns]
