"""Drop lines that many documents repeat (menus, licence notes, footers).

Lines are exploded, normalised (outer blanks stripped, A-Z lower-cased) and
hashed; a hash found in enough documents loses all its lines except those of
the document with the largest id; the remaining lines are put together again
by position.  A hot line is only ever counted and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.common import BLANKS, ascii_lower, join_by_row, read_documents, with_row_key


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """One row per input row: ``row``, ``doc_id``, ``kept_text``, ``n_lines``, ``n_dropped``.

    A null or empty text is one empty line and is kept.  Repeated rows count
    as one document, since documents are told apart by ``doc_id``; rows with a
    null id do not count towards ``min_documents`` but lose repeated lines.
    An empty table gives an empty result.
    """
    rows = with_row_key(docs)
    lines = F.split("text", "\n", -1)
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    entries = (
        rows.select("doc_id", "text_key", F.posexplode(lines).alias("pos", "line"))
        .select("doc_id", "text_key", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_key", "pos", F.xxhash64("key").alias("h1"),
                F.xxhash64(F.lit(1), "key").alias("h2")))
    repeated = (
        entries.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("h1", "h2", "keeper"))
    dropped = (
        entries.join(repeated, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("dropped")))
    joined = join_by_row(rows.select("row", "doc_id", "text_key"), dropped).select(
        "row", "doc_id", "dropped", F.coalesce("row.text", F.lit("")).alias("text")).select(
        "*", lines.alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return joined.select(
        "row", "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(text).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of what is left."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
