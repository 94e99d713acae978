"""Cleans a document collection and packs it for language-model training.

Each stage works on what the stage before it kept.  All but the last return
documents with their usual columns, so stages can be left out or rearranged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bridgeflow.llm import grouped_packing, language_id, line_dedup, near_dedup, suffix_dedup
from bridgeflow.llm.common import read_documents, stored, tokenizer_file, with_text
from bridgeflow.operators.dimensions import checked_broadcast


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text has no identifiable language.

    Texts that are null or have no letter go.  So do unlabelled ones that the
    network is less sure of than of every labelled document that it may not learn
    from and gets right.  A labelled text has its language.  Without labels to
    learn from, there is no score to go by.
    """
    network = language_id.train_on(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # the documents to measure by are identified twice, which spares a stored copy of all texts
    measured = docs.where(language_id.held_out()).where("lang is not null").select("doc_id", "text", "lang")
    least = language_id.least_score(language_id.identify(measured, network))
    sure = F.col("row.lang").isNotNull() | (F.col("score") >= least)
    return language_id.identify(docs, network).where("lang_pred != 'und'").where(sure).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that at least three documents share, except in one of them."""
    found = line_dedup.drop_repeated_lines(docs)
    return found.select(with_text(F.col("row"), docs.columns, F.col("kept_text")))


def one_of_each_kind(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest id, rows without an id last.

    Every row counts on its own, so of a document that came twice one copy stays.
    """
    keyed = with_place(docs)
    found = stored(spark, near_dedup.near_duplicates(keyed.select(F.col("place").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("place"), "component_id"), "kinds")
    groups = found.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1")
    members = found.join(groups, "component_id").join(keyed.select("place", "doc_id", F.xxhash64("text").alias("text_key")), "place")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "place")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.place")
    others = stored(spark, found.join(groups, "component_id", "left_semi").join(first, "place", "left_anti").select("place"), "copies")
    return keyed.join(checked_broadcast(others, 2_000_000), "place", "left_anti").select(*docs.columns)


def with_place(docs: DataFrame) -> DataFrame:
    """Add ``place``, a number for each row: its file and its position there.  Documents that come from no file are stored."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs.sparkSession, docs, "documents")
    names = sorted(name.rsplit("/", 1)[-1] for name in docs.inputFiles())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "file_number long, file_name string")
    return docs.select("*", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("position")).join(
        F.broadcast(files), "file_name").withColumn("place", F.shiftleft("file_number", 40) + F.col("position")).drop(
        "file_name", "file_number", "position")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur again, with the characters that a cut would halve."""
    found = suffix_dedup.remove_repeated_passages(docs, whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept").cast("string"))
    return found.select(with_text(F.col("row"), docs.columns, text))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens."""
    return grouped_packing.pack_into_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_kind),
    ("passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each stored as Parquet before the next one reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
