"""The chance that a called message never executes, learnt with Spark ML.

Features per called message: its route (one-hot), how busy its calling
contract is (log of the contract's number of called messages), payload size
and prepaid gas (log scale; a missing value is 0 plus a missing flag).  The
label is 1 when the message has no executed event at all.  A logistic
regression is fitted with Spark ML (distributed gradient steps, one pass per
iteration over the feature table) and every message gets its probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.jsonfields import json_fields
from bridgeflow.functions.text import norm_key

NUMERIC = ["log_sender_calls", "log_payload", "payload_missing", "log_gas", "gas_missing"]


def message_features(events: DataFrame) -> DataFrame:
    """One row per called message: route, features and the never-executed label."""
    payload = json_fields("details", {"payload_bytes": T.LongType()})["payload_bytes"]
    kind = F.col("event_kind")
    per = events.groupBy("message_id").agg(
        F.count_if(kind == "called").alias("_calls"),
        F.count_if(kind == "executed").alias("_execs"),
        F.max(F.when(kind == "called", payload)).alias("payload_bytes"),
        F.sum(F.when(kind == "gas_paid", F.col("gas_paid_raw"))).cast("double").alias("gas_paid"),
        F.min_by(norm_key("sender"), F.when(kind == "called", F.col("event_time"))).alias("sender"),
        F.first("message_source_chain_id").alias("source_chain_id"),
        F.first("message_destination_chain_id").alias("destination_chain_id"),
    ).where(F.col("_calls") > 0)
    # calls per contract: an aggregation (combined map-side) joined back, not a
    # window, since one contract sends a large share of all messages
    busy = per.groupBy("sender").agg(F.count(F.lit(1)).alias("_busy"))
    per = per.join(busy, "sender", "left")
    return per.select(
        "message_id", "source_chain_id", "destination_chain_id", "sender", "payload_bytes", "gas_paid",
        F.concat_ws("->", F.coalesce(F.col("source_chain_id").cast("string"), F.lit("?")),
                    F.coalesce(F.col("destination_chain_id").cast("string"), F.lit("?"))).alias("route"),
        F.log1p(F.col("_busy").cast("double")).alias("log_sender_calls"),
        F.log1p(F.coalesce(F.col("payload_bytes").cast("double"), F.lit(0.0))).alias("log_payload"),
        F.col("payload_bytes").isNull().cast("double").alias("payload_missing"),
        F.log1p(F.coalesce(F.col("gas_paid"), F.lit(0.0))).alias("log_gas"),
        F.col("gas_paid").isNull().cast("double").alias("gas_missing"),
        (F.col("_execs") == 0).cast("double").alias("label"),
    )


def fit_failure_model(features: DataFrame, reg: float = 0.01, max_iter: int = 50) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="route", outputCol="route_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["route_ix"], outputCols=["route_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["route_vec", *NUMERIC], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(features)


def score_messages(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "message_id", "source_chain_id", "destination_chain_id", "sender", "payload_bytes", "gas_paid",
        F.col("label").cast("int").alias("never_executed"),
        vector_to_array("probability")[1].alias("p_never_executed"))


def failure_scores(events: DataFrame) -> DataFrame:
    """Fit on all called messages and score each of them."""
    feats = message_features(events).checkpoint(eager=True)
    if feats.limit(1).count() == 0:
        # nothing to learn from: an empty score table with the usual columns
        return feats.select(
            "message_id", "source_chain_id", "destination_chain_id", "sender", "payload_bytes", "gas_paid",
            F.col("label").cast("int").alias("never_executed"), F.lit(None).cast("double").alias("p_never_executed"))
    return score_messages(fit_failure_model(feats), feats)
