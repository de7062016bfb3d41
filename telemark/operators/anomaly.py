"""Learn to flag latency anomalies from request features.

The sender's anomaly flag is the label; it is never a feature. Features are
the log latency (with a missing-value indicator), token counts and the model
and provider, one-hot encoded. A logistic regression is fitted with Spark ML,
so training and scoring run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F


def features(events: DataFrame) -> DataFrame:
    lat = F.col("model_metadata.latency_ms")
    return events.select(
        "*",
        F.coalesce(F.log1p(F.greatest(lat, F.lit(0)).cast("double")), F.lit(0.0)).alias("f_log_latency"),
        lat.isNull().cast("double").alias("f_latency_missing"),
        F.coalesce(F.col("model_metadata.prompt_tokens"), F.lit(0)).cast("double").alias("f_prompt"),
        F.coalesce(F.col("model_metadata.completion_tokens"), F.lit(0)).cast("double").alias("f_completion"),
        F.coalesce(F.col("model_metadata.model_name"), F.lit("(none)")).alias("f_model"),
        F.coalesce(F.col("model_metadata.provider"), F.lit("(none)")).alias("f_provider"),
        F.col("model_metadata.is_anomaly_simulated").cast("double").alias("label"))


def fit(train: DataFrame) -> PipelineModel | None:
    """The fitted model, or None if no event is labelled."""
    labelled = features(train).where(F.col("label").isNotNull())
    if labelled.isEmpty():
        return None
    stages = [
        StringIndexer(inputCols=["f_model", "f_provider"], outputCols=["i_model", "i_provider"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["i_model", "i_provider"], outputCols=["o_model", "o_provider"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["f_log_latency", "f_latency_missing", "f_prompt", "f_completion",
                                   "o_model", "o_provider"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(labelled)


def score(model: PipelineModel | None, events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Events with score and predicted; without a model nothing counts as an anomaly, so every score is 0."""
    if model is None:
        return events.withColumns({"score": F.lit(0.0), "predicted": F.lit(False)})
    scored = model.transform(features(events))
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("score", p).withColumn("predicted", F.col("score") >= threshold)
