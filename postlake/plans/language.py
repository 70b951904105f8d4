"""Language tags from post text with Spark ML.

Features are hashed word tokens plus character trigrams of each word
(with word-boundary marks), which separate both scripts and the spelling
habits of languages that share a script.  A multinomial naive Bayes model
is fitted in one distributed aggregation pass, so training grows with the
data without iterative passes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import TOKEN_SPLIT_REGEX
from postlake.plans.curated import curated_posts

# Language tags the model learns.
LANGUAGE_TAGS = ("en", "es", "pt", "fr", "hi", "ja")
NUM_FEATURES = 1 << 18


def text_features(text: Column) -> Column:
    """Word tokens and boundary-marked character trigrams of a text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SPLIT_REGEX), lambda w: w != F.lit(""))
    marked = F.transform(words, lambda w: F.concat(F.lit("<"), w, F.lit(">")))
    grams = F.flatten(F.transform(marked, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))), lambda i: F.substring(w, i, 3))))
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), grams)


def fit_language_model(labelled: DataFrame) -> PipelineModel:
    """Fit on rows with ``text`` and ``lang``."""
    data = labelled.select(text_features(F.col("text")).alias("tokens"), "lang")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="label"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])
    model = pipeline.fit(data)
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted",
                                                              labels=labels)])


def predict_language(model: PipelineModel, df: DataFrame) -> DataFrame:
    data = df.withColumn("tokens", text_features(F.col("text")))
    return model.transform(data).drop("tokens", "features", "rawPrediction", "probability", "prediction")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_posts(spark, data_dir).select("id", "text", "lang").where(F.col("lang").isin(*LANGUAGE_TAGS))


def language_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on tagged posts and predict held-out ones (id mod 10 = 0)."""
    labelled = _labelled(spark, data_dir)
    held = F.pmod(F.col("id"), F.lit(10)) == 0
    model = fit_language_model(labelled.where(~held))
    scored = predict_language(model, labelled.where(held))
    return scored.select("id", "lang", "predicted")


def tag_untagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag curated posts whose lang is null or und with a model trained on tagged posts."""
    model = fit_language_model(_labelled(spark, data_dir))
    untagged = curated_posts(spark, data_dir).select("id", "text", "lang").where(
        F.col("lang").isNull() | (F.col("lang") == "und"))
    return predict_language(model, untagged).select("id", "lang", "predicted")
