"""Learn which review comments moderators reject, and score the open ones.

A Spark ML pipeline: comments are trimmed and lower-cased, split into word
tokens, hashed into term counts (no vocabulary to collect on the driver),
weighted by IDF, joined with the star rating and a few shape signals (links,
money, shouting, length), and fed to a logistic regression. Training,
scoring and evaluation all run distributed; the hashing trick keeps the
model size fixed however large the review table grows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import clean_text
from marquee.sources.tables import Tables

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 16
SEED = 42


def _features(feedback: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce(clean_text("comment"), F.lit("")))
    return feedback.select(
        F.col("id").alias("feedback_id"), "status",
        text.alias("text"),
        F.coalesce(F.col("rating"), F.lit(0)).cast("double").alias("rating"),
        text.rlike(r"https?://|www\.|\.(com|net|ru|xyz)\b").cast("double").alias("has_link"),
        text.rlike(r"[$€£]|\b(usd|lkr|rs|cash|prize|win|free|money|offer|earn)\b").cast("double").alias("has_money"),
        F.log1p(F.length(text)).cast("double").alias("log_len"),
    )


def review_moderation_model(t: Tables) -> DataFrame:
    """feedback_id, in_holdout, reject_score for pending and held-out reviews."""
    f = _features(t.feedback)
    labelled = f.filter(F.col("status").isin("approved", "rejected")).withColumn(
        "label", (F.col("status") == "rejected").cast("double"))
    holdout = F.col("feedback_id") % HOLDOUT_MODULUS == 0
    train = labelled.filter(~holdout)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}$€£]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", "rating", "has_link", "has_money", "log_len"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.02,
                           elasticNetParam=0.0, standardization=True),
    ])
    model = pipeline.fit(train)
    to_score = f.withColumn("in_holdout", holdout & F.col("status").isin("approved", "rejected")).filter(
        (F.col("status") == "pending") | F.col("in_holdout"))
    scored = model.transform(to_score)
    return scored.select(
        "feedback_id", "in_holdout",
        vector_to_array("probability")[1].cast("double").alias("reject_score"),
    )


def holdout_auc(scored: DataFrame, feedback: DataFrame) -> float:
    """Area under the ROC curve of reject_score on the held-out labelled rows."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labels = feedback.select(F.col("id").alias("feedback_id"), (F.col("status") == "rejected").cast("double")
                             .alias("label"))
    h = scored.filter("in_holdout").join(labels, "feedback_id")
    ev = BinaryClassificationEvaluator(rawPredictionCol="reject_score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(h)
