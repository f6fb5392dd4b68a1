"""Learned estimators on Spark ML: resale price of an article, condition grade of a listing.

Both fit distributed pipelines, hold out a stable fifth of the rows (chosen by a hash of the
row's id, so reruns agree) and score every row, returning the held-out flag with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (FeatureHasher, HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_FEATURES = ["type", "condition", "brand", "size", "season"]
# Features that the values of these columns are hashed to.
TRAITS = 1 << 10
# Category value standing for a missing or empty attribute.
MISSING = "(none)"
# One row in this many is held out for evaluation.
HOLDOUT_EVERY = 5


def holdout_flag(key: Column) -> Column:
    return (F.pmod(F.xxhash64(key), F.lit(HOLDOUT_EVERY)) == 0)


def resale_price_pipeline() -> Pipeline:
    # Hashing needs no list of all brands and sizes, which would have to fit the driver.
    hasher = FeatureHasher(inputCols=PRICE_FEATURES, outputCol="traits", numFeatures=TRAITS)
    assembler = VectorAssembler(inputCols=["traits", "price_origin"], outputCol="features", handleInvalid="keep")
    model = GBTRegressor(featuresCol="features", labelCol="price_resale", predictionCol="predicted_resale",
                         maxIter=40, maxDepth=4, seed=7)
    return Pipeline(stages=[hasher, assembler, model])


def resale_price_model(rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on rows with both prices, outside the held-out fifth; score every row with an original price."""
    filled = [F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(MISSING)).otherwise(F.col(c)).alias(c)
              for c in PRICE_FEATURES]
    data = (rows.filter(F.col("price_origin").isNotNull())
            .select("article_id", "price_origin", "price_resale", *filled)
            .withColumn("held_out", holdout_flag(F.col("article_id"))))
    model = resale_price_pipeline().fit(data.filter(~F.col("held_out") & F.col("price_resale").isNotNull()))
    scored = model.transform(data)
    return model, scored.select("article_id", *PRICE_FEATURES, "price_origin", "price_resale",
                                "predicted_resale", "held_out")


# Regularisation strengths tried on a validation split of the training rows.
REG_PARAMS = [0.01, 0.1, 1.0, 10.0]


def condition_text_pipeline(reg_param: float, num_features: int = 1 << 16) -> Pipeline:
    label = StringIndexer(inputCol="condition", outputCol="label", handleInvalid="skip")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, family="multinomial", regParam=reg_param)
    return Pipeline(stages=[label, tokens, tf, idf, lr])


def predicted_grades(model: PipelineModel, rows: DataFrame) -> DataFrame:
    to_grade = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=model.stages[0].labels)
    return PipelineModel(stages=[*model.stages[1:], to_grade]).transform(rows)


def accuracy(scored: DataFrame) -> float | None:
    """Share of graded rows whose prediction is right; None without such rows."""
    return scored.agg(F.avg((F.col("predicted_condition") == F.col("condition")).cast("double"))).first()[0]


def condition_text_classifier(listing_rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """``listing_rows``: url, name, description, condition (page grade or null).

    Fits on graded listings outside the held-out fifth; the regularisation is the one that does
    best on a fifth of those.  Both splits go by url, so a listing is on one side only.  Returns
    the model and every listing with its predicted grade and the model's accuracy on held-out rows.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    data = (listing_rows.withColumn("text", F.concat_ws(" ", "name", "description"))
            .withColumn("held_out", holdout_flag(url)))
    train = data.filter(F.col("condition").isNotNull() & ~F.col("held_out"))
    validation = holdout_flag(F.concat(url, F.lit("#validation")))
    models = [condition_text_pipeline(reg).fit(train.filter(~validation)) for reg in REG_PARAMS]
    best = max(models, key=lambda model: accuracy(predicted_grades(model, train.filter(validation))) or 0.0)
    scored = predicted_grades(best, data)
    return best, scored.withColumn("held_out_accuracy", F.lit(accuracy(scored.filter("held_out"))).cast("double"))
