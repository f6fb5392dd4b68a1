"""Learning jobs: resale price of sheet articles and listing condition from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J
from resale_analytics.functions.condition import GRADES, normalize_condition
from resale_analytics.functions.urls import SEARCH_SITE_BASE
from resale_analytics.operators import grading, models, search
from resale_analytics.plans.sheet_jobs import export_articles
from resale_analytics.session import checkpoint_frame
from resale_analytics.sources.tables import read_table


def resale_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Articles joined to their list prices, with the grade and the descriptive attributes."""
    arts = export_articles(spark, base).filter(F.col("article_id").isNotNull() & (F.col("article_id") != ""))
    prices = read_table(spark, base, "price_list").select(
        F.col("id").alias("article_id"), F.col("price_resale") / 100.0, F.col("price_origin") / 100.0)
    prices = prices.toDF("article_id", "price_resale", "price_origin")
    return (arts.select("article_id", "type", "state", "brand", "size", "season").join(prices, "article_id")
            .withColumn("condition", normalize_condition(F.col("state"))))


def resale_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted resale price of every priced article, with its held-out flag."""
    rows = checkpoint_frame(spark, resale_training_rows(spark, base))
    _, scored = models.resale_price_model(rows)
    return scored


def condition_text_rows(spark: SparkSession, base: str) -> DataFrame:
    fields = {"url": lambda item: F.when(J.is_string(J.get(item, "$.link")),
                                         F.concat(F.lit(SEARCH_SITE_BASE), J.get(item, "$.link", "string"))),
              "name": lambda item: J.string_or_null(J.get(item, "$.name")),
              "description": lambda item: J.string_or_null(J.get(item, "$.description"))}
    rows = search.search_listings(read_table(spark, base, "search_pages"), fields, ["run_id", "captured_at"])
    grades = grading.page_grades(read_table(spark, base, "product_pages")).filter(
        F.col("condition").isin(*GRADES))
    return rows.join(grades, "url", "left")


def condition_text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted grade of every search listing from its name and description."""
    rows = checkpoint_frame(spark, condition_text_rows(spark, base))
    _, scored = models.condition_text_classifier(rows)
    return scored.select("run_id", "captured_at", "pos", "url", "condition", "predicted_condition", "held_out", "held_out_accuracy")
