"""The learned estimators beat trivial baselines on rows held out from training."""

import math

import pytest
from pyspark.sql import functions as F
from resale_analytics.operators.models import condition_text_classifier
from resale_analytics.plans import model_jobs

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_resale_price_model_beats_the_mean(spark, data_dir, sample):
    scored = model_jobs.resale_price_model(spark, f"{data_dir}/{sample}")
    train_mean = scored.filter(~F.col("held_out")).agg(F.avg("price_resale")).first()[0]
    assert scored.filter("predicted_resale is null").count() == 0  # articles without a resale price included
    held = scored.filter("held_out and price_resale is not null").select("price_resale", "predicted_resale").collect()
    assert len(held) > 20
    rmse = math.sqrt(sum((r.price_resale - r.predicted_resale) ** 2 for r in held) / len(held))
    baseline = math.sqrt(sum((r.price_resale - train_mean) ** 2 for r in held) / len(held))
    assert rmse < baseline


def test_condition_classifier_grades_every_listing(spark, data_dir):
    scored = model_jobs.condition_text_classifier(spark, f"{data_dir}/odd").cache()
    assert scored.filter("predicted_condition is null").count() == 0
    assert scored.count() == scored.select("run_id", "captured_at", "pos").distinct().count()
