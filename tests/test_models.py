"""Models meet their hold-out accuracy and cover every id."""

from __future__ import annotations

from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.plans import models
from estatelens.sources import current_table, open_tables


def test_price_model_accuracy_and_coverage(spark, sf_dir):
    t = open_tables(spark, sf_dir)
    run = models.price_model(t.listings, t.property_attributes, max_iter=100)
    assert run.metric is not None and run.metric <= 0.30
    preds = run.predictions
    assert preds.count() == t.listings.select("listing_id").distinct().count()
    assert preds.where(~(F.col("predicted_price") > 0) | F.col("predicted_price").isNull()).count() == 0


def test_loan_model_auc_and_range(spark, sf_dir):
    t = open_tables(spark, sf_dir)
    run = models.loan_taken_model(t.buyers, t.home_sales, t.listings)
    assert run.metric is not None and run.metric >= 0.55
    preds = run.predictions
    assert preds.count() == t.buyers.count()
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_days_on_market_job_writes_metric(spark, sf_dir):
    preds = jobs.days_on_market_model(spark, sf_dir)
    assert preds.where(F.col("predicted_days_on_market") < 0).count() == 0
    metric = current_table(spark, "days_on_market_model_metrics").first()
    assert metric.value is not None and metric.value >= 0
