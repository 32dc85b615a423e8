"""Real fits of a few small trees on several seasons."""

import os

import pytest
from pyspark.sql import functions as F

from stintwise.jobs import models

SMALL = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.5}


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return models.strategy_fit(spark, os.path.join(data_dir, "sf0.1"), SMALL)


def test_fit_beats_the_training_mean(spark, fitted):
    row = models.regression_metrics(spark, "", fitted).first()
    mean = fitted.frame.where("split = 'train'").agg(F.avg("label")).first()[0]
    plain = fitted.frame.where("split = 'eval'").agg(F.avg(F.abs(F.col("label") - mean))).first()[0]
    assert row.mae < plain


def test_reloaded_model_predicts_the_same(spark, fitted):
    both = models.model_roundtrip(spark, "", fitted)
    assert both.where("pred_before is null or pred_before <> pred_after").isEmpty()
    assert both.count() == fitted.frame.count()


def test_errors_are_split_by_compound(spark, fitted):
    report = models.error_report(spark, "", fitted=fitted)
    assert report.count() >= 3
