"""Concurrent jobs, saved model versions and the feature groups of the ablation."""

import pytest

from squall.operators.features import CATEGORICAL, NUMERIC
from squall.plans.models import MEASURED, predict_with_version
from squall.session import run_jobs


def test_every_feature_is_in_one_group():
    assert sorted(name for group in MEASURED.values() for name in group) == sorted(CATEGORICAL + NUMERIC)


def test_jobs_return_in_order(spark):
    assert run_jobs(spark, lambda n: spark.range(n).count(), range(12), 4) == list(range(12))


def test_unknown_version_is_an_error(spark):
    with pytest.raises(KeyError):
        predict_with_version(spark, "unused", "random_forest", "no-such-tag")
