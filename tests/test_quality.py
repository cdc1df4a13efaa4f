"""Held-out quality of the learned queries on the sf0.1 tables."""

import os

import pytest

from rowtide.plans import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    path = os.path.join(data_root(), "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("sf0.1 tables not present")
    return path


def auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_failure_model_ranks_failures_first(spark, sf01):
    scored = jobs.predict_job_failure(spark, sf01).collect()
    assert all(0.0 <= r.p_failed <= 1.0 for r in scored)
    assert sum(r.label for r in scored) >= 50
    assert auc([(r.p_failed, r.label) for r in scored]) >= 0.6
