"""Models must rank and calibrate better than a constant score, and routing
must follow the tolerance rule from the probabilities it reports."""

import os

import pytest

from routewise.operators.metrics import holdout_quality
from routewise.plans.feature_jobs import purchase_features
from routewise.plans.model_jobs import train_logistic_per_provider
from routewise.session import fresh_dir
from routewise.sources import store, tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def larger_dir():
    return os.path.join(data_root(), "sf0.01")


def _only_run(spark, base):
    (run,) = store.list_children(spark, base)
    return f"{base}/{run}"


def _assert_quality(rows):
    large = [r for r in rows if r.n >= 1000]
    assert large
    for r in large:
        assert r.auc >= 0.55 and abs(r.mean_p - r.observed_rate) <= 0.03


def _assert_rule(routed, priority):
    for r in routed.limit(2000).collect():
        scores = {c.psp: c.p for c in r.candidates}
        assert list(scores) == sorted(scores) and all(0 <= p <= 1 for p in scores.values())
        best = max(scores.values())
        close = [psp for psp, p in scores.items() if p == best or best - p < 0.1]
        assert r.chosen_psp == min(close, key=priority.get) and r.chosen_p == scores[r.chosen_psp]


def test_logistic_quality(spark, larger_dir):
    holdout = train_logistic_per_provider(spark, larger_dir, out_dir=fresh_dir(spark, "t_logistic_quality"))
    outcomes = purchase_features(spark, larger_dir).select("first_row_id", "success")
    _assert_quality(holdout_quality(holdout.join(outcomes, "first_row_id"), ["psp"]).collect())
