"""Fold scores against exact solutions on the same folds."""

import numpy as np
import pytest
from exact_models import balanced_accuracy, fit, margins

from forumlens.operators import models
from forumlens.operators.ranking import stratified_folds
from forumlens.plans import classification


@pytest.fixture(scope="module")
def folded(spark, small):
    rows = classification.sampled_features(spark, small).rows.where("category = 'Train'")
    return stratified_folds(rows, 5, 1).cache()


def test_logistic_folds_match_exact_solutions(folded):
    rows = folded.collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["sub"] == "c/HarborPolitics" for r in rows], float)
    fold = np.array([r["fold"] for r in rows])
    scores = models.cross_validate(folded, [("logistic", 1.0), ("logistic", 10.0)], 5)
    assert len(scores) == 10
    for _, c, held, score in scores:
        w = fit(x[fold != held], y[fold != held], c)
        assert score == pytest.approx(balanced_accuracy(margins(x[fold == held], w), y[fold == held]), abs=1e-9)


def test_compare_models_and_grid_share_their_folds(spark, small):
    scores = {(r["model"], r["fold_idx"]): r["balanced_accuracy"] for r in classification.compare_models(spark, small).collect()}
    assert scores.keys() == {(m, k) for m in ("svm", "naive_bayes", "logistic") for k in range(5)}
    grid = classification.grid_search(spark, small).collect()
    assert [r["c"] for r in grid] == [0.01, 0.1, 1.0, 10.0]
    best = max(grid, key=lambda r: (r["mean_balanced_accuracy"], -r["c"]))
    assert [r["c"] for r in grid if r["best"]] == [best["c"]]
    assert grid[2]["mean_balanced_accuracy"] == pytest.approx(np.mean([scores["logistic", k] for k in range(5)]))
