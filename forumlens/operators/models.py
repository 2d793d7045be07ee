"""Community classifiers on TF-IDF features, and their cross-validation.

Each fit is a distributed MLlib job: every optimiser step is an aggregation over the
feature rows, and only coefficients reach the driver. The objectives are stated the way
the study states them, ``1/2 |w|^2 + C * sum(s_i * loss_i)`` with class-balanced row
weights ``s``; dividing by ``C * sum(s)`` gives MLlib's form, so ``regParam = 1 / (C *
sum(s))`` with standardisation off and the intercept unpenalised.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.features import class_weights, with_labels

MODELS = ("svm", "naive_bayes", "logistic")


def _weight_sum(train: DataFrame) -> float:
    return float(train.agg(F.sum("weight")).first()[0])


def _converged(model, max_iter: int):
    """The model, unless its fit was cut off at the step limit."""
    steps = model.summary().totalIterations if callable(model.summary) else model.summary.totalIterations
    if steps >= max_iter:
        raise RuntimeError(f"{type(model).__name__} did not converge in {max_iter} steps")
    return model


def fit_logistic(train: DataFrame, c: float, max_iter: int = 10_000, tol: float = 1e-9):
    """Class-balanced L2 logistic regression; ``train`` has features, label and weight."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / (c * _weight_sum(train)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return _converged(lr.fit(train), max_iter)


def fit_linear_svm(train: DataFrame, c: float = 1.0, max_iter: int = 10_000, tol: float = 1e-6):
    """Class-balanced linear SVM with hinge loss."""
    svm = LinearSVC(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / (c * _weight_sum(train)),
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return _converged(svm.fit(train), max_iter)


def fit_naive_bayes(train: DataFrame, smoothing: float = 1.0):
    """Multinomial naive Bayes with a uniform class prior.

    MLlib learns the prior from class sizes; thresholds proportional to that prior cancel
    it when predicting, which leaves the uniform prior.
    """
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing).fit(
        train
    )
    model.setThresholds([math.exp(p) for p in model.pi.toArray()])
    return model


def fit(kind: str, train: DataFrame, c: float = 1.0):
    """Fit one model kind for cross-validation; a fit that does not converge is an error."""
    if kind == "logistic":
        return fit_logistic(train, c)
    if kind == "svm":
        return fit_linear_svm(train, c)
    if kind == "naive_bayes":
        return fit_naive_bayes(train)
    raise ValueError(f"unknown model {kind}")


def balanced_accuracy_of(predictions: DataFrame) -> float:
    """Mean of the per-class recalls of ``prediction`` against ``label``."""
    per_class = predictions.groupBy("label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("r"))
    return float(per_class.agg(F.avg("r")).first()[0])


def cross_validate(
    folded: DataFrame,
    runs: list[tuple[str, float]],
    k: int,
    label: str = "sub",
    parallelism: int = 32,
) -> list[tuple[str, float, int, float]]:
    """Balanced accuracy of each ``(model, C)`` on each of ``k`` folds.

    ``folded`` has features, ``label`` and ``fold``. Each fit uses the other folds, with
    class weights recomputed on them. Fits are independent Spark jobs, all submitted at
    once (up to ``parallelism``): each optimiser step is a short job, and concurrent fits
    keep the cluster busy while one fit's step waits on scheduling.
    """
    def one(task):
        kind, c, fold = task
        rest = folded.where(F.col("fold") != fold)
        held = folded.where(F.col("fold") == fold)
        weights = class_weights(rest, label)
        # Not cached here: a fit keeps its own compact copy of its rows while it runs.
        model = fit(kind, with_labels(rest, weights, label), c)
        return kind, c, fold, balanced_accuracy_of(model.transform(with_labels(held, weights, label)))

    tasks = [(kind, c, fold) for kind, c in runs for fold in range(k)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(one, tasks))
