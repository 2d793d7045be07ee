"""Classification jobs: SQL checks, exact sizes, and the logistic objective by NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_checks import assert_same_rows, duck
from forumlens.operators import models as md
from forumlens.operators import ranking as rk
from forumlens.plans import classification as cl
from forumlens.plans import tokens

CASES = [
    (cl.top_vocabulary, cl.TOP_VOCABULARY_SQL),
    (cl.tfidf, cl.TFIDF_SQL),
    (cl.class_weights, cl.CLASS_WEIGHTS_SQL),
    (cl.fit_naive_bayes, cl.FIT_NAIVE_BAYES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), duck(medium), sql)


def test_sample_split_and_folds_sizes(spark, medium):
    rows = tokens.remove_stopwords(spark, medium).count()
    n = rk.sample_size(rows, 1_500_000)
    sample = cl.sample_exact(spark, medium)
    assert sample.count() == n == sample.select("comment_id").distinct().count()
    again = {r.comment_id for r in cl.sample_exact(spark, medium).collect()}
    assert again == {r.comment_id for r in sample.collect()}
    split = cl.train_test_split(spark, medium)
    assert split.where("category = 'Test'").count() == math.ceil(0.25 * n)
    folds = cl.stratified_folds(spark, medium)
    sizes = {}
    for r in folds.groupBy("sub", "fold").count().collect():
        sizes.setdefault(r["sub"], []).append(r["count"])
    for per_sub in sizes.values():
        assert len(per_sub) == 5 and max(per_sub) - min(per_sub) <= 1
    assert folds.count() == split.where("category = 'Train'").count()


def test_smallest_by_hash_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(rk, "ROWS_PER_BUCKET", 100)
    df = spark.range(0, 5000).withColumnRenamed("id", "comment_id")
    got = {r.comment_id for r in rk.smallest_by_hash(df, 1234, "s").collect()}
    hashed = sorted(
        (r.h, r.comment_id) for r in df.select("comment_id", F.xxhash64(F.lit("s"), "comment_id").alias("h")).collect()
    )
    assert got == {k for _, k in hashed[:1234]}


def _newton(x, y, s, c):
    """Minimise 1/2 |w|^2 + C sum s log(1 + exp(-y (w.x + b))), intercept unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(100):
        m = y * (xa @ theta)
        p = 1.0 / (1.0 + np.exp(m))
        grad = reg @ theta - c * xa.T @ (s * y * p)
        hess = reg + c * (xa.T * (s * p * (1 - p))) @ xa
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_logistic_objective(spark):
    rng = np.random.default_rng(7)
    x = np.abs(rng.normal(size=(300, 4)))
    y = np.where(x[:, 0] - x[:, 1] + rng.normal(scale=0.5, size=300) > 0, 1.0, -1.0)
    n_pos, n_neg = (y > 0).sum(), (y < 0).sum()
    s = np.where(y > 0, 300 / (2 * n_pos), 300 / (2 * n_neg))
    df = spark.createDataFrame(
        [(Vectors.dense(r.tolist()), float(lab > 0), float(w)) for r, lab, w in zip(x, y, s)],
        T.StructType(
            [
                T.StructField("features", VectorUDT()),
                T.StructField("label", T.DoubleType()),
                T.StructField("weight", T.DoubleType()),
            ]
        ),
    )
    model = md.fit_logistic(df, 0.1)
    want = _newton(x, y, s, 0.1)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, want, atol=1e-4)


def test_final_model_beats_chance_on_held_out_rows(spark, medium):
    from forumlens.operators import evaluation as ev

    pred = cl.predict_communities(spark, medium)
    rows = tokens.remove_stopwords(spark, medium).count()
    assert pred.count() == rk.sample_size(rows, 1_500_000)
    assert pred.where("prediction NOT IN ('c/Harbor', 'c/HarborPolitics')").count() == 0
    scores = {r["category"]: r for r in ev.balanced_accuracy(pred).collect()}
    # Test rows took no part in the fit; text must tell the communities apart better than a coin.
    assert scores["Test"]["balanced_accuracy"] > 0.6


def test_stemmed_separability_laws(spark, small):
    out = cl.separability_on_stems(spark, small).collect()
    assert out and {r["category"] for r in out} <= {"Train", "Test"}
    for r in out:
        if r["recall_a"] is not None and r["recall_b"] is not None:
            assert math.isclose(r["balanced_accuracy"], (r["recall_a"] + r["recall_b"]) / 2)
        else:
            assert r["balanced_accuracy"] is None
        assert r["smoothed"] is None or 0.0 <= r["smoothed"] <= 1.0
    assert len({(r["month"], r["category"]) for r in out}) == len(out)


def test_scores_of_the_final_model(spark, small):
    scores = {r["category"]: r for r in cl.final_model_scores(spark, small).collect()}
    assert set(scores) == {"Train", "Test"}
    for row in scores.values():
        assert row["n_aa"] + row["n_ab"] + row["n_ba"] + row["n_bb"] == row["n"]
        assert row["accuracy"] == (row["n_aa"] + row["n_bb"]) / row["n"]
    assert scores["Train"]["balanced_accuracy"] > 0.5


def test_sample_balance_covers_population_and_sample(spark, small):
    rows = cl.training_sample_balance(spark, small).collect()
    for dimension in ("sub", "year"):
        own = [r for r in rows if r["dimension"] == dimension]
        assert abs(sum(r["pct_population"] for r in own) - 100) < 1e-6
        assert abs(sum(r["pct_sample"] for r in own) - 100) < 1e-6
        assert all(r["label_sample"] == f"{r['pct_sample']:.1f}%" or abs(r["pct_sample"] * 10 % 1 - 0.5) < 1e-6 for r in own)
