"""Class-balanced logistic regression solved exactly with Newton steps, for small tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np


def vocabulary(token_lists, size=1500):
    """Most frequent terms of two or more characters, ties by term, with document frequencies."""
    counts, docs = Counter(), Counter()
    for tokens in token_lists:
        counts.update(t for t in tokens if len(t) >= 2)
        docs.update({t for t in tokens if len(t) >= 2})
    top = sorted(counts, key=lambda t: (-counts[t], t.encode()))[:size]
    return [(t, docs[t]) for t in top]


def weigh(token_lists, vocab, n_rows):
    """Unit-length TF-IDF rows."""
    place = {t: i for i, (t, _) in enumerate(vocab)}
    idf = np.array([math.log((1 + n_rows) / (1 + d)) + 1 for _, d in vocab])
    x = np.zeros((len(token_lists), len(vocab)))
    for row, tokens in zip(x, token_lists):
        for t in tokens:
            if t in place:
                row[place[t]] += 1
    x *= idf
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(norm == 0, 1, norm)


def fit(x, y, c):
    """Coefficients, the intercept last, of ``1/2 |w|^2 + c * sum(s_i * loss_i)``."""
    s = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.ones(x.shape[1])
    penalty[-1] = 0
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = penalty * w + c * x.T @ (s * (p - y))
        hessian = np.diag(penalty) + c * (x * (s * p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if abs(step).max() < 1e-11:
            break
    return w


def margins(x, w):
    return x @ w[:-1] + w[-1]


def balanced_accuracy(margin, y):
    right = (margin > 0) == (y == 1)
    return (right[y == 1].mean() + right[y == 0].mean()) / 2
