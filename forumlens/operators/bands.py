"""Bands around trend lines: how far a line might lie elsewhere, had other days been observed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from forumlens.config import DEFAULT

#: Redraws of every series, and how many are worked out at once.
REDRAWS = 4000
_AT_ONCE = 500


def line_heights(day: np.ndarray, value: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Height at ``at`` of the least-squares line through each redraw; ``counts`` says how often
    each redraw (row) holds each point. Redraws of a single day have no line and are left out."""
    n = counts.sum(axis=1)
    mean_x, mean_y = counts @ day / n, counts @ value / n
    spread = counts @ day**2 / n - mean_x**2
    varied = (counts > 0) @ np.ones(len(day)) > 1
    slope = np.divide(counts @ (day * value) / n - mean_x * mean_y, spread, out=np.zeros(len(n)), where=varied)
    return (mean_y[:, None] + slope[:, None] * (at[None] - mean_x[:, None]))[varied]


def add_band(series: pd.DataFrame, seed: int = DEFAULT.seed) -> pd.DataFrame:
    """Add ``trend``, ``lower`` and ``upper`` to one series of ``date`` and ``value``.

    The band holds 95 % of the lines through equally likely redraws of the series' own points, with
    replacement. Days without a value draw nothing but get a line. With fewer than two points there
    is no line.
    """
    series = series.sort_values("date", ignore_index=True)
    at = pd.to_datetime(series["date"]).to_numpy().astype("datetime64[D]").astype(np.int64).astype(float)
    known = series["value"].notna().to_numpy()
    day, value = at[known], series["value"].to_numpy(float)[known]
    if len(day) < 2:
        return series.assign(trend=np.nan, lower=np.nan, upper=np.nan)
    # Days are counted from their middle, which keeps their squares small.
    middle = day.mean()
    day, at = day - middle, at - middle
    rng, even = np.random.default_rng(seed), np.full(len(day), 1 / len(day))
    heights = [line_heights(day, value, rng.multinomial(len(day), even, _AT_ONCE).astype(float), at) for _ in range(REDRAWS // _AT_ONCE)]
    lower, upper = np.percentile(np.concatenate(heights), [2.5, 97.5], axis=0)
    return series.assign(trend=line_heights(day, value, np.ones((1, len(day))), at)[0], lower=lower, upper=upper)


def trend_bands(series: DataFrame) -> DataFrame:
    """Trend line and its 95 % band for every (``metric``, ``community``) series.

    A series has one row for each day at most, so it fits into one task however large the corpus.
    """
    schema = "metric string, community string, date date, value double, trend double, lower double, upper double"

    def band(one: pd.DataFrame) -> pd.DataFrame:
        return add_band(one).astype({c: object for c in ("value", "trend", "lower", "upper")}).replace({np.nan: None})

    return series.select("metric", "community", "date", "value").groupBy("metric", "community").applyInPandas(band, schema)
