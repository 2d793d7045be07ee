"""News sources, trend bands and topics."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_folder, duck
from forumlens.operators import bands, links, topics
from forumlens.operators.text import remove_stopwords
from forumlens.plans import insights


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_news_sources_match_sql(spark, folder):
    folder = data_folder(folder)
    assert_same_rows(insights.news_sources(spark, folder), duck(folder), insights.NEWS_SOURCES_SQL)


def test_sources_of_odd_links(spark):
    urls = {"HTTP://WWW.www.News.org:80/x": "www.news.org", "a://b?c://d": "b", "no link": "", "http://": "", "x://É.fr": "É.fr"}
    table = spark.createDataFrame([(u,) for u in urls], "url string").select("url", links.source_of(F.col("url")).alias("s"))
    assert {r["url"]: r["s"] for r in table.collect()} == urls


def test_band_holds_the_true_line():
    # A made-up series with uneven noise: the band should miss the true line about one time in twenty.
    rng, n, missed = np.random.default_rng(1), 60, 0
    dates = pd.date_range("2016-01-01", periods=n, freq="D").date
    true = 3 + 0.05 * np.arange(n)
    for _ in range(120):
        found = bands.add_band(pd.DataFrame({"date": dates, "value": true + rng.normal(0, 1 + np.arange(n) / n)}))
        missed += not found["lower"].iloc[30] <= true[30] <= found["upper"].iloc[30]
    assert 1 <= missed <= 16


def test_bands_of_short_series(spark):
    rows = [("m", "one", 1, 2.0), ("m", "two", 1, 2.0), ("m", "two", 3, 4.0), ("m", "gap", 1, 1.0), ("m", "gap", 2, None), ("m", "gap", 3, 3.0)]
    series = spark.createDataFrame(rows, "metric string, community string, day int, value double").withColumn("date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")))
    found = {(r["community"], r["date"].day): r for r in bands.trend_bands(series).collect()}
    assert found["one", 2]["trend"] is None and found["one", 2]["lower"] is None
    assert found["two", 4]["trend"] == pytest.approx(4) and found["two", 4]["upper"] == pytest.approx(4)
    assert found["gap", 3]["value"] is None and found["gap", 3]["trend"] == pytest.approx(2)


def test_trend_bands_repeat(spark, small):
    first = insights.trend_bands(spark, small).collect()
    assert {r["metric"] for r in first} == {"av_score", "pct_removed", "crossover"}
    assert all(r["lower"] <= r["trend"] + 1e-6 and r["trend"] <= r["upper"] + 1e-6 for r in first if r["trend"] is not None)
    assert sorted(map(repr, first)) == sorted(map(repr, insights.trend_bands(spark, small).collect()))


def test_planted_topics_are_found_again(spark):
    # Made-up comments, each about one of three subjects.
    rng = np.random.default_rng(2)
    subjects = [[f"{name}{i}" for i in range(8)] for name in ("sail", "vote", "cook")]
    rows = [(i, "ab"[i % 2], f"2020-0{1 + i % 3}-05", [str(w) for w in rng.choice(subjects[i % 3], 12)]) for i in range(900)]
    rows.append((900, "a", "2020-01-05", ["unknown"]))
    tokens = spark.createDataFrame(rows, "comment_id long, sub string, date string, tokens array<string>").withColumn("date", F.to_date("date"))
    vocabulary = sorted(w for s in subjects for w in s)
    found, model = topics.fit_topics(tokens, vocabulary, 3, 7)
    words = [set(r["words"].split()) for r in topics.topic_words(model, vocabulary, 8).collect()]
    assert sorted(map(sorted, words)) == sorted(map(sorted, subjects))
    shares = topics.monthly_topics(found)
    assert all(abs(r["pct"] - 100) < 1e-6 for r in shares.groupBy("month", "sub").agg(F.sum("pct").alias("pct")).collect())
    assert shares.agg(F.sum("n_comments")).first()[0] == 3 * 900


def test_words_and_topics_of_a_comment_are_found_once(spark):
    rows = [(i, "2020-01-05", "a", ["the", "sail" if i % 2 else "vote"]) for i in range(40)]
    tokens = spark.createDataFrame([*rows, (40, "2020-01-05", "a", ["the"])], "comment_id long, date string, sub string, tokens array<string>")
    kept = remove_stopwords(tokens, ["the"])
    found, _ = topics.fit_topics(tokens, ["sail", "vote"], 2, 7)
    for table in (kept, topics.monthly_topics(found)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert not any("UDF" in line for line in plan.splitlines() if "Filter" in line)
    assert kept.columns == tokens.columns
    assert sorted(map(tuple, kept.collect())) == [(i, day, sub, words[1:]) for i, day, sub, words in rows]
