"""Jobs on what the communities read and talk about, and how sure their trends are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.operators import features as fx
from forumlens.operators import ingest as ing
from forumlens.operators import links, topics
from forumlens.operators.bands import trend_bands as add_bands
from forumlens.plans.activity import activity_trends
from forumlens.plans.crossover import audience_crossover
from forumlens.plans.ingest import INGEST_CTES, post_store
from forumlens.plans.tokens import remove_stopwords
from forumlens.session import new_work_dir, write_and_reload

#: Topics of the corpus, and the largest share of comments that may hold one of their words.
N_TOPICS, MAX_SHARE = 12, 0.03

NEWS_SOURCES_SQL = rf"""
WITH {INGEST_CTES},
linked AS (
  SELECT sub, url,
         regexp_replace(translate(regexp_extract(url, '://([^/?#:]*)', 1),
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\.', '') AS source
  FROM store
  WHERE sub IN ('harbor', 'HarborPolitics') AND created_utc > 1420070400 AND created_utc < 1601424000
    AND NOT coalesce(permalink <> '' AND contains(url, permalink), false)
),
counted AS (SELECT *, sub = 'harbor' AS a FROM linked WHERE source <> ''),
both_subs AS (SELECT source, count(*) AS n FROM (SELECT source, url FROM counted GROUP BY source, url HAVING count(DISTINCT sub) = 2) GROUP BY source)
SELECT source, count(*) FILTER (WHERE a) AS n_a, count(*) FILTER (WHERE NOT a) AS n_b,
       100.0 * count(*) FILTER (WHERE a) / nullif((SELECT count(*) FROM counted WHERE a), 0) AS pct_a,
       100.0 * count(*) FILTER (WHERE NOT a) / nullif((SELECT count(*) FROM counted WHERE NOT a), 0) AS pct_b,
       coalesce(any_value(n), 0) AS n_shared
FROM counted LEFT JOIN both_subs USING (source) GROUP BY source
"""


def news_sources(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Do both communities read the same news? Each source's share of the links posted in either."""
    posts = ing.scan_posts_in_range(post_store(spark, folder, study), study)
    return links.news_sources(links.link_posts(posts), study)


def trend_bands(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """How sure are the trends of score, removal rate and audience crossover? Lines with 95 % bands."""
    trends = activity_trends(spark, folder, study)
    series = [trends.select(F.lit(m).alias("metric"), F.col("sub").alias("community"), "date", F.col(m).alias("value")) for m in ("av_score", "pct_removed")]
    shared = audience_crossover(spark, folder, study)
    series.append(shared.select(F.lit("crossover").alias("metric"), "community", "date", "value"))
    return add_bands(reduce(DataFrame.unionByName, series))


def community_topics(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """What do the communities talk about? Topics of the whole corpus, with their leading words and
    each month's share of them in both communities (100 % together)."""
    tokens = write_and_reload(remove_stopwords(spark, folder, study), new_work_dir(spark, "token_rows"))
    common = MAX_SHARE * tokens.count()
    # Words that many comments hold say nothing about their subject.
    terms = fx.vocabulary_list(fx.top_vocabulary(tokens, study.vocabulary_size, study.min_term_length))
    vocabulary = [term for term, n in terms if n <= max(1, common)]
    rows, model = topics.fit_topics(tokens, vocabulary, N_TOPICS, study.seed)
    return topics.monthly_topics(rows).join(topics.topic_words(model, vocabulary), "topic").select("month", "sub", "topic", "words", "pct", "n_comments")
