"""Activity jobs: daily volume, score and removals per community, smoothed and trended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import DEFAULT, Study
from forumlens.operators import activity as act
from forumlens.plans.curation import CURATED_CTES, curated_corpus
from forumlens.session import new_work_dir, write_and_reload
from forumlens.sources import tables

DAILY_CTES = (
    CURATED_CTES
    + """,
daily AS (
  SELECT date, sub, count(*) AS num_comments,
         CAST(count(*) FILTER (WHERE comment = '[removed]') AS BIGINT) AS num_removed,
         avg(score) AS av_score,
         100.0 * count(*) FILTER (WHERE comment = '[removed]') / count(*) AS pct_removed
  FROM curated GROUP BY date, sub
),
trends AS (
  SELECT date, sub,
         avg(num_comments) OVER w AS num_comments,
         avg(num_removed) OVER w AS num_removed,
         avg(av_score) OVER w AS av_score,
         avg(pct_removed) OVER w AS pct_removed,
         CAST(date - DATE '1970-01-01' AS INTEGER) AS day_number
  FROM daily
  WINDOW w AS (PARTITION BY sub ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
"""
)

DAILY_ACTIVITY_SQL = f"WITH {DAILY_CTES} SELECT * FROM daily"

ACTIVITY_TRENDS_SQL = f"WITH {DAILY_CTES} SELECT * FROM trends"

ACTIVITY_TREND_LINES_SQL = f"""
WITH {DAILY_CTES},
long AS (
  SELECT sub, 'num_comments' AS metric, CAST(day_number AS DOUBLE) AS x, num_comments AS y FROM trends
  UNION ALL SELECT sub, 'num_removed', day_number, num_removed FROM trends
  UNION ALL SELECT sub, 'av_score', day_number, av_score FROM trends
  UNION ALL SELECT sub, 'pct_removed', day_number, pct_removed FROM trends
),
fit AS (
  SELECT sub, metric, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
  FROM long WHERE y IS NOT NULL GROUP BY sub, metric
)
SELECT f.sub, f.metric, CAST(f.n AS BIGINT) AS n, f.slope, f.intercept,
       CASE WHEN f.n >= 3 THEN sqrt(sum(power(l.y - (f.intercept + f.slope * l.x), 2)) / (f.n - 2)) END AS resid_se
FROM fit f JOIN long l ON l.sub = f.sub AND l.metric = f.metric AND l.y IS NOT NULL
GROUP BY f.sub, f.metric, f.n, f.slope, f.intercept
"""

CATEGORY_SHARE_SQL = f"""
WITH {CURATED_CTES}
SELECT sub, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(count(*) OVER () AS BIGINT) AS n_categories
FROM curated GROUP BY sub
"""

PERIOD_ACTIVITY_SUMMARY_SQL = f"""
WITH {CURATED_CTES}
SELECT p.period, c.sub, count(*) AS n_comments,
       count(*) FILTER (WHERE c.comment = '[removed]') AS n_removed,
       avg(c.score) AS av_score, count(DISTINCT c.author) AS n_authors,
       count(DISTINCT c.post_id) AS n_posts
FROM curated c JOIN periods p ON c.date > p.after AND c.date < p.before
GROUP BY p.period, c.sub
"""

TOP_POSTS_BY_COMMENTS_SQL = f"""
WITH {CURATED_CTES},
per_post AS (
  SELECT sub, post_id, count(*) AS n_comments, count(DISTINCT author) AS n_authors
  FROM curated GROUP BY sub, post_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sub ORDER BY n_comments DESC, post_id) AS INTEGER) AS rank
  FROM per_post
)
SELECT sub, rank, post_id, n_comments, n_authors FROM ranked WHERE rank <= 10
"""

MONTHLY_ACTIVITY_SQL = f"""
WITH {CURATED_CTES}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, sub, count(*) AS num_comments,
       count(*) FILTER (WHERE comment = '[removed]') AS num_removed, avg(score) AS av_score,
       100.0 * count(*) FILTER (WHERE comment = '[removed]') / count(*) AS pct_removed
FROM curated GROUP BY 1, 2
"""

POST_ACTIVITY_SHARE_SQL = f"""
WITH {CURATED_CTES},
links AS (SELECT sub, url, count(*) AS n_comments FROM curated GROUP BY sub, url)
SELECT sub, CAST(row_number() OVER w AS INTEGER) AS rank, url, n_comments,
       100.0 * n_comments / sum(n_comments) OVER (PARTITION BY sub) AS pct,
       100.0 * sum(n_comments) OVER (w ROWS UNBOUNDED PRECEDING) / sum(n_comments) OVER (PARTITION BY sub) AS cum_pct
FROM links WINDOW w AS (PARTITION BY sub ORDER BY n_comments DESC, url)
"""

LINK_RECEPTION_SQL = f"""
WITH {CURATED_CTES},
sides AS (SELECT *, sub = 'c/Harbor' AS a, comment IS NOT DISTINCT FROM '[removed]' AS gone FROM curated),
bridges AS (
  SELECT url, count(*) AS n_authors_both FROM (
    SELECT url, author FROM curated WHERE author IS NOT NULL GROUP BY url, author HAVING count(DISTINCT sub) = 2
  ) GROUP BY url
),
links AS (
  SELECT url, count(*) FILTER (WHERE a) AS n_a, count(*) FILTER (WHERE NOT a) AS n_b,
         avg(score) FILTER (WHERE a) AS av_score_a, avg(score) FILTER (WHERE NOT a) AS av_score_b,
         100.0 * count(*) FILTER (WHERE a AND gone) / nullif(count(*) FILTER (WHERE a), 0) AS pct_removed_a,
         100.0 * count(*) FILTER (WHERE NOT a AND gone) / nullif(count(*) FILTER (WHERE NOT a), 0) AS pct_removed_b
  FROM sides GROUP BY url
)
SELECT l.*, coalesce(s.n_authors_both, 0) AS n_authors_both
FROM links l LEFT JOIN bridges s ON l.url = s.url WHERE n_a > 0 AND n_b > 0
"""


def daily_activity(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Unsmoothed daily volume, mean score and removal rate per community."""
    return act.daily_activity(curated_corpus(spark, folder, study), study)


def activity_trend_table(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The seven-day smoothed daily metrics (not written)."""
    return act.activity_trends(daily_activity(spark, folder, study), study)


def activity_trends(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The flagship trend table: seven-day smoothed volume, score and removal rate per
    community and day, written to the work folder and returned from there."""
    trends = activity_trend_table(spark, folder, study)
    return write_and_reload(trends, new_work_dir(spark, "activity_trends"))


def activity_trend_lines(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Straight-line trend of each smoothed metric per community."""
    return act.linear_trend(activity_trend_table(spark, folder, study))


def category_share(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Share of curated comments per community."""
    return act.category_share(curated_corpus(spark, folder, study), "sub")


def period_activity_summary(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The communities' activity inside each election period."""
    curated = curated_corpus(spark, folder, study)
    tagged = act.tag_periods(curated, tables.periods(spark, folder))
    return act.period_activity_summary(tagged, study)


def top_posts_by_comments(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The ten most discussed posts of each community."""
    return act.top_posts_by_comments(curated_corpus(spark, folder, study), 10)


def monthly_activity(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Monthly volume, mean score and removal rate per community, without daily noise."""
    return act.monthly_activity(curated_corpus(spark, folder, study), study)


def post_activity_share(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """How concentrated discussion is: running share of the comments over the links by rank."""
    ranged = act.links_in_rank_order(curated_corpus(spark, folder, study))
    return act.concentration(write_and_reload(ranged, new_work_dir(spark, "ranked_links")))


def link_reception(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """How both communities received the same link, side by side."""
    return act.link_reception(curated_corpus(spark, folder, study), study)
