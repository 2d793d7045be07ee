"""Audience jobs: who commented where, and how far the two audiences overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import DEFAULT, Study
from forumlens.operators import overlap as ov
from forumlens.operators.activity import linear_trend
from forumlens.plans.curation import CURATED_CTES, curated_corpus
from forumlens.session import new_work_dir, write_and_reload

OVERLAP_CTES = (
    CURATED_CTES
    + """,
active AS (SELECT DISTINCT date, author, sub FROM curated WHERE author IS NOT NULL),
membership AS (
  SELECT date, author,
         CAST(max(CASE WHEN sub = 'c/Harbor' THEN 1 ELSE 0 END) AS INTEGER) AS in_a,
         CAST(max(CASE WHEN sub = 'c/HarborPolitics' THEN 1 ELSE 0 END) AS INTEGER) AS in_b
  FROM curated WHERE author IS NOT NULL GROUP BY date, author
),
overlap AS (
  SELECT date, CAST(sum(in_a) AS BIGINT) AS n_a, CAST(sum(in_b) AS BIGINT) AS n_b,
         CAST(sum(in_a * in_b) AS BIGINT) AS n_both
  FROM membership GROUP BY date
),
smoothed AS (
  SELECT date,
         CAST(round_even(avg(n_a) OVER w, 0) AS BIGINT) AS n_a_s,
         n_b,
         CAST(round_even(avg(n_both) OVER w, 0) AS BIGINT) AS n_both_s
  FROM overlap
  WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
),
rates AS (
  SELECT date,
         n_both_s / NULLIF(n_a_s + n_both_s, 0) * 100 AS pct_a,
         n_both_s / NULLIF(n_b + n_both_s, 0) * 100 AS pct_b
  FROM smoothed
)
"""
)

DAILY_ACTIVE_AUTHORS_SQL = f"WITH {OVERLAP_CTES} SELECT * FROM active"

AUTHOR_MEMBERSHIP_SQL = f"WITH {OVERLAP_CTES} SELECT *, in_a * in_b AS in_both FROM membership"

DAILY_OVERLAP_SQL = f"WITH {OVERLAP_CTES} SELECT * FROM overlap"

ROLLING_OVERLAP_SQL = f"WITH {OVERLAP_CTES} SELECT * FROM smoothed"

VENN_REGIONS_SQL = f"""
WITH {OVERLAP_CTES}
SELECT date, n_b AS region_b, n_a_s AS region_a, n_both_s AS region_both FROM smoothed
"""

CROSSOVER_RATE_SQL = f"WITH {OVERLAP_CTES} SELECT * FROM rates"

AUDIENCE_CROSSOVER_SQL = f"""
WITH {OVERLAP_CTES},
w7 AS (
  SELECT date,
         CASE WHEN count(pct_a) OVER w = 7 THEN avg(pct_a) OVER w END AS a7,
         CASE WHEN count(pct_b) OVER w = 7 THEN avg(pct_b) OVER w END AS b7
  FROM rates
  WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
long AS (
  SELECT date, 'c/Harbor' AS community, a7 AS value FROM w7
  UNION ALL SELECT date, 'c/HarborPolitics', b7 FROM w7
)
SELECT date, community, value, CAST(date - DATE '1970-01-01' AS INTEGER) AS day_number
FROM long WHERE value IS NOT NULL
"""

FRAME_SEQUENCE_SQL = f"""
WITH {CURATED_CTES},
days AS (SELECT DISTINCT date FROM curated WHERE author IS NOT NULL)
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS frame FROM days
"""

AUTHOR_CROSSOVER_TOTALS_SQL = f"""
WITH {CURATED_CTES},
per_author AS (
  SELECT CAST(year(date) AS INTEGER) AS year, author,
         max(CASE WHEN sub = 'c/Harbor' THEN 1 ELSE 0 END) AS in_a,
         max(CASE WHEN sub = 'c/HarborPolitics' THEN 1 ELSE 0 END) AS in_b
  FROM curated WHERE author IS NOT NULL GROUP BY 1, 2
),
totals AS (
  SELECT year,
         count(*) FILTER (WHERE in_a = 1 AND in_b = 0) AS n_a_only,
         count(*) FILTER (WHERE in_a = 0 AND in_b = 1) AS n_b_only,
         count(*) FILTER (WHERE in_a = 1 AND in_b = 1) AS n_both
  FROM per_author GROUP BY year
)
SELECT *, 100.0 * n_both / (n_a_only + n_b_only + n_both) AS pct_both FROM totals
"""

APPROX_DAILY_ACTIVE_AUTHORS_SQL = f"""
WITH {CURATED_CTES}
SELECT date, sub, count(DISTINCT author) AS n_authors_approx FROM curated GROUP BY date, sub
"""

CROSSOVER_TREND_LINES_SQL = f"""
WITH series AS ({AUDIENCE_CROSSOVER_SQL}),
fit AS (
  SELECT community, count(*) AS n, CASE WHEN count(*) >= 2 THEN regr_slope(value, day_number) END AS slope,
         CASE WHEN count(*) >= 2 THEN regr_intercept(value, day_number) END AS intercept
  FROM series GROUP BY community
)
SELECT f.community, f.n, f.slope, f.intercept,
       CASE WHEN f.n >= 3 THEN sqrt(sum(power(value - intercept - slope * day_number, 2)) / (f.n - 2)) END AS resid_se
FROM fit f JOIN series s ON f.community = s.community
GROUP BY f.community, f.n, f.slope, f.intercept
"""

OVERLAP_ANIMATION_SQL = f"""
WITH regions AS ({VENN_REGIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS frame,
       concat(year(date), '-', month(date), '-', day(date)) AS title, region_b, region_a, region_both
FROM regions
"""

AUTHOR_MIGRATION_SQL = f"""
WITH {CURATED_CTES},
states AS (
  SELECT author, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN count(DISTINCT sub) = 2 THEN 'both' WHEN min(sub) = 'c/Harbor' THEN 'a' ELSE 'b' END AS state
  FROM curated WHERE author IS NOT NULL GROUP BY 1, 2
),
moves AS (
  SELECT s.year, s.state AS from_state, coalesce(t.state, 'none') AS to_state, count(*) AS n_authors
  FROM states s LEFT JOIN states t ON s.author = t.author AND t.year = s.year + 1
  WHERE s.year < (SELECT max(year) FROM states) GROUP BY 1, 2, 3
)
SELECT *, 100.0 * n_authors / sum(n_authors) OVER (PARTITION BY year, from_state) AS pct FROM moves
"""


def _overlap(spark: SparkSession, folder: str, study: Study) -> DataFrame:
    curated = curated_corpus(spark, folder, study)
    return ov.daily_overlap(ov.author_membership(curated, study))


def daily_active_authors(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Distinct (date, author, community) triples of the curated corpus."""
    return ov.daily_active_authors(curated_corpus(spark, folder, study))


def author_membership(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Per author and day: active in A, in B, in both."""
    return ov.author_membership(curated_corpus(spark, folder, study), study)


def daily_overlap(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Daily active authors in each community and in both."""
    return _overlap(spark, folder, study)


def rolling_overlap(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Seven-day smoothed overlap counts (A and both smoothed, B carried)."""
    return ov.rolling_overlap(_overlap(spark, folder, study), ("n_a", "n_both"), study.rolling_days)


def venn_regions(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Region sizes of the daily overlap diagrams, ordered B, A, both."""
    return ov.venn_regions(rolling_overlap(spark, folder, study))


def crossover_rate(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Daily percentage of each community's authors active in the other."""
    return ov.crossover_rate(rolling_overlap(spark, folder, study))


def audience_crossover(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Smoothed crossover rates in long form, written as the crossover table."""
    rates = crossover_rate(spark, folder, study)
    out = ov.audience_crossover(rates, study)
    return write_and_reload(out, new_work_dir(spark, "audience_crossover"))


def frame_sequence(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Frame order of the overlap animation: observed days numbered from 0."""
    return ov.frame_sequence(curated_corpus(spark, folder, study))


def author_crossover_totals(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Per year, authors only in A, only in B, and in both."""
    return ov.author_crossover_totals(curated_corpus(spark, folder, study), study)


def approx_daily_active_authors(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Approximate distinct active authors per day and community."""
    return ov.approx_active_authors(curated_corpus(spark, folder, study))


def crossover_trend_lines(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Straight-line trend of each community's smoothed crossover percentage."""
    return linear_trend(audience_crossover(spark, folder, study), ("value",), ("community",)).drop("metric")


def overlap_animation(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Number, title and region sizes of every frame of the animated overlap diagram."""
    return ov.overlap_animation(venn_regions(spark, folder, study))


def author_migration(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Year-to-year moves of the audience: who stays, switches, bridges both or leaves."""
    return ov.author_migration(curated_corpus(spark, folder, study), study)
