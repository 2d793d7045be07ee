"""Curation jobs: build, check and store the curated comment corpus.

Each job takes a Spark session and the folder holding the landed tables, and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over the landed
tables (as views named after them); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.operators import curate as cur
from forumlens.session import configure, new_work_dir, write_and_reload
from forumlens.sources import stage, tables
from forumlens.sources.store import TableStore

# The curated corpus in SQL, as a chain of named subqueries other statements extend.
CURATED_CTES = """
raw AS (SELECT DISTINCT * FROM raw_comments),
shared AS (
  SELECT url FROM raw
  WHERE url IS NOT NULL
  GROUP BY url
  HAVING bool_or(sub = 'harbor') AND bool_or(sub = 'HarborPolitics')
),
linked AS (SELECT * FROM raw WHERE url IN (SELECT url FROM shared)),
human AS (SELECT * FROM linked WHERE author IS NULL OR author <> 'AutoModerator'),
texts AS (SELECT * FROM human WHERE comment IS NOT NULL),
freq AS (SELECT comment, count(*) AS n FROM texts GROUP BY comment),
single AS (
  SELECT t.* FROM texts t JOIN freq f ON t.comment = f.comment
  WHERE f.n = 1 OR t.comment = '[removed]'
),
dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date FROM single
),
curated AS (
  SELECT comment_id,
         replace(replace(sub, 'harbor', 'c/Harbor'), 'HarborPolitics', 'c/HarborPolitics') AS sub,
         date, post_id, author, comment, score, url
  FROM dated
  WHERE date > DATE '2014-12-31' AND date < DATE '2020-10-01'
)
"""

CURATED_COMMENTS_SQL = f"WITH {CURATED_CTES} SELECT * FROM curated"

SHARED_URLS_SQL = f"WITH {CURATED_CTES} SELECT url FROM shared"

SHARED_LINK_FILTER_SQL = f"WITH {CURATED_CTES} SELECT * FROM linked"

EXCLUDE_AUTHORS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM raw_comments)
WHERE author IS NULL OR author <> 'AutoModerator'
"""

TEXT_FREQUENCY_SQL = """
WITH raw AS (SELECT DISTINCT * FROM raw_comments),
freq AS (SELECT comment, count(*) AS n FROM raw WHERE comment IS NOT NULL GROUP BY comment)
SELECT r.comment_id, r.comment, CAST(coalesce(f.n, 0) AS BIGINT) AS n_same_text
FROM raw r LEFT JOIN freq f ON r.comment = f.comment
"""

DROP_REPEATED_TEXTS_SQL = """
WITH raw AS (SELECT DISTINCT * FROM raw_comments),
texts AS (SELECT * FROM raw WHERE comment IS NOT NULL),
freq AS (SELECT comment, count(*) AS n FROM texts GROUP BY comment)
SELECT t.* FROM texts t JOIN freq f ON t.comment = f.comment
WHERE f.n = 1 OR t.comment = '[removed]'
"""

DATE_SCOPE_SQL = """
WITH raw AS (SELECT DISTINCT * FROM raw_comments),
dated AS (SELECT *, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date FROM raw)
SELECT * FROM dated WHERE date > DATE '2014-12-31' AND date < DATE '2020-10-01'
"""

RELABEL_COMMUNITIES_SQL = """
SELECT DISTINCT sub,
       replace(replace(sub, 'harbor', 'c/Harbor'), 'HarborPolitics', 'c/HarborPolitics') AS label
FROM posts
"""


def curated_corpus(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The curated corpus: the table published in ``folder``, or else curated from the raw export."""
    configure(spark)
    published = TableStore(spark, folder).read("curated_comments")
    if published is not None:
        return published
    return cur.curate(tables.raw_comments(spark, folder), study)


def curate_comments(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Build the curated corpus and store it, partitioned by community, as the stage
    table later jobs read; returns the stored rows."""
    curated = curated_corpus(spark, folder, study)
    path = new_work_dir(spark, "curated_comments")
    return write_and_reload(curated, path, partition_by=["sub"])


def shared_urls(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Links with comments in both communities."""
    configure(spark)
    return cur.shared_urls(tables.raw_comments(spark, folder), study)


def shared_link_filter(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Raw comments on links discussed in both communities, one row per comment."""
    configure(spark)
    raw = tables.raw_comments(spark, folder)
    # Stored, the links have a known size: few are broadcast, and with many the join can split
    # the comments on one megathread.
    urls = write_and_reload(cur.shared_urls(raw, study), new_work_dir(spark, "shared_urls"))
    return cur.distinct_rows(cur.shared_link_filter(raw, urls))


def exclude_authors(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Raw comments without the moderation bot's, one row per comment."""
    configure(spark)
    raw = tables.raw_comments(spark, folder)
    return cur.distinct_rows(cur.exclude_authors(raw, study.excluded_authors))


def text_frequency(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """How many comments carry exactly each comment's text."""
    configure(spark)
    raw = cur.distinct_rows(tables.raw_comments(spark, folder).select("comment_id", "comment"))
    return cur.text_frequency(raw).select("comment_id", "comment", "n_same_text")


def drop_repeated_texts(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Raw comments without any copy of a repeated text, the removal marker excepted."""
    configure(spark)
    raw = tables.raw_comments(spark, folder)
    out = cur.drop_repeated_texts(raw, "comment", study.removed_marker)
    return out.select(*raw.columns)


def date_scope(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Raw comments of the study window, with their UTC day."""
    configure(spark)
    raw = cur.epoch_scope(tables.raw_comments(spark, folder), study)
    return cur.date_scope(cur.with_day(cur.distinct_rows(raw)), study)


def relabel_communities(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Display name of every community that appears among posts."""
    configure(spark)
    subs = tables.posts(spark, folder).select("sub").distinct()
    return cur.relabel_communities(subs.withColumn("label", F.col("sub")), study, "label")


def write_curated_stage(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Store the curated corpus as parquet (by community) and as a CSV interchange file
    with its row id, then read the CSV back with the declared schema."""
    curated = curated_corpus(spark, folder, study)
    work = new_work_dir(spark, "curated_stage")
    stored = write_and_reload(curated, f"{work}/parquet", partition_by=["sub"])
    stage.write_csv(stored, f"{work}/csv")
    return stage.read_csv(spark, f"{work}/csv", stage.CURATED_SCHEMA)
