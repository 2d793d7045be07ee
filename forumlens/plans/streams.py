"""Streaming jobs over a data folder: the landed tables are read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import DEFAULT, Study
from forumlens.plans.ingest import INGEST_CTES, UPSERT_POST_STORE_SQL
from forumlens.session import new_work_dir
from forumlens.sources import tables
from forumlens.streaming import jobs


STREAM_RAW_DAILY_COUNTS_SQL = """
WITH raw AS (SELECT DISTINCT ON (comment_id) * FROM raw_comments)
SELECT DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, sub,
       count(*) AS n_comments,
       count(*) FILTER (WHERE comment = '[removed]') AS n_removed,
       count(*) FILTER (WHERE comment = '[deleted]') AS n_deleted,
       count(*) FILTER (WHERE author = 'AutoModerator') AS n_bot
FROM raw GROUP BY 1, 2
"""

STREAM_POST_UPSERT_SQL = UPSERT_POST_STORE_SQL

STREAM_THREAD_INGEST_SQL = f"""
WITH {INGEST_CTES},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq DESC) AS r FROM posts)
  WHERE r = 1 AND sub IN ('harbor', 'HarborPolitics') AND created_utc > 1420070400 AND created_utc < 1601424000
)
SELECT f.comment_id, f.body AS comment, f.score, f.post_id, s.title AS post_title, f.author, s.sub,
       CAST(floor(f.created_utc) AS BIGINT) AS created_utc, s.url
FROM flat f JOIN latest s ON f.post_id = s.post_id
"""


# Each job resumes where it stopped when it is given the ``work_dir`` of the run before; without
# one it starts anew in a folder of its own.


def stream_raw_daily_counts(spark: SparkSession, folder: str, study: Study = DEFAULT, work_dir: str | None = None) -> DataFrame:
    """Per-day comment counts kept current as the raw comment export arrives."""
    return jobs.raw_daily_counts(spark, folder, work_dir or new_work_dir(spark, "stream_daily_counts"))


def stream_post_upsert(spark: SparkSession, folder: str, study: Study = DEFAULT, work_dir: str | None = None) -> DataFrame:
    """The post store kept current as API pages land."""
    return jobs.post_upsert(spark, folder, tables.posts(spark, folder), work_dir or new_work_dir(spark, "stream_post_store"))


def stream_thread_ingest(spark: SparkSession, folder: str, study: Study = DEFAULT, work_dir: str | None = None) -> DataFrame:
    """The raw comment table appended to as comment threads land."""
    return jobs.thread_ingest(
        spark, folder, tables.posts(spark, folder), work_dir or new_work_dir(spark, "stream_threads"), study
    )
