"""Ingest jobs: landed API pages and comment trees become the post store and the raw
comment table, with fetch status, resume points and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import DEFAULT, Study
from forumlens.operators import ingest as ing
from forumlens.session import configure, new_work_dir, write_and_reload
from forumlens.sources import pages as pg
from forumlens.sources import tables
from forumlens.sources import threads as th

# Landed pages and comment trees, in SQL.
INGEST_CTES = """
pages AS (SELECT DISTINCT * FROM post_pages),
checked AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false)
                 THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false)
                 ELSE false END AS valid
  FROM pages
),
entries AS (
  SELECT e.id AS post_id, e.title, e.url, CAST(trunc(e.created_utc) AS BIGINT) AS created_utc,
         e.author, e.num_comments, e.score, e.permalink, e.community AS sub, page_id, fetched_at
  FROM (
    SELECT page_id, fetched_at,
           unnest(from_json(json_extract(CASE WHEN valid THEN body END, '$.data'),
             '[{"id":"VARCHAR","title":"VARCHAR","url":"VARCHAR","created_utc":"DOUBLE","author":"VARCHAR",
                "score":"BIGINT","permalink":"VARCHAR","community":"VARCHAR","num_comments":"BIGINT"}]')) AS e
    FROM checked WHERE valid
  )
),
store_candidates AS (
  SELECT post_id, title, url, created_utc, author, num_comments, score, permalink, sub,
         0 AS src, NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS page_id, fetch_seq AS seq
  FROM posts
  UNION ALL
  SELECT post_id, title, url, created_utc, author, num_comments, score, permalink, sub,
         1, fetched_at, page_id, NULL
  FROM entries
),
store AS (
  SELECT post_id, title, url, created_utc, author, num_comments, score, permalink, sub FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
                                 ORDER BY src DESC, fetched_at DESC NULLS LAST, page_id DESC NULLS LAST,
                                          seq DESC NULLS LAST) AS r
    FROM store_candidates
  ) WHERE r = 1
),
levels AS (
  WITH RECURSIVE lvl(post_id, comment_id, body, score, author, created_utc, replies, depth) AS (
    SELECT post_id, c.comment_id, c.body, c.score, c.author, c.created_utc, c.replies, 0
    FROM (SELECT post_id, unnest(comments) AS c FROM threads)
    UNION ALL
    SELECT post_id, r.comment_id, r.body, r.score, r.author, r.created_utc, CAST(r.replies AS VARCHAR), depth + 1
    FROM (
      SELECT post_id, depth,
             unnest(from_json(replies,
               '[{"comment_id":"BIGINT","body":"VARCHAR","score":"BIGINT","author":"VARCHAR",
                  "created_utc":"DOUBLE","replies":"JSON"}]')) AS r
      FROM lvl WHERE replies IS NOT NULL
    )
  )
  SELECT * FROM lvl
),
flat AS (
  SELECT post_id, comment_id, any_value(body) AS body, any_value(score) AS score,
         any_value(author) AS author, any_value(created_utc) AS created_utc, min(depth) AS depth
  FROM levels GROUP BY post_id, comment_id
)
"""

INGEST_POST_PAGES_SQL = f"WITH {INGEST_CTES} SELECT * FROM entries"

QUARANTINE_BAD_PAGES_SQL = f"""
WITH {INGEST_CTES}
SELECT page_id, sub, fetched_at, body,
       CASE WHEN trim(regexp_replace(body, '\\s+', '', 'g')) = '' THEN 'blank' ELSE 'malformed' END AS reason
FROM checked WHERE NOT valid
"""

LATEST_POSTS_SQL = """
SELECT post_id, title, url, created_utc, author, num_comments, score, permalink, sub, date, fetch_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq DESC) AS r FROM posts
) WHERE r = 1
"""

UPSERT_POST_STORE_SQL = f"WITH {INGEST_CTES} SELECT * FROM store"

SCAN_POSTS_IN_RANGE_SQL = """
SELECT * FROM posts
WHERE sub IN ('harbor', 'HarborPolitics') AND created_utc > 1420070400 AND created_utc < 1601424000
"""

FLATTEN_THREADS_SQL = f"WITH {INGEST_CTES} SELECT * FROM flat"

LANDED_CTES = f"""
{INGEST_CTES},
scoped AS (
  SELECT * FROM store
  WHERE sub IN ('harbor', 'HarborPolitics') AND created_utc > 1420070400 AND created_utc < 1601424000
),
landed_comments AS (
  SELECT f.comment_id, f.body AS comment, f.score, f.post_id, s.title AS post_title, f.author, s.sub,
         CAST(floor(f.created_utc) AS BIGINT) AS created_utc, s.url
  FROM flat f JOIN scoped s ON f.post_id = s.post_id
)
"""

INGEST_COMMENTS_SQL = f"WITH {LANDED_CTES} SELECT * FROM landed_comments"

POST_FETCH_STATUS_CTES = f"""
{INGEST_CTES},
ids AS (SELECT DISTINCT post_id FROM posts),
n_comments AS (SELECT post_id, count(DISTINCT comment_id) AS n FROM flat GROUP BY post_id),
landed AS (SELECT DISTINCT post_id FROM threads),
tried AS (SELECT post_id, count(*) AS n_attempts, bool_or(ok) AS any_ok FROM attempts GROUP BY post_id),
status AS (
  SELECT i.post_id,
         CASE WHEN coalesce(c.n, 0) > 0 THEN 'with_comments'
              WHEN l.post_id IS NOT NULL OR coalesce(t.any_ok, false) THEN 'empty'
              WHEN coalesce(t.n_attempts, 0) > 0 THEN 'failed'
              ELSE 'remaining' END AS status,
         CAST(coalesce(c.n, 0) AS BIGINT) AS n_comments,
         CAST(coalesce(t.n_attempts, 0) AS BIGINT) AS n_attempts
  FROM ids i LEFT JOIN n_comments c USING (post_id) LEFT JOIN landed l USING (post_id)
       LEFT JOIN tried t USING (post_id)
)
"""

POST_FETCH_STATUS_SQL = f"WITH {POST_FETCH_STATUS_CTES} SELECT * FROM status"

AUDIT_COVERAGE_SQL = f"""
WITH {POST_FETCH_STATUS_CTES}
SELECT count(DISTINCT post_id) AS n_posts,
       count(*) FILTER (WHERE status = 'with_comments') AS with_comments,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'remaining') AS remaining,
       count(*) = count(DISTINCT post_id) AS complete
FROM status
"""

REMAINING_POSTS_SQL = """
SELECT DISTINCT post_id FROM posts WHERE post_id NOT IN (SELECT post_id FROM attempts)
"""

INGEST_CURSOR_SQL = """
SELECT sub, max(created_utc) AS cursor, count(DISTINCT post_id) AS n_posts FROM posts GROUP BY sub
"""

AUDIT_UNIQUE_KEY_SQL = """
SELECT 'posts' AS table_name, 'post_id' AS key_column, count(*) AS n_rows,
       count(DISTINCT post_id) AS n_keys, count(*) = count(DISTINCT post_id) AS "unique"
FROM posts
UNION ALL
SELECT 'raw_comments', 'comment_id', count(*), count(DISTINCT comment_id),
       count(*) = count(DISTINCT comment_id)
FROM raw_comments
"""


class CoverageError(RuntimeError):
    """Some stored post is not accounted for by exactly one fetch status."""


def _parsed_pages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return pg.parse_pages(tables.post_pages(spark, folder))


def ingest_post_pages(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """One row per post entry of every valid landed page; invalid pages are quarantined."""
    parsed = write_and_reload(_parsed_pages(spark, folder), new_work_dir(spark, "parsed_pages"))
    write_and_reload(pg.quarantine(parsed), new_work_dir(spark, "quarantine"))
    return pg.page_entries(parsed)


def quarantine_bad_pages(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Landed pages that are not valid JSON pages, with a reason, written to quarantine."""
    return write_and_reload(pg.quarantine(_parsed_pages(spark, folder)), new_work_dir(spark, "quarantine"))


def latest_posts(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """One row per stored post: the values of its last fetch."""
    configure(spark)
    posts = tables.posts(spark, folder)
    return ing.latest_posts(posts).select(*posts.columns)


def post_store(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The post store merged with the landed pages, written as a table (not scoped)."""
    parsed = write_and_reload(_parsed_pages(spark, folder), new_work_dir(spark, "parsed_pages"))
    write_and_reload(pg.quarantine(parsed), new_work_dir(spark, "quarantine"))
    merged = ing.upsert_posts(tables.posts(spark, folder), pg.page_entries(parsed))
    return write_and_reload(merged, new_work_dir(spark, "post_store"))


def upsert_post_store(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Each stored or newly landed post with the values of its newest fetch."""
    return post_store(spark, folder, study)


def scan_posts_in_range(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Post fetches of the two studied communities created inside the study window."""
    configure(spark)
    return ing.scan_posts_in_range(tables.posts(spark, folder), study)


def flattened_comments(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    configure(spark)
    return th.flatten_threads(tables.threads(spark, folder), new_work_dir(spark, "thread_levels"), study.max_reply_depth)


def flatten_threads(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """One row per comment at every depth of the landed comment trees."""
    return flattened_comments(spark, folder, study)


def ingest_comments(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The whole ingest job: the raw comment table of the two communities, written."""
    store = ing.scan_posts_in_range(post_store(spark, folder, study), study)
    raw = ing.enrich_comments(flattened_comments(spark, folder, study), store)
    return write_and_reload(raw, new_work_dir(spark, "raw_comments"), partition_by=["sub"]).select(*ing.RAW_COLUMNS)


def post_fetch_status(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """What each stored post's thread fetch produced."""
    return ing.post_fetch_status(
        tables.posts(spark, folder),
        flattened_comments(spark, folder, study),
        tables.threads(spark, folder),
        tables.attempts(spark, folder),
    )


def audit_coverage(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Posts per fetch status; fails the run unless every post is accounted for."""
    audit = write_and_reload(ing.audit_coverage(post_fetch_status(spark, folder, study)), new_work_dir(spark, "coverage"))
    if not audit.first()["complete"]:
        raise CoverageError("fetch statuses do not account for every stored post")
    return audit


def remaining_posts(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Stored posts whose thread was never requested."""
    configure(spark)
    return ing.remaining_posts(tables.posts(spark, folder), tables.attempts(spark, folder))


def ingest_cursor(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Per community, the creation time of the newest stored post."""
    configure(spark)
    return ing.ingest_cursor(tables.posts(spark, folder))


def audit_unique_key(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Whether the post and comment keys are unique."""
    configure(spark)
    return ing.audit_unique_key(tables.posts(spark, folder), "posts", "post_id").unionByName(
        ing.audit_unique_key(tables.raw_comments(spark, folder), "raw_comments", "comment_id")
    )
