"""Ingest jobs against their SQL statements, run in DuckDB over the landed tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_folder, duck
from forumlens.plans import ingest

CASES = [
    (ingest.ingest_post_pages, ingest.INGEST_POST_PAGES_SQL),
    (ingest.quarantine_bad_pages, ingest.QUARANTINE_BAD_PAGES_SQL),
    (ingest.latest_posts, ingest.LATEST_POSTS_SQL),
    (ingest.upsert_post_store, ingest.UPSERT_POST_STORE_SQL),
    (ingest.scan_posts_in_range, ingest.SCAN_POSTS_IN_RANGE_SQL),
    (ingest.flatten_threads, ingest.FLATTEN_THREADS_SQL),
    (ingest.ingest_comments, ingest.INGEST_COMMENTS_SQL),
    (ingest.post_fetch_status, ingest.POST_FETCH_STATUS_SQL),
    (ingest.audit_coverage, ingest.AUDIT_COVERAGE_SQL),
    (ingest.remaining_posts, ingest.REMAINING_POSTS_SQL),
    (ingest.ingest_cursor, ingest.INGEST_CURSOR_SQL),
    (ingest.audit_unique_key, ingest.AUDIT_UNIQUE_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("job,sql", CASES[:2] + CASES[5:7], ids=["pages", "quarantine", "flatten", "comments"])
def test_odd_tables(spark, job, sql):
    folder = data_folder("odd")
    assert_same_rows(job(spark, folder), duck(folder), sql)
