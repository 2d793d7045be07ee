"""Streaming jobs: final results equal the batch results, also across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest

from table_checks import assert_same_rows, duck
from forumlens.plans import streams
from forumlens.sources import tables
from forumlens.streaming import jobs

CASES = [
    (streams.stream_raw_daily_counts, streams.STREAM_RAW_DAILY_COUNTS_SQL),
    (streams.stream_post_upsert, streams.STREAM_POST_UPSERT_SQL),
    (streams.stream_thread_ingest, streams.STREAM_THREAD_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), duck(medium), sql)


def _land(spark, df, landing, name, part):
    path = os.path.join(landing, f"{name}-{part}.parquet")
    df.coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
    # Move the single part file into place so the stream sees one complete file.
    src = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".tmp", src), path)


def test_daily_counts_survive_restart(spark, medium):
    raw = tables.raw_comments(spark, medium)
    first, second = raw.randomSplit([0.6, 0.4], seed=3)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    _land(spark, first, landing, "raw_comments", 1)
    jobs.raw_daily_counts(spark, landing, work)
    # Late data: the rest, plus copies of rows already counted.
    _land(spark, second, landing, "raw_comments", 2)
    _land(spark, first.limit(50), landing, "raw_comments", 3)
    result = jobs.raw_daily_counts(spark, landing, work)
    assert_same_rows(result, duck(medium), streams.STREAM_RAW_DAILY_COUNTS_SQL)


def test_tables_stored_as_folders_and_resumed(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/raw_comments.parquet")
    posts = spark.read.parquet(f"{small}/posts.parquet")
    pages = spark.read.parquet(f"{small}/post_pages.parquet")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    raw.repartition(3).write.parquet(f"{landing}/raw_comments.parquet")
    posts.repartition(3).write.parquet(f"{landing}/posts.parquet")
    pages.where("page_id % 2 = 0").repartition(2).write.parquet(f"{landing}/post_pages.parquet")
    assert_same_rows(streams.stream_raw_daily_counts(spark, landing), duck(small), streams.STREAM_RAW_DAILY_COUNTS_SQL)
    streams.stream_post_upsert(spark, landing, work_dir=work)
    pages.where("page_id % 2 = 1").repartition(2).write.mode("append").parquet(f"{landing}/post_pages.parquet")
    assert_same_rows(streams.stream_post_upsert(spark, landing, work_dir=work), duck(small), streams.STREAM_POST_UPSERT_SQL)


def test_thread_stream_resumes_and_passes_repeats_once(spark, small, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    threads = spark.read.parquet(f"{small}/threads.parquet")
    posts = tables.posts(spark, small)
    first = threads.where("crc32(post_id) % 2 = 0")
    first.write.parquet(f"{landing}/threads-1.parquet")
    before = jobs.thread_ingest(spark, landing, posts, work).count()
    # The other threads land with copies of those already read.
    threads.write.parquet(f"{landing}/threads-2.parquet")
    result = jobs.thread_ingest(spark, landing, posts, work)
    assert 0 < before < result.count()
    assert_same_rows(result, duck(small), streams.STREAM_THREAD_INGEST_SQL)
    assert jobs.thread_ingest(spark, landing, posts, work).count() == result.count()
