"""Curation and activity jobs against their SQL statements, run in DuckDB."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck
from forumlens.plans import activity, crossover, curation, tokens

CASES = [
    (curation.curate_comments, curation.CURATED_COMMENTS_SQL),
    (curation.shared_urls, curation.SHARED_URLS_SQL),
    (curation.shared_link_filter, curation.SHARED_LINK_FILTER_SQL),
    (curation.exclude_authors, curation.EXCLUDE_AUTHORS_SQL),
    (curation.text_frequency, curation.TEXT_FREQUENCY_SQL),
    (curation.drop_repeated_texts, curation.DROP_REPEATED_TEXTS_SQL),
    (curation.date_scope, curation.DATE_SCOPE_SQL),
    (curation.relabel_communities, curation.RELABEL_COMMUNITIES_SQL),
    (curation.write_curated_stage, curation.CURATED_COMMENTS_SQL),
    (activity.daily_activity, activity.DAILY_ACTIVITY_SQL),
    (activity.activity_trends, activity.ACTIVITY_TRENDS_SQL),
    (activity.activity_trend_lines, activity.ACTIVITY_TREND_LINES_SQL),
    (activity.category_share, activity.CATEGORY_SHARE_SQL),
    (activity.period_activity_summary, activity.PERIOD_ACTIVITY_SUMMARY_SQL),
    (activity.top_posts_by_comments, activity.TOP_POSTS_BY_COMMENTS_SQL),
    (crossover.daily_active_authors, crossover.DAILY_ACTIVE_AUTHORS_SQL),
    (crossover.author_membership, crossover.AUTHOR_MEMBERSHIP_SQL),
    (crossover.daily_overlap, crossover.DAILY_OVERLAP_SQL),
    (crossover.rolling_overlap, crossover.ROLLING_OVERLAP_SQL),
    (crossover.venn_regions, crossover.VENN_REGIONS_SQL),
    (crossover.crossover_rate, crossover.CROSSOVER_RATE_SQL),
    (crossover.audience_crossover, crossover.AUDIENCE_CROSSOVER_SQL),
    (crossover.frame_sequence, crossover.FRAME_SEQUENCE_SQL),
    (crossover.author_crossover_totals, crossover.AUTHOR_CROSSOVER_TOTALS_SQL),
    (activity.monthly_activity, activity.MONTHLY_ACTIVITY_SQL),
    (activity.post_activity_share, activity.POST_ACTIVITY_SHARE_SQL),
    (activity.link_reception, activity.LINK_RECEPTION_SQL),
    (crossover.crossover_trend_lines, crossover.CROSSOVER_TREND_LINES_SQL),
    (crossover.overlap_animation, crossover.OVERLAP_ANIMATION_SQL),
    (crossover.author_migration, crossover.AUTHOR_MIGRATION_SQL),
    (tokens.distinctive_words, tokens.DISTINCTIVE_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), duck(medium), sql)


def test_curated_on_odd_rows(spark):
    from table_checks import data_folder

    folder = data_folder("odd")
    assert_same_rows(curation.curate_comments(spark, folder), duck(folder), curation.CURATED_COMMENTS_SQL)


def test_approximate_authors_close(spark, medium):
    got = {(r.date, r.sub): r.n_authors_approx for r in crossover.approx_daily_active_authors(spark, medium).collect()}
    want = {
        (r[0], r[1]): r[2]
        for r in duck(medium).sql(crossover.APPROX_DAILY_ACTIVE_AUTHORS_SQL).fetchall()
    }
    assert got.keys() == want.keys()
    for k, exact in want.items():
        if exact <= 10:
            assert got[k] == exact
        else:
            assert abs(got[k] - exact) <= 0.1 * exact


def _repeated_texts_by_brute_force(rows, exempt="[removed]"):
    """Expected result in plain Python: one row per key; null texts go; a text on more
    than one comment goes entirely, except the exempt marker."""
    by_key = {}
    for key, text in rows:
        by_key.setdefault(key, text)
    comments_per_text = {}
    for key, text in by_key.items():
        if text is not None:
            comments_per_text.setdefault(text, set()).add(key)
    return sorted(
        (key, text)
        for key, text in by_key.items()
        if text is not None and (text == exempt or len(comments_per_text[text]) == 1)
    )


@pytest.mark.parametrize("colliding", [False, True], ids=["real-hashes", "forced-collisions"])
def test_drop_repeated_texts_by_brute_force(spark, monkeypatch, colliding):
    from pyspark.sql import functions as F

    from forumlens.operators import curate as cur

    if colliding:
        # Every text of the same length shares a fingerprint, so the exact recheck decides.
        monkeypatch.setattr(
            cur, "text_hashes", lambda t: {"_h1": F.length(t).cast("long"), "_h2": F.lit(0).cast("long")}
        )
    # Made-up comments: exact copies of one row, repeated texts, texts of equal length,
    # the removal marker repeated, nulls, and case and blank variants.
    rows = [
        (1, "hello"), (1, "hello"), (2, "world"), (3, "hello"), (4, "abcde"), (5, "[removed]"),
        (6, "[removed]"), (6, "[removed]"), (7, None), (8, "Hello"), (9, " hello"), (10, "x" * 5000),
        (11, "y" * 5000), (12, "y" * 5000), (13, ""), (14, ""), (15, "é"), (16, "e"), (17, "zz"),
    ]
    df = spark.createDataFrame(rows, "comment_id bigint, comment string")
    got = sorted(tuple(r) for r in cur.drop_repeated_texts(df).select("comment_id", "comment").collect())
    assert got == _repeated_texts_by_brute_force(rows)


@pytest.mark.parametrize("colliding", [False, True], ids=["real-hashes", "forced-collisions"])
def test_text_frequency_by_brute_force(spark, monkeypatch, colliding):
    from pyspark.sql import functions as F

    from forumlens.operators import curate as cur

    if colliding:
        # Every text of the same length shares a fingerprint, so the exact recount decides.
        monkeypatch.setattr(
            cur, "text_hashes", lambda t: {"_h1": F.length(t).cast("long"), "_h2": F.lit(0).cast("long")}
        )
    # Made-up comments, one row per comment: repeats, equal lengths, nulls, case variants.
    rows = [(1, "hello"), (2, "world"), (3, "hello"), (4, None), (5, None), (6, "Hello"), (7, ""), (8, ""), (9, "abc")]
    df = spark.createDataFrame(rows, "comment_id bigint, comment string")
    got = sorted(tuple(r) for r in cur.text_frequency(df).select("comment_id", "comment", "n_same_text").collect())
    texts = [t for _, t in rows if t is not None]
    want = sorted((k, t, 0 if t is None else texts.count(t)) for k, t in rows)
    assert got == want


def _frequencies_of_odd_comments(spark, folder):
    """Counts of made-up comments: copies of a row, null and empty texts, one text on most comments."""
    texts = ["hot", "hot", "hot", "Hot", None, "", "own {}"]
    rows = [(i, texts[i % 7] if texts[i % 7] is None else texts[i % 7].format(i)) for i in range(70)]
    spark.createDataFrame([*rows, *rows[:9]], "comment_id long, comment string").write.parquet(f"{folder}/raw_comments.parquet")
    found = curation.text_frequency(spark, str(folder))
    said = [text for _, text in rows if text is not None]
    assert sorted(map(tuple, found.collect())) == [(i, text, said.count(text)) for i, text in rows]
    return found._jdf.queryExecution().executedPlan().toString()


def test_text_frequency_shuffles_no_text_while_repeats_are_few(spark, tmp_path):
    assert "Exchange hashpartitioning" not in _frequencies_of_odd_comments(spark, tmp_path)


def test_text_frequency_joins_many_repeats_without_broadcast(spark, tmp_path, no_broadcast):
    assert "BroadcastHashJoin" not in _frequencies_of_odd_comments(spark, tmp_path)


def test_curated_same_when_links_are_joined_without_broadcast(spark, small, no_broadcast):
    assert_same_rows(curation.curated_corpus(spark, small), duck(small), curation.CURATED_COMMENTS_SQL)


def test_repeated_texts_take_one_scan_and_one_exchange(spark, small):
    plan = curation.drop_repeated_texts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_comments_on_shared_links_are_dealt_once_and_not_by_link(spark, tmp_path):
    # Made-up comments; most are on one link, and one is there twice.
    subs = ("harbor", "HarborPolitics")
    rows = [(i, f"text {i}", 1, "p", "t", "a", subs[i % 2], 1500000000, "hot" if i % 5 else f"own{i}") for i in range(40)]
    schema = "comment_id long, comment string, score long, post_id string, post_title string, author string, sub string, created_utc long, url string"
    spark.createDataFrame([*rows, rows[1]], schema).write.parquet(f"{tmp_path}/raw_comments.parquet")
    found = curation.shared_link_filter(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(url" not in plan
    # Whole rows are sorted after they are dealt by comment, not before.
    assert plan.rindex("SortAggregate") < plan.index("Exchange hashpartitioning(comment_id")
    columns = [c.split()[0] for c in schema.split(", ")]
    assert sorted(map(tuple, found.select(columns).collect())) == [r for r in rows if r[-1] == "hot"]
