"""Text, keyword and token jobs against their SQL statements, plus small worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck
from forumlens.functions import text as tx
from forumlens.plans import keywords, tokens

CASES = [
    (keywords.clean_text, keywords.CLEAN_TEXT_SQL),
    (keywords.stopword_table, keywords.STOPWORD_TABLE_SQL),
    (keywords.tag_periods, keywords.TAG_PERIODS_SQL),
    (keywords.term_counts, keywords.TERM_COUNTS_SQL),
    (keywords.top_terms, keywords.TOP_TERMS_SQL),
    (tokens.tokenize, tokens.TOKENIZE_SQL),
    (tokens.remove_stopwords, tokens.REMOVE_STOPWORDS_SQL),
    (tokens.token_list_roundtrip, tokens.TOKEN_LIST_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), duck(medium), sql)


def test_clean_examples(spark):
    examples = [
        ("Don't vote, 2019!", "Dont vote "),
        ("see https://x.ca/a?b=1 now", "see now"),
        ("[source](http://x.ca)", "source"),
        ("http HTTPS://X.CA www.x.ca", "http HTTPSXCA wwwxca"),
        ("Québec_2\n\télection", "Québec_ élection"),
        ("123 !!!", " "),
    ]
    df = spark.createDataFrame(examples, "raw string, want string")
    got = df.select("want", tx.clean("raw").alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_contractions_and_stop_words(spark):
    df = spark.createDataFrame([(1, " the tax the tax "), (2, "the and"), (3, "Gonna vote cannot")], "comment_id long, clean string")
    from forumlens.operators import text as txt

    toks = txt.remove_stopwords(txt.tokenize(df), ["the", "and", "not"])
    got = {r.comment_id: r.tokens for r in toks.collect()}
    assert got == {1: ["tax", "tax"], 3: ["gon", "na", "vote", "can"]}


def test_approx_term_frequencies_bounds(spark, medium):
    got = {r.term: r.n_approx for r in tokens.approx_term_frequencies(spark, medium).collect()}
    con = duck(medium)
    total = con.sql(f"WITH {tokens.TOKEN_CTES} SELECT count(*) FROM (SELECT unnest(tokens) FROM token_rows)").fetchall()[0][0]
    exact = dict(
        con.sql(f"WITH {tokens.TOKEN_CTES} SELECT t, count(*) FROM (SELECT unnest(tokens) AS t FROM token_rows) GROUP BY t").fetchall()
    )
    for term, n in exact.items():
        if n > 0.001 * total:
            assert term in got
    for term, est in got.items():
        assert exact[term] > 0.0005 * total
        assert exact[term] - 0.0005 * total <= est <= exact[term] + 0.0005 * total
