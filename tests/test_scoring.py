"""The stored classifier against an exact solution, and scores that depend on one comment alone."""

import numpy as np
from exact_models import fit, margins, vocabulary, weigh

from table_checks import rows_of_spark
from forumlens.operators import text as txt
from forumlens.plans import scoring
from forumlens.plans.ingest import ingest_comments
from forumlens.plans.keywords import stop_word_list
from forumlens.plans.tokens import remove_stopwords
from forumlens.sources.store import TableStore


def token_rows(spark, folder):
    return [(r["sub"], r["date"].year, r["tokens"]) for r in remove_stopwords(spark, folder).collect()]


def trained(rows, c=0.1):
    tokens = [t for _, _, t in rows]
    vocab = vocabulary(tokens)
    y = np.array([sub == "c/HarborPolitics" for sub, _, _ in rows], float)
    w = fit(weigh(tokens, vocab, len(rows)), y, c)
    return lambda lists: margins(weigh(lists, vocab, len(rows)), w)


def test_new_comments_get_the_exact_probability(spark, small, tmp_path):
    store = str(tmp_path / "models")
    found = {(r["post_id"], r["comment_id"]): r for r in scoring.classify_new_comments(spark, small, models=store).collect()}
    model = TableStore(spark, store).location(scoring.MODEL)

    # A later run loads the stored model, and other new comments don't change a score.
    some = ingest_comments(spark, small).where("comment_id % 7 = 0")
    again = scoring.classify_comments(spark, some, stop_word_list(spark, small), TableStore(spark, store)).collect()
    assert TableStore(spark, store).location(scoring.MODEL) == model
    assert again and all(found[r["post_id"], r["comment_id"]] == r for r in again)

    tokens = txt.remove_stopwords(txt.tokenize(txt.clean_text(ingest_comments(spark, small))), stop_word_list(spark, small))
    tokens = {(r["post_id"], r["comment_id"]): r["tokens"] for r in tokens.select("post_id", "comment_id", "tokens").collect()}
    assert tokens.keys() == found.keys()
    keys = sorted(tokens)
    expected = 1 / (1 + np.exp(-trained(token_rows(spark, small))([tokens[k] for k in keys])))
    assert np.abs(expected - [found[k]["p_b"] for k in keys]).max() < 1e-5


def test_years_match_exact_models(spark, small):
    rows = token_rows(spark, small)
    years = sorted({year for _, year, _ in rows})
    expected = {}
    for train in years:
        mine = [r for r in rows if r[1] == train]
        if len({sub for sub, _, _ in mine}) < 2:
            continue
        score = trained(mine)
        for test in years:
            others = [r for r in rows if r[1] == test]
            if test != train:
                b = np.array([sub == "c/HarborPolitics" for sub, _, _ in others])
                expected[train, test] = b, score([t for _, _, t in others])
    found = {row[:2]: row[2:] for row in rows_of_spark(scoring.cross_year_accuracy(spark, small))}
    assert found.keys() == expected.keys() and len(found) > 10
    for key, (b, margin) in expected.items():
        n_a, n_b, *recalls, mean = found[key]
        assert (n_a, n_b) == ((~b).sum(), b.sum())
        # Rows right between the communities may fall either way.
        for recall, mine, side in zip(recalls, (~b, b), (-1, 1)):
            if mine.any():
                assert (side * margin[mine] > 1e-4).mean() - 1e-6 <= recall <= (side * margin[mine] > -1e-4).mean() + 1e-6
            else:
                assert recall is None
        assert mean is None if None in recalls else abs(mean - sum(recalls) / 2) < 1e-5
