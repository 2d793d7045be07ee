"""Classification jobs: how well does text alone tell the two communities apart, month by
month?

The token rows are the stop-word-free token lists of the curated corpus. The vocabulary
and inverse document frequencies are fitted on all token rows; the sample, the split and
the folds are exact-size hash ranks, so a run is repeatable for a seed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.operators import evaluation as ev
from forumlens.operators import features as fx
from forumlens.operators import models as md
from forumlens.operators import ranking as rk
from forumlens.plans.tokens import TOKEN_CTES, prepared_tokens, remove_stopwords
from forumlens.session import new_work_dir, write_and_reload

VOCABULARY_CTES = (
    TOKEN_CTES
    + """,
n_rows AS (SELECT count(*) AS n FROM token_rows),
occurrences AS (
  SELECT comment_id, unnest(tokens) AS term FROM token_rows
),
term_totals AS (
  SELECT term, count(*) AS n, count(DISTINCT comment_id) AS doc_freq
  FROM occurrences WHERE length(term) >= 2 GROUP BY term
),
vocabulary AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n, doc_freq
  FROM term_totals ORDER BY n DESC, term LIMIT 1500
),
raw_weights AS (
  SELECT o.comment_id, o.term,
         count(*) * (ln((1 + (SELECT n FROM n_rows)) / (1 + v.doc_freq)) + 1) AS raw
  FROM occurrences o JOIN vocabulary v ON o.term = v.term
  GROUP BY o.comment_id, o.term, v.doc_freq
),
tfidf AS (
  SELECT comment_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY comment_id)) AS weight
  FROM raw_weights
)
"""
)

TOP_VOCABULARY_SQL = f"WITH {VOCABULARY_CTES} SELECT * FROM vocabulary"

TFIDF_SQL = f"WITH {VOCABULARY_CTES} SELECT * FROM tfidf"

CLASS_WEIGHTS_SQL = f"""
WITH {TOKEN_CTES},
counts AS (SELECT sub, count(*) AS n FROM token_rows GROUP BY sub)
SELECT sub, CAST(row_number() OVER (ORDER BY sub) - 1 AS INTEGER) AS label_index, n,
       sum(n) OVER () / (count(*) OVER () * n) AS weight
FROM counts
"""

FIT_NAIVE_BAYES_SQL = f"""
WITH {VOCABULARY_CTES},
classes AS (SELECT DISTINCT sub FROM token_rows),
totals AS (
  SELECT r.sub, t.term, sum(t.weight) AS total
  FROM tfidf t JOIN token_rows r ON t.comment_id = r.comment_id
  GROUP BY r.sub, t.term
),
grid AS (SELECT c.sub, v.term FROM classes c, vocabulary v),
filled AS (
  SELECT g.sub, g.term, coalesce(t.total, 0) AS total
  FROM grid g LEFT JOIN totals t ON g.sub = t.sub AND g.term = t.term
)
SELECT sub, term,
       ln((total + 1) / (sum(total) OVER (PARTITION BY sub) + (SELECT count(*) FROM vocabulary))) AS log_prob
FROM filled
"""


@dataclass
class Features:
    """Token rows with TF-IDF vectors, stored once, and the vocabulary behind them."""

    rows: DataFrame
    vocab: list[tuple[str, int]]


def _token_source(spark: SparkSession, folder: str, study: Study, stemmed: bool) -> DataFrame:
    if stemmed:
        return prepared_tokens(spark, folder, study).select("comment_id", "sub", "date", "tokens")
    return remove_stopwords(spark, folder, study)


def _stored_tokens(spark: SparkSession, folder: str, study: Study) -> DataFrame:
    """Token rows for steps that read them several times."""
    return write_and_reload(remove_stopwords(spark, folder, study), new_work_dir(spark, "token_rows"))


def _token_stage(spark: SparkSession, folder: str, study: Study, stemmed: bool) -> tuple[DataFrame, list, int]:
    """All token rows, stored; the vocabulary fitted on them; and their number."""
    tokens = write_and_reload(_token_source(spark, folder, study, stemmed), new_work_dir(spark, "token_rows"))
    vocabulary = fx.top_vocabulary(tokens, study.vocabulary_size, study.min_term_length)
    return tokens, fx.vocabulary_list(vocabulary), tokens.count()


def build_features(spark: SparkSession, folder: str, study: Study = DEFAULT, stemmed: bool = False) -> Features:
    """Vocabulary and inverse document frequencies over all token rows, and every row's
    TF-IDF vector, stored in the work folder so the many fits that follow read it."""
    tokens, vocab, n_rows = _token_stage(spark, folder, study, stemmed)
    vectors = fx.tfidf_vectors(tokens, vocab, n_rows).select("comment_id", "sub", "date", "features")
    return Features(write_and_reload(vectors, new_work_dir(spark, "features")), vocab)


def sampled_features(spark: SparkSession, folder: str, study: Study = DEFAULT, stemmed: bool = False) -> Features:
    """The sample, split into train and test rows, with TF-IDF vectors.

    Vocabulary and inverse document frequencies are fitted on all token rows (two
    aggregations), but only the sampled rows are vectorised and stored: the sample has a
    fixed size, so the model work does not grow with the corpus.
    """
    tokens, vocab, n_rows = _token_stage(spark, folder, study, stemmed)
    sample = rk.sample_exact(tokens, study.sample_size, study.seed)
    split = rk.train_test_split(sample, study.test_fraction, study.seed)
    vectors = fx.tfidf_vectors(split, vocab, n_rows).select("comment_id", "sub", "date", "category", "features")
    return Features(write_and_reload(vectors, new_work_dir(spark, "sample_features")), vocab)


def _split(spark: SparkSession, rows: DataFrame, study: Study) -> DataFrame:
    sample = rk.sample_exact(rows, study.sample_size, study.seed)
    split = rk.train_test_split(sample, study.test_fraction, study.seed)
    return write_and_reload(split, new_work_dir(spark, "sample_split"))


def _labelled(df: DataFrame, label: str = "sub") -> DataFrame:
    return fx.with_labels(df, fx.class_weights(df, label), label)


def top_vocabulary(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The classifier's feature set: the most frequent terms of two or more characters."""
    return fx.top_vocabulary(remove_stopwords(spark, folder, study), study.vocabulary_size, study.min_term_length)


def tfidf(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """TF-IDF weights of the vocabulary terms for every token row, in long form."""
    tokens = _stored_tokens(spark, folder, study)
    vocab = fx.vocabulary_list(fx.top_vocabulary(tokens, study.vocabulary_size, study.min_term_length))
    return fx.tfidf_long(tokens, vocab, tokens.count())


def class_weights(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Balanced class weights and label indexes of the two communities."""
    return fx.class_weights(remove_stopwords(spark, folder, study), "sub")


def sample_exact(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """An exact-size, repeatable random sample of the token rows."""
    return rk.sample_exact(_stored_tokens(spark, folder, study), study.sample_size, study.seed)


def train_test_split(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The sample split into train and test rows, a quarter for test."""
    split = _split(spark, _stored_tokens(spark, folder, study), study)
    return split.select("comment_id", "sub", "date", "category")


def stratified_folds(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The train rows in five folds that keep each community's proportion."""
    split = _split(spark, _stored_tokens(spark, folder, study), study)
    train = split.where(F.col("category") == "Train")
    return rk.stratified_folds(train, study.n_folds, study.seed).select("comment_id", "sub", "fold")


def _coefficients(model, vocab: list[tuple[str, int]]) -> DataFrame:
    from pyspark.sql import SparkSession as _S

    spark = _S.getActiveSession()
    rows = [(t, float(w)) for (t, _), w in zip(vocab, model.coefficients.toArray())]
    rows.append((None, float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_logistic(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Coefficients (and intercept, as the row with no term) of the class-balanced logistic
    regression on all token rows, C = 0.1."""
    feats = build_features(spark, folder, study)
    model = md.fit_logistic(_labelled(feats.rows), study.final_c)
    return _coefficients(model, feats.vocab)


def fit_linear_svm(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Coefficients (and intercept) of the class-balanced linear SVM on all token rows."""
    feats = build_features(spark, folder, study)
    model = md.fit_linear_svm(_labelled(feats.rows), 1.0)
    return _coefficients(model, feats.vocab)


def fit_naive_bayes(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Per community and term, the log probability of the multinomial naive Bayes model."""
    feats = build_features(spark, folder, study)
    weights = fx.class_weights(feats.rows, "sub")
    model = md.fit_naive_bayes(fx.with_labels(feats.rows, weights, "sub"))
    subs = [r["sub"] for r in weights.orderBy("label_index").collect()]
    theta = model.theta.toArray()
    rows = [(sub, term, float(theta[i][j])) for i, sub in enumerate(subs) for j, (term, _) in enumerate(feats.vocab)]
    return spark.createDataFrame(rows, "sub string, term string, log_prob double")


def _folded(spark: SparkSession, folder: str, study: Study) -> tuple[DataFrame, Features]:
    feats = sampled_features(spark, folder, study)
    train = feats.rows.where(F.col("category") == "Train")
    folded = rk.stratified_folds(train, study.n_folds, study.seed)
    return write_and_reload(folded, new_work_dir(spark, "folds")), feats


def compare_models(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Five-fold cross-validated balanced accuracy of the SVM, naive Bayes and logistic
    regression (C = 1) on the train rows."""
    folded, _ = _folded(spark, folder, study)
    scores = md.cross_validate(folded, [(m, 1.0) for m in md.MODELS], study.n_folds)
    return spark.createDataFrame(
        [(kind, fold, score) for kind, _, fold, score in scores],
        "model string, fold_idx int, balanced_accuracy double",
    )


def grid_search(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Cross-validated balanced accuracy of logistic regression for each C of the grid,
    marking the best (ties to the smaller C)."""
    folded, _ = _folded(spark, folder, study)
    return _grid(spark, folded, study)


def _grid(spark: SparkSession, folded: DataFrame, study: Study) -> DataFrame:
    scores = md.cross_validate(folded, [("logistic", c) for c in study.grid_cs], study.n_folds)
    means = {}
    for _, c, _, score in scores:
        means.setdefault(c, []).append(score)
    table = sorted((c, sum(v) / len(v)) for c, v in means.items())
    best = max(table, key=lambda t: (t[1], -t[0]))[0]
    return spark.createDataFrame(
        [(float(c), m, c == best) for c, m in table], "c double, mean_balanced_accuracy double, best boolean"
    )


def _predictions(spark: SparkSession, feats: Features, split: DataFrame, study: Study, c: float) -> DataFrame:
    train = split.where(F.col("category") == "Train")
    weights = fx.class_weights(train, "sub")
    model = md.fit_logistic(fx.with_labels(train, weights, "sub"), c)
    model.write().overwrite().save(new_work_dir(spark, "logistic_model"))
    subs = [r["sub"] for r in weights.orderBy("label_index").collect()]
    names = F.array(*[F.lit(s) for s in subs])
    scored = model.transform(split)
    return scored.select(
        "comment_id",
        "sub",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("prediction"),
        "category",
        "date",
    )


def predict_communities(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Predicted community of every sampled comment by the final model (C = 0.1, fitted on
    the train rows and stored), with the split each row belongs to."""
    feats = sampled_features(spark, folder, study)
    return _predictions(spark, feats, feats.rows, study, study.final_c)


def separability_over_time(spark: SparkSession, folder: str, study: Study = DEFAULT, stemmed: bool = False) -> DataFrame:
    """The whole classification job: sample, vocabulary, features and split; model
    selection over the C grid (stored beside the results) and the final fit; then
    smoothed monthly balanced accuracy on train and test, written as a table.

    The final model uses ``study.final_c``, the strength the study settled on; the grid's
    choice is recorded for comparison.
    """
    feats = sampled_features(spark, folder, study, stemmed)
    split = feats.rows
    folded = rk.stratified_folds(split.where(F.col("category") == "Train"), study.n_folds, study.seed)
    work = new_work_dir(spark, "separability")
    write_and_reload(_grid(spark, write_and_reload(folded, f"{work}/folds"), study), f"{work}/model_selection")
    pred = _predictions(spark, feats, split, study, study.final_c)
    monthly = ev.monthly_recall(ev.outcome_flags(pred, study))
    out = ev.centered_mean(monthly).select(
        "month", "category", "recall_a", "recall_b", "balanced_accuracy", "smoothed"
    )
    return write_and_reload(out, f"{work}/monthly")


def separability_on_stems(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The classification job on stemmed token lists: the token preparation job's stems
    feed the vocabulary, the features and every fit, as the study chains the two jobs."""
    return separability_over_time(spark, folder, study, stemmed=True)


def final_model_scores(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """How good the final classifier is, on its train and on its test rows."""
    predictions = write_and_reload(predict_communities(spark, folder, study), new_work_dir(spark, "predictions"))
    return ev.model_scores(predictions, study)


def training_sample_balance(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Does the classifier's sample resemble the corpus, by community and by year?"""
    tokens = write_and_reload(remove_stopwords(spark, folder, study), new_work_dir(spark, "token_rows"))
    return ev.compared_balance(ev.sample_balance(tokens, rk.sample_exact(tokens, study.sample_size, study.seed)))
