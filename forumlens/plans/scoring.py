"""The stored community classifier: trained once, then applied to comments it has never seen.

What is stored is a pipeline of the vocabulary, its term weights and the fitted model, so a comment's
score depends on nothing but its own text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.operators import curate as cur
from forumlens.operators import features as fx
from forumlens.operators import models as md
from forumlens.operators import text as txt
from forumlens.plans.ingest import ingest_comments
from forumlens.plans.keywords import stop_word_list
from forumlens.plans.tokens import remove_stopwords
from forumlens.session import new_work_dir, write_and_reload
from forumlens.sources.store import TableStore

MODEL = "community_model"


def fit_text_model(tokens: DataFrame, study: Study = DEFAULT) -> PipelineModel:
    """Vocabulary, term weights and class-balanced logistic regression from token rows (``sub``,
    ``tokens``) of both communities."""
    vocab = fx.vocabulary_list(fx.top_vocabulary(tokens, study.vocabulary_size, study.min_term_length))
    stages = fx.tfidf_stages(vocab, tokens.count())
    rows = write_and_reload(PipelineModel(stages).transform(tokens).select("sub", "features"), new_work_dir(tokens.sparkSession, "model_rows"))
    model = md.fit_logistic(fx.with_labels(rows, fx.class_weights(rows)), study.final_c)
    return PipelineModel([*stages, model])


def score_texts(model: PipelineModel, tokens: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Add ``p_b``, the probability of community B, and ``prediction``, a display name."""
    labels = sorted([study.label_a, study.label_b])
    p = vector_to_array("probability")[labels.index(study.label_b)]
    scored = model.transform(tokens).select(*tokens.columns, p.alias("p_b"))
    return scored.withColumn("prediction", F.when(F.col("p_b") > 0.5, study.label_b).otherwise(study.label_a))


def train_community_model(spark: SparkSession, folder: str, store: TableStore, study: Study = DEFAULT) -> str:
    """Fit the classifier on the whole curated corpus and store it; returns its folder.

    The stored model is replaced only when it is complete.
    """
    model = fit_text_model(write_and_reload(remove_stopwords(spark, folder, study), new_work_dir(spark, "token_rows")), study)

    def save(path: str) -> str:
        model.save(path)
        return model.uid

    return store.publish(MODEL, save)


def classify_comments(spark: SparkSession, comments: DataFrame, stop_words: list[str], store: TableStore, study: Study = DEFAULT) -> DataFrame:
    """Score raw comments with the stored classifier; removed and blank ones are left out."""
    folder = store.location(MODEL)
    if folder is None:
        raise FileNotFoundError(f"no {MODEL} at {store.path}; train one first")
    cleaned = txt.clean_text(cur.relabel_communities(comments, study), study)
    tokens = txt.remove_stopwords(txt.tokenize(cleaned), stop_words)
    # The tokens are stored, so that the text rules run once for each comment.
    tokens = write_and_reload(tokens.select("comment_id", "post_id", "sub", "tokens"), new_work_dir(spark, "new_tokens"))
    return score_texts(PipelineModel.load(folder), tokens, study).select("comment_id", "post_id", "sub", "p_b", "prediction")


def classify_new_comments(spark: SparkSession, folder: str, study: Study = DEFAULT, models: str | None = None) -> DataFrame:
    """How much does each newly landed comment read like community B?

    ``models`` is the path of a store with a classifier from an earlier run. Without one there, a
    classifier is trained on the curated corpus of ``folder`` and stored first.
    """
    store = TableStore(spark, models or new_work_dir(spark, "models"))
    if store.location(MODEL) is None:
        train_community_model(spark, folder, store, study)
    return classify_comments(spark, ingest_comments(spark, folder, study), stop_word_list(spark, folder), store, study)


def cross_year_accuracy(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """How well a classifier trained on one year's comments tells the communities apart in others.

    Vocabulary, term weights and class weights come from the training year alone. A year without
    comments of both communities trains no model; it is still tested by the others.
    """
    tokens = remove_stopwords(spark, folder, study).select("sub", F.year("date").alias("year"), "tokens")
    tokens = write_and_reload(tokens, new_work_dir(spark, "tokens_by_year"), partition_by=["year"])
    # One row per calendar year of the study window.
    years = sorted(r["year"] for r in tokens.groupBy("year").agg(F.count_distinct("sub").alias("n")).where("n > 1").collect())

    def hits(year: int) -> DataFrame:
        model = fit_text_model(tokens.where(F.col("year") == year), study)
        scored = score_texts(model, tokens.where(F.col("year") != year), study)
        counted = scored.groupBy(F.lit(year).alias("train_year"), F.col("year").alias("test_year"))
        is_a, is_b = F.col("sub") == study.label_a, F.col("sub") == study.label_b
        right = F.col("sub") == F.col("prediction")
        found = counted.agg(
            F.count_if(is_a).alias("n_a"),
            F.count_if(is_b).alias("n_b"),
            F.avg(F.when(is_a, right.cast("double"))).alias("recall_a"),
            F.avg(F.when(is_b, right.cast("double"))).alias("recall_b"),
        )
        return write_and_reload(found, new_work_dir(spark, "year_accuracy"))

    schema = "train_year int, test_year int, n_a bigint, n_b bigint, recall_a double, recall_b double"
    out = spark.createDataFrame([], schema)
    # Each step of a fit is a short job; several fits at once keep the cluster busy.
    with ThreadPoolExecutor(max_workers=max(1, len(years))) as pool:
        for found in pool.map(hits, years):
            out = out.unionByName(found)
    return out.withColumn("balanced_accuracy", (F.col("recall_a") + F.col("recall_b")) / 2)
