"""Topics: words that occur in the same comments, found over the whole corpus."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the comments that a step of the fit looks at, and steps: every comment counts twice or so.
STEP_SHARE, STEPS = 0.05, 50


def fit_topics(tokens: DataFrame, vocabulary: list[str], n_topics: int, seed: int) -> tuple[DataFrame, LDAModel]:
    """Token rows with ``shares``, the topics of each comment (they sum to 1), and the fitted model.

    Comments without a word of the vocabulary have no topic and are left out.
    """
    told = tokens.where(F.exists("tokens", lambda t: t.isin(vocabulary)))
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="counts").transform(told)
    model = LDA(
        k=n_topics, seed=seed, featuresCol="counts", topicDistributionCol="topics", optimizer="online", maxIter=STEPS, subsamplingRate=STEP_SHARE
    ).fit(counts)
    return model.transform(counts).select(*tokens.columns, vector_to_array("topics").alias("shares")), model


def topic_words(model: LDAModel, vocabulary: list[str], n_words: int = 10) -> DataFrame:
    """``topic`` (from 1) and ``words``, the ones that weigh most in it."""
    names = F.lit(vocabulary)
    return model.describeTopics(n_words).select(
        (F.col("topic") + 1).alias("topic"), F.array_join(F.transform("termIndices", lambda i: F.get(names, i)), " ").alias("words")
    )


def monthly_topics(rows: DataFrame) -> DataFrame:
    """Per month, community and topic: its share of what was written, in per cent, and the comments."""
    # Spark filters a plain column by size before it unnests it, and would find each comment's topics twice.
    percent = F.transform("shares", lambda share: 100 * share)
    spread = rows.select(F.trunc("date", "month").alias("month"), "sub", F.posexplode(percent).alias("place", "pct"))
    return spread.groupBy("month", "sub", (F.col("place") + 1).alias("topic")).agg(
        F.avg("pct").alias("pct"), F.count("*").alias("n_comments")
    )
