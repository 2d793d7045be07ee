"""Evaluation of community predictions: recalls, confusion counts, monthly separability,
smoothing, and summaries of cross-validation scores.

Predictions carry ``sub`` (the true community), ``prediction``, ``category`` ('Train' or
'Test') and ``date``. Everything after the first aggregation works on a handful of rows
per month and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.functions.time import month_start


def _recall(hits: F.Column, total: F.Column) -> F.Column:
    return F.try_divide(hits.cast("double"), F.nullif(total, F.lit(0)).cast("double"))


def balanced_accuracy(pred: DataFrame, study: Study = DEFAULT, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """Per group: each community's recall, their mean (balanced accuracy), plain accuracy
    and the row count."""
    a, b = study.label_a, study.label_b
    correct = F.col("prediction") == F.col("sub")
    agg = pred.groupBy(*by).agg(
        F.count_if(correct & (F.col("sub") == a)).alias("_ha"),
        F.count_if(F.col("sub") == a).alias("_na"),
        F.count_if(correct & (F.col("sub") == b)).alias("_hb"),
        F.count_if(F.col("sub") == b).alias("_nb"),
        F.count_if(correct).alias("_hits"),
        F.count(F.lit(1)).alias("n"),
    )
    ra, rb = _recall(F.col("_ha"), F.col("_na")), _recall(F.col("_hb"), F.col("_nb"))
    return agg.select(
        *by,
        ra.alias("recall_a"),
        rb.alias("recall_b"),
        ((ra + rb) / 2).alias("balanced_accuracy"),
        (F.col("_hits") / F.col("n")).alias("accuracy"),
        "n",
    )


def confusion_matrix(pred: DataFrame, study: Study = DEFAULT, category: str = "Test") -> DataFrame:
    """Actual-by-predicted counts on one split's rows, all four cells, zeros included."""
    labels = [study.label_a, study.label_b]
    counts = (
        pred.where(F.col("category") == category)
        .groupBy(F.col("sub").alias("actual"), F.col("prediction").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = pred.sparkSession
    grid = spark.createDataFrame([(x, y) for x in labels for y in labels], "actual string, predicted string")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


FLAGS = ("tp_a", "fp_a", "tn_a", "fn_a", "tp_b", "fp_b", "tn_b", "fn_b")


def outcome_flags(pred: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per prediction, 0/1 true/false positive/negative flags with each community as the
    positive class."""
    def flag(cond: F.Column) -> F.Column:
        return F.when(cond, 1).otherwise(0).cast("int")

    act, prd = F.col("sub"), F.col("prediction")
    cols = {}
    for suffix, pos, neg in (("a", study.label_a, study.label_b), ("b", study.label_b, study.label_a)):
        cols[f"tp_{suffix}"] = flag((act == pos) & (prd == pos))
        cols[f"fp_{suffix}"] = flag((act == neg) & (prd == pos))
        cols[f"tn_{suffix}"] = flag((act == neg) & (prd == neg))
        cols[f"fn_{suffix}"] = flag((act == pos) & (prd == neg))
    return pred.select("comment_id", "category", "date", *[v.alias(k) for k, v in cols.items()])


def monthly_recall(flags: DataFrame) -> DataFrame:
    """Per (month, category): flag sums, each community's recall and balanced accuracy."""
    sums = flags.groupBy(month_start("date").alias("month"), "category").agg(
        *[F.sum(f).cast("bigint").alias(f) for f in FLAGS]
    )
    ra = _recall(F.col("tp_a"), F.col("tp_a") + F.col("fn_a"))
    rb = _recall(F.col("tp_b"), F.col("tp_b") + F.col("fn_b"))
    return sums.select(
        "month", "category", *FLAGS, ra.alias("recall_a"), rb.alias("recall_b"), ((ra + rb) / 2).alias("balanced_accuracy")
    )


def centered_mean(
    df: DataFrame,
    col: str = "balanced_accuracy",
    by: str = "category",
    order: str = "month",
    before: int = 3,
    after: int = 2,
    out: str = "smoothed",
) -> DataFrame:
    """Mean of the non-null values over the row, ``before`` rows before it and ``after``
    rows after it in ``order`` within ``by`` (fewer at the ends); null when all are null.

    The frame runs over the monthly table: a few rows per month and split.
    """
    w = Window.partitionBy(by).orderBy(order).rowsBetween(-before, after)
    return df.withColumn(out, F.avg(col).over(w))


def fold_score_summary(scores: DataFrame) -> DataFrame:
    """Box-plot statistics per model: quartiles (linear interpolation), whiskers within
    1.5 interquartile ranges, and the number of scores outside them."""
    q = scores.groupBy("model").agg(F.percentile("balanced_accuracy", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(
        "model", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    s = F.col("balanced_accuracy")
    inside = (s >= lo) & (s <= hi)
    return (
        scores.join(q, "model")
        .groupBy("model", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, s)).alias("whisker_low"),
            F.max(F.when(inside, s)).alias("whisker_high"),
            F.count_if(~inside).alias("n_outliers"),
        )
    )


def sample_balance(population: DataFrame, sample: DataFrame) -> DataFrame:
    """Rows and shares by community and by year, for the population and the sample.

    One pass over both tables with grouping sets instead of one loop per dimension.
    """
    tagged = population.select("sub", "date", F.lit("population").alias("dataset")).unionByName(
        sample.select("sub", "date", F.lit("sample").alias("dataset"))
    ).withColumn("year", F.year("date").cast("string"))
    grouped = tagged.groupingSets([["dataset", "sub"], ["dataset", "year"]], "dataset", "sub", "year").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n")
    )
    totals = tagged.groupBy("dataset").agg(F.count(F.lit(1)).alias("_total"))
    return grouped.join(F.broadcast(totals), "dataset").select(
        "dataset",
        F.when(F.col("gid") == 1, F.lit("sub")).otherwise(F.lit("year")).alias("dimension"),
        F.when(F.col("gid") == 1, F.col("sub")).otherwise(F.col("year")).alias("value"),
        "n",
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"),
    )


def attach_predictions(sample: DataFrame, train_pred: DataFrame, test_pred: DataFrame) -> DataFrame:
    """Join separate train and test predictions back onto the sample rows, test first;
    ``category`` says which table a prediction came from."""
    tr = train_pred.select("comment_id", F.col("prediction").alias("_ptr"))
    te = test_pred.select("comment_id", F.col("prediction").alias("_pte"))
    joined = sample.select("comment_id", "sub", "date").join(te, "comment_id", "left").join(tr, "comment_id", "left")
    return joined.select(
        "comment_id",
        "sub",
        F.coalesce("_pte", "_ptr").alias("prediction"),
        F.when(F.col("_pte").isNotNull(), F.lit("Test"))
        .when(F.col("_ptr").isNotNull(), F.lit("Train"))
        .alias("category"),
        "date",
    )


def compared_balance(balance: DataFrame) -> DataFrame:
    """The rows of :func:`sample_balance` with population and sample side by side.

    One row per value of the population. A value that the sample lacks has 0 rows there; the
    shares of an empty sample are null. Labels are the percentages as chart text.
    """
    def rows(dataset: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("dataset") == dataset, F.col("n"))), F.lit(0))

    both = balance.groupBy("dimension", "value").agg(rows("population").alias("n_population"), rows("sample").alias("n_sample"))
    whole = Window.partitionBy("dimension")
    both = both.withColumns(
        {f"pct_{d}": F.try_divide(100.0 * F.col(f"n_{d}"), F.sum(f"n_{d}").over(whole)) for d in ("population", "sample")}
    )
    labels = {d: F.when(F.col(f"pct_{d}").isNotNull(), F.format_string("%.1f%%", f"pct_{d}")) for d in ("population", "sample")}
    return both.where("n_population > 0").select(
        "dimension",
        "value",
        *[c for d in labels for c in (f"n_{d}", f"pct_{d}", labels[d].alias(f"label_{d}"))],
    )


def model_scores(pred: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per split: rows by actual and predicted community, recalls, balanced and plain accuracy."""
    sides = {"a": study.label_a, "b": study.label_b}
    cells = [
        F.count_if((F.col("sub") == sides[x]) & (F.col("prediction") == sides[y])).alias(f"n_{x}{y}") for x in sides for y in sides
    ]
    counts = pred.groupBy("category").agg(*cells)
    return balanced_accuracy(pred, study).join(counts, "category").select(
        "category", "n", "n_aa", "n_ab", "n_ba", "n_bb", "recall_a", "recall_b", "balanced_accuracy", "accuracy"
    )
