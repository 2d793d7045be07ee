"""Activity over time: daily volume, score and moderation, smoothing and trends.

The daily tables have one row per (day, community): at most a few thousand rows whatever
the corpus size, so windows over them are cheap. The corpus-sized work is the single
aggregation that builds them, which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.functions.time import day_number, month_start

DAILY_METRICS = ("num_comments", "num_removed", "av_score", "pct_removed")


def daily_activity(curated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per (date, sub): rows, removed rows, mean score and the removal percentage.

    One aggregation computes all three measures, instead of three passes and two joins.
    """
    return (
        curated.groupBy("date", "sub")
        .agg(
            F.count(F.lit(1)).alias("num_comments"),
            F.count_if(F.col("comment") == F.lit(study.removed_marker)).alias("num_removed"),
            F.avg("score").alias("av_score"),
        )
        .withColumn("pct_removed", removal_rate())
    )


def removal_rate(removed: str = "num_removed", total: str = "num_comments") -> Column:
    """Removed rows as a percentage of all rows; null when there are none."""
    return F.try_divide(F.col(removed).cast("double"), F.col(total)) * F.lit(100.0)


def rolling_days_mean(
    df: DataFrame,
    cols: tuple[str, ...] = DAILY_METRICS,
    by: tuple[str, ...] = ("sub",),
    days: int = 7,
    date_col: str = "date",
) -> DataFrame:
    """Replace each column by its mean over the rows dated ``date - days + 1`` to ``date``.

    A calendar range frame: absent days are skipped, not counted as zero.
    """
    w = Window.partitionBy(*by).orderBy(day_number(date_col)).rangeBetween(-(days - 1), 0)
    return df.withColumns({c: F.avg(F.col(c)).over(w).cast("double") for c in cols})


def activity_trends(daily: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Seven-day smoothed daily metrics per community, with the day number."""
    smoothed = rolling_days_mean(daily, DAILY_METRICS, ("sub",), study.rolling_days)
    return smoothed.select("date", "sub", *DAILY_METRICS, day_number("date").alias("day_number"))


def linear_trend(
    df: DataFrame,
    metrics: tuple[str, ...] = DAILY_METRICS,
    by: tuple[str, ...] = ("sub",),
    x: str = "day_number",
) -> DataFrame:
    """Least-squares line of each metric on ``x`` per group, and its residual standard error.

    Output per (group, metric): n, slope, intercept and resid_se (null below three points).
    Residuals are summed exactly in a second pass over the small trend table rather than
    derived from moment sums, which lose precision when the fit is close.
    """
    stack = F.expr(
        "stack({n}, {pairs}) as (metric, y)".format(
            n=len(metrics), pairs=", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
        )
    )
    long = df.select(*by, F.col(x).cast("double").alias("x"), stack).where(F.col("y").isNotNull())
    fits = long.groupBy(*by, "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("x").alias("_vx"),
    )
    fits = fits.withColumns(
        {
            "slope": F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("slope")),
            "intercept": F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("intercept")),
        }
    ).drop("_vx")
    residuals = (
        long.join(fits, [*by, "metric"])
        .groupBy(*by, "metric")
        .agg(F.sum(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)).alias("_ssr"))
    )
    return (
        fits.join(residuals, [*by, "metric"], "left")
        .withColumn(
            "resid_se",
            F.when(
                (F.col("n") >= 3) & F.col("slope").isNotNull(),
                F.sqrt(F.col("_ssr") / (F.col("n") - 2)),
            ),
        )
        .select(*by, "metric", F.col("n").cast("bigint"), "slope", "intercept", "resid_se")
    )


def category_share(df: DataFrame, by: str = "sub") -> DataFrame:
    """Rows per category, their percentage of all rows, and the number of categories."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    # The window runs over one row per category, never over corpus rows.
    return counts.select(
        by,
        "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(w)).alias("pct"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("n_categories"),
    )


def period_days(periods: DataFrame) -> DataFrame:
    """One row per (period, day) strictly inside each period's bounds."""
    # A sequence would count backwards where no day lies inside.
    return periods.where(F.date_diff("before", "after") > 1).select(
        "period",
        F.explode(F.sequence(F.date_add("after", 1), F.date_sub("before", 1))).alias("date"),
    )


def tag_periods(df: DataFrame, periods: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per (row, period) whose day lies strictly inside the period.

    The periods are expanded to their days, so tagging is an equi-join on the day rather
    than a range join; the day table is small and adaptive execution broadcasts it.
    """
    days = period_days(periods).withColumnRenamed("date", date_col)
    return df.join(days, date_col, "inner")


def period_activity_summary(tagged: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per (period, sub): comments, removals, mean score, distinct authors and posts."""
    return tagged.groupBy("period", "sub").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(F.col("comment") == F.lit(study.removed_marker)).alias("n_removed"),
        F.avg("score").alias("av_score"),
        F.count_distinct("author").alias("n_authors"),
        F.count_distinct("post_id").alias("n_posts"),
    )


def top_posts_by_comments(curated: DataFrame, k: int = 10) -> DataFrame:
    """Per community, the ``k`` posts with the most rows (ties by post id).

    The rank filter becomes a group limit that Spark applies before the shuffle as well
    as after it, so each community's ranking never gathers all of its posts in one task.
    """
    per_post = curated.groupBy("sub", "post_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("author").alias("n_authors"),
    )
    w = Window.partitionBy("sub").orderBy(F.desc("n_comments"), F.asc("post_id"))
    return (
        per_post.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sub", "rank", "post_id", "n_comments", "n_authors")
    )


def monthly_activity(curated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """The measures of :func:`daily_activity` over whole months, ``month`` being the first day."""
    months = curated.withColumn("date", month_start("date"))
    return daily_activity(months, study).withColumnRenamed("date", "month")


def link_reception(curated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per link with comments in both communities: rows, mean score and removal percentage in
    each, and the authors who commented on it in both.

    Rows are first summed by link and author, so a link with very many comments arrives at
    the second aggregation as partial sums.
    """
    removed = F.col("comment") == F.lit(study.removed_marker)
    sides = {"a": F.col("sub") == study.label_a, "b": F.col("sub") == study.label_b}
    per_author = curated.groupBy("url", "author").agg(
        *[F.count_if(side).alias(f"n_{s}") for s, side in sides.items()],
        *[F.sum(F.when(side, F.col("score"))).alias(f"score_{s}") for s, side in sides.items()],
        *[F.count_if(side & removed).alias(f"removed_{s}") for s, side in sides.items()],
    )
    in_both = F.col("author").isNotNull() & (F.col("n_a") > 0) & (F.col("n_b") > 0)
    per_link = per_author.groupBy("url").agg(
        *[F.sum(f"{name}_{s}").alias(f"{name}_{s}") for name in ("n", "score", "removed") for s in sides],
        F.count_if(in_both).alias("n_authors_both"),
    )
    return per_link.where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(
        "url",
        "n_a",
        "n_b",
        *[(F.col(f"score_{s}") / F.col(f"n_{s}")).alias(f"av_score_{s}") for s in sides],
        *[removal_rate(f"removed_{s}", f"n_{s}").alias(f"pct_removed_{s}") for s in sides],
        "n_authors_both",
    )


def links_in_rank_order(curated: DataFrame) -> DataFrame:
    """``sub``, ``url``, ``n_comments`` and ``part``: links dealt out in order of their rank.

    Within a community, every link of a lower ``part`` ranks before those of a higher one.
    ``part`` depends on the run: store the result before using it twice.
    """
    links = curated.groupBy("sub", "url").agg(F.count(F.lit(1)).alias("n_comments"))
    return links.repartitionByRange("sub", F.desc("n_comments"), "url").withColumn("part", F.spark_partition_id())


def concentration(ranged: DataFrame) -> DataFrame:
    """Rank of each link in its community, its share of the comments, and the running share.

    ``ranged`` is the stored result of :func:`links_in_rank_order`. Each part is ranked by
    itself and moved by what the parts before it hold, so no community is ranked in one task.
    """
    parts = ranged.groupBy("sub", "part").agg(F.count(F.lit(1)).alias("links"), F.sum("n_comments").alias("rows"))
    # One row per part and community.
    before = Window.partitionBy("sub").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "sub",
        "part",
        F.coalesce(F.sum("links").over(before), F.lit(0)).alias("links_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("rows").over(Window.partitionBy("sub")).alias("total"),
    )
    inside = Window.partitionBy("sub", "part").orderBy(F.desc("n_comments"), "url")
    so_far = F.col("rows_before") + F.sum("n_comments").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return ranged.join(offsets, ["sub", "part"]).select(
        "sub",
        (F.col("links_before") + F.row_number().over(inside)).cast("int").alias("rank"),
        "url",
        "n_comments",
        (100.0 * F.col("n_comments") / F.col("total")).alias("pct"),
        (100.0 * so_far / F.col("total")).alias("cum_pct"),
    )
