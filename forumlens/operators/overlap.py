"""Audience overlap: authors active in both communities on the same day.

The corpus-sized steps are two aggregations keyed by (day, author), each combined
map-side. Everything after them works on one row per day (a few thousand rows), so the
frames that run over all days in one ordered window stay small whatever the corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.functions.time import day_number


def daily_active_authors(curated: DataFrame) -> DataFrame:
    """Distinct (date, author, sub) among rows with a known author."""
    return curated.where(F.col("author").isNotNull()).select("date", "author", "sub").distinct()


def author_membership(curated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per (date, author): 0/1 flags for activity in A, in B, and in both."""
    a, b = study.label_a, study.label_b
    return (
        curated.where(F.col("author").isNotNull())
        .groupBy("date", "author")
        .agg(
            F.max((F.col("sub") == a).cast("int")).alias("in_a"),
            F.max((F.col("sub") == b).cast("int")).alias("in_b"),
        )
        .withColumn("in_both", F.col("in_a") * F.col("in_b"))
    )


def daily_overlap(membership: DataFrame) -> DataFrame:
    """Per day: active authors in A, in B (both totals include the shared ones), in both."""
    return membership.groupBy("date").agg(
        F.sum("in_a").cast("bigint").alias("n_a"),
        F.sum("in_b").cast("bigint").alias("n_b"),
        F.sum("in_both").cast("bigint").alias("n_both"),
    )


def _days_frame(days: int) -> Window:
    # One ordered frame over the daily table: a single partition of at most one row per day.
    return Window.orderBy(day_number("date")).rangeBetween(-(days - 1), 0)


def rolling_overlap(
    overlap: DataFrame,
    cols: tuple[str, ...] = ("n_a", "n_both"),
    days: int = 7,
) -> DataFrame:
    """Seven-day calendar mean of the named counts, rounded half to even.

    By default only ``n_a`` and ``n_both`` are smoothed and ``n_b`` is carried as it is,
    which is how the original study smoothed them; pass all three to smooth ``n_b`` too.
    """
    w = _days_frame(days)
    out = overlap
    for c in ("n_a", "n_b", "n_both"):
        name = f"{c}_s"
        if c in cols:
            out = out.withColumn(name, F.bround(F.avg(c).over(w)).cast("bigint"))
    keep = ["date"] + [f"{c}_s" if c in cols else c for c in ("n_a", "n_b", "n_both")]
    return out.select(*keep)


def venn_regions(smoothed: DataFrame, exclusive: bool = False) -> DataFrame:
    """Region sizes per day, ordered B, A, both.

    By default the totals that include the shared authors are used as if they were the
    exclusive regions, as the original diagrams did; ``exclusive`` subtracts them.
    """
    a = F.col(_pick(smoothed, "n_a"))
    b = F.col(_pick(smoothed, "n_b"))
    both = F.col(_pick(smoothed, "n_both"))
    if exclusive:
        a, b = a - both, b - both
    return smoothed.select(
        "date",
        b.cast("bigint").alias("region_b"),
        a.cast("bigint").alias("region_a"),
        both.cast("bigint").alias("region_both"),
    )


def crossover_rate(smoothed: DataFrame, exclusive: bool = False) -> DataFrame:
    """Per day, the percentage of each community's authors also active in the other.

    By default the denominators add the shared authors to totals that already include
    them, as the original study did; ``exclusive`` uses the totals as they are.
    """
    a = F.col(_pick(smoothed, "n_a")).cast("double")
    b = F.col(_pick(smoothed, "n_b")).cast("double")
    both = F.col(_pick(smoothed, "n_both")).cast("double")
    den_a, den_b = (a, b) if exclusive else (a + both, b + both)
    return smoothed.select(
        "date",
        (F.try_divide(both, F.nullif(den_a, F.lit(0.0))) * 100.0).alias("pct_a"),
        (F.try_divide(both, F.nullif(den_b, F.lit(0.0))) * 100.0).alias("pct_b"),
    )


def _pick(df: DataFrame, base: str) -> str:
    return f"{base}_s" if f"{base}_s" in df.columns else base


def rolling_rows_mean(df: DataFrame, cols: tuple[str, ...], n: int = 7, order: str = "date") -> DataFrame:
    """Mean of each column over the row and the ``n - 1`` rows before it in ``order``.

    Null unless all ``n`` rows exist and hold a value. The frame runs over the daily
    table in one ordered partition.
    """
    w = Window.orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumns(
        {c: F.when(F.count(F.col(c)).over(w) == n, F.avg(F.col(c)).over(w)) for c in cols}
    )


def audience_crossover(rates: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Seven-row means of both crossover rates in long form, without warm-up rows."""
    smoothed = rolling_rows_mean(rates, ("pct_a", "pct_b"), study.rolling_rows)
    long = smoothed.select(
        "date",
        F.expr(
            f"stack(2, '{study.label_a}', pct_a, '{study.label_b}', pct_b) as (community, value)"
        ),
    )
    return long.where(F.col("value").isNotNull()).withColumn("day_number", day_number("date"))


def frame_sequence(curated: DataFrame) -> DataFrame:
    """Observed days with a known author, numbered from 0 in date order."""
    days = curated.where(F.col("author").isNotNull()).select("date").distinct()
    # One ordered window over the distinct days (bounded by the calendar).
    return days.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("frame"))


def author_crossover_totals(curated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per year: distinct authors only in A, only in B, in both, and the share in both."""
    a, b = study.label_a, study.label_b
    per_author = (
        curated.where(F.col("author").isNotNull())
        .groupBy(F.year("date").alias("year"), "author")
        .agg(
            F.max((F.col("sub") == a).cast("int")).alias("in_a"),
            F.max((F.col("sub") == b).cast("int")).alias("in_b"),
        )
    )
    totals = per_author.groupBy("year").agg(
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).alias("n_a_only"),
        F.count_if((F.col("in_a") == 0) & (F.col("in_b") == 1)).alias("n_b_only"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("n_both"),
    )
    total = F.col("n_a_only") + F.col("n_b_only") + F.col("n_both")
    return totals.withColumn("pct_both", F.try_divide(F.col("n_both") * 100.0, total))


def approx_active_authors(curated: DataFrame, rsd: float = 0.01, exact_below: int = 32) -> DataFrame:
    """Approximate distinct known authors per (date, sub), exact for small groups.

    A HyperLogLog++ sketch per group keeps the aggregation state at a fixed size whatever
    the number of authors. Groups whose estimate is small are recounted exactly: only a
    handful of authors, so the recount is cheap, and small counts come out exact.
    """
    known = curated.where(F.col("author").isNotNull()).select("date", "sub", "author")
    approx = curated.groupBy("date", "sub").agg(
        F.approx_count_distinct("author", rsd).alias("_approx")
    )
    small_groups = approx.where(F.col("_approx") <= exact_below).select("date", "sub")
    exact_small = (
        known.join(small_groups, ["date", "sub"], "left_semi")
        .groupBy("date", "sub")
        .agg(F.count_distinct("author").alias("_exact"))
    )
    return approx.join(exact_small, ["date", "sub"], "left").select(
        "date",
        "sub",
        F.coalesce(F.col("_exact"), F.when(F.col("_approx") <= exact_below, F.lit(0)), F.col("_approx"))
        .cast("bigint")
        .alias("n_authors_approx"),
    )


def overlap_animation(regions: DataFrame) -> DataFrame:
    """Frame number, title and region sizes of every day of :func:`venn_regions`."""
    # One row per day.
    frame = F.row_number().over(Window.orderBy("date")) - 1
    title = F.concat_ws("-", F.year("date"), F.month("date"), F.day("date"))
    return regions.select(frame.cast("int").alias("frame"), title.alias("title"), "region_b", "region_a", "region_both")


def author_migration(curated: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Where each year's authors are in the next one: ``a``, ``b``, ``both`` or ``none``.

    The last year has no next one and gives no rows. Comments without an author do not count.
    """
    in_a, in_b = F.max(F.col("sub") == study.label_a), F.max(F.col("sub") == study.label_b)
    states = (
        curated.where(F.col("author").isNotNull() & F.col("sub").isin(study.label_a, study.label_b))
        .groupBy("author", F.year("date").alias("year"))
        .agg(F.when(in_a & in_b, "both").when(in_a, "a").otherwise("b").alias("from_state"))
    )
    # An author has one row per year.
    years = Window.partitionBy("author").orderBy("year")
    follows = F.lead("year").over(years) == F.col("year") + 1
    moves = states.withColumn("to_state", F.when(follows, F.lead("from_state").over(years)).otherwise("none"))
    counts = moves.groupBy("year", "from_state", "to_state").agg(F.count(F.lit(1)).alias("n_authors"))
    share = 100.0 * F.col("n_authors") / F.sum("n_authors").over(Window.partitionBy("year", "from_state"))
    return (
        counts.withColumns({"pct": share, "last": F.max("year").over(Window.partitionBy())})
        .where(F.col("year") < F.col("last"))
        .drop("last")
    )
