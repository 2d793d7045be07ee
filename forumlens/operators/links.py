"""News sources: the sites that posts link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def source_of(url: Column) -> Column:
    """The site of a link, in lower case and without ``www.``; empty when there is none."""
    site = F.translate(F.regexp_extract(url, "://([^/?#:]*)", 1), _UPPER, _UPPER.lower())
    return F.regexp_replace(site, r"^www\.", "")


def link_posts(posts: DataFrame) -> DataFrame:
    """Posts that link elsewhere, with their ``source``; self posts and broken links are left out."""
    own_page = F.coalesce((F.col("permalink") != "") & F.contains("url", "permalink"), F.lit(False))
    return posts.where(~own_page).withColumn("source", source_of(F.col("url"))).where(F.col("source") != "")


def news_sources(posts: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Per source: its posts in each community, their shares, and links posted in both.

    ``posts`` comes from :func:`link_posts` and is read twice, for the communities' totals first.
    """
    a, b = (F.count_if(F.col("sub") == c) for c in study.communities)
    totals = posts.agg(a.alias("a"), b.alias("b")).first()
    by_link = posts.groupBy("source", "url").agg(a.alias("a"), b.alias("b"))
    counts = by_link.groupBy("source").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.count_if((F.col("a") > 0) & (F.col("b") > 0)).alias("n_shared")
    )
    pct = [(100 * F.col(f"n_{c}") / F.lit(totals[c] or None).cast("double")).alias(f"pct_{c}") for c in "ab"]
    return counts.select("source", "n_a", "n_b", *pct, "n_shared")
