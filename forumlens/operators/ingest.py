"""The post store and the comment table: upserts, scopes, fetch status and audits.

The post store is keyed by ``post_id``. A post fetched again lands as a new row (stored
posts) or a new page entry (landed pages); the newest fetch wins. Winners are picked with
one aggregation per post id (``max_by`` over an ordering struct), which combines map-side,
instead of a window that would sort every fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study

STORE_COLUMNS = ("post_id", "title", "url", "created_utc", "author", "num_comments", "score", "permalink", "sub")
RAW_COLUMNS = ("comment_id", "comment", "score", "post_id", "post_title", "author", "sub", "created_utc", "url")


def latest_posts(posts: DataFrame, order: str = "fetch_seq") -> DataFrame:
    """One row per post id: every column of its last fetch (``order`` never repeats)."""
    cols = posts.columns
    best = posts.groupBy("post_id").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    return best.select(*[F.col(f"_last.{c}").alias(c) for c in cols])


def upsert_posts(store: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge page entries into a post store; per post id the newest fetch wins.

    Every page entry is newer than every stored row; among entries the later
    ``fetched_at`` wins, then the higher ``page_id``; among stored rows the higher
    ``fetch_seq`` (when the store has one). Re-running with the same entries on the
    result changes nothing.
    """
    return newest_posts(stored_posts(store).unionByName(landed_posts(entries))).select(*STORE_COLUMNS)


def stored_posts(store: DataFrame) -> DataFrame:
    """Rows of a post table with ``fetched``, their place in the order of fetches."""
    has_seq = "fetch_seq" in store.columns
    return store.select(
        *STORE_COLUMNS,
        F.struct(
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("page_id"),
            (F.col("fetch_seq") if has_seq else F.lit(None)).cast("bigint").alias("seq"),
        ).alias("fetched"),
    )


def landed_posts(entries: DataFrame) -> DataFrame:
    """Page entries with ``fetched``; they are newer than every stored row."""
    return entries.select(
        *STORE_COLUMNS,
        F.struct(
            F.lit(1).alias("src"),
            F.col("fetched_at").cast("timestamp").alias("fetched_at"),
            F.col("page_id").cast("bigint").alias("page_id"),
            F.lit(None).cast("bigint").alias("seq"),
        ).alias("fetched"),
    )


def newest_posts(fetches: DataFrame) -> DataFrame:
    """The newest fetch of every post, by ``fetched``, which stays beside it."""
    best = fetches.groupBy("post_id").agg(F.max_by(F.struct(*STORE_COLUMNS, "fetched"), F.col("fetched")).alias("_w"))
    return best.select("_w.*")


def scan_posts_in_range(posts: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Rows of the two studied communities created strictly inside the post window.

    Plain column predicates, so a parquet scan pushes them down.
    """
    return posts.where(
        F.col("sub").isin(*study.communities)
        & (F.col("created_utc") > F.lit(study.post_after))
        & (F.col("created_utc") < F.lit(study.post_before))
    )


def enrich_comments(comments: DataFrame, store: DataFrame) -> DataFrame:
    """Comments of stored posts, with the post's title, community and link.

    An inner join on the post id; adaptive execution splits the megathread's skewed
    partition.
    """
    posts = store.select("post_id", F.col("title").alias("post_title"), "sub", "url")
    joined = comments.join(posts, "post_id")
    return joined.select(
        "comment_id",
        F.col("body").alias("comment"),
        "score",
        "post_id",
        "post_title",
        "author",
        "sub",
        F.floor("created_utc").cast("bigint").alias("created_utc"),
        "url",
    )


def newer_comments(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Flattened comments of this run, and those of earlier runs (raw rows) that did not land again."""
    earlier = known.select("post_id", "comment_id", F.col("comment").alias("body"), "score", "author", "created_utc")
    missing = earlier.join(landed.select("post_id", "comment_id"), ["post_id", "comment_id"], "left_anti")
    return landed.select(*earlier.columns).unionByName(missing)


def post_fetch_status(posts: DataFrame, comments: DataFrame, threads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each stored post's fetch status: with_comments, empty, failed or remaining.

    ``comments`` is the flattened thread table. Threads of posts not stored are ignored.
    """
    ids = posts.select("post_id").distinct()
    n_comments = comments.groupBy("post_id").agg(F.count_distinct("comment_id").alias("n_comments"))
    landed = threads.select("post_id").distinct().withColumn("_landed", F.lit(True))
    tried = attempts.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.max(F.col("ok").cast("int")).alias("_any_ok")
    )
    joined = ids.join(n_comments, "post_id", "left").join(landed, "post_id", "left").join(tried, "post_id", "left")
    n = F.coalesce(F.col("n_comments"), F.lit(0))
    tries = F.coalesce(F.col("n_attempts"), F.lit(0))
    status = (
        F.when(n > 0, F.lit("with_comments"))
        .when(F.col("_landed") | (F.col("_any_ok") == 1), F.lit("empty"))
        .when(tries > 0, F.lit("failed"))
        .otherwise(F.lit("remaining"))
    )
    return joined.select("post_id", status.alias("status"), n.cast("bigint").alias("n_comments"), tries.cast("bigint").alias("n_attempts"))


def audit_coverage(status: DataFrame) -> DataFrame:
    """One row: posts per status, and whether the four statuses account for every post."""
    counts = status.agg(
        F.count_distinct("post_id").alias("n_posts"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("with_comments", "empty", "failed", "remaining")],
    )
    total = F.col("with_comments") + F.col("empty") + F.col("failed") + F.col("remaining")
    return counts.withColumn("complete", total == F.col("n_posts"))


def remaining_posts(posts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Stored posts never requested: the next fetch's work list."""
    return posts.select("post_id").distinct().join(attempts.select("post_id"), "post_id", "left_anti")


def ingest_cursor(posts: DataFrame) -> DataFrame:
    """Per community: creation time of the newest stored post, and distinct posts."""
    return posts.groupBy("sub").agg(
        F.max("created_utc").alias("cursor"), F.count_distinct("post_id").alias("n_posts")
    )


def audit_unique_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Row count against distinct non-null key count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys")).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "n_rows",
        "n_keys",
        (F.col("n_rows") == F.col("n_keys")).alias("unique"),
    )
