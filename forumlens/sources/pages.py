"""Landed API pages: JSON bodies shaped ``{"data": [post, ...]}``, one row per page file.

A page is valid when its body is one JSON object whose ``data`` is an array, whatever its
entries hold; blank, cut-short, non-JSON or mistyped bodies are set aside in a quarantine table with
a reason, so ingestion never drops a page silently. Page files that landed twice (same ``page_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields are read as text and converted one by one, so an odd value costs no more than itself.
POST_FIELDS = ("id", "title", "url", "created_utc", "author", "score", "permalink", "community", "num_comments")
POST_ENTRY = T.StructType([T.StructField(name, T.StringType()) for name in POST_FIELDS])
# Each entry of ``data`` stays JSON text.
PAGE_LIST = T.ArrayType(T.StructType([T.StructField("data", T.ArrayType(T.StringType()))]))
STRICT = {"allowSingleQuotes": "false"}

ENTRY_COLUMNS = (
    "post_id", "title", "url", "created_utc", "author", "num_comments", "score", "permalink", "sub",
    "page_id", "fetched_at",
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages (one per ``page_id``) with its ``_entries`` (JSON texts) and a ``valid`` flag."""
    # The body is parsed as the first of two list entries. Whatever follows its object makes the list
    # malformed or longer, or ends it before the second entry, which holds the body's own hash.
    key = F.xxhash64("body").cast("string")
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"data":['), key, F.lit("]}]")), PAGE_LIST, STRICT)
    parsed = pages.dropDuplicates(["page_id"]).withColumn("_bodies", bodies)
    whole = (F.size("_bodies") == 2) & F.get(F.get("_bodies", F.lit(1))["data"], F.lit(0)).eqNullSafe(key)
    valid = whole & F.get("_bodies", F.lit(0))["data"].isNotNull()
    return parsed.select(
        *pages.columns, F.get("_bodies", F.lit(0))["data"].alias("_entries"), F.coalesce(valid, F.lit(False)).alias("valid")
    )


def _whole(name: str) -> Column:
    """A number given as an integer, a float or text, truncated to a whole number."""
    return F.coalesce(F.col(name).try_cast("bigint"), F.col(name).try_cast("double").try_cast("bigint"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid pages with their body unchanged and a reason: 'blank' or 'malformed'."""
    blank = F.col("body").isNull() | (F.regexp_replace("body", r"\s+", "") == F.lit(""))
    return parsed.where(~F.col("valid")).select(
        "page_id",
        "sub",
        "fetched_at",
        "body",
        F.when(blank, F.lit("blank")).otherwise(F.lit("malformed")).alias("reason"),
    )


def page_entries(parsed: DataFrame) -> DataFrame:
    """One row per post object of every valid page, with the page's id and fetch time."""
    texts = parsed.where(F.col("valid")).select("page_id", "fetched_at", F.explode("_entries").alias("entry"))
    entries = texts.where(F.col("entry").startswith("{")).select("page_id", "fetched_at", F.from_json("entry", POST_ENTRY, STRICT).alias("e"))
    entries = entries.select("page_id", "fetched_at", "e.*")
    return entries.select(
        F.col("id").alias("post_id"),
        "title",
        "url",
        _whole("created_utc").alias("created_utc"),
        "author",
        _whole("num_comments").alias("num_comments"),
        _whole("score").alias("score"),
        "permalink",
        F.col("community").alias("sub"),
        "page_id",
        "fetched_at",
    )
