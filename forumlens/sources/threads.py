"""Landed comment trees: one row per fetched post, top-level comments as an array, replies
as JSON text nested to any depth.

Flattening runs level by level: each level's replies are parsed with a declared schema
(their own replies kept as JSON text) and exploded into the next level. Every level is
written to the work folder and read back, so the plan never grows with the depth and a
lost executor recomputes at most one level. The job fails when replies remain beyond the
configured depth rather than dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.session import write_and_reload

REPLY = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        # Nested replies stay JSON text until their own level is parsed.
        T.StructField("replies", T.StringType()),
    ]
)

COMMENT_COLUMNS = ("post_id", "comment_id", "body", "score", "author", "created_utc", "depth")
# Who wrote the comment that a reply answers; null for top-level comments.
ANSWERED = "answered"


class ReplyDepthError(RuntimeError):
    """Replies remain below the deepest level the job is allowed to flatten."""


def _has_replies() -> F.Column:
    r = F.col("replies")
    return r.isNotNull() & (F.regexp_replace(r, r"\s+", "") != F.lit("[]"))


def flatten_threads(threads: DataFrame, work_dir: str, max_depth: int, columns: tuple[str, ...] = COMMENT_COLUMNS) -> DataFrame:
    """One row per distinct (post_id, comment_id) at every depth, with its depth (0 for
    top-level comments). ``columns`` may also name :data:`ANSWERED`. Levels are stored under ``work_dir``."""
    level = threads.select("post_id", F.lit(None).cast("string").alias(ANSWERED), F.inline("comments")).withColumn("depth", F.lit(0))
    level = write_and_reload(level, f"{work_dir}/level=0")
    depth = 0
    while True:
        parents = level.where(_has_replies())
        if parents.isEmpty():
            break
        if depth >= max_depth:
            raise ReplyDepthError(f"replies remain below depth {max_depth}")
        depth += 1
        children = parents.select(
            "post_id", F.col("author").alias(ANSWERED), F.inline(F.from_json("replies", T.ArrayType(REPLY), {"mode": "FAILFAST"}))
        ).withColumn("depth", F.lit(depth))
        level = write_and_reload(children, f"{work_dir}/level={depth}")
    # All levels in one scan of the work folder.
    out = threads.sparkSession.read.parquet(work_dir)
    return out.select(*columns).dropDuplicates(["post_id", "comment_id"])
