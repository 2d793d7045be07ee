"""Reply jobs: the network of who answers whom, built from the landed comment trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import DEFAULT, Study
from forumlens.operators import ingest as ing
from forumlens.operators import replies as rep
from forumlens.plans.ingest import post_store
from forumlens.session import new_work_dir, write_and_reload
from forumlens.sources import tables
from forumlens.sources.threads import ANSWERED, COMMENT_COLUMNS, flatten_threads


def _comments_and_posts(spark: SparkSession, folder: str, study: Study) -> tuple[DataFrame, DataFrame]:
    """Comments with the author they answer, and the stored posts of the study."""
    posts = ing.scan_posts_in_range(post_store(spark, folder, study), study)
    levels = new_work_dir(spark, "thread_levels")
    comments = flatten_threads(tables.threads(spark, folder), levels, study.max_reply_depth, (*COMMENT_COLUMNS, ANSWERED))
    return comments, posts


def reply_network(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The weighted graph of replies between the authors of each community."""
    comments, posts = _comments_and_posts(spark, folder, study)
    return rep.reply_network(rep.human_replies(comments, posts, study))


def reply_mixing(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """How often authors answer people of their own community, against chance, year by year."""
    comments, posts = _comments_and_posts(spark, folder, study)
    written = comments.join(posts.select("post_id", "sub"), "post_id")
    homes = write_and_reload(rep.author_homes(written, study), new_work_dir(spark, "author_homes"))
    return rep.reply_mixing(rep.human_replies(comments, posts, study), homes)


def reply_circles(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Authors who keep talking among themselves, and how tightly each circle is knit."""
    return rep.reply_circles(reply_network(spark, folder, study))
