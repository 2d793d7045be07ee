"""From landed files to the curated corpus, kept as named tables that grow from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.config import DEFAULT, Study
from forumlens.operators import curate as cur
from forumlens.operators import ingest as ing
from forumlens.plans.curation import CURATED_CTES
from forumlens.plans.ingest import LANDED_CTES, flattened_comments
from forumlens.session import configure, new_work_dir, write_and_reload
from forumlens.sources import pages as pg
from forumlens.sources import tables
from forumlens.sources.store import TableStore

CORPUS_FROM_LANDINGS_SQL = f"""
WITH {LANDED_CTES},
raw_comments AS (SELECT * FROM landed_comments),
{CURATED_CTES}
SELECT * FROM curated
"""


def update_raw_comments(spark: SparkSession, folder: str, store: TableStore, study: Study = DEFAULT) -> DataFrame:
    """Merge the landed pages and threads of ``folder`` into the tables ``post_store``,
    ``bad_pages`` and ``raw_comments`` of ``store``; returns the raw comments.

    Posts keep their newest fetch and comments their newest landing. What landed before need not
    be in ``folder`` any more. Comments of posts that are not stored, or not of the study, are left
    out; they enter when a later run brings both the post and the thread.
    """
    configure(spark)
    parsed = write_and_reload(pg.parse_pages(tables.post_pages(spark, folder)), new_work_dir(spark, "parsed_pages"))
    bad, known_bad = pg.quarantine(parsed), store.read("bad_pages")
    store.write("bad_pages", bad if known_bad is None else known_bad.unionByName(bad).dropDuplicates(["page_id"]))

    fetches = ing.stored_posts(tables.posts(spark, folder)).unionByName(ing.landed_posts(pg.page_entries(parsed)))
    known = store.read("post_store")
    posts = store.write("post_store", ing.newest_posts(fetches if known is None else fetches.unionByName(known)))

    comments, known = flattened_comments(spark, folder, study), store.read("raw_comments")
    if known is not None:
        comments = ing.newer_comments(comments, known)
    return store.write("raw_comments", ing.enrich_comments(comments, ing.scan_posts_in_range(posts, study)))


def corpus_from_landings(spark: SparkSession, folder: str, study: Study = DEFAULT, out: str | None = None) -> DataFrame:
    """Bring the raw comments and the curated corpus up to date with what has landed in ``folder``.

    Both are tables of the store at ``out``: jobs given that path as their folder read them by name.
    ``out`` may be ``folder`` itself; by default it is a new folder below the checkpoint folder. A
    repeated run changes nothing, and a run after a stop goes on from the tables that were complete.
    """
    store = TableStore(spark, out or new_work_dir(spark, "corpus"))
    raw = update_raw_comments(spark, folder, store, study)
    return store.write("curated_comments", cur.curate(raw, study, key=("post_id", "comment_id")))
