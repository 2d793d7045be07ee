"""The table store, and the corpus built from landings over several runs."""

import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_folder, duck, rows_of_spark
from forumlens.plans import activity, landings
from forumlens.sources.store import TableStore

TABLES = ("post_store", "bad_pages", "raw_comments", "curated_comments")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_matches_sql(spark, folder):
    folder = data_folder(folder)
    assert_same_rows(landings.corpus_from_landings(spark, folder), duck(folder), landings.CORPUS_FROM_LANDINGS_SQL)


def test_second_run_changes_nothing(spark, small, tmp_path):
    out = str(tmp_path / "corpus")
    first = rows_of_spark(landings.corpus_from_landings(spark, small, out=out))
    store = TableStore(spark, out)
    before = {name: store.location(name) for name in TABLES}
    assert rows_of_spark(landings.corpus_from_landings(spark, small, out=out)) == first
    assert {name: store.location(name) for name in TABLES} == before
    # A later job finds the corpus by name.
    assert activity.category_share(spark, out).agg(F.sum("n")).first()[0] == len(first)


def test_landings_in_parts_give_the_same_tables(spark, small, tmp_path):
    at_once, in_parts = str(tmp_path / "once"), str(tmp_path / "parts")
    landings.corpus_from_landings(spark, small, out=at_once)
    for part in (0, 1):
        folder = str(tmp_path / f"landing{part}")
        for name, key in (("posts", "post_id"), ("post_pages", "page_id"), ("threads", "post_id")):
            table = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
            # All posts are there from the start; pages and threads arrive in two parts.
            if name != "posts":
                table = table.where(F.abs(F.xxhash64(key)) % 2 == part)
            table.write.parquet(f"{folder}/{name}.parquet")
        landings.corpus_from_landings(spark, folder, out=in_parts)
    for name in ("post_store", "curated_comments"):
        assert rows_of_spark(TableStore(spark, in_parts).read(name)) == rows_of_spark(TableStore(spark, at_once).read(name))


def test_stopped_write_leaves_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("t") is None
    store.write("t", spark.range(3))

    def stop(folder):
        spark.range(9).write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.publish("t", stop)
    assert store.read("t").count() == 3
    assert store.write("t", spark.range(4)).count() == 4
    assert store.write("t", spark.range(0)).count() == 0
