"""Contamination against a plain search, long texts, and the whole pipeline on tables with odd columns."""

import random

import pytest
from pyspark.sql import functions as F

from forumlens.llm import decontaminate

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_contamination_matches_a_plain_search(spark):
    rng = random.Random(6)
    words = "a b c d".split()
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(6)))) for i in range(12)]
    texts = [(i, " ".join(rng.choices(words + ["x", "y"], k=rng.randrange(40)))) for i in range(150)]
    window = 3

    def plain(text):
        said, hit, named = text.split(), set(), set()
        for item, wanted in items:
            wanted = wanted.split()
            size = min(window, len(wanted))
            for k in range(len(wanted) - size + 1 if size else 0):
                for i in range(len(said) - size + 1):
                    if said[i : i + size] == wanted[k : k + size]:
                        hit.update(range(i, i + size))
                        named.add(str(item))
        return len(said), len(hit), sorted(named)

    found = decontaminate.contamination(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window
    )
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found.collect()} == {i: plain(t) for i, t in texts}


def test_frequent_short_item_in_a_very_long_text(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("hit and "), 500_000).alias("text"))
    items = spark.createDataFrame([(1, "hit")], "item_id long, text string")
    row = decontaminate.contamination(docs, items).first()
    assert (row["n_words"], row["n_hit"], len(row["spans"])) == (1_000_000, 500_000, 500_000)


def test_pipeline_with_clashing_columns(spark, small, tmp_path):
    folder = str(tmp_path)
    clashing = ["first", "last", "cut", "whole", "copies", "target", "source_size", "size", "key", "shard", "bucket", "root"]
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumns({c: F.lit(c) for c in clashing})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{small}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert set(out.columns) == set(docs.columns)
    assert out.count() > 0
    assert out.where(" or ".join(f"{c} <> '{c}'" for c in clashing if c != "shard")).count() == 0
    assert {r["shard"] for r in out.select("shard").distinct().collect()} <= set(range(8))
