"""The training corpus from end to end: known languages, no near duplicates, no test passages,
sources mixed to weight, and shards of equal size.

Every stage takes the session, the documents that the stage before it kept and the folder of
tables, and is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.llm.decontaminate import drop_contaminated
from forumlens.llm.language import fit_languages, with_language
from forumlens.llm.minhash import drop_near_duplicates
from forumlens.llm.mixing import mix_sources
from forumlens.llm.sharding import with_shard
from forumlens.session import new_work_dir, table_path, write_and_reload


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts in none of the languages that the labels name."""
    return with_language(docs, fit_languages(docs)).where("not rejected").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until their sources have their target sizes."""
    return mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of every row."""
    return with_shard(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_test_passages),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the sharded corpus."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, folder), f"{work}/{name}")
    return docs
