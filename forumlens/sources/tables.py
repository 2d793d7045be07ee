"""Named tables in a data folder: parquet files as they landed, or tables that jobs published there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.session import table_path
from forumlens.sources.store import TableStore

TABLES = ("posts", "post_pages", "threads", "attempts", "raw_comments", "periods", "stop_words")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name``: the published one if there is any, else ``<folder>/<name>.parquet``."""
    published = TableStore(spark, folder).read(name)
    return spark.read.parquet(table_path(folder, name)) if published is None else published


def raw_comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_comments")


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def post_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_pages")


def threads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "threads")


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attempts")


def periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "periods")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")
