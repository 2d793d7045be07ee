"""Stage files between jobs: parquet tables and CSV interchange files.

CSV is for tools outside Spark. Text is kept exactly: quoted multi-line fields, doubled
quotes, commas, leading and trailing blanks and any Unicode. Only an empty unquoted field
means null; an empty string is written quoted, so the two stay apart. Values such as
``NA`` or ``null`` are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("sub", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV folder (one file per partition)."""
    writer = df.write.mode("overwrite")
    for key, value in _CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(path)


# What the reader returns for a quoted empty field, so it is not taken for null.
_EMPTY_SENTINEL = "\u0000forumlens-empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    An unquoted empty field is null; a quoted empty field is the empty string.
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    for key, value in _CSV_OPTIONS.items():
        reader = reader.option(key, _EMPTY_SENTINEL if key == "emptyValue" else value)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
