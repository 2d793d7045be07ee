"""Helpers of the tests: data folders, DuckDB views, and comparison of rows.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("posts", "post_pages", "threads", "attempts", "raw_comments", "periods", "stop_words")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


def local_session():
    """A local session with scratch folders of its own; stopped when the caller is done."""
    scratch = tempfile.mkdtemp(prefix="forumlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("forumlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str], places: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall()]
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str, places: int = 6) -> None:
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, df.columns, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, f"{len(mismatched)} rows differ, e.g. {mismatched[:3]}"
