"""Exact, repeatable random ranks at any scale: samples, splits and folds of exact size.

Every row gets a 64-bit hash of (salt, key). Ranking all rows by that hash with one global
sort would end in a single task, so ranks are found in two passes instead: the rows are
counted per hash bucket (the top bits of the hash; a small table of at most ``2**bits``
rows per group), cumulative bucket counts give each bucket's first rank, and only inside a
bucket are rows ordered. Buckets hold about ``rows / 2**bits`` rows each, so no task sees
more than a sliver of the data. The same salt and input always give the same ranks, and
every row has the same chance of any rank.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per hash bucket to aim for; buckets are ordered inside one task each.
ROWS_PER_BUCKET = 50_000
MAX_BITS = 20


def salted_hash(salt: str, key: str = "comment_id") -> F.Column:
    """A uniform 64-bit hash of the salt and the row key."""
    return F.xxhash64(F.lit(salt), F.col(key))


def _bits_for(rows: int) -> int:
    """Hash bits so that buckets hold about ``ROWS_PER_BUCKET`` rows."""
    wanted = math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET)) if rows > ROWS_PER_BUCKET else 1
    return max(1, min(MAX_BITS, wanted))


def _bucket(h: F.Column, bits: int) -> F.Column:
    # An arithmetic shift keeps the order of signed hashes.
    return F.shiftright(h, 64 - bits)


def smallest_by_hash(df: DataFrame, n: int, salt: str, key: str = "comment_id") -> DataFrame:
    """The ``n`` rows with the smallest salted hash (ties by key): an exact-size sample
    without replacement. Fails when ``df`` has fewer than ``n`` rows."""
    total = df.count()
    if n > total:
        raise ValueError(f"cannot take {n} rows from {total}")
    if n == total:
        return df
    if n == 0:
        return df.limit(0)
    bits = _bits_for(total)
    keyed = df.withColumn("_h", salted_hash(salt, key)).withColumn("_b", _bucket(F.col("_h"), bits))
    boundary = _boundary_bucket(keyed, n)
    below = keyed.where(F.col("_b") < F.lit(boundary["bucket"]))
    edge = keyed.where(F.col("_b") == F.lit(boundary["bucket"]))
    # One bucket, about rows / 2**bits rows, ordered in one window.
    w = Window.partitionBy("_b").orderBy("_h", key)
    edge_kept = edge.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.lit(boundary["need"])).drop("_r")
    return below.unionByName(edge_kept).drop("_h", "_b")


def _boundary_bucket(keyed: DataFrame, n: int) -> dict:
    """The bucket holding the ``n``-th smallest hash, and how many of its rows are needed."""
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("c"))
    # The cumulative count runs over the bucket table (at most 2**MAX_BITS rows).
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
    row = (
        cum.where((F.col("before") < n) & (F.col("before") + F.col("c") >= n))
        .select("_b", (F.lit(n) - F.col("before")).alias("need"))
        .first()
    )
    return {"bucket": row["_b"], "need": row["need"]}


def flag_smallest(df: DataFrame, n: int, salt: str, name: str, key: str = "comment_id") -> DataFrame:
    """Add boolean ``name``: true on the ``n`` rows with the smallest salted hash."""
    chosen = smallest_by_hash(df.select(key), n, salt, key).withColumn(name, F.lit(True))
    return df.join(chosen, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def rank_within(df: DataFrame, by: str, salt: str, key: str = "comment_id") -> DataFrame:
    """Add ``rank`` (0-based) of each row within its ``by`` group, by salted hash.

    The table of per-group bucket offsets has at most ``groups * 2**bits`` rows; the join
    with it is planned by its size.
    """
    total = df.count()
    bits = min(16, _bits_for(total))
    keyed = df.withColumn("_h", salted_hash(salt, key)).withColumn("_b", _bucket(F.col("_h"), bits))
    counts = keyed.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(by, "_b", F.coalesce(F.sum("c").over(w), F.lit(0)).alias("_off"))
    within = Window.partitionBy(by, "_b").orderBy("_h", key)
    return (
        keyed.join(offsets, [by, "_b"])
        .withColumn("rank", F.col("_off") + F.row_number().over(within) - 1)
        .drop("_h", "_b", "_off")
    )


def sample_size(rows: int, wanted: int) -> int:
    """The sample size: ``wanted``, or half the rows (rounded down) when there are fewer
    than twice as many rows as wanted."""
    return wanted if rows >= 2 * wanted else rows // 2


def sample_exact(df: DataFrame, wanted: int, seed: int, key: str = "comment_id") -> DataFrame:
    """An exact-size, repeatable random sample without replacement."""
    n = sample_size(df.count(), wanted)
    return smallest_by_hash(df, n, f"sample:{seed}", key)


def train_test_split(sample: DataFrame, test_fraction: float, seed: int, key: str = "comment_id") -> DataFrame:
    """Tag ``category`` 'Test' on exactly ``ceil(test_fraction * n)`` rows, else 'Train';
    unstratified and repeatable."""
    n_test = math.ceil(test_fraction * sample.count())
    flagged = flag_smallest(sample, n_test, f"split:{seed}", "_test", key)
    return flagged.withColumn("category", F.when(F.col("_test"), F.lit("Test")).otherwise(F.lit("Train"))).drop(
        "_test"
    )


def stratified_folds(train: DataFrame, k: int, seed: int, label: str = "sub", key: str = "comment_id") -> DataFrame:
    """Assign ``fold`` in 0..k-1 so that within each label, fold sizes differ by at most 1."""
    ranked = rank_within(train, label, f"folds:{seed}", key)
    return ranked.withColumn("fold", (F.col("rank") % k).cast("int")).drop("rank")
