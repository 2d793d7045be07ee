"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its five-word shingles. One hash per shingle fills 128 bins with their
smallest values; empty bins borrow from full ones in a fixed random order (optimal
densification). Bands of four bins are the buckets in which similar documents meet: at a
similarity of 0.75 a pair misses all 32 bands five times in a million.

Equal word sequences are one class from the start. In each bucket every class is compared with
the smallest one only, so a bucket gives as many pairs as it has members. This joins most of what
belongs together. Where a bucket still holds several components, their members may have links past
the smallest class. A link to another component needs three quarters of a set in common with it, so
members with too few shingles that other components hold are done. Those that remain are compared
with all others of their bucket, in blocks of bounded size, and each block reports how its members
hang together, not every pair. Links are confirmed on full shingle sets.

Only texts that share a bucket with another class are compared. They are picked out and stored once,
so the whole texts are shuffled once, however many steps compare them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.text import SPACE, words_of
from forumlens.operators.graph import connected_components
from forumlens.session import new_work_dir, table_path, write_and_reload

SHINGLE = 5
#: Least similarity, in per cent.
SIMILARITY = 75
#: Bins of a signature, a power of two, and bins in a band.
BINS = 128
BAND = 4
#: Members and shingles in one half of a block, and shingles counted at once.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1_000_000
_COLUMNS = 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: The bins in each band.
_BANDS = np.arange(BINS).reshape(-1, BAND)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct shingles, from the hashes of the words in order."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    size = min(SHINGLE, len(words))
    if not size:
        return words
    key = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        key = (key + words[i : i + len(key)]) * _ODD
        key ^= key >> np.uint64(32)
    return np.unique(_mix(key))


def _lenders(empty: np.ndarray, full: np.ndarray) -> np.ndarray:
    """The full bin that each empty one borrows from: the first in an order of its own."""
    rank = (empty.astype(np.uint32)[:, None] << np.uint32(16)) | full.astype(np.uint32)
    for factor in (0x85EBCA6B, 0xC2B2AE35):
        rank ^= rank >> np.uint32(15)
        rank *= np.uint32(factor)
    return full[(rank ^ (rank >> np.uint32(16))).argmin(axis=1)]


def bands(found: np.ndarray) -> np.ndarray:
    """One bucket key per band of the signature of a non-empty shingle set."""
    bins = (found >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = bins[first]
    signature = np.zeros(BINS, dtype=np.uint64)
    signature[full] = found[first]
    empty = np.setdiff1d(np.arange(BINS), full, assume_unique=True)
    if len(empty):
        signature[empty] = signature[_lenders(empty, full)]
    key = np.arange(len(_BANDS), dtype=np.uint64)
    for column in signature[_BANDS].T:
        key = _mix(key * _ODD + column)
    return key.view(np.int64)


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(text, SPACE), lambda w: F.xxhash64(w))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_key`` (equal for equal word sequences), ``n_shingles`` and ``buckets``."""

    @F.pandas_udf("sequence string, n_shingles long, buckets array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t) for t in texts]
        return pd.DataFrame(
            {
                "sequence": [xxhash.xxh3_128_hexdigest(np.ascontiguousarray(t, np.int64)) for t in texts],
                "n_shingles": [len(s) for s in sets],
                "buckets": [bands(s) if len(s) else [] for s in sets],
            }
        )

    # Documents without words are alone, each in a class of its own.
    own = F.when(F.col("s.n_shingles") > 0, F.col("s.sequence")).otherwise(F.concat(F.lit("id "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    signed = docs.select("doc_id", sign(_word_hashes(F.col("text"))).alias("s"))
    return signed.select("doc_id", own.alias("class_key"), "s.n_shingles", "s.buckets")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of document ids whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out, known, last = [], None, None
        for x, y in zip(left, right):
            if last is None or not np.array_equal(y, last):
                known, last = shingles(y), y
            mine = shingles(x)
            both = len(np.intersect1d(mine, known, assume_unique=True))
            out.append(both > 0 and 100 * both >= SIMILARITY * (len(mine) + len(known) - both))
        return pd.Series(out, dtype=bool)

    texts = docs.select("doc_id", "text")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(similar(_word_hashes(F.col("left")), _word_hashes(F.col("right")))).select("a", "b").distinct()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        low, high = np.searchsorted(column, (first, first + _COLUMNS))
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        common += held @ held.T
    return common


def linked_members(members: pd.DataFrame) -> pd.DataFrame:
    """Links that join the components of these members: at most one (``a``, ``b``) for each member.

    ``members`` has ``doc_id``, ``root``, ``n_shingles`` and ``shared``, the shingles that other
    components hold as well.
    """
    common, n = _common(members["shared"].tolist()), members["n_shingles"].to_numpy()
    roots = members["root"].to_numpy()
    linked = 100 * common >= SIMILARITY * (n[:, None] + n[None] - common)
    linked |= roots[:, None] == roots[None]
    first, before = np.arange(len(members)), None
    while before is None or (first != before).any():
        before, first = first, np.where(linked, first[None], len(members)).min(axis=1)
    ids = members["doc_id"].to_numpy()
    joined = roots != roots[first]
    return pd.DataFrame({"a": ids[joined], "b": ids[first[joined]]})


def links_between_components(docs: DataFrame, members: DataFrame, work: str) -> DataFrame:
    """Links (``a``, ``b``) between ``members`` (``doc_id``, ``root``, ``bucket``) of one bucket in different components."""

    @F.pandas_udf("array<long>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t).view(np.int64))

    holders = members.select("doc_id", "root").distinct()
    texts = docs.select("doc_id", "text").where(F.size(words_of(F.col("text"), SPACE)) > 0).join(holders, "doc_id")
    sets = texts.select("doc_id", "root", F.xxhash64("text").alias("text_key"), found(_word_hashes(F.col("text"))).alias("found"))
    sets = write_and_reload(sets, f"{work}/sets")
    spread = sets.select("doc_id", "root", "text_key", F.size("found").alias("n_shingles"), F.explode("found").alias("shingle"))
    elsewhere = spread.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    shared = spread.join(elsewhere, "shingle").groupBy("doc_id", "root", "text_key", "n_shingles").agg(F.collect_list("shingle").alias("shared"))
    able = write_and_reload(shared.where(100 * F.size("shared") >= SIMILARITY * F.col("n_shingles")), f"{work}/able")

    placed = members.select("doc_id", "bucket").join(able.select("doc_id", "root", F.size("shared").alias("size")), "doc_id")
    # Buckets with the same members have the same links, so one of them is compared. Sums of hashes tell
    # the members; halves of hashes, as sums of whole ones would overflow.
    same = [F.sum(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(i)), 32)).alias(f"members_{i}") for i in range(3)]
    buckets = placed.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.sum("size").alias("size"), *same
    )
    buckets = buckets.where("low < high").groupBy("n", "size", "members_0", "members_1", "members_2").agg(F.min("bucket").alias("bucket"))
    parts = F.greatest(F.ceil(F.col("n") / BLOCK_MEMBERS), F.ceil(F.col("size") / BLOCK_SHINGLES)).cast("int")
    buckets = buckets.select("bucket", parts.alias("parts"))
    # Every two parts of a bucket are a block; a member goes to all blocks of its part.
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    spread = members.select("doc_id", "bucket").join(buckets, "bucket").withColumn("part", part).withColumn("other", F.explode(others))
    blocks = spread.select("doc_id", "bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    compared = blocks.join(able, "doc_id").groupBy("bucket", "one", "two")
    return compared.applyInPandas(lambda block: linked_members(block), "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    One row per input row. A text of fewer than five words is one shingle; a null, empty or
    blank text has none and is linked with nothing. Rows that repeat a ``doc_id`` are one
    document, linked by any of its texts; rows without an id are in no component.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near_duplicates")
    signed = write_and_reload(signatures(docs), f"{work}/signatures")
    classes = signed.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    leaders = signed.join(classes, (signed["class_key"] == classes["class_key"]) & (F.col("doc_id") == F.col("class_id")), "left_semi")
    spread = leaders.select("doc_id", F.explode("buckets").alias("bucket"))
    centres = spread.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last").drop("last")
    members = write_and_reload(spread.join(centres, "bucket"), f"{work}/members")
    # Merged, not broadcast: the ids grow with the table.
    texts = docs.select("doc_id", "text").join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    texts = write_and_reload(texts, f"{work}/texts")
    stars = members.where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = write_and_reload(confirmed(stars, texts), f"{work}/links")
    roots = connected_components(links)

    # Buckets that still hold several components: their members may have links past the centre.
    placed = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    open_members = write_and_reload(placed.join(mixed, "bucket", "left_semi").select("doc_id", "root", "bucket"), f"{work}/open")
    further = write_and_reload(links_between_components(texts, open_members, work), f"{work}/further")
    if not further.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(further))

    classed = signed.select("doc_id", "n_shingles", "class_key").join(classes, "class_key")
    return classed.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "class_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, whole."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is the one to keep."""
    found = near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
