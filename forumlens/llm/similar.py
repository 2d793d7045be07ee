"""Search for similar documents by their spots, in partitions by set length.

Sets whose lengths differ too much can't be similar, so a set is filed under its own length class
and the next one. There it stands under the first spots of an order that all sets share, rare
spots before frequent ones: of a set of n spots, two similar sets always share one of the first
``n - least * n + 1``. Each group of sets filed together is compared with one member first. Groups that
still hold several components are then compared in blocks, where the set lengths and a short
parity sketch rule most pairs out before the Jaccard similarity is taken.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.spots import likeness, spots
from forumlens.operators.graph import connected_components
from forumlens.operators.text import frequent_terms
from forumlens.session import new_work_dir, write_and_reload

#: Least Jaccard similarity of similar documents.
LEAST = 0.75
#: Spots above this share of all occurrences come last in the order: 4,000 at most.
FREQUENT = 0.0005
#: Members in one half of a block.
BLOCK_MEMBERS = 64
#: 64-bit words of a sketch.
SKETCH = 4


def parity(found: Column) -> Column:
    """For each of 256 bits, whether an odd number of spots falls on it.

    The bits in which two sketches differ are at most as many as the spots that only one set has.
    """

    def word(k: int) -> Column:
        def flip(bits: Column, spot: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spot, 2).bitwiseAND(F.lit(63)))
            return F.when(spot.bitwiseAND(F.lit(SKETCH - 1)) == k, bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(found, F.lit(0).cast("long"), flip)

    return F.struct(*[word(k).alias(f"p{k}") for k in range(SKETCH)])


def filed(sets: DataFrame, least: float) -> DataFrame:
    """``id`` and ``bucket``: similar sets share at least one bucket."""
    frequent = [row["term"] for row in frequent_terms(sets, FREQUENT, FREQUENT / 2, "spots").collect()]
    ordered = F.concat(F.filter("spots", lambda s: ~s.isin(frequent)), F.filter("spots", lambda s: s.isin(frequent)))
    n = F.size("spots")
    # Slightly wide classes, so that rounding never puts similar sets two classes apart.
    length = F.floor(F.ln(n) / (-math.log(least) * (1 + 1e-9)))
    first = F.slice(ordered, 1, n - F.ceil(n * least - 1e-9).cast("int") + 1)
    spread = sets.select("id", length.alias("length"), F.explode(first).alias("spot"))
    return spread.select("id", F.explode(F.array(F.xxhash64("spot", "length"), F.xxhash64("spot", F.col("length") + 1))).alias("bucket"))


def links_in_blocks(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) between components whose members (``id``, ``root``) share a ``bucket``.

    A member names one similar component in each block, so the result stays in proportion to the
    members compared. It is empty only if no two components are linked.
    """
    buckets = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    buckets = buckets.where("low < high").select("bucket", F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    spread = members.join(buckets, "bucket").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sketched = sets.select("id", "spots", parity(F.col("spots")).alias("parity"))
    blocks = (
        spread.join(sketched, "id")
        .groupBy("bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
        .agg(F.collect_list(F.struct("root", "part", "spots", "parity")).alias("held"))
    )

    def similar(x: Column, y: Column) -> Column:
        n = F.size(x["spots"]) + F.size(y["spots"])
        apart = sum(F.bit_count(x["parity"][f"p{k}"].bitwiseXOR(y["parity"][f"p{k}"])) for k in range(SKETCH))
        return (x["root"] != y["root"]) & (n - apart >= least * (n + apart) - 1e-6) & (likeness(x["spots"], y["spots"], least) >= least)

    def nearest(x: Column) -> Column:
        return F.struct(x["root"].alias("a"), F.array_min(F.transform(F.filter("right", lambda y: similar(x, y)), lambda y: y["root"])).alias("b"))

    halves = blocks.select(
        F.filter("held", lambda m: m["part"] == F.col("one")).alias("left"), F.filter("held", lambda m: m["part"] == F.col("two")).alias("right")
    )
    return halves.select(F.inline(F.transform("left", nearest))).where("b is not null").distinct()


def similar_documents(docs: DataFrame, least: float = LEAST) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable over documents whose spots have a
    Jaccard similarity of ``least`` or more.

    One row per input row. Equal texts belong together, null and empty ones too. A row without an id
    takes the component of the documents with its fingerprint, or null. Rows that repeat an id are
    compared each by its own text.
    """
    work = new_work_dir(docs.sparkSession, "similar_documents")
    found = docs.select("doc_id", spots(F.col("text")).alias("spots"))
    signed = write_and_reload(found.withColumn("print", F.sha2(F.array_join("spots", ","), 256)), f"{work}/signed")
    classes = signed.groupBy("print").agg(F.min("doc_id").alias("id"), F.first("spots").alias("spots"))
    classes = write_and_reload(classes, f"{work}/classes")
    sets = classes.where("id is not null").select("id", "spots")

    spread = write_and_reload(filed(sets, least), f"{work}/filed")
    # Each group is compared with a member drawn by hash, so a document meets many different ones.
    drawn = F.min(F.struct(F.xxhash64("id", "bucket").alias("draw"), "id"))["id"]
    centres = spread.groupBy("bucket").agg(drawn.alias("centre"), F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = write_and_reload(spread.join(centres.select("bucket", "centre"), "bucket").where("id <> centre"), f"{work}/members")
    pairs = members.select("id", "centre").distinct()
    compared = pairs.join(sets, "id").join(sets.select(F.col("id").alias("centre"), F.col("spots").alias("others")), "centre")
    links = compared.where(likeness(F.col("spots"), F.col("others"), least) >= least).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    step = 0
    while True:
        roots = connected_components(links)
        placed = members.select("id", "bucket").join(roots.select(F.col("node").alias("id"), "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        further = write_and_reload(links_in_blocks(placed, sets, least), f"{work}/further={step}")
        if further.isEmpty():
            break
        links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(further)
        step += 1
    classed = signed.select("doc_id", "print").join(classes.select("print", "id"), "print")
    return classed.join(roots, F.col("id") == F.col("node"), "left").select("doc_id", F.coalesce("root", "id").alias("component_id"))
