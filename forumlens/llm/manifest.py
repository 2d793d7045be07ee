"""Merkle manifest of a data set: one root digest, and for every row the proof that leads to it.

Rows are leaves. Within a group (a language) they stand in order of their id, and every eight
neighbours become one node until one is left; the groups' own roots are joined the same way. A
row with its proof can be checked against the root alone, see :func:`folded_root`.

Leaves are cut into blocks of 4,096. A block joins its own leaves. Above that, blocks work in
rounds like a butterfly network: in each round a block swaps digests with the blocks at its own
place in the seven neighbouring groups, and all of them compute the same parent. When the rounds
end every block knows the root and all digests beside its way up, so nothing has to be handed
down, and no task ever sees more than one block.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import new_work_dir, write_and_reload

FANOUT = 8
#: Levels that a block computes by itself, and its leaves.
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS
#: Hexadecimal digits of a digest.
_DIGEST = 64


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's byte count, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(digests: list[str], n: int) -> list[list[str]]:
    """The nodes of one block, leaves first, up to its own root; its tree has ``n`` leaves."""
    levels = [digests]
    while len(levels) <= BLOCK_LEVELS and FANOUT ** (len(levels) - 1) < n:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_proofs(digests: list[str], n: int, above: str) -> list[str]:
    """Per leaf of a block, the digests beside its way up; ``above`` holds those above the block."""
    proofs = [above]
    for level in reversed(_levels(digests, n)[:-1]):
        runs = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        proofs = ["".join(run[:i] + run[i + 1 :]) + up for run, up in zip(runs, proofs) for i in range(len(run))]
    return proofs


def _swap(nodes: DataFrame, stride: int) -> DataFrame:
    """One round: every node gets the digest of its parent, and the digests beside it.

    ``nodes`` has ``tree``, ``place`` and ``n`` (nodes of the tree), ``digest``, that of the
    ancestor so far, and ``above``, the digests beside the way to it. ``stride`` nodes share an
    ancestor. A short last group also answers for the places that it lacks.
    """
    joined = F.col("n") > stride
    nodes = nodes.withColumn("child", F.expr(f"place div {stride}")).withColumn("lane", F.expr(f"place % {stride}"))
    width = F.least(F.lit(stride).cast("long"), F.col("n") - F.col("child") * stride)
    alone = (F.col("child") % FANOUT == 0) & ((F.col("child") + 1) * stride >= F.col("n"))
    lanes = F.when(alone, F.array("lane")).otherwise(F.sequence("lane", F.lit(stride - 1).cast("long"), width))
    sent = nodes.withColumn("to", F.explode(lanes)).groupBy("tree", "n", F.expr(f"child div {FANOUT}").alias("parent"), "to")
    met = sent.agg(F.array_sort(F.collect_list(F.struct("child", "digest", "place", "above", (F.col("lane") == F.col("to")).alias("here")))).alias("run"))
    placed = met.select("tree", "n", "run", F.explode(F.filter("run", lambda m: m["here"])).alias("me"))
    beside = F.transform(F.filter("run", lambda m: m["child"] != F.col("me.child")), lambda m: m["digest"])
    return placed.select(
        "tree",
        "me.place",
        "n",
        F.when(joined, F.sha2(F.array_join(F.col("run.digest"), ""), 256)).otherwise(F.col("me.digest")).alias("digest"),
        F.when(joined, F.concat("me.above", F.array_join(beside, ""))).otherwise(F.col("me.above")).alias("above"),
    )


def _climb(nodes: DataFrame, most: int) -> DataFrame:
    """All rounds for trees of at most ``most`` nodes: ``digest`` becomes the root's."""
    stride = 1
    while stride < most:
        nodes = _swap(nodes, stride)
        stride *= FANOUT
    return nodes


def merkle_proofs(leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with its place in the manifest and its proof.

    Adds ``place`` and ``n_leaves`` (within the group), ``tree`` and ``n_trees`` (the group among
    the groups), ``subroot``, ``root`` and ``proof``, the digests beside the row's way to the root,
    from the leaf up and from left to right. Null groups and ids come first; rows with equal ids
    stand in order of their digests. An empty table gives no rows.
    """
    work = new_work_dir(leaves.sparkSession, "merkle")
    # Sorted ranges, each with its rows numbered: a hot group spans many ranges.
    ranges = leaves.repartitionByRange(group, order, leaf).sortWithinPartitions(group, order, leaf)
    stored = write_and_reload(ranges.withColumn("_at", F.monotonically_increasing_id()), f"{work}/leaves").withColumn("_range", F.shiftright("_at", 33))
    counts = stored.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(F.min("_at").alias("first"), F.count("*").alias("rows"))
    # One row per range and group: windows over them stay small.
    same = Window.partitionBy("_group")
    before = F.coalesce(F.sum("rows").over(same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    trees = counts.select(
        "_group",
        "_part",
        (before - F.col("first")).alias("shift"),
        F.sum("rows").over(same).alias("n_leaves"),
        (F.dense_rank().over(Window.orderBy("_group")) - 1).cast("long").alias("tree"),
    )
    trees = write_and_reload(trees, f"{work}/trees")
    sizes = trees.agg(F.coalesce(F.max("n_leaves"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()
    most, n_trees = int(sizes[0]), int(sizes[1])
    here = (F.col("_range") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))
    placed = stored.join(trees, here).withColumn("place", F.col("_at") + F.col("shift")).withColumn("block", F.expr(f"place div {BLOCK}"))

    def join_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        digests = rows.sort_values("place")["leaf"].tolist()
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "n_leaves": [key[2]], "digest": [_levels(digests, key[2])[-1][0]]})

    leaves_only = placed.select("tree", "block", "n_leaves", "place", F.col(leaf).alias("leaf"))
    blocks = leaves_only.groupBy("tree", "block", "n_leaves").applyInPandas(join_block, "tree long, place long, n_leaves long, digest string")
    blocks = blocks.withColumn("n", F.expr(f"(n_leaves + {BLOCK - 1}) div {BLOCK}")).withColumn("above", F.lit(""))
    blocks = write_and_reload(_climb(blocks, -(-most // BLOCK)).withColumnRenamed("digest", "subroot"), f"{work}/blocks")
    tops = blocks.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("n"), F.col("subroot").alias("digest"), F.lit("").alias("above"))
    tops = _climb(tops, n_trees).select(F.col("place").alias("tree"), F.col("digest").alias("root"), F.col("above").alias("top"))
    ways = blocks.join(tops, "tree").select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("above", "top").alias("above"))

    kept = placed.select(*leaves.columns, "place", "n_leaves", "tree", F.lit(n_trees).cast("long").alias("n_trees"), "block")
    schema = kept.drop("block").schema.add("subroot", "string").add("root", "string").add("proof", "string")

    def prove(rows: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        rows, way = rows.sort_values("place"), way.iloc[0]
        proofs = _block_proofs(rows[leaf].tolist(), int(rows["n_leaves"].iloc[0]), way["above"])
        return rows.drop(columns="block").assign(subroot=way["subroot"], root=way["root"], proof=proofs)

    return kept.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(prove, schema)


def _steps(place: str, n: str) -> Column:
    """For each level from ``place`` up in a tree of ``n`` leaves: place in the run and the run's length."""

    def step(size: Column) -> Column:
        at = F.floor(F.col(place) / size).cast("long")
        nodes = F.ceil(F.col(n) / size).cast("long")
        return F.struct((at % FANOUT).cast("int").alias("at"), F.least(F.lit(FANOUT).cast("long"), nodes - at + at % FANOUT).cast("int").alias("run"))

    # Leaves below a node of each level, up to the largest that a long can hold.
    sizes = F.array(*[F.lit(FANOUT**level).cast("long") for level in range(21)])
    return F.transform(F.filter(sizes, lambda size: size < F.col(n)), step)


def folded_root(leaf: Column) -> Column:
    """The root that ``leaf`` leads to with the row's proof from :func:`merkle_proofs`.

    It equals ``root`` only when the row is what it was when the manifest was made.
    """
    proof = F.col("proof").cast("binary")

    def join(so_far: Column, step: Column) -> Column:
        left, right = step["at"] * _DIGEST, (step["run"] - step["at"] - 1) * _DIGEST
        run = F.concat(F.substr(proof, so_far["next"], left), so_far["digest"], F.substr(proof, so_far["next"] + left, right))
        return F.struct(F.sha2(run, 256).cast("binary").alias("digest"), (so_far["next"] + left + right).alias("next"))

    start = F.struct(leaf.cast("binary").alias("digest"), F.lit(1).alias("next"))
    steps = F.concat(_steps("place", "n_leaves"), _steps("tree", "n_trees"))
    return F.aggregate(steps, start, join, lambda end: end["digest"].cast("string"))
