"""Graphs too large for one machine, as tables of links: components and cores.

Every round of these searches is stored, so that a lost executor costs one round at most and the
plan doesn't grow. Tables of nodes are joined by merging, never broadcast: each round would send
them through the driver again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import new_work_dir, write_and_reload


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node that is not a root.

    ``links`` has ``a`` and ``b`` of any type with an order; direction, repeats and links of a node
    to itself do not matter. Each round ties every node's neighbours to the smallest of them, first
    the larger ones and then the smaller ones, until all links point straight to a root.
    """
    work = new_work_dir(links.sparkSession, "components")
    edges = write_and_reload(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), f"{work}/0"
    )
    step = 0
    while True:
        parents = edges.groupBy("node").agg(F.count("*").alias("n"))
        inner = edges.join(parents.select(F.col("node").alias("root")).hint("merge"), "root", "left_semi")
        if parents.where("n > 1").isEmpty() and inner.isEmpty():
            return edges
        step += 1
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("root > node").join(least.hint("merge"), "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(least.hint("merge"), "node")
        smaller = tied.select("node", F.col("least").alias("root")).unionAll(
            tied.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        edges = write_and_reload(smaller.distinct(), f"{work}/{step}")


def core_numbers(links: DataFrame) -> DataFrame:
    """``node``, ``degree`` and ``core``: the largest k for which the node belongs to a group whose
    members all have k links inside it.

    ``links`` has ``a`` and ``b``, every link once in each direction and none to itself. A node's core
    starts at its degree and sinks to the largest k for which k neighbours have at least k, until
    nothing changes. Neighbours are counted by value, so a node with very many of them is no burden.
    """
    work = new_work_dir(links.sparkSession, "cores")
    cores = write_and_reload(links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("degree")).withColumn("core", F.col("degree")), f"{work}/0")
    total, step = None, 0
    downwards = Window.partitionBy("node").orderBy(F.desc("value"))
    while True:
        now = cores.agg(F.sum("core")).first()[0]
        if now == total:
            return cores
        total, step = now, step + 1
        valued = links.join(cores.select(F.col("node").alias("b"), F.col("core").alias("value")).hint("merge"), "b")
        counted = valued.groupBy(F.col("a").alias("node"), "value").agg(F.count("*").alias("n"))
        reached = counted.select("node", F.least("value", F.sum("n").over(downwards)).alias("core"))
        sunk = reached.groupBy("node").agg(F.max("core").alias("core"))
        cores = write_and_reload(cores.drop("core").join(sunk.hint("merge"), "node"), f"{work}/{step}")
