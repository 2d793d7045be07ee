"""Mixing of sources to target weights by capped water-filling.

Each source gets a share of the words by its weight, but at most ``max_epochs`` times what it
holds; what a capped source leaves is shared again by weight. A source is then taken in whole
repetitions, and a seeded part of it once more. The part is cut at one hash value per source,
so the choice for a document needs only its own row and the small table of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.text import SPACE, text_key, words_of
from forumlens.session import new_work_dir, table_path, write_and_reload

MAX_EPOCHS = 3
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.size(words_of(text, SPACE)).cast("long")


def draw(seed: int) -> Column:
    """The seeded 64-bit draw of a document, from its id and its text."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), text_key(F.col("text")))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of sources with ``source``, ``source_size`` and ``weight``.

    The targets add up to the total size. A source is capped when its cap per unit of weight
    lies below the level at which the others share the rest.
    """
    cap = max_epochs * F.col("source_size")
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    upto = by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level if every source before this one is capped and this one is not.
    level = (F.col("total") - (F.col("capped") - cap)) / F.col("open_weight")
    return (
        sizes.withColumns(
            {"total": F.sum("source_size").over(everything), "capped": F.sum(cap).over(upto), "open_weight": F.sum("weight").over(after)}
        )
        .withColumn("level", F.when(level * F.col("weight") <= cap, level))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating, by source name in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (rank - 1) % cycle + 1)


def mixing_plan(docs: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``whole`` and ``cut``.

    A document is taken ``whole`` times, and once more if its draw is not above ``cut``. The
    cut is where the running size in order of the draws is nearest to what is still missing. It is found by
    the totals of draw buckets first and inside one bucket after that, so no task sees a whole
    source.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    sized = write_and_reload(sized, new_work_dir(docs.sparkSession, "mixing_sizes"))
    bucket = F.shiftright("draw", 64 - _BUCKET_BITS)
    totals = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    sources = source_targets(cyclic_weights(totals.groupBy("source").agg(F.sum("size").alias("source_size"))), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(epochs + 1e-9).cast("int")).withColumn(
        "missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    named = sources.select(F.col("source").alias("name"), "missing")
    same = F.col("source").eqNullSafe(F.col("name"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The bucket in which the running size passes what is missing.
    edges = (
        totals.withColumn("before", F.sum("size").over(running) - F.col("size"))
        .join(named, same)
        .where("before <= missing and missing < before + size")
        .select("name", F.col("bucket").alias("edge"), "before", "missing")
    )
    inside = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        sized.join(edges, same & (bucket == F.col("edge")))
        .withColumn("upto", F.col("before") + F.sum("size").over(inside))
        .groupBy("source", "edge")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("missing"), F.col("draw"))).alias("cut"))
        # Without a document in the bucket the cut is the end of the bucket before.
        .select(F.col("source").alias("name"), F.coalesce("cut", F.try_subtract(F.shiftleft("edge", 64 - _BUCKET_BITS), F.lit(1))).alias("cut"))
    )
    return sources.join(cuts, same, "left").select("source", "source_size", "target", "whole", "cut")


def _planned(docs: DataFrame, seed: int, max_epochs: int) -> DataFrame:
    """All columns of ``docs`` and ``_copies``, ``_source_size`` and ``_target``."""
    plan = mixing_plan(docs, seed, max_epochs)
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    plan = write_and_reload(plan, new_work_dir(docs.sparkSession, "mixing_plan"))
    once_more = F.coalesce((draw(seed) <= F.col("_cut")).cast("int"), F.lit(0))
    joined = docs.join(plan, docs["source"].eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("_copies", F.col("_whole") + once_more).drop("_source", "_whole", "_cut")


def with_copies(docs: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``copies`` (how often the mix takes the document), ``source_size`` and ``target``.

    A null source is a source of its own. Empty and null texts have size 0; a source without
    words is not taken. Repeated rows draw alike. An empty table gives an empty table. Columns that
    already have one of the three names are replaced.
    """
    added = ("copies", "source_size", "target")
    return _planned(docs, seed, max_epochs).drop(*added).withColumnsRenamed({f"_{c}": c for c in added})


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document, with all its columns, as often as the mix takes it."""
    mixed = _planned(docs, seed, MAX_EPOCHS).where("_copies > 0")
    return mixed.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    size = word_count(F.col("text"))
    return with_copies(docs).select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"))
