"""Benchmark decontamination: find passages of test items in documents.

The keys of the items' word windows are broadcast, every window of every document is looked
up among them, and a hit is verified word by word. The set is broadcast in parts of bounded
size; a larger benchmark takes more passes over the documents, never a shuffle of their
windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.text import BLOCK, positions, run_key, run_text, text_key, word_blocks, words_of
from forumlens.session import new_work_dir, table_path, write_and_reload

WINDOW = 13
#: Characters of window text that one broadcast may hold.
BROADCAST_CHARS = 64_000_000


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``length``, ``wanted`` (text) and ``wanted_key``: the distinct windows of each item.

    An item with fewer words than ``window`` is one window; one without words has none.
    """
    worded = items.select("item_id", words_of(F.col("text")).alias("w"))
    parts = []
    for length in range(1, window + 1):
        fits = F.size("w") == length if length < window else F.size("w") >= window
        starts = F.transform(positions(0, F.size("w") - length), lambda i: F.slice(F.col("w"), i + 1, F.lit(length)))
        runs = worded.where(fits).select("item_id", F.explode(starts).alias("words"))
        parts.append(runs.select("item_id", F.lit(length).alias("length"), F.array_join("words", " ").alias("wanted"), run_key(F.col("words"), 0, length).alias("wanted_key")))
    return reduce(DataFrame.unionAll, parts).distinct()


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place where a window of an item stands in a document.

    Returns ``doc_id``, ``text_key``, ``start``, ``length`` (in words) and ``item_id``.
    """
    spark = docs.sparkSession
    windows = write_and_reload(item_windows(items, window), new_work_dir(spark, "item_windows"))
    # One row per length, of which there are at most ``window``.
    sizes = windows.groupBy("length").agg(F.sum(F.length("wanted") + 64).alias("chars")).orderBy("length").collect()
    if not sizes:
        return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).limit(0).select(
            "*", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id")
        )
    keys = ["doc_id", "text_key"]
    blocks = word_blocks(docs, [F.col("doc_id"), text_key(F.col("text")).alias("text_key")], window - 1)

    # The runs of all lengths come from one pass over the texts. Their keys are made on rows, since
    # in an array they would be interpreted one by one, and the chunk would be copied for every run.
    lengths = [size["length"] for size in sizes]
    key = run_key(F.col("chunk"), F.col("offset"), lengths[-1])
    for length in lengths[:-1]:
        key = F.when(F.col("size") == length, run_key(F.col("chunk"), F.col("offset"), length)).otherwise(key)
    starts = positions(0, F.least(F.size("chunk") - F.col("size"), F.lit(BLOCK - 1)))
    sized = blocks.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("size"))
    runs = sized.select("*", F.explode(starts).alias("offset")).select("*", key.alias("key"))
    # A run that the wanted one begins with, and that has no fewer words, is equal to it.
    same = (F.col("key") == F.col("wanted_key")) & (F.col("size") >= F.col("length"))
    same &= F.startswith(F.concat("wanted", F.lit(" ")), F.concat(run_text(F.col("size")), F.lit(" ")))
    passes = -(-sum(size["chars"] for size in sizes) // BROADCAST_CHARS)
    parts = [windows] if passes == 1 else [windows.where(F.pmod("wanted_key", F.lit(passes)) == part) for part in range(passes)]
    found = [runs.join(F.broadcast(part), same) for part in parts]
    return reduce(DataFrame.unionAll, found).select(*keys, (F.col("base") + F.col("offset")).alias("start"), "length", "item_id")


def merged_spans(hits: DataFrame) -> DataFrame:
    """Per document and text, the runs of words that the hits cover together, in order."""
    ends = hits.select("doc_id", "text_key", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    covered = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    runs = ends.withColumn("opens", F.coalesce((F.col("start") > covered).cast("int"), F.lit(1)))
    runs = runs.withColumn("run", F.sum("opens").over(text)).groupBy("doc_id", "text_key", "run")
    spans = runs.agg(F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span"))
    return spans.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list("span")).alias("spans"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """How much of each document is covered by benchmark passages; one row per input row.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside any hit window),
    ``item_ids`` (sorted strings), ``spans`` (merged runs of hit words, as ``start`` and
    ``end``, end exclusive) and ``contaminated``: at least one word in ``share`` is hit.

    A null or wordless text has no words and no hits. Rows that repeat a ``doc_id`` are judged
    each by its own text. Items without an id mark words but are not named. Other columns of
    either table are ignored.
    """
    hits = write_and_reload(benchmark_hits(docs, items, window), new_work_dir(docs.sparkSession, "benchmark_hits"))
    named = hits.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    spans = merged_spans(hits).select(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans")
    found = named.join(spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")))
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "spans", "item_ids")
    counted = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    hit = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0).cast("long"))
    return (
        counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
        .select("doc_id", "text_key", "n_words", hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "spans")
        .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(F.col("bad_id")) & (text_key(docs["text"]) == F.col("bad_key")), "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination report: hit words and items of every document, and the verdict."""
    found = contamination(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
