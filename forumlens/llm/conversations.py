"""Chat formatting: keep the longest version of each logged conversation and render it.

Chat logs are often written again after every turn, so most logged conversations are the
beginning of a longer one. Running hashes over the turns identify every beginning; a
conversation whose whole text is the beginning of a longer one is dropped, and of equal ones
the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.session import table_path


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_logged`` (equal conversations, itself included) of those to keep.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are put in order of
    ``turn``, then role and text where it is null or repeated; exact repeats of a turn count
    once. Null roles and texts differ from empty ones.
    """
    said = turns.groupBy("conv_id", "turn", F.xxhash64("role", "text", F.isnull("text")).alias("a"), F.xxhash64(F.lit(1), "role", "text", F.isnull("text")).alias("b")).agg(F.lit(1))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = said.withColumn("n", F.row_number().over(order))
    # Each turn is hashed with its place, so the running XOR depends on the order.
    prefixes = numbered.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "a")).over(upto).alias("a"),
        F.bit_xor(F.xxhash64("n", "b")).over(upto).alias("b"),
        F.lead("n").over(order).isNull().alias("last"),
    )
    beginnings = prefixes.where(~F.col("last")).select("n", "a", "b").distinct()
    whole = prefixes.where("last").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    return whole.join(beginnings, ["n", "a", "b"], "left_anti").select("conv_id", "n_logged")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns`` and ``chat``, its turns with role marks."""
    mark = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    ordered = F.array_sort(F.collect_set(F.struct("turn", F.xxhash64("role", "text", F.isnull("text")).alias("a"), F.xxhash64(F.lit(1), "role", "text", F.isnull("text")).alias("b"), mark.alias("said"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.said", "").alias("chat"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations; adds ``n_logged``. An empty table gives no rows."""
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    same = F.col("conv_id").eqNullSafe(F.col("kept_id"))
    return render(turns.join(kept.select("kept_id"), same, "left_semi")).join(kept, same).select("conv_id", "n_turns", "n_logged", "chat")


def chat_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Training chats: every maximal conversation with its turns rendered in order."""
    return format_chats(spark.read.parquet(table_path(folder, "conversations")))
