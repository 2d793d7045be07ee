"""Document fingerprints from spots: the content words that follow common words.

Common words stand all over running text and seldom in menus or lists. Each one starts a chain
of the next content words; the set of hashed chains is the fingerprint. Two fingerprints are
compared by the Jaccard similarity of their sets, after a bound from the set lengths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.text import let, positions, text_key, words_of
from forumlens.session import table_path

#: Common words of English, German, French and Spanish.
COMMON = (
    "the of and to a in is it that was for on with as by at be or are this from not but "
    "der die das und ist den von zu mit für auf nicht ein eine im dem des "
    "le la les de et est un une en du dans que qui pour pas sur au avec "
    "el los las del y es por con no se para su al lo"
).split()
#: Content words in a chain, and words after the common word in which they are looked for.
CHAIN = 2
REACH = 8
#: Uncommon words after which every word starts a chain until the next common one.
GAP = 6
#: Rows per range of ids, about, and most ranges.
RANGE_ROWS = 256
MAX_RANGES = 65_536


def spots(text: Column) -> Column:
    """The sorted set of hashed chains of a text.

    Where the last words before a word are all uncommon, as in lists, the word starts a chain
    as well. A text without words has one hash, of itself. A null text counts as empty.
    """

    def chains(words: Column) -> Column:
        def chain(i: Column) -> Column:
            content = F.filter(F.slice(words, i + 2, F.lit(REACH)), lambda w: ~w.isin(COMMON))
            return F.hash(F.get(words, i), F.slice(content, 1, CHAIN))

        def common(i: Column) -> Column:
            return F.coalesce(F.get(words, i).isin(COMMON), F.lit(False))

        def bare(i: Column) -> Column:
            return reduce(Column.__and__, (~common(i - back) for back in range(1, GAP + 1)))

        return F.transform(F.filter(positions(0, F.size(words) - 1), lambda i: common(i) | bare(i)), chain)

    text = F.coalesce(text, F.lit(""))
    return let(let(words_of(text), chains), lambda c: F.when(F.size(c) > 0, F.array_sort(F.array_distinct(c))).otherwise(F.array(F.hash(text))))


def spelled(found: Column) -> Column:
    """A fingerprint as text: eight hex digits per chain."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(one: Column, two: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, from 0 to 1.

    Where the set lengths alone keep it below ``least``, the sets are not compared and the
    result is 0.
    """
    shared = F.size(F.array_intersect(one, two))
    bound = F.least(F.size(one), F.size(two)) / F.greatest(F.size(one), F.size(two))
    return F.when(bound >= least, shared / (F.size(one) + F.size(two) - shared)).otherwise(0.0)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, its ``spots``, and both of the next document as ``next_text`` and ``next_spots``.

    The next document is that with the next ``doc_id``, and the first one after the last. Rows
    with equal ids follow one another in order of a hash of their texts; rows without an id
    come last. A null text becomes empty. Documents are put into ranges of ids; the
    first row of each range is also given to the range before it, so no task needs more than
    its range.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).head()
    low, high = low or 0, high or 0
    width = -(-(high - low + 1) // max(1, min(MAX_RANGES, n // RANGE_ROWS)))
    # As decimals, since the distance of two ids may not fit into 64 bits.
    part = F.floor((F.col("doc_id").cast("decimal(20,0)") - F.lit(low)) / F.lit(width)).cast("long")
    ranged = docs.select(F.coalesce(part, F.lit(high - low) / width + 1).cast("long").alias("part"), "doc_id", text_key(F.col("text")).alias("key"), "text")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    heads = ranged.groupBy("part").agg(F.min(order).alias("head"))
    # At most MAX_RANGES + 1 rows.
    everything = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(everything), F.max("part").over(Window.partitionBy()))
    heads = heads.select(before.alias("before"), F.col("head.doc_id").alias("head_id"), F.col("head.key").alias("head_key"))
    borders = (
        ranged.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("key") == F.col("head_key")))
        .dropDuplicates(["before"])
        .select(F.col("before").alias("part"), "doc_id", "key", "text", F.lit(True).alias("border"))
    )
    rows = ranged.withColumn("border", F.lit(False)).unionByName(borders).repartition("part").withColumn("spots", spots(F.col("text")))
    inside = Window.partitionBy("part").orderBy("border", F.col("doc_id").isNull(), "doc_id", "key")
    return (
        rows.withColumns({"next_text": F.lead("text").over(inside), "next_spots": F.lead("spots").over(inside)})
        .where("not border")
        .select("doc_id", "text", "spots", "next_text", "next_spots")
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-rewritten copy of it, and how alike they are.

    The copy ends in the beginning of the next document. A good fingerprint sees the half that
    stayed, and nothing in common with the next document.
    """
    pairs = with_next_text(spark.read.parquet(table_path(folder, "documents")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        pairs.withColumn("edited", edited)
        .withColumn("edited_spots", spots(F.col("edited")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            spelled(F.col("spots")).alias("fingerprint"),
            spelled(F.col("edited_spots")).alias("edited_fingerprint"),
            likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
            likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
        )
    )
