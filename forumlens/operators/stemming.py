"""Stemming a whole corpus of token lists.

Stems are computed once per distinct word and stored, then joined back onto the token
positions and the lists rebuilt in their original order. The stored stem table has a known
size: a small one is broadcast, so token occurrences never cross the network for the lookup;
a large one is joined by word, where adaptive execution splits the partitions of frequent
words. The token rows are stored first, because they are read twice. The lists are
rebuilt by one aggregation per row key that carries the row's other columns along, so
the rebuilt lists need no join back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.stemmer import stem_words
from forumlens.session import new_work_dir, write_and_reload


def stem_corpus(tokens: DataFrame, col: str = "tokens", key: str = "comment_id") -> DataFrame:
    """Replace every token of ``col`` by its stem, keeping order and repeats.

    ``key`` identifies a row (one row per key); the other columns are carried along
    unchanged. Rows with an empty list have no token to stem and are left out.
    """
    spark = tokens.sparkSession
    tokens = write_and_reload(tokens, new_work_dir(spark, "token_rows"))
    others = [c for c in tokens.columns if c not in (key, col)]
    vocabulary = tokens.select(F.explode(col).alias("word")).distinct()
    stems = write_and_reload(stem_words(vocabulary, "word", "stem"), new_work_dir(spark, "stems"))
    positions = tokens.select(key, *others, F.posexplode(col).alias("pos", "word"))
    rebuilt = positions.join(stems, "word").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("_pairs"),
        *[F.first(c).alias(c) for c in others],
    )
    return rebuilt.withColumn(col, F.transform("_pairs", lambda p: p["stem"])).select(*tokens.columns)
