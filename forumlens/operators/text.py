"""Corpus text jobs: cleaning, tokens, stop words, word counts, phrases and top terms.

Text stays in the JVM: cleaning is four chained regular expressions, token lists are
array expressions, and counts are aggregations that combine map-side, so frequent words
never gather in one task. The stop-word list is a small fixed dictionary; it is read once
and shipped inside the expressions, after its size is checked.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.functions import text as tx
from forumlens.session import new_work_dir, write_and_reload

# A stop-word dictionary larger than this is not a stop-word list; refuse to inline it.
MAX_STOP_WORDS = 100_000


def clean_text(curated: DataFrame, study: Study = DEFAULT, col: str = "comment") -> DataFrame:
    """Cleaned text of every comment that is not the removal marker; blank results go."""
    cleaned = curated.where(~F.col(col).eqNullSafe(F.lit(study.removed_marker))).withColumn(
        "clean", tx.clean(col)
    )
    return cleaned.where(~F.col("clean").isin("", " "))


def stopword_table(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Stop words without apostrophes, and a copy of each with its first letter upper-cased."""
    bare = stop_words.select(F.replace(F.col(col), F.lit("'"), F.lit("")).alias("word"))
    capital = bare.select(
        F.concat(F.upper(F.substring("word", 1, 1)), F.expr("substring(word, 2)")).alias("word")
    )
    return bare.unionByName(capital).distinct()


def stopword_list(table: DataFrame, col: str = "word") -> list[str]:
    """The stop words as a sorted list, for use inside expressions (size-checked)."""
    bounded = table.select(col).limit(MAX_STOP_WORDS + 1).collect()
    if len(bounded) > MAX_STOP_WORDS:
        raise ValueError(f"more than {MAX_STOP_WORDS} stop words")
    return sorted({r[0] for r in bounded if r[0] is not None})


def tokenize(cleaned: DataFrame, col: str = "clean") -> DataFrame:
    """Lower-case the cleaned text, split it at spaces and split the fused contractions."""
    return cleaned.withColumn("tokens", tx.split_contractions(tx.split_words(tx.lowercase(col))))


def remove_stopwords(tokens: DataFrame, words: list[str], col: str = "tokens") -> DataFrame:
    """Drop stop-word tokens (exact match), keeping order and repeats; drop empty rows."""
    remover = StopWordsRemover(inputCol="_in", outputCol="_kept", stopWords=words, caseSensitive=True)
    # The transformer looks words up in a hash set; it is given an empty list for a null one.
    safe = tokens.withColumn("_in", F.coalesce(F.col(col), F.array().cast("array<string>")))
    out = remover.transform(safe).drop(col, "_in").withColumnRenamed("_kept", col)
    # Unnested instead of filtered: Spark runs a filter on the text and would make each list twice.
    full = F.explode(F.when(F.size(col) > 0, F.array(col))).alias(col)
    return out.select(*[full if c == col else c for c in tokens.columns])


def keyword_words(cleaned: DataFrame, col: str = "clean") -> DataFrame:
    """Words of the keyword counts: split at spaces, digit-only words dropped, case kept."""
    words = tx.split_words(col)
    return cleaned.withColumn(
        "words", F.filter(words, lambda w: ~F.regexp_like(w, F.lit(r"^\p{Nd}+$")))
    )


def _fuse_cases(occurrences: DataFrame, by: tuple[str, ...], col: str) -> DataFrame:
    """Per (by, lower(col)): occurrences and the commonest spelling (ties: smallest)."""
    per_spelling = occurrences.groupBy(*by, F.lower(col).alias("low"), F.col(col).alias("spelling")).agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_spelling.groupBy(*by, "low").agg(
        F.sum("c").alias("n"),
        F.min_by("spelling", F.struct((-F.col("c")).alias("neg"), F.col("spelling"))).alias("term"),
    )


def _stored_counts(occurrences: DataFrame, by: tuple[str, ...], col: str) -> DataFrame:
    """The counts of :func:`_fuse_cases`, stored: plurals, singulars and spellings all derive from
    them, and the occurrences are counted once."""
    return write_and_reload(_fuse_cases(occurrences, by, col), new_work_dir(occurrences.sparkSession, "term_counts"))


def _merge_plurals(fused: DataFrame, by: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Fold each plural (lower case ends in s, not ss, singular present) into its singular.

    Returns the merged counts ``(by, low, term, n)`` and the map from every lower-case form
    to the term that now stands for it ``(by, low, term)``.
    """
    plural = fused.where(F.col("low").endswith("s") & ~F.col("low").endswith("ss")).select(
        *by,
        F.col("low").alias("p_low"),
        F.expr("substring(low, 1, length(low) - 1)").alias("low"),
        F.col("n").alias("p_n"),
    )
    merged_into = plural.join(fused.select(*by, "low"), [*by, "low"], "left_semi")
    added = merged_into.groupBy(*by, "low").agg(F.sum("p_n").alias("extra"))
    kept = fused.join(merged_into.select(*by, F.col("p_low").alias("low")), [*by, "low"], "left_anti")
    counts = kept.join(added, [*by, "low"], "left").select(
        *by, "low", "term", (F.col("n") + F.coalesce(F.col("extra"), F.lit(0))).alias("n")
    )
    forms = counts.select(*by, "low", "term").unionByName(
        merged_into.join(counts.select(*by, "low", "term"), [*by, "low"]).select(
            *by, F.col("p_low").alias("low"), "term"
        )
    )
    return counts, forms


def term_counts(
    words: DataFrame,
    stop_words: list[str],
    by: tuple[str, ...] = ("period", "sub"),
    col: str = "words",
) -> DataFrame:
    """Per group: word counts on unstemmed words, case variants fused, plurals merged."""
    counts, _ = _unigram_counts(words, stop_words, by, col)
    return counts.select(*by, "term", "n")


def _unigram_counts(words: DataFrame, stop_words: list[str], by: tuple[str, ...], col: str):
    occurrences = words.select(*by, F.explode(col).alias("w")).where(~F.lower("w").isin(stop_words))
    return _merge_plurals(_stored_counts(occurrences, by, "w"), by)


def collocation_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Log-likelihood ratio of a word pair (Dunning 1993); 0 when a word fills the slice."""
    def ll(k: Column, m: Column, p: Column) -> Column:
        return k * F.log(F.greatest(p, F.lit(1e-10))) + (m - k) * F.log(F.greatest(1 - p, F.lit(1e-10)))

    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    raw = ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2)
    return F.when((n == c1) | (n == c2), F.lit(0.0)).otherwise(-2.0 * raw)


def keywords_with_phrases(
    words: DataFrame,
    stop_words: list[str],
    threshold: float = DEFAULT.collocation_threshold,
    by: tuple[str, ...] = ("period", "sub"),
    col: str = "words",
) -> DataFrame:
    """Word and phrase counts per group.

    Adjacent word pairs inside one comment, neither a stop word, are scored against their
    words' counts; pairs scoring above ``threshold`` become terms of their own, and their
    count is taken off both words. Terms whose count drops to zero or below are dropped.
    Output: ``(by, term, n, is_phrase, score)``.
    """
    unigrams, forms = _unigram_counts(words, stop_words, by, col)
    # The count tables feed several joins below; store them once (reliable checkpoints in
    # the shared folder) rather than re-deriving them from the corpus for every branch.
    unigrams = unigrams.checkpoint()
    forms = forms.checkpoint()
    total = unigrams.groupBy(*by).agg(F.sum("n").alias("n_words"))

    pairs = words.select(
        *by,
        F.explode(
            F.arrays_zip(
                F.slice(col, 1, F.greatest(F.size(col) - 1, F.lit(0))).alias("w1"),
                F.slice(col, 2, F.greatest(F.size(col) - 1, F.lit(0))).alias("w2"),
            )
        ).alias("p"),
    ).where(~F.lower("p.w1").isin(stop_words) & ~F.lower("p.w2").isin(stop_words))
    bigram_occ = pairs.select(*by, F.concat_ws(" ", "p.w1", "p.w2").alias("b"))
    bigrams, _ = _merge_plurals(_stored_counts(bigram_occ, by, "b"), by)
    bigrams = bigrams.checkpoint()

    first = F.lower(F.substring_index("term", " ", 1))
    second = F.lower(F.substring_index("term", " ", -1))
    f1 = forms.select(*by, F.col("low").alias("l1"), F.col("term").alias("word1"))
    f2 = forms.select(*by, F.col("low").alias("l2"), F.col("term").alias("word2"))
    u1 = unigrams.select(*by, F.col("term").alias("word1"), F.col("n").alias("c1"))
    u2 = unigrams.select(*by, F.col("term").alias("word2"), F.col("n").alias("c2"))
    scored = (
        bigrams.select(*by, "term", F.col("n").alias("c12"), first.alias("l1"), second.alias("l2"))
        .join(f1, [*by, "l1"])
        .join(f2, [*by, "l2"])
        .join(u1, [*by, "word1"])
        .join(u2, [*by, "word2"])
        .join(total, list(by))
        .withColumn(
            "score",
            collocation_score(
                F.col("c12").cast("double"),
                F.col("c1").cast("double"),
                F.col("c2").cast("double"),
                F.col("n_words").cast("double"),
            ),
        )
    )
    phrases = scored.where(F.col("score") > F.lit(threshold)).checkpoint()
    taken = (
        phrases.select(*by, F.col("word1").alias("term"), "c12")
        .unionByName(phrases.select(*by, F.col("word2").alias("term"), "c12"))
        .groupBy(*by, "term")
        .agg(F.sum("c12").alias("taken"))
    )
    words_left = unigrams.join(taken, [*by, "term"], "left").select(
        *by,
        "term",
        (F.col("n") - F.coalesce(F.col("taken"), F.lit(0))).alias("n"),
        F.lit(False).alias("is_phrase"),
        F.lit(None).cast("double").alias("score"),
    )
    phrase_rows = phrases.select(*by, "term", F.col("c12").alias("n"), F.lit(True).alias("is_phrase"), "score")
    return words_left.unionByName(phrase_rows).where(F.col("n") > 0)


def top_terms(counts: DataFrame, k: int = 50, by: tuple[str, ...] = ("period", "sub")) -> DataFrame:
    """Per group, the ``k`` terms with the highest count (ties by term), with rank and the
    count scaled by the group's largest count."""
    w = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = Window.partitionBy(*by)
    return ranked.withColumn("weight", F.col("n") / F.max("n").over(top))


def community_term_counts(tokens: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """``term`` and its occurrences in either community, ``n_a`` and ``n_b``."""
    return (
        tokens.select("sub", F.explode("tokens").alias("term"))
        .groupBy("term")
        .agg(F.count_if(F.col("sub") == study.label_a).alias("n_a"), F.count_if(F.col("sub") == study.label_b).alias("n_b"))
    )


def distinctive_words(counts: DataFrame) -> DataFrame:
    """Score of every word: log-odds ratio between the communities over its standard error.

    The counts of the whole corpus are the prior, which holds rare words in check. Positive
    scores mark A, negative ones B. A corpus of one distinct word has no score. ``counts`` is
    read twice, so it is best stored.
    """
    totals = counts.agg(F.sum("n_a").alias("a"), F.sum("n_b").alias("b")).head()
    total = {"a": totals["a"] or 0, "b": totals["b"] or 0}
    corpus = sum(total.values())
    weight = {s: F.col(f"n_{s}") + F.col("n_a") + F.col("n_b") for s in total}
    odds = {s: F.ln(F.try_divide(weight[s], F.lit(total[s] + corpus) - weight[s])) for s in total}
    score = (odds["a"] - odds["b"]) / F.sqrt(1 / weight["a"] + 1 / weight["b"])
    return counts.select("term", "n_a", "n_b", score.alias("score"))


def frequent_terms(tokens: DataFrame, share: float = 0.001, error: float = 0.0005, col: str = "tokens") -> DataFrame:
    """Terms with more than ``share`` of all occurrences, and their approximate counts ``n_approx``.

    One pass with a summary of bounded size per task, so the long tail of rare terms is never
    shuffled. A count may be too high by up to ``error`` of all occurrences, never too low, so
    every returned term has more than ``share - error`` of them.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    most = math.ceil(1 / (share - error))
    # A summary that tracks m terms is off by at most 3.5 / m of all occurrences.
    tracked = max(most, math.ceil(3.5 / error))
    occurrences = tokens.select(F.explode(col).alias("term")).where("term is not null")
    found = occurrences.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(term, {most}, {tracked})").alias("top"))
    counted = found.select("total", F.inline("top").alias("term", "n_approx"))
    return counted.where(F.col("n_approx") > share * F.col("total")).select("term", "n_approx")
