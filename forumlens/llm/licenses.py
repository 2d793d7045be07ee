"""License scan: find license notices in documents by diagonal voting.

Every run of three words of every document is joined to the places where it stands in a
template. A true copy lines up: its matches share the difference between document and template
position, the diagonal. Votes are counted by diagonal, neighbouring diagonals (a word put in or
left out) are merged, and the merged span is verified by how much of the template it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.text import positions, run_key, run_text, text_key, word_blocks, word_runs, words_of
from forumlens.session import table_path

GRAM = 3
#: Words by which diagonals may differ and still belong to one copy.
DRIFT = 3
#: Share of a notice's three-word runs that a copy must hold.
COVERAGE = 0.6

#: Short names of licenses, matched word by word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
_FREE = "you can redistribute it and or modify it under the terms of the gnu"
_PUBLISHED = "as published by the free software foundation"
_LATER = "of the license or at your option any later version"
#: Usual notices, standard headers and titles of further licenses, matched where most of their words stand in order.
NOTICES = [
    ("gpl-3", f"{_FREE} general public license {_PUBLISHED} either version 3 {_LATER}"),
    ("gpl-3", f"{_FREE} general public license version 3 {_PUBLISHED}"),
    ("gpl-3", "gnu general public license version 3 29 june 2007"),
    ("gpl-2", f"{_FREE} general public license {_PUBLISHED} either version 2 {_LATER}"),
    ("gpl-2", f"{_FREE} general public license version 2 {_PUBLISHED}"),
    ("gpl-2", "gnu general public license version 2 june 1991"),
    ("lgpl", f"{_FREE} lesser general public license {_PUBLISHED} either version 3 {_LATER}"),
    ("lgpl", f"{_FREE} lesser general public license {_PUBLISHED} either version 2 1 {_LATER}"),
    ("lgpl", "gnu lesser general public license version 3 29 june 2007"),
    ("lgpl", "gnu lesser general public license version 2 1 february 1999"),
    ("agpl-3", f"{_FREE} affero general public license {_PUBLISHED} either version 3 {_LATER}"),
    ("agpl-3", "gnu affero general public license version 3 19 november 2007"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
]


def template_grams(spark: SparkSession) -> DataFrame:
    """Three-word runs of all templates: ``template``, ``label``, ``exact``, ``grams``, ``at``, ``wanted``, ``wanted_key``."""
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES)]
    texts = spark.createDataFrame(rows, "template int, label string, exact boolean, text string").withColumn("w", words_of(F.col("text")))
    runs = texts.withColumn("grams", F.size("w") - GRAM + 1).select(
        "template", "label", "exact", "grams", F.posexplode(F.transform(positions(0, F.size("w") - GRAM), lambda i: F.slice(F.col("w"), i + 1, F.lit(GRAM)))).alias("at", "words")
    )
    return runs.select("template", "label", "exact", "grams", "at", F.array_join("words", " ").alias("wanted"), run_key(F.col("words"), 0, GRAM).alias("wanted_key"))


def license_spans(docs: DataFrame) -> DataFrame:
    """Verified copies of templates in documents.

    Returns ``doc_id``, ``text_key``, ``label``, ``exact`` (a short name, matched word by
    word), ``start`` (first word) and ``coverage`` (share of the template's runs found).
    """
    keys = ["doc_id", "text_key"]
    runs = word_runs(word_blocks(docs, [F.col("doc_id"), text_key(F.col("text")).alias("text_key")], GRAM - 1), GRAM)
    same = (F.col("key") == F.col("wanted_key")) & F.startswith(F.concat("wanted", F.lit(" ")), F.concat(run_text(GRAM), F.lit(" ")))
    # The templates are constants of this module: a few hundred rows.
    matches = runs.join(F.broadcast(template_grams(docs.sparkSession)), same).select(
        *keys, "template", "label", "exact", "grams", "at", (F.col("base") + F.col("offset")).alias("place")
    )
    # Repeated rows of one document match alike; each place counts once.
    diagonals = matches.groupBy(*keys, "template", "label", "exact", "grams", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("votes"), F.min("place").alias("start"), F.max("place").alias("last")
    )
    by_place = Window.partitionBy(*keys, "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(by_place)
    opens = (F.col("exact") | step.isNull() | (step > DRIFT)).cast("int")
    copies = (
        diagonals.withColumn("opens", opens)
        .withColumn("copy", F.sum("opens").over(by_place))
        .groupBy(*keys, "template", "label", "exact", "grams", "copy")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("found"), F.min("start").alias("start"), F.max("last").alias("last"))
        .withColumn("coverage", F.col("found") / F.col("grams"))
    )
    verified = copies.where(F.when(F.col("exact"), F.col("found") == F.col("grams")).otherwise(F.col("coverage") >= COVERAGE))
    # Notices of related licenses match in one place; the one with the most words there is meant.
    in_order = Window.partitionBy(*keys, "exact").orderBy("start", "last", "template")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = verified.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("spot", F.sum("apart").over(in_order))
    most = F.max("found").over(Window.partitionBy(*keys, "exact", "spot"))
    return placed.withColumn("most", most).where("exact or found = most").select(*keys, "label", "exact", "start", "coverage")


def with_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document; one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_base``, ``first_word`` and ``last_word`` (places of
    short names), ``base_labels`` and ``labels`` (sorted, comma-joined) and ``score`` (best
    coverage, 0 without a license). A null or empty text has no words and no labels.
    """
    exact_start = F.when(F.col("exact"), F.col("start").cast("long"))
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = (
        license_spans(docs)
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(
            F.count(exact_start).alias("n_base"),
            F.min(exact_start).alias("first_word"),
            F.max(exact_start).alias("last_word"),
            labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
            labels(F.col("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    counted = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (
        counted.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License labels and places of every document."""
    return with_licenses(spark.read.parquet(table_path(folder, "documents")))
