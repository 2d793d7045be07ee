"""The stemmer against worked examples of the suffix-stripping algorithm (Porter 1980) and
the extended rules, and the corpus stemming job's shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumlens.functions.stemmer import stem_words
from forumlens.operators.stemming import stem_corpus

EXAMPLES = {
    # From the 1980 paper's step examples.
    "caresses": "caress", "ponies": "poni", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled",
    "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl",
    "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss",
    "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi",
    "relational": "relat", "conditional": "condit", "rational": "ration", "valenci": "valenc",
    "digitizer": "digit", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
    "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic",
    "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
    "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electriciti": "electr",
    "electrical": "electr", "hopeful": "hope", "goodness": "good", "revival": "reviv",
    "allowance": "allow", "inference": "infer", "airliner": "airlin", "gyroscopic": "gyroscop",
    "adjustable": "adjust", "defensible": "defens", "irritant": "irrit", "replacement": "replac",
    "adjustment": "adjust", "dependent": "depend", "adoption": "adopt", "homologou": "homolog",
    "communism": "commun", "activate": "activ", "angulariti": "angular", "homologous": "homolog",
    "effective": "effect", "bowdlerize": "bowdler", "probate": "probat", "rate": "rate",
    "cease": "ceas", "controll": "control", "roll": "roll", "generalizations": "gener",
    "oscillators": "oscil",
    # The extended rules.
    "ties": "tie", "dying": "die", "skies": "sky", "news": "news", "died": "die",
    "spied": "spi", "cry": "cri", "say": "say", "by": "by", "is": "is", "fully": "fulli",
    "sensibiliti": "sensibl", "conformabli": "conform", "theology": "theolog",
}


def test_examples(spark):
    df = spark.createDataFrame([(w,) for w in EXAMPLES], "word string")
    got = {r.word: r.stem for r in stem_words(df).collect()}
    wrong = {w: (got[w], s) for w, s in EXAMPLES.items() if got[w] != s}
    assert not wrong


def test_corpus_keeps_order_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, "x", ["ponies", "cats", "ponies"]), (2, "y", ["running"])],
        "comment_id long, sub string, tokens array<string>",
    )
    got = {r.comment_id: (r.sub, r.tokens) for r in stem_corpus(df).collect()}
    assert got == {1: ("x", ["poni", "cat", "poni"]), 2: ("y", ["run"])}


def test_stemming_has_no_python_step(spark):
    df = spark.createDataFrame([("ponies",)], "word string")
    plan = stem_words(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert stem_words(df).select(F.col("stem")).first()[0] == "poni"


def test_stem_corpus_joined_without_broadcast(spark, no_broadcast):
    from forumlens.operators import stemming

    rows = [
        (1, "a", ["running", "cats", "running", "ponies"]),
        (2, None, ["caresses"]),
        (3, "b", ["sky", "skies", "happy", "cats"]),
    ]
    df = spark.createDataFrame(rows, "comment_id bigint, sub string, tokens array<string>")
    got = sorted(tuple(r) for r in stemming.stem_corpus(df).collect())
    assert got == [
        (1, "a", ["run", "cat", "run", "poni"]),
        (2, None, ["caress"]),
        (3, "b", ["sky", "sky", "happi", "cat"]),
    ]
