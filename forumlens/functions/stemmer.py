"""Suffix-stripping stemmer (Porter 1980, with the common extended rules), as Spark
column expressions.

Each step is one projection over a column of lower-case words. The stemmer runs over the
corpus's distinct words (see ``operators.stemming``), never once per occurrence.

Consonants and vowels. The letters a, e, i, o, u are vowels; y is a vowel when it follows a
consonant and a consonant at the start of a word or after a vowel. Before the steps run,
every consonant y is replaced by a private marker, so that plain character classes tell
vowels (``[aeiouy]``) from consonants (anything else). Stripping a suffix never changes
the status of the letters before it, so one marking serves all steps; the marker is
turned back into y at the end.

The extended rules, on top of the 1980 paper: words of one or two letters stay as they
are; a short list of irregular forms maps directly; ``ies`` and ``ied`` on four-letter
words give ``ie``; final y becomes i only after a consonant that is not the first letter;
``bli`` becomes ``ble``; ``alli`` is reduced before the other step-2 rules; ``fulli`` and
``logi`` rules are added; and a two-letter stem of vowel then consonant ends in cvc.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Irregular forms and the stems they map to, checked before any rule.
IRREGULAR_FORMS = {
    "sky": ("sky", "skies"),
    "die": ("dying",),
    "lie": ("lying",),
    "tie": ("tying",),
    "news": ("news",),
    "inning": ("innings", "inning"),
    "outing": ("outings", "outing"),
    "canning": ("cannings", "canning"),
    "howe": ("howe",),
    "proceed": ("proceed",),
    "exceed": ("exceed",),
    "succeed": ("succeed",),
}

MARK = "\ue000"  # stands for a consonant y while the steps run
V = "[aeiouy]"
C = "[^aeiouy]"

Cond = Callable[[Column], Column]


def _len(w: Column) -> Column:
    return F.length(w)


def _cut(w: Column, n: int) -> Column:
    """``w`` without its last ``n`` characters."""
    return F.left(w, _len(w) - F.lit(n))


def _like(w: Column, pattern: str) -> Column:
    return F.regexp_like(w, F.lit(pattern))


def m_gt0(stem: Column) -> Column:
    return _like(stem, f"{V}{C}")


def m_gt1(stem: Column) -> Column:
    return _like(stem, f"{V}{C}+{V}+{C}")


def m_eq1(stem: Column) -> Column:
    return m_gt0(stem) & ~m_gt1(stem)


def has_vowel(stem: Column) -> Column:
    return _like(stem, V)


def ends_double_consonant(stem: Column) -> Column:
    return _like(stem, r"([^aeiouy])\1$")


def ends_cvc(stem: Column) -> Column:
    return _like(stem, f"{C}{V}[^aeiouywx{MARK}]$") | _like(stem, f"^{V}{C}$")


def mark_consonant_y(w: Column) -> Column:
    out = F.regexp_replace(w, "^y", MARK)
    out = F.regexp_replace(out, "([aeiou])y", "$1" + MARK)
    return F.regexp_replace(out, "yy", "y" + MARK)


def unmark(w: Column) -> Column:
    return F.replace(w, F.lit(MARK), F.lit("y"))


def apply_rules(w: Column, rules: list[tuple[str, str, Cond | None]]) -> Column:
    """The first rule whose suffix ends ``w`` decides: replace if its condition holds on
    the stem, else keep ``w``; later rules are not tried."""
    out = None
    for suffix, replacement, cond in rules:
        stem = _cut(w, len(suffix))
        replaced = F.concat(stem, F.lit(replacement))
        outcome = replaced if cond is None else F.when(cond(stem), replaced).otherwise(w)
        hit = w.endswith(suffix)
        out = F.when(hit, outcome) if out is None else out.when(hit, outcome)
    return out.otherwise(w)


def step1a(w: Column) -> Column:
    rules = apply_rules(w, [("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)])
    return F.when(w.endswith("ies") & (_len(w) == 4), F.concat(_cut(w, 3), F.lit("ie"))).otherwise(rules)


def step1b_stem(w: Column) -> Column:
    """The stem left by removing ``ed`` or ``ing`` when it has a vowel, else null."""
    ed = _cut(w, 2)
    ing = _cut(w, 3)
    return F.when(w.endswith("ed") & has_vowel(ed), ed).when(w.endswith("ing") & has_vowel(ing), ing)


def step1b(w: Column, stem: Column) -> Column:
    last = F.right(stem, F.lit(1))
    tidy = (
        F.when(stem.endswith("at"), F.concat(stem, F.lit("e")))
        .when(stem.endswith("bl"), F.concat(stem, F.lit("e")))
        .when(stem.endswith("iz"), F.concat(stem, F.lit("e")))
        .when(
            ends_double_consonant(stem),
            F.when(~last.isin("l", "s", "z"), _cut(stem, 1)).otherwise(stem),
        )
        .when(m_eq1(stem) & ends_cvc(stem), F.concat(stem, F.lit("e")))
        .otherwise(stem)
    )
    eed = _cut(w, 3)
    return (
        F.when(
            w.endswith("ied"),
            F.when(_len(w) == 4, F.concat(_cut(w, 3), F.lit("ie"))).otherwise(F.concat(_cut(w, 3), F.lit("i"))),
        )
        .when(w.endswith("eed"), F.when(m_gt0(eed), F.concat(eed, F.lit("ee"))).otherwise(w))
        .when(stem.isNotNull(), tidy)
        .otherwise(w)
    )


def step1c(w: Column) -> Column:
    return apply_rules(w, [("y", "i", lambda s: _like(s, f"(?s)^.+{C}$"))])


def step2(w: Column) -> Column:
    alli = _cut(w, 4)
    w = F.when(w.endswith("alli") & m_gt0(alli), F.concat(alli, F.lit("al"))).otherwise(w)
    pairs = [
        ("ational", "ate"),
        ("tional", "tion"),
        ("enci", "ence"),
        ("anci", "ance"),
        ("izer", "ize"),
        ("bli", "ble"),
        ("alli", "al"),
        ("entli", "ent"),
        ("eli", "e"),
        ("ousli", "ous"),
        ("ization", "ize"),
        ("ation", "ate"),
        ("ator", "ate"),
        ("alism", "al"),
        ("iveness", "ive"),
        ("fulness", "ful"),
        ("ousness", "ous"),
        ("aliti", "al"),
        ("iviti", "ive"),
        ("biliti", "ble"),
        ("fulli", "ful"),
    ]
    rules: list[tuple[str, str, Cond | None]] = [(s, r, m_gt0) for s, r in pairs]
    # The l of logi stays with the stem when measuring.
    rules.append(("logi", "log", lambda s: m_gt0(F.concat(s, F.lit("l")))))
    return apply_rules(w, rules)


def step3(w: Column) -> Column:
    pairs = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", "")]
    return apply_rules(w, [(s, r, m_gt0) for s, r in pairs])


def step4(w: Column) -> Column:
    suffixes = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent"]
    rules: list[tuple[str, str, Cond | None]] = [(s, "", m_gt1) for s in suffixes]
    rules.append(("ion", "", lambda s: m_gt1(s) & F.right(s, F.lit(1)).isin("s", "t")))
    rules += [(s, "", m_gt1) for s in ["ou", "ism", "ate", "iti", "ous", "ive", "ize"]]
    return apply_rules(w, rules)


def step5a(w: Column) -> Column:
    stem = _cut(w, 1)
    drop = m_gt1(stem) | (m_eq1(stem) & ~ends_cvc(stem))
    return F.when(w.endswith("e") & drop, stem).otherwise(w)


def step5b(w: Column) -> Column:
    return F.when(w.endswith("ll") & m_gt1(_cut(w, 1)), _cut(w, 1)).otherwise(w)


def irregular_map() -> Column:
    pairs = [(form, stem) for stem, forms in IRREGULAR_FORMS.items() for form in forms]
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def stem_words(words: DataFrame, col: str = "word", out: str = "stem") -> DataFrame:
    """Add the stem of each (lower-case) word in ``col`` as ``out``; one projection per step."""
    df = words.withColumn("_w", mark_consonant_y(F.col(col)))
    df = df.withColumn("_w", step1a(F.col("_w")))
    df = df.withColumn("_s", step1b_stem(F.col("_w")))
    df = df.withColumn("_w", step1b(F.col("_w"), F.col("_s"))).drop("_s")
    for step in (step1c, step2, step3, step4, step5a, step5b):
        df = df.withColumn("_w", step(F.col("_w")))
    word = F.col(col)
    irregular = F.try_element_at(irregular_map(), word)
    return df.withColumn(
        out,
        F.when(irregular.isNotNull(), irregular)
        .when(F.length(word) <= 2, word)
        .otherwise(unmark(F.col("_w"))),
    ).drop("_w")
