"""Text expressions, all evaluated in the JVM with Java regular expressions.

The character classes are spelled out instead of using ``\\w`` and ``\\s``: Java's classes
differ from Unicode's (and from those of the tools the corpus was first studied with) on
tens of thousands of code points. Word characters are Unicode letters, Unicode numbers and
the underscore; white space is the Unicode space separators, tab to carriage return,
U+001C to U+001F and U+0085.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters, Unicode numbers and the underscore.
WORD_CLASS = r"\p{L}\p{N}_"
# White space: Unicode space separators, tab .. carriage return, U+001C .. U+001F, U+0085.
SPACE_CLASS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

PUNCTUATION_PATTERN = rf"[^{WORD_CLASS}{SPACE_CLASS}]"
DIGIT_PATTERN = r"[\p{Nd}+]"
LINK_PATTERN = rf"http[{WORD_CLASS}]+"
SPACE_RUN_PATTERN = rf"[{SPACE_CLASS}]+"

# Tokens that a word tokeniser splits in two, with their two halves.
SPLIT_CONTRACTIONS = (
    ("cannot", ("can", "not")),
    ("gimme", ("gim", "me")),
    ("gonna", ("gon", "na")),
    ("gotta", ("got", "ta")),
    ("lemme", ("lem", "me")),
    ("wanna", ("wan", "na")),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relabel(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Ordered, case-sensitive substring replacements (not idempotent)."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character that is neither a word character nor white space."""
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, "")


def strip_digits(c: Column | str) -> Column:
    """Delete decimal digits and '+'."""
    return F.regexp_replace(_col(c), DIGIT_PATTERN, "")


def strip_links(c: Column | str) -> Column:
    """Delete lower-case 'http' with the word characters after it, anywhere."""
    return F.regexp_replace(_col(c), LINK_PATTERN, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Each run of white space becomes one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), SPACE_RUN_PATTERN, " ")


def clean(c: Column | str) -> Column:
    """Punctuation, then digits, then links, then white space, in that order.

    Punctuation goes first, so a URL is fused into one word and then deleted whole by the
    link rule.
    """
    return collapse_whitespace(strip_links(strip_digits(strip_punctuation(c))))


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def split_words(c: Column | str) -> Column:
    """Split at single spaces and drop empty pieces, keeping order and repeats."""
    return F.array_remove(F.split(_col(c), " "), "")


def split_contractions(tokens: Column | str) -> Column:
    """Replace each contraction token by its two halves, in place."""
    def expand(t: Column) -> Column:
        out = None
        for word, (left, right) in SPLIT_CONTRACTIONS:
            cond = t == F.lit(word)
            pair = F.array(F.lit(left), F.lit(right))
            out = F.when(cond, pair) if out is None else out.when(cond, pair)
        return out.otherwise(F.array(t))

    return F.flatten(F.transform(_col(tokens), expand))


def format_percent(c: Column | str, decimals: int = 1) -> Column:
    """Percent label with fixed decimals, such as ``12.3%``."""
    return F.format_string(f"%.{decimals}f%%", _col(c))


def day_title(c: Column | str) -> Column:
    """Unpadded ``Y-M-D`` title of a date."""
    return F.date_format(_col(c), "y-M-d")
