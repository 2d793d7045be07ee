"""Column helpers shared by the training-text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Between words of digits, lower-case letters and everything outside ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Between words of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words per block when a text is cut for scanning: bounds the memory of one row.
BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def words_of(text: Column, between: str = NO_WORD) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), between), "")


def text_key(text: Column) -> Column:
    """A 64-bit key that, next to the document id, tells rows with repeated ids apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def positions(first: Column | int, last: Column) -> Column:
    """The integers from ``first`` to ``last``; none when ``last`` is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def word_blocks(docs: DataFrame, keys: list[Column], overlap: int) -> DataFrame:
    """Cut each text into blocks of :data:`BLOCK` words, each with the next ``overlap`` words.

    Returns ``keys``, ``base`` (index of the block's first word) and ``chunk`` (its words). A
    run of up to ``overlap + 1`` words lies whole in the block where it starts.
    """
    blocks = let(
        words_of(F.col("text")),
        lambda w: F.transform(
            positions(0, F.ceil(F.size(w) / BLOCK).cast("int") - 1),
            lambda b: F.struct((b * BLOCK).alias("base"), F.slice(w, b * BLOCK + 1, F.lit(BLOCK + overlap)).alias("chunk")),
        ),
    )
    return docs.select(*keys, F.explode(blocks).alias("block")).select("*", "block.base", "block.chunk").drop("block")


def run_key(words: Column, start: Column | int, length: int) -> Column:
    """A 64-bit key of ``length`` words from index ``start``: a hash of four of them.

    Equal runs have equal keys. Unequal runs seldom do, so a match on it is to be verified.
    """
    picked = sorted({0, length // 3, 2 * length // 3, length - 1})
    return F.xxhash64(*[F.get(words, start + F.lit(i)) for i in picked])


def word_runs(blocks: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` consecutive words: ``offset`` in its block and ``key``.

    The columns of the blocks stay beside it, so that :func:`run_text` can spell out a run.
    """
    starts = positions(0, F.least(F.size("chunk") - length, F.lit(BLOCK - 1)))
    # Only the places are exploded: keys made in the array would be interpreted one by one, and
    # the chunk would be copied for every run.
    return blocks.select("*", F.explode(starts).alias("offset")).select("*", run_key(F.col("chunk"), F.col("offset"), length).alias("key"))


def run_text(length: Column | int) -> Column:
    """The words of a run from :func:`word_runs`, joined by one blank."""
    return F.array_join(F.slice(F.col("chunk"), F.col("offset") + 1, F.lit(length)), " ")
