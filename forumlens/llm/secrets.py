"""Secrets in texts: credentials by their form, and strings that only a random generator writes.

Passwords behind their names, access keys and long hexadecimal strings are found by pattern. Other
long strings are judged by their characters. The smallest encoding that holds a string is taken for
its own, and three tests look at its symbols: how evenly the alphabet is used (chi-squared), how
often letters and digits take turns (runs), and how far a symbol depends on the one before (serial
correlation). Each result is held against two ideas of the string. Were it random, no test may be
far off. Were it ordinary writing, the three together must be very unlikely; how unlikely depends on
how many strings of about that length there are, so that few of those reported are ordinary
(false-discovery control over the whole corpus).
"""

from __future__ import annotations

import re
from math import atanh, erfc, log10, sqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.session import new_work_dir, table_path, write_and_reload

#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "random")
#: Least length of an assigned value.
_VALUE = 6
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Least length of a string that is judged by its characters.
_SHORTEST = 20
_STRING = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{_SHORTEST},}}")

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
#: Encodings from the smallest alphabet to the largest; symbols stand in order of their value.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
#: A random string may be this many standard deviations off in each test.
RANDOM_LIMIT = 3.3
#: Ordinary writing: symbols meet again twice as often as in random strings, one place in seven
#: changes between letters, capitals and digits, and neighbours are correlated by a half.
CHANGES, CORRELATION = 1 / 7, 0.5
#: Share of ordinary strings allowed among those reported, in each class of lengths.
FALSE_SHARE = 0.001
#: Steps of a power of ten in which probabilities are counted, and the smallest power counted.
_STEPS, _LEAST = 10, 40

_FOUND = "found array<struct<start:int,kind:int,end:int>>, odd array<struct<start:int,end:int,size:int,power:int>>"


def _class_of(symbol: str) -> int:
    return symbol.isdigit() + 2 * symbol.isupper() + 4 * symbol.islower()


def infer_encoding(string: str) -> str | None:
    """The smallest encoding whose alphabet holds the whole string."""
    return next((name for name, symbols in ENCODINGS.items() if set(string) <= set(symbols)), None)


def ordinary_chance(string: str) -> float:
    """How likely ordinary writing looks as random as ``string``; 1 if the string isn't random.

    Keys often begin with a name and a separator, so the longest part between separators is
    judged as well, which doubles the chance.
    """
    part = max(re.split("[_-]", string), key=len)
    if len(part) == len(string):
        return _chance(string)
    return min(1.0, 2 * min(_chance(string), _chance(part) if len(part) >= _SHORTEST else 1.0))


def _chance(string: str) -> float:
    encoding = infer_encoding(string)
    if encoding is None:
        return 1.0
    symbols, n = ENCODINGS[encoding], len(string)
    k = len(symbols)
    counts = [string.count(s) for s in set(string)]
    even = k / n * sum(c * c for c in counts) - n
    kinds = [_class_of(s) for s in string]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    shares = [sum(_class_of(s) == kind for s in symbols) / k for kind in {_class_of(s) for s in symbols}]
    often = 1 - sum(p * p for p in shares)
    values = [symbols.index(s) for s in string]
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / spread if spread else 1.0

    random = (
        (even - (k - 1)) / sqrt(2 * (k - 1)),
        (changes - (n - 1) * often) / sqrt((n - 1) * often * (1 - often)),
        serial * sqrt(n),
    )
    if max(abs(z) for z in random) > RANDOM_LIMIT:
        return 1.0
    ordinary = (
        (k - 1 + n - even) / sqrt(2 * (k - 1 + 2 * n)),
        (changes - (n - 1) * CHANGES) / sqrt((n - 1) * CHANGES * (1 - CHANGES)),
        (atanh(CORRELATION) - atanh(serial)) * sqrt(n - 3),
    )
    # Changes and correlation look at the same neighbours, so they may rise together.
    return erfc(sum(ordinary) / sqrt(5) / sqrt(2)) / 2


def _overlaps(start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    return any(start < last and first < end for first, _, last in spans)


def scan_text(text: str | None) -> tuple[list, list]:
    """Findings by form (start, kind, end) and other strings with their chance of being ordinary.

    A string's chance is given as a class of lengths (doublings in halves) and a negative power
    of ten in steps of a tenth.
    """
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= _VALUE]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    odd = []
    for m in _STRING.finditer(text):
        if not _overlaps(m.start(), m.end(), found):
            power = -log10(max(ordinary_chance(m[0]), 10.0**-_LEAST))
            odd.append((m.start(), m.end(), (len(m[0]) ** 2).bit_length(), int(power * _STEPS)))
    return sorted(found), odd


def discovery_limits(scanned: DataFrame) -> DataFrame:
    """``size`` and ``limit``: the least power at which strings of a class of lengths count as random.

    Of ``m`` strings in the class, ``r`` of which reach a power, at most ``m / 10 ** power`` are
    expected to be ordinary; that must be within the allowed share of ``r``.
    """
    strings = scanned.select(F.inline("odd")).groupBy("size", "power").agg(F.count("*").alias("n"))
    # One row per class and power, however many strings there are.
    reached = F.sum("n").over(Window.partitionBy("size").orderBy(F.desc("power")))
    total = F.sum("n").over(Window.partitionBy("size"))
    expected = total * F.pow(F.lit(10.0), -F.col("power") / _STEPS)
    return strings.select("size", "power", (expected <= FALSE_SHARE * reached).alias("kept")).where("kept").groupBy("size").agg(F.min("power").alias("limit"))


def find_secrets(docs: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """``key`` and ``secrets``, the findings of every text: ``start``, ``kind`` (place in
    :data:`KINDS`) and ``end``, sorted; places count characters, the end is past the last one.

    One row per input row. Null and empty texts have no findings; a text that is repeated has the
    same findings each time.
    """

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_text(t) for t in texts], columns=["found", "odd"])

    scanned = write_and_reload(docs.select(key, scan("text").alias("s")).select(key, "s.*"), f"{new_work_dir(docs.sparkSession, 'secrets')}/scanned")
    # At most one limit for each doubling of lengths.
    limits = {row["size"]: row["limit"] for row in discovery_limits(scanned).collect()}
    if not limits:
        return scanned.select(key, F.col("found").alias("secrets"))
    least = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    random = F.filter("odd", lambda s: s["power"] >= F.element_at(least, s["size"]))
    random = F.transform(random, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end")))
    return scanned.select(key, F.array_sort(F.concat("found", random)).alias("secrets"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those places, and all places."""
    found = find_secrets(spark.read.parquet(table_path(folder, "documents")))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    counts = [counted(kind) for kind in KINDS if kind != "random"]
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
