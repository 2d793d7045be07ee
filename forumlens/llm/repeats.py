"""Removal of repeated passages: every 100-byte string is kept where it stands first.

Sorting all suffixes of a corpus in one place is out of reach, and not needed: equal strings
have equal rarest parts. Each 100-byte string is filed under an anchor, the 32 bytes in it with
the smallest hash. Neighbouring strings mostly share their anchor and form one piece. Anchors
that occur once are done with: a first pass counts anchors, a second one files the pieces of
those that repeat, so pieces that nothing else can equal are never stored. Equal pieces count once, and where an anchor has several pieces,
a suffix array over them finds the strings they have in common and where each stands first.

A phrase that stands in many texts with other words around it gives its anchor more pieces than
one suffix array should hold. The strings of such a crowd are filed anew under a longer part: at
least half of what a string has besides its anchor stands before it or after it, so the half
next to the anchor on that side joins the key. This goes on until no crowd is left, at the latest
when the key is the whole string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.suffixes import common_prefixes, suffix_order
from forumlens.llm.text import text_key
from forumlens.session import new_work_dir, table_path, write_and_reload

LENGTH = 100
GRAM = 32
#: Bytes that are looked at in one go: many short texts, or a stretch of a long one.
STRETCH = 1 << 17
#: Bytes of pieces in one suffix array, about; small ones stay in the processor's cache. An anchor
#: with more pieces has an array of its own.
ARRAY = 1 << 19
#: Different pieces under one key that still fit into a suffix array.
CROWD = 25_000
_PLACE_BITS = np.uint64(24)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)


def gram_hashes(text: bytes) -> np.ndarray:
    """Hashes of all strings of :data:`GRAM` bytes of a text."""
    gram = _BYTES[np.frombuffer(text, np.uint8)]
    size = 1
    while size < GRAM:
        gram = gram[:-size] * _ODD + gram[size:]
        gram ^= gram >> np.uint64(32)
        size *= 2
    return gram


def stretches(texts: Iterable[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of about :data:`STRETCH` bytes: number of the text, place in it, and the bytes from there.

    Each string of :data:`LENGTH` bytes lies whole in one of them.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        for base in range(0, len(text) - LENGTH + 1, STRETCH):
            part = text[base : base + STRETCH + LENGTH - 1]
            held.append((number, base, part))
            size += len(part)
            if size >= STRETCH:
                yield held
                held, size = [], 0
    if held:
        yield held


@dataclass
class Runs:
    """Runs of strings with one anchor: the text's number, first place and length, the anchor's hash, and the bytes."""

    number: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    covered: Iterator[memoryview]


def anchored(parts: list[tuple[int, int, bytes]]) -> Runs:
    """Find the anchors of all strings of :data:`LENGTH` bytes in a list of :func:`stretches`."""
    numbers, bases, texts = zip(*parts)
    text = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    gram = gram_hashes(text)
    # The place in the lowest bits: of equal hashes the first one is taken, and no run goes from one text to the next.
    least = (gram >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(gram), dtype=np.uint64)
    reach, size = LENGTH - GRAM + 1, 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < reach:
        least = np.minimum(least[: size - reach], least[reach - size :])
    whole = np.flatnonzero(np.arange(len(text)) < np.repeat(begins + sizes - LENGTH + 1, sizes))
    least = least[whole]
    change = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    start, count = whole[change], np.diff(np.append(change, len(least)))
    owner = np.searchsorted(begins, start, side="right") - 1
    view = memoryview(text)
    return Runs(
        np.array(numbers)[owner],
        start - begins[owner] + np.array(bases)[owner],
        count,
        gram[(least[change] & np.uint64((1 << 24) - 1)).astype(np.int64)],
        (view[a:b] for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist())),
    )


def _bytes_of(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes() for text in batch.column("text"))


def _file_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of a batch of texts, each with its number of runs."""
    for batch in batches:
        for parts in stretches(_bytes_of(batch)):
            found, runs = np.unique(anchored(parts).anchor, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(runs.astype(np.int64))], names=["anchor", "runs"])


_PIECES = "doc long, key long, start long, count int, anchor long, piece long"


def _file_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of a batch of texts, each with a hash of the bytes that it covers as ``piece``."""
    for batch in batches:
        doc, key = batch.column("doc").to_numpy(), batch.column("key").to_numpy()
        for parts in stretches(_bytes_of(batch)):
            runs = anchored(parts)
            pieces = np.array([xxhash.xxh3_64_intdigest(c) for c in runs.covered], np.uint64)
            columns = [doc[runs.number], key[runs.number], runs.start, runs.count.astype(np.int32), runs.anchor.view(np.int64), pieces.view(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["doc", "key", "start", "count", "anchor", "piece"])


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end places of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edge[::2], edge[1::2]


def repeated_starts(table: pd.DataFrame) -> pd.DataFrame:
    """Which strings of these pieces also stand earlier, in another one of them.

    ``table`` has ``doc``, ``key``, ``start`` and ``covered`` (bytes). Returns ``doc``, ``key``
    and ranges ``low`` to ``high`` (exclusive) of starts.
    """
    # In order of places, and once where rows repeat: what stands earlier is then earlier in ``text``.
    table = table.drop_duplicates(["doc", "key", "start"]).sort_values(["doc", "key", "start"], ignore_index=True)
    text = np.frombuffer(b"".join(table["covered"]), np.uint8)
    sizes = table["covered"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    whole = np.arange(len(text)) - np.repeat(begins, sizes) < np.repeat(sizes - LENGTH + 1, sizes)
    order = suffix_order(text, LENGTH)
    order = order[whole[order]]
    heads = np.flatnonzero(common_prefixes(text, order, LENGTH) < LENGTH)
    first = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    later = np.zeros(len(text), bool)
    later[order[order != first]] = True
    low, high = runs_of(later)
    owner = np.searchsorted(begins, low, side="right") - 1
    start = table["start"].to_numpy()[owner] + low - begins[owner]
    return pd.DataFrame({"doc": table["doc"].to_numpy()[owner], "key": table["key"].to_numpy()[owner], "low": start, "high": start + high - low})


def _compare_pieces(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run :func:`repeated_starts` over stretches of anchors; an anchor's pieces stay together."""
    rest = None
    for table in tables:
        table = table if rest is None else pd.concat([rest, table], ignore_index=True)
        # The last anchor may go on in the next table.
        ends = np.flatnonzero(np.diff(table["anchor"].to_numpy())) + 1
        sizes = np.cumsum(table["covered"].map(len).to_numpy())
        cuts = ends[np.diff(sizes[ends - 1] // ARRAY, append=-1) != 0].tolist()
        for low, high in zip([0, *cuts], cuts):
            yield repeated_starts(table[low:high])
        rest = table[cuts[-1] if cuts else 0 :]
    if rest is not None and len(rest):
        yield repeated_starts(rest)


def _find_anchors(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``at``, the place of the anchor in the piece."""
    for table in tables:
        anchors = table["anchor"].to_numpy(np.int64).view(np.uint64)
        yield table.assign(at=[int((gram_hashes(c) == a).argmax()) for c, a in zip(table["covered"], anchors)])


_PARTS = "anchor long, piece long, doc long, key long, start long, at int, covered binary"
_RANGES = "doc long, key long, low long, high long"
_ELSEWHERE = "doc <> first_doc or key <> first_key or start <> first_start"


def halve(covered: bytes, at: int, room: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """File the strings of a piece under a longer part that they share.

    All of them hold the part that begins ``at`` and leaves ``room`` bytes of a string. Yields, for
    the strings with more bytes before it and for the others, the first one's place in the
    piece, the longer part's place from there, the longer part, and the bytes covered.
    """
    half, size = (room + 1) // 2, LENGTH - room
    count = len(covered) - LENGTH + 1
    before = min(max(at - half + 1, 0), count)
    if before:
        yield 0, at - half, covered[at - half : at + size], covered[: before + LENGTH - 1]
    if before < count:
        yield before, at - before, covered[at : at + size + half], covered[before:]


def _places(firsts: DataFrame) -> DataFrame:
    return firsts.select("anchor", "piece", *[F.col(c).alias(f"first_{c}") for c in ("doc", "key", "start")])


def split_crowds(crowded: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """File the pieces of crowded anchors anew until no key has more than :data:`CROWD` different ones.

    ``crowded`` has ``anchor``, ``doc``, ``key``, ``start`` and ``covered``. Returns the pieces to
    compare, in the same columns, and ranges (``doc``, ``key``, ``low``, ``high``) of pieces that
    are copies of earlier ones.
    """
    room, ready, copies = LENGTH - GRAM, [], []
    crowded = crowded.mapInPandas(_find_anchors, "anchor long, doc long, key long, start long, covered binary, at int")
    while True:

        def split(tables: Iterator[pd.DataFrame], room: int = room) -> Iterator[pd.DataFrame]:
            for table in tables:
                rows = [
                    (xxhash.xxh3_64_intdigest(part, 1), xxhash.xxh3_64_intdigest(inside), doc, key, start + first, place, inside)
                    for doc, key, start, at, covered in zip(*(table[c] for c in ("doc", "key", "start", "at", "covered")))
                    for first, place, part, inside in halve(covered, at, room)
                ]
                out = pd.DataFrame(rows, columns=["anchor", "piece", "doc", "key", "start", "at", "covered"])
                yield out.assign(**{c: out[c].to_numpy(np.uint64).view(np.int64) for c in ("anchor", "piece")})

        parts = write_and_reload(crowded.mapInPandas(split, _PARTS), f"{work}/parts{room}")
        firsts = parts.groupBy("anchor", "piece").agg(F.min(F.struct("doc", "key", "start", "at", "covered")).alias("first"))
        firsts = write_and_reload(firsts.select("anchor", "piece", "first.*"), f"{work}/part_firsts{room}")
        again = parts.join(_places(firsts), ["anchor", "piece"]).where(_ELSEWHERE)
        copies.append(again.select("doc", "key", F.col("start").alias("low"), (F.col("start") + F.octet_length("covered") - LENGTH + 1).alias("high")))
        sizes = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
        ready.append(firsts.join(sizes.where(F.col("n") <= CROWD), "anchor", "left_semi").select("anchor", "doc", "key", "start", "covered"))
        crowded = firsts.join(sizes.where(F.col("n") > CROWD), "anchor", "left_semi")
        room //= 2
        if not room or crowded.isEmpty():
            return reduce(DataFrame.unionAll, ready), reduce(DataFrame.unionAll, copies)


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Every query inside drops its shuffle files when it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _named(docs: DataFrame, *columns: Column) -> DataFrame:
    """Rows under ``doc``, the id, and ``key``, which tells rows with repeated ids apart.

    Rows without an id get the smallest one.
    """
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), text_key(F.col("text")).alias("key"), *columns)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc``, ``key``, ``low``, ``high``: ranges of byte places whose next 100 bytes also start earlier."""
    work = new_work_dir(docs.sparkSession, "repeats")
    texts = _named(docs, F.col("text"))
    long_ones = texts.where(F.octet_length("text") >= LENGTH)
    anchors = long_ones.select("text").mapInArrow(_file_anchors, "anchor long, runs long").groupBy("anchor").agg(F.sum("runs").alias("runs"))
    anchors = write_and_reload(anchors.where("runs > 1").select("anchor"), f"{work}/anchors")
    again = write_and_reload(long_ones.mapInArrow(_file_pieces, _PIECES).join(anchors, "anchor"), f"{work}/again")
    firsts = again.groupBy("anchor", "piece").agg(F.min(F.struct("doc", "key", "start", "count")).alias("first"))
    firsts = write_and_reload(firsts.select("anchor", "piece", "first.*"), f"{work}/firsts")

    raw = F.col("text").cast("binary")
    cut = F.substring(raw, (F.col("w.start") + 1).cast("int"), F.col("w.count") + LENGTH - 1)

    def with_bytes(found: DataFrame) -> DataFrame:
        wanted = found.groupBy("doc", "key").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("wanted"))
        placed = texts.join(wanted, ["doc", "key"]).select("doc", "key", "text", F.explode("wanted").alias("w"))
        return placed.select("w.anchor", "doc", "key", "w.start", cut.alias("covered"))

    # The pieces that share an anchor with other ones.
    sizes = write_and_reload(firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), f"{work}/sizes")
    crowds = sizes.where(F.col("n") > CROWD)
    shared, copied = with_bytes(firsts.join(sizes.where(F.col("n") <= CROWD), "anchor", "left_semi")), None
    if not crowds.isEmpty():
        parts, copied = split_crowds(with_bytes(firsts.join(crowds, "anchor", "left_semi")), work)
        shared = shared.unionAll(parts)
    compared = shared.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare_pieces, _RANGES)
    if copied is not None:
        compared = compared.unionAll(copied)
    copies = again.join(_places(firsts), ["anchor", "piece"]).where(_ELSEWHERE)
    return copies.select("doc", "key", F.col("start").alias("low"), (F.col("start") + F.col("count")).alias("high")).unionAll(compared)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (bytes), ``n_removed`` and ``n_spans``, one row per input row.

    A byte is removed if it lies in a string of 100 bytes that also starts earlier: in a
    document with a smaller id or before in the same one. Overlaps count, and strings are
    judged on the input. A null text is empty. Rows without an id come first. Rows with one id
    and different texts follow in order of a hash of the text; rows that repeat both are one
    document and have the same result. Other columns are ignored.
    """
    spark = docs.sparkSession
    with _short_lived_shuffles(spark):
        ranges = repeated_ranges(docs).groupBy("doc", "key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
        ranges = write_and_reload(ranges, new_work_dir(spark, "repeated_ranges"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            if found is None or not len(found):
                rows.append((text, 0, 0))
                continue
            steps = np.zeros(len(text) + 1, np.int32)
            np.add.at(steps, [r["low"] for r in found], 1)
            np.add.at(steps, [r["high"] + LENGTH - 1 for r in found], -1)
            removed = np.cumsum(steps[:-1]) > 0
            rows.append((np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), len(runs_of(removed)[0])))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    raw = F.coalesce("text", F.lit("")).cast("binary")
    joined = _named(docs, F.col("doc_id"), raw.alias("raw")).join(ranges, ["doc", "key"], "left")
    return joined.select("doc_id", F.octet_length("raw").cast("long").alias("n_bytes"), cut("raw", "ranges").alias("c")).select("doc_id", "n_bytes", "c.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    found = without_repeats(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
