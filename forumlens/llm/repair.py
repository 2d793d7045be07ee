"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

The turns of a conversation pass through a task in order, one at a time, twice: first without
their texts, to find the cheapest edits (see :mod:`forumlens.llm.audits`), then with them, to apply
the edits. A task holds the letters of the edits, never the texts of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm import audits
from forumlens.session import new_work_dir, write_and_reload

#: Adjacent role initials of a proper conversation.
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_BLANK = "\x20\x09\x0A\x0B\x0C\x0D"
_FAULTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _said(turns: DataFrame) -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return ["conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")]


def _judge(rows: Iterable[tuple]) -> tuple:
    """Counts of faults, cost and audit of one conversation; ``rows`` are its turns in order."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    seen, last_turn, least, distinct, last, illegal = set(), None, None, 0, None, 0
    search = audits.start()
    for _, turn, initial, blank, truncated, said in rows:
        if turn is not None and turn != last_turn:
            least = turn if least is None else least
            last_turn, distinct = turn, distinct + 1
        fault = "blank" if blank else "duplicate" if said in seen else "truncated" if truncated else None
        seen.add(said)
        if fault:
            counts[fault] += 1
        illegal += last is not None and (last, initial) not in LEGAL
        last = initial
        search = audits.follow(search, initial, fault in ("blank", "duplicate"), fault == "truncated")
    gaps = 0 if least is None else last_turn - least + 1 - distinct
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, *audits.cheapest(search)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in order of ``turn``
    (null first), then of role and text; null roles and texts count as empty. A turn's first fault
    counts: ``blank`` (nothing but white space), ``duplicate`` (role and text were there before),
    ``truncated`` (no end mark). ``gaps`` are missing turn numbers, ``illegal`` are neighbours whose
    roles don't follow each other. Rows without ``conv_id`` are one conversation.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *_judge(rows)) for conv_id, rows in groupby(_rows(batches), itemgetter(0)))
        yield from _batches(found, [f.split()[0] for f in _FAULTS.split(", ")], [pa.int64()] * 7 + [pa.string()])

    text = F.col("text")
    end = F.rtrim(text, F.lit(_BLANK))
    ordered = turns.select(*_said(turns)).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    seen = ordered.select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        (F.length(end) == 0).alias("blank"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("truncated"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", text), 256)).alias("said"),
    )
    return seen.mapInArrow(judge, _FAULTS)


def _with_audits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns in order, each conversation's audit in front of them."""
    first = repairs.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rest = turns.select(*_said(turns)).select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long"), "role", "text")
    return first.unionAll(rest).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text").select("conv_id", "role", "text")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        audit = next(rows)[2]
        yield conv_id, audits.apply_audit(audit, ((role, text) for _, role, text in rows))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0, without gaps), ``role`` and ``text``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, i, *said) for conv_id, kept in _repaired(batches) for i, said in enumerate(kept))
        yield from _batches(rows, ["conv_id", "turn", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()])

    return _with_audits(turns, repairs).mapInArrow(write, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the repaired turns, written ``role:text``, one per line."""

    def digest(kept: Iterable[tuple[str, str]]) -> str:
        found, between = sha256(), ""
        for role, text in kept:
            found.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return found.hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, digest(kept)) for conv_id, kept in _repaired(batches))
        yield from _batches(rows, ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()])

    return _with_audits(turns, repairs).mapInArrow(write, "conv_id long, repaired_sha256 string")


def conversation_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired text for each ``conv_id`` of ``ids``, once each.

    A conversation without turns has no faults and no edits, and the digest of an empty text.
    """
    repairs = write_and_reload(find_repairs(turns), f"{new_work_dir(turns.sparkSession, 'repair')}/repairs")
    wanted = ids.select(F.col("conv_id").alias("id")).distinct()
    # Both sides hold one row per conversation.
    repaired = repairs.join(repaired_digests(turns, repairs).withColumnRenamed("conv_id", "id2"), F.col("conv_id").eqNullSafe(F.col("id2"))).drop("id2")
    joined = wanted.join(repaired, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(
        F.col("id").alias("conv_id"),
        *numbers,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
