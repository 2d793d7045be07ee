"""Sharding by sampled splitters: shards of near-equal bytes that keep equal texts together.

Documents are ordered by a hash of their text. A sample drawn in proportion to size gives the
quantiles that cut this order into ranges of equal bytes, one per shard. Groups of equal texts
that are large against a shard would overfill a range: they are placed one by one instead,
whole where a shard has room and otherwise in slices. There can only be a few hundred of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.text import text_key
from forumlens.session import new_work_dir, table_path, write_and_reload

SHARDS = 8
SEED = 7
#: Draws for the quantiles, about: their error is under one per cent of a shard.
DRAWS = 400_000
#: A group of equal texts with more than this part of a shard is placed by itself.
HEAVY = 0.02
_SLICES = 1 << 20
_BUCKET_BITS = 12


@dataclass
class ShardPlan:
    """Where texts go: ``splitters`` of the text keys, and ``placed`` slices of large groups.

    A slice is (text key, first and last slice number, shard).
    """

    splitters: list[int] = field(default_factory=list)
    placed: list[tuple[int, int, int, int]] = field(default_factory=list)


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _slice() -> Column:
    """A number that spreads the rows of one text evenly."""
    return F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id")), F.lit(_SLICES)).cast("int")


def _place_heavy(groups: list[tuple[int, int, int]], room: list[float]) -> list[tuple[int, int, int, int]]:
    """Place (key, bytes, rows) groups, largest first, into the shards with most room.

    ``room`` is reduced by what is placed. A group that fits nowhere is sliced, unless it is a
    single row.
    """
    placed = []
    for key, size, rows in sorted(groups, key=lambda g: (-g[1], g[0])):
        start, left = 0, float(size)
        while start < _SLICES:
            shard = max(range(len(room)), key=lambda s: (room[s], -s))
            part = left if rows == 1 or left <= room[shard] else max(room[shard], size / _SLICES)
            end = _SLICES if part >= left else min(_SLICES, start + max(1, round(part / size * _SLICES)))
            placed.append((key, start, end - 1, shard))
            room[shard] -= part
            start, left = end, left - part
    return placed


def plan_shards(docs: DataFrame, shards: int = SHARDS) -> ShardPlan:
    """Choose the splitters and place the large groups."""
    sized = docs.select("doc_id", text_key(F.col("text")).alias("key"), byte_size(F.col("text")).alias("size"))
    sized = write_and_reload(sized, new_work_dir(docs.sparkSession, "shard_sizes"))
    total = sized.agg(F.sum("size")).head()[0]
    if not total:
        return ShardPlan(splitters=[0] * (shards - 1))
    # At most shards / HEAVY groups can be this large.
    groups = sized.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    heavy = [tuple(r) for r in groups.where(F.col("bytes") > HEAVY * total / shards).collect()]
    room = [total / shards] * shards
    placed = _place_heavy(heavy, room)
    light = sized.join(F.broadcast(_placed_table(docs.sparkSession, placed)), F.col("key") == F.col("_placed_key"), "left_anti")
    chance = F.pmod(F.xxhash64(F.lit(SEED + 1), "doc_id", "key"), F.lit(1 << 30)) / (1 << 30)
    drawn = light.withColumn("draws", F.floor(F.col("size") * (DRAWS / total) + chance)).where("draws > 0")
    free = [max(0.0, r) for r in room]
    shares = [sum(free[: i + 1]) / (sum(free) or 1.0) for i in range(shards - 1)]
    cuts = drawn.agg(F.percentile("key", F.array(*[F.lit(min(1.0, s)) for s in shares]), F.col("draws"))).head()[0]
    return ShardPlan(splitters=[int(c) for c in cuts or [0] * (shards - 1)], placed=placed)


def _placed_table(spark: SparkSession, placed: list[tuple[int, int, int, int]]) -> DataFrame:
    return spark.createDataFrame(placed, "_placed_key long, _first int, _last int, _placed_shard int")


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, from 0, to every document.

    Shards hold near-equal bytes (a null text counts one byte, like an empty one). Equal texts
    share a shard unless their group is larger than the room left in any. A repeated row
    counts as often as it stands there. A single text larger than a shard stays whole.
    """
    plan = plan_shards(docs, shards)
    by_range = sum(((F.col("_key") > F.lit(s)).cast("int") for s in plan.splitters), F.lit(0))
    placed = _placed_table(docs.sparkSession, plan.placed)
    keyed = docs.drop("shard").withColumns({"_key": text_key(F.col("text")), "_slice": _slice()})
    inside = (F.col("_key") == F.col("_placed_key")) & F.col("_slice").between(F.col("_first"), F.col("_last"))
    return (
        keyed.join(F.broadcast(placed), inside, "left")
        .withColumn("shard", F.coalesce("_placed_shard", by_range))
        .drop("_key", "_slice", "_placed_key", "_first", "_last", "_placed_shard")
    )


def with_slot(rows: DataFrame) -> DataFrame:
    """Add ``slot``: the row's number in its shard, from 0 without gaps, in shuffled order.

    Rows are numbered inside hash buckets and shifted by the sizes of the buckets before, so no
    task sees a whole shard.
    """
    order = F.xxhash64(F.lit(SEED + 2), F.col("doc_id"), F.col("text_crc32"), F.rand(SEED))
    placed = write_and_reload(rows.withColumn("_order", order), new_work_dir(rows.sparkSession, "shard_order"))
    bucket = F.shiftright("_order", 64 - _BUCKET_BITS)
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", bucket.alias("_bucket"))
        .count()
        .select(F.col("shard").alias("_shard"), "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("shard", "_b").orderBy("_order", "doc_id")
    numbered = placed.withColumn("_b", bucket).withColumn("_n", F.row_number().over(inside) - 1)
    return (
        numbered.join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("_b") == F.col("_bucket")))
        .withColumn("slot", (F.col("_start") + F.col("_n")).cast("long"))
        .drop("_shard", "_bucket", "_start", "_b", "_n", "_order")
    )


def shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the sizes that the shards balance."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    digest = with_shard(docs).select(
        "doc_id",
        byte_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit("").cast("binary"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return with_slot(digest).select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
