"""Structured Streaming jobs: keep the derived stores current as landed files arrive.

Every job reads its landing folder as a file stream with a declared schema, keeps its
progress in a checkpoint under the shared work folder, and writes each micro-batch into a
folder named by the batch id with overwrite. A batch replayed after a failure therefore
replaces its own output instead of adding to it, and a restarted query resumes from the
checkpoint with the same final result.

The stores are merge-on-read: the post store is the stored posts plus the log of page
entries, and its current state is one aggregation per post id over both; the daily
counts keep one row per (day, community) per batch and the latest batch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.functions.time import epoch_to_day
from forumlens.operators import ingest as ing
from forumlens.session import configure, write_and_reload
from forumlens.sources import pages as pg
from forumlens.sources import threads as th

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _configure_streaming(spark: SparkSession) -> None:
    configure(spark)
    # Deduplication state grows with the number of distinct keys; keep it off the heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def file_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Parquet files of table ``name`` landing in ``folder`` (``<name>.parquet`` or
    ``<name>-*.parquet``, each a file or a folder of files), as a stream with the table's declared schema."""
    sample = spark.read.parquet(f"{folder}/{name}*.parquet")
    return (
        spark.readStream.schema(sample.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{name}*.parquet")
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def raw_daily_counts(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """Per (UTC day, community): comments, removals, deletions and bot comments over
    distinct comment ids, kept current as raw comment files land; returns the table."""
    _configure_streaming(spark)
    rows = file_stream(spark, landing, "raw_comments")
    # Without a watermark every comment id is remembered, so a late copy never counts
    # twice and a late comment still updates its day.
    distinct = rows.dropDuplicates(["comment_id"])
    counts = distinct.groupBy(epoch_to_day("created_utc").alias("day"), "sub").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(F.col("comment") == F.lit(DEFAULT.removed_marker)).alias("n_removed"),
        F.count_if(F.col("comment") == F.lit(DEFAULT.deleted_marker)).alias("n_deleted"),
        F.count_if(F.col("author") == F.lit(DEFAULT.excluded_authors[0])).alias("n_bot"),
    )
    updates = f"{work_dir}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{work_dir}/checkpoint")
    return current_daily_counts(spark, updates)


def current_daily_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The latest counts of every (day, community) in the update log."""
    log = spark.read.parquet(updates)
    cols = ["n_comments", "n_removed", "n_deleted", "n_bot"]
    best = log.groupBy("day", "sub").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_c"))
    return best.select("day", "sub", *[F.col(f"_c.{c}").cast("bigint").alias(c) for c in cols])


def post_upsert(spark: SparkSession, landing: str, posts: DataFrame, work_dir: str) -> DataFrame:
    """Upsert every post entry of the landing pages into the post store as pages arrive;
    invalid pages go to the quarantine table. Returns the current store."""
    _configure_streaming(spark)
    stream = file_stream(spark, landing, "post_pages")
    entries_log, quarantine_log = f"{work_dir}/entries", f"{work_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = pg.parse_pages(batch)
        pg.quarantine(parsed).write.mode("overwrite").parquet(f"{quarantine_log}/batch={batch_id}")
        pg.page_entries(parsed).write.mode("overwrite").parquet(f"{entries_log}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), f"{work_dir}/checkpoint")
    return current_post_store(spark, posts, entries_log, f"{work_dir}/store")


def current_post_store(spark: SparkSession, posts: DataFrame, entries_log: str, out: str) -> DataFrame:
    """Compact the stored posts and the entry log into the current store, written to ``out``."""
    entries = spark.read.parquet(entries_log).drop("batch") if _exists(spark, entries_log) else None
    if entries is None:
        return write_and_reload(ing.latest_posts(posts).select(*ing.STORE_COLUMNS), out)
    return write_and_reload(ing.upsert_posts(posts, entries), out)


def quarantined_pages(spark: SparkSession, work_dir: str) -> DataFrame:
    """Pages the stream set aside, once per page id."""
    log = f"{work_dir}/quarantine"
    return spark.read.parquet(log).drop("batch").dropDuplicates(["page_id"])


def thread_ingest(spark: SparkSession, landing: str, posts: DataFrame, work_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Append the comments of landing comment trees to the raw comment table, each
    (post, comment) once, for stored posts of the two communities inside the window.

    One stream flattens the trees into a log; a second one reads the log and remembers the keys it
    has passed on as state, so a batch costs the same however large the table has become."""
    _configure_streaming(spark)
    store = write_and_reload(ing.scan_posts_in_range(ing.latest_posts(posts), study), f"{work_dir}/store")
    log, table = f"{work_dir}/flattened", f"{work_dir}/raw_comments"

    def flatten(batch: DataFrame, batch_id: int) -> None:
        flat = th.flatten_threads(batch, f"{work_dir}/levels/batch={batch_id}", study.max_reply_depth)
        ing.enrich_comments(flat, store).select(*ing.RAW_COLUMNS).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ing.RAW_COLUMNS).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(file_stream(spark, landing, "threads").writeStream.foreachBatch(flatten), f"{work_dir}/checkpoint")
    # The log is complete here: its last batch is committed, so none of its files is replaced later.
    flattened = spark.readStream.schema(spark.read.parquet(log).schema).parquet(log)
    _run(flattened.dropDuplicates(["post_id", "comment_id"]).writeStream.foreachBatch(append), f"{work_dir}/table_checkpoint")
    return spark.read.parquet(table).select(*ing.RAW_COLUMNS)
