"""Curation: from the raw comment export to the comparable corpus every analysis reads.

The steps run in a fixed order, because the order changes the result: links are matched
before bots are removed (a bot comment can make a link shared), and repeated texts are
counted before the date window is applied (a copy outside the window still makes a text a
repeat).

Scale notes. The raw export repeats about one row in two hundred; copies share their
``comment_id``. Rather than paying a full shuffle to de-duplicate up front, the repeat test
compares the smallest and largest ``comment_id`` of each text (copies of one comment are
not repeats) and keeps one row of it in the same aggregation. Hot keys (one megathread's
link, the removal marker, stock replies) are handled by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.functions.text import relabel
from forumlens.functions.time import epoch_to_day
from forumlens.session import new_work_dir, write_and_reload

CURATED_COLUMNS = ("comment_id", "sub", "date", "post_id", "author", "comment", "score", "url")


def distinct_rows(df: DataFrame, key: str = "comment_id") -> DataFrame:
    """One row per key, for tables whose rows equal in the key are exact copies.

    Rows are dealt by key first. Copies are rare, so looking for them in each input partition
    would sort every whole row once more, in memory that grows with the partition.
    """
    return df.repartition(key).dropDuplicates([key])


def shared_urls(raw: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Distinct non-null links with at least one row in each of the two communities.

    One aggregation with map-side combining, so a link that carries a large share of all
    rows costs one partial row per input partition.
    """
    a, b = study.communities
    return (
        raw.where(F.col("url").isNotNull() & F.col("sub").isin(a, b))
        .groupBy("url")
        .agg(
            F.max((F.col("sub") == a).cast("int")).alias("has_a"),
            F.max((F.col("sub") == b).cast("int")).alias("has_b"),
        )
        .where((F.col("has_a") == 1) & (F.col("has_b") == 1))
        .select("url")
    )


def shared_link_filter(df: DataFrame, urls: DataFrame) -> DataFrame:
    """Rows whose link is in ``urls``; a null link never matches.

    A left semi join: adaptive execution broadcasts the link set when its measured size is
    small and otherwise splits the megathread's skewed partition.
    """
    return df.join(urls, "url", "left_semi")


def exclude_authors(df: DataFrame, names: tuple[str, ...] = DEFAULT.excluded_authors) -> DataFrame:
    """Drop rows by the listed authors; rows whose author is null stay."""
    return df.where(~F.coalesce(F.col("author").isin(*names), F.lit(False)))


def text_frequency(df: DataFrame, col: str = "comment") -> DataFrame:
    """Each row with ``n_same_text``: rows carrying exactly the same text (0 for null).

    ``df`` must hold one row per comment. Counts are aggregations joined back, never a
    window partitioned by text (a hot text would land in one task). Rows are counted by a
    128-bit text fingerprint first; only rows of repeated fingerprints are counted again by
    their exact text, so long texts are rarely shuffled.

    The rows are stored, as three steps read them. Repeated fingerprints and texts are stored
    too: both joins are planned by their size, and while they are few, no row is shuffled.
    Null texts have no count to look up and are set aside.
    """
    work = new_work_dir(df.sparkSession, "text_frequency")
    rows = write_and_reload(df, f"{work}/rows")
    texts = rows.where(F.col(col).isNotNull())
    hashes = text_hashes(F.col(col))
    by_hash = texts.select(*[h.alias(name) for name, h in hashes.items()]).groupBy(*hashes).agg(F.count(F.lit(1)).alias("_n"))
    repeated = write_and_reload(by_hash.where("_n > 1").select(*hashes), f"{work}/hashes")
    shared = texts.select(col).withColumns(hashes).join(repeated, list(hashes), "left_semi")
    exact = shared.groupBy(col).agg(F.count(F.lit(1)).alias("n_same_text")).where("n_same_text > 1")
    counts = write_and_reload(exact, f"{work}/texts")
    found = texts.join(counts, col, "left").select(*df.columns, F.coalesce("n_same_text", F.lit(1).cast("bigint")).alias("n_same_text"))
    return found.unionByName(rows.where(F.col(col).isNull()).withColumn("n_same_text", F.lit(0).cast("bigint")))


def text_hashes(text: F.Column) -> dict[str, F.Column]:
    """Two seeded 64-bit hashes of a text, together a 128-bit fingerprint."""
    return {"_h1": F.xxhash64(text), "_h2": F.xxhash64(F.lit("second"), text)}


def drop_repeated_texts(
    df: DataFrame,
    col: str = "comment",
    exempt: str = DEFAULT.removed_marker,
    key: str = "comment_id",
) -> DataFrame:
    """Drop null texts, then every row whose text occurs on more than one comment.

    No copy of a repeated text survives; rows equal to ``exempt`` always stay. Input rows
    that are exact copies (equal ``key``) count once, and the output holds one row per key.

    One scan and one exchange: rows are grouped by text, and a group that holds one comment
    gives its row. Copies of a stock reply shrink to one row per task before the exchange.
    The removal marker is grouped by comment as well, so it is no hot key. A hash of the text
    leads the grouping key, so sorting compares numbers and seldom reads the long texts.
    """
    others = [c for c in df.columns if c != col]
    own = F.when(F.col(col) == F.lit(exempt), F.col(key))
    groups = (
        df.where(F.col(col).isNotNull())
        .withColumns(text_hashes(F.col(col)))
        .groupBy("_h1", "_h2", col, own.alias("_own"))
        .agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"), F.first(F.struct(*others)).alias("_row"))
    )
    return groups.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(col, "_row.*").select(*df.columns)


def with_day(df: DataFrame, source: str = "created_utc", name: str = "date") -> DataFrame:
    """Add the UTC day of an epoch-seconds column."""
    return df.withColumn(name, epoch_to_day(source))


def date_scope(df: DataFrame, study: Study = DEFAULT, col: str = "date") -> DataFrame:
    """Keep rows whose day lies strictly between the study bounds."""
    return df.where((F.col(col) > F.lit(study.day_after)) & (F.col(col) < F.lit(study.day_before)))


def epoch_scope(df: DataFrame, study: Study = DEFAULT, col: str = "created_utc") -> DataFrame:
    """The day window as bounds on epoch seconds, a predicate the parquet scan can use."""
    lo = (study.day_after.toordinal() - 719162) * 86400 + 86400
    hi = (study.day_before.toordinal() - 719162) * 86400
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def relabel_communities(df: DataFrame, study: Study = DEFAULT, col: str = "sub") -> DataFrame:
    """Replace community values by their display names."""
    return df.withColumn(col, relabel(col, study.relabel_pairs))


def curate(raw: DataFrame, study: Study = DEFAULT, key: tuple[str, ...] = ("comment_id",)) -> DataFrame:
    """The curated corpus: shared links, no bot, no repeated text, study window, labels.

    ``key`` names the columns that tell comments apart.
    """
    # Stored, the links have a known size, by which the join is planned.
    urls = write_and_reload(shared_urls(raw, study), new_work_dir(raw.sparkSession, "shared_urls"))
    linked = shared_link_filter(raw, urls)
    human = exclude_authors(linked, study.excluded_authors)
    if len(key) > 1:
        human = human.withColumn("_key", F.struct(*key))
    unique = drop_repeated_texts(human, "comment", study.removed_marker, key[0] if len(key) == 1 else "_key")
    dated = date_scope(with_day(unique), study)
    return relabel_communities(dated, study).select(*CURATED_COLUMNS)
