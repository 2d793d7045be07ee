"""Who answers whom: reply counts between authors, mixing between communities, closed circles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.operators.graph import connected_components, core_numbers
from forumlens.session import new_work_dir, write_and_reload


def human_replies(comments: DataFrame, store: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Replies between known authors, bots left out: ``sub``, ``author``, ``answered``, ``created_utc``."""
    replies = comments.where("depth > 0")
    for name in ("author", "answered"):
        replies = replies.where(F.col(name).isNotNull() & ~F.col(name).isin(*study.excluded_authors))
    return replies.join(store.select("post_id", "sub"), "post_id").select("sub", "author", "answered", "created_utc")


def reply_network(replies: DataFrame) -> DataFrame:
    """Replies per (sub, author, answered), and whether the other one answered as well.

    Both directions of a pair are counted in one group, so no join is needed to compare them.
    """
    lower = F.least("author", "answered")
    counted = replies.groupBy("sub", lower.alias("x"), F.greatest("author", "answered").alias("y")).agg(
        F.count_if(F.col("author") == lower).alias("xy"), F.count_if(F.col("author") != lower).alias("yx")
    )
    mutual = (F.col("x") == F.col("y")) | ((F.col("xy") > 0) & (F.col("yx") > 0))

    def edge(author: str, answered: str, n: str) -> F.Column:
        return F.struct(F.col(author).alias("author"), F.col(answered).alias("answered"), F.col(n).alias("n_replies"), mutual.alias("mutual"))

    edges = F.filter(F.array(edge("x", "y", "xy"), edge("y", "x", "yx")), lambda e: e["n_replies"] > 0)
    return counted.select("sub", F.inline(edges))


def author_homes(comments: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """The community where each author comments more, or ``both``."""
    in_a = F.count_if(F.col("sub") == study.community_a)
    in_b = F.count_if(F.col("sub") == study.community_b)
    home = F.when(in_a > in_b, study.community_a).when(in_a < in_b, study.community_b).otherwise("both")
    return comments.where(F.col("author").isNotNull()).groupBy("author").agg(home.alias("home"))


def reply_mixing(replies: DataFrame, homes: DataFrame) -> DataFrame:
    """Per year, community and pair of homes: replies, and how many chance would give."""
    others = replies.where("author <> answered").withColumn("year", F.year(F.timestamp_seconds("created_utc"))).where("year is not null")
    # Counted between authors first: a busy author is looked up once for each partner, not each reply.
    pairs = others.groupBy("year", "sub", "author", "answered").agg(F.count("*").alias("n"))
    placed = pairs.join(homes, "author").join(homes.select(F.col("author").alias("answered"), F.col("home").alias("answered_home")), "answered")
    by = ["year", "sub"]
    # From here on there are at most nine rows for each year and community.
    counts = placed.groupBy(*by, "home", "answered_home").agg(F.sum("n").alias("n_replies"))
    given = counts.groupBy(*by, "home").agg(F.sum("n_replies").alias("r"))
    taken = counts.groupBy(*by, "answered_home").agg(F.sum("n_replies").alias("a"))
    everything = counts.groupBy(*by).agg(F.sum("n_replies").alias("n"))
    grid = given.join(taken, by).join(everything, by).join(counts, [*by, "home", "answered_home"], "left")
    n_replies, expected = F.coalesce("n_replies", F.lit(0)), F.col("r") * F.col("a") / F.col("n")
    return grid.select(*by, "home", "answered_home", n_replies.alias("n_replies"), expected.alias("expected"), (n_replies / expected).alias("ratio"))


def reply_circles(network: DataFrame) -> DataFrame:
    """Per community and author: partners, core number and circle (named after its first author).

    Authors belong to one circle when links connect them through authors of the same or a higher core.
    """
    pairs = network.where("author <> answered").select("sub", F.explode(F.array(F.struct(F.col("author").alias("a"), F.col("answered").alias("b")), F.struct(F.col("answered").alias("a"), F.col("author").alias("b")))).alias("p"))
    links = pairs.select(F.struct("sub", "p.a").alias("a"), F.struct("sub", F.col("p.b").alias("a")).alias("b")).distinct()
    links = write_and_reload(links, new_work_dir(network.sparkSession, "reply_links"))
    cores = core_numbers(links)
    ends = links.where("a < b").join(cores.select(F.col("node").alias("a"), F.col("core").alias("core_a")).hint("merge"), "a")
    ends = ends.join(cores.select(F.col("node").alias("b"), F.col("core").alias("core_b")).hint("merge"), "b")
    # Every link counts at each core level that both of its ends reach.
    levels = ends.withColumn("level", F.explode(F.sequence(F.lit(1).cast("long"), F.least("core_a", "core_b"))))
    circles = connected_components(levels.select(F.struct("level", "a").alias("a"), F.struct("level", F.col("b").alias("a")).alias("b")))
    own = cores.withColumn("at", F.struct(F.col("core").alias("level"), F.col("node").alias("a")))
    named = own.join(circles.withColumnRenamed("node", "at").hint("merge"), "at", "left")
    return named.select(
        F.col("at.a.sub").alias("sub"),
        F.col("at.a.a").alias("author"),
        F.col("degree").alias("n_partners"),
        F.col("core").cast("int").alias("core"),
        F.coalesce("root.a.a", "at.a.a").alias("circle"),
    )
