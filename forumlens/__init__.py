"""forumlens: comparing two online discussion communities at scale, on Spark.

From archived posts and comment threads the library curates a comparable corpus, tracks
activity, scores and moderation over time, measures how far audiences overlap, extracts
each election period's leading words and phrases, and trains text classifiers that show
how distinct the communities' language is from month to month.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function; the
``plans`` package composes them into jobs that read a folder of parquet tables.
"""

from forumlens.config import DEFAULT, Study

__all__ = ["DEFAULT", "Study"]
