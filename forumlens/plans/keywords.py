"""Keyword jobs: the leading words and phrases of each community in each election period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.config import DEFAULT, Study
from forumlens.operators import activity as act
from forumlens.operators import text as txt
from forumlens.plans.curation import CURATED_CTES, curate_comments, curated_corpus
from forumlens.session import new_work_dir, write_and_reload
from forumlens.sources import tables

# Cleaned comments, the stop-word table and election-period rows, in SQL.
TEXT_CTES = (
    CURATED_CTES
    + r""",
cleaned AS (
  SELECT comment_id, sub, date,
         regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(comment, '[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85]', '', 'g'),
               '[\p{Nd}+]', '', 'g'),
             'http[\p{L}\p{N}_]+', '', 'g'),
           '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g') AS clean
  FROM curated WHERE comment <> '[removed]'
),
clean_rows AS (SELECT * FROM cleaned WHERE clean NOT IN ('', ' ')),
bare AS (SELECT replace(word, '''', '') AS word FROM stop_words),
stopset AS (
  SELECT DISTINCT word FROM (
    SELECT word FROM bare
    UNION ALL SELECT upper(left(word, 1)) || substr(word, 2) FROM bare
  )
),
tagged AS (
  SELECT c.comment_id, p.period, c.sub, c.date, c.clean
  FROM clean_rows c JOIN periods p ON c.date > p.after AND c.date < p.before
),
period_words AS (
  SELECT period, sub, w FROM (SELECT period, sub, unnest(string_split(clean, ' ')) AS w FROM tagged)
  WHERE w <> '' AND lower(w) NOT IN (SELECT lower(word) FROM stopset)
    AND NOT regexp_matches(w, '^\p{Nd}+$')
),
spellings AS (SELECT period, sub, lower(w) AS low, w AS spelling, count(*) AS c FROM period_words GROUP BY ALL),
fused AS (
  SELECT period, sub, low, n, spelling AS term FROM (
    SELECT *, sum(c) OVER (PARTITION BY period, sub, low) AS n,
           row_number() OVER (PARTITION BY period, sub, low ORDER BY c DESC, spelling) AS r
    FROM spellings
  ) WHERE r = 1
),
plurals AS (
  SELECT p.period, p.sub, p.low AS p_low, left(p.low, length(p.low) - 1) AS s_low, p.n
  FROM fused p JOIN fused s
    ON s.period = p.period AND s.sub = p.sub AND s.low = left(p.low, length(p.low) - 1)
  WHERE p.low LIKE '%s' AND p.low NOT LIKE '%ss'
),
term_counts AS (
  SELECT f.period, f.sub, f.term,
         CAST(f.n + coalesce((SELECT sum(m.n) FROM plurals m
                              WHERE m.period = f.period AND m.sub = f.sub AND m.s_low = f.low), 0) AS BIGINT) AS n
  FROM fused f
  WHERE NOT EXISTS (SELECT 1 FROM plurals m WHERE m.period = f.period AND m.sub = f.sub AND m.p_low = f.low)
)
"""
)

CLEAN_TEXT_SQL = f"WITH {TEXT_CTES} SELECT * FROM clean_rows"

STOPWORD_TABLE_SQL = f"WITH {TEXT_CTES} SELECT word FROM stopset"

TAG_PERIODS_SQL = f"""
WITH {CURATED_CTES}
SELECT c.comment_id, p.period, c.sub FROM curated c JOIN periods p ON c.date > p.after AND c.date < p.before
"""

TERM_COUNTS_SQL = f"WITH {TEXT_CTES} SELECT * FROM term_counts"

TOP_TERMS_SQL = f"""
WITH {TEXT_CTES},
ranked AS (
  SELECT period, sub, CAST(row_number() OVER (PARTITION BY period, sub ORDER BY n DESC, term) AS INTEGER) AS rank,
         term, n, n / max(n) OVER (PARTITION BY period, sub) AS weight
  FROM term_counts
)
SELECT * FROM ranked WHERE rank <= 50
"""


def cleaned_comments(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Cleaned text of the curated comments (removal markers and blank results left out).

    The text jobs read the curated corpus as its stored stage table. Without that cut the
    optimizer pushes the text filters (blank text, empty token lists) below the curation
    joins, so the regular expressions would run on every raw row, once per branch that
    scans the export, instead of once per curated comment.
    """
    return txt.clean_text(curate_comments(spark, folder, study), study)


def stop_word_list(spark: SparkSession, folder: str) -> list[str]:
    """The stop-word table of ``folder`` as a list (a small fixed dictionary)."""
    return txt.stopword_list(txt.stopword_table(tables.stop_words(spark, folder)))


def period_words(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Cleaned comments inside an election period, with their words (case kept)."""
    tagged = act.tag_periods(cleaned_comments(spark, folder, study), tables.periods(spark, folder))
    return txt.keyword_words(tagged)


def clean_text(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Curated comments with punctuation, digits, links and extra white space stripped."""
    return cleaned_comments(spark, folder, study).select("comment_id", "sub", "date", "clean")


def stopword_table(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The stop words the text jobs use: apostrophes removed, plus capitalised copies."""
    return txt.stopword_table(tables.stop_words(spark, folder))


def tag_periods(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Curated comments inside each named election period."""
    curated = curated_corpus(spark, folder, study)
    return act.tag_periods(curated, tables.periods(spark, folder)).select("comment_id", "period", "sub")


def term_counts(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Word counts per election period and community, case variants and plurals merged."""
    words = period_words(spark, folder, study)
    return txt.term_counts(words, stop_word_list(spark, folder))


def top_terms(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The 50 most frequent words per election period and community, scaled to the largest."""
    counts = term_counts(spark, folder, study)
    return txt.top_terms(counts, study.top_terms_k).select("period", "sub", "rank", "term", "n", "weight")


def stored_period_words(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The period words, stored once in the work folder: the phrase job reads them in
    several branches."""
    words = period_words(spark, folder, study).select("comment_id", "period", "sub", "words")
    return write_and_reload(words, new_work_dir(spark, "period_words"))


def collocations(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Two-word phrases per period and community whose log-likelihood ratio passes the
    threshold, with their counts (already taken off their words)."""
    words = stored_period_words(spark, folder, study)
    counts = txt.keywords_with_phrases(words, stop_word_list(spark, folder), study.collocation_threshold)
    return counts.where(F.col("is_phrase")).select("period", "sub", "term", "n", "score")


def period_keywords(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The table behind the word clouds: the top 50 words and phrases per election period
    and community, scaled to the largest; written to the work folder."""
    words = stored_period_words(spark, folder, study)
    counts = txt.keywords_with_phrases(words, stop_word_list(spark, folder), study.collocation_threshold)
    top = txt.top_terms(counts, study.top_terms_k).select(
        "period", "sub", "rank", "term", "n", "weight", "is_phrase"
    )
    return write_and_reload(top, new_work_dir(spark, "period_keywords"))
