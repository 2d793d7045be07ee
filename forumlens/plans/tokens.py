"""Token jobs: curated comments become the stop-word-free, stemmed token lists the
classifier reads, and those lists cross a text stage file unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.config import DEFAULT, Study
from forumlens.operators.text import community_term_counts
from forumlens.operators.text import distinctive_words as score_words
from forumlens.operators import text as txt
from forumlens.operators.stemming import stem_corpus as stem_tokens
from forumlens.plans.keywords import TEXT_CTES, cleaned_comments, stop_word_list
from forumlens.session import new_work_dir, write_and_reload
from forumlens.sources import stage

TOKEN_CTES = (
    TEXT_CTES
    + r""",
tokenized AS (
  SELECT comment_id, sub, date,
         flatten(list_transform(
           list_filter(string_split(lower_text, ' '), lambda t: t <> ''),
           lambda t: CASE t WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me']
                       WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta']
                       WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na']
                       ELSE [t] END)) AS tokens
  FROM (
    -- Unicode lower case: a capital sigma that ends a word becomes the final sigma, and a
    -- dotted capital I becomes i with a combining dot above.
    SELECT *, lower(replace(regexp_replace(clean, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'),
                            'İ', 'i' || chr(775))) AS lower_text
    FROM clean_rows
  )
),
stoplist AS (SELECT list(word) AS words FROM stopset),
kept_tokens AS (
  SELECT comment_id, sub, date, list_filter(tokens, lambda t: NOT list_contains(s.words, t)) AS tokens
  FROM tokenized, stoplist s
),
token_rows AS (SELECT * FROM kept_tokens WHERE len(tokens) > 0)
"""
)

TOKENIZE_SQL = f"WITH {TOKEN_CTES} SELECT * FROM tokenized"

REMOVE_STOPWORDS_SQL = f"WITH {TOKEN_CTES} SELECT * FROM token_rows"

TOKEN_LIST_ROUNDTRIP_SQL = f"""
WITH {TOKEN_CTES}
SELECT comment_id,
       '[' || array_to_string(list_transform(tokens, lambda t: '''' || t || ''''), ', ') || ']' AS tokens_text,
       tokens
FROM token_rows
"""

APPROX_TERM_FREQUENCIES_SQL = f"""
WITH {TOKEN_CTES},
occ AS (SELECT unnest(tokens) AS term FROM token_rows),
counts AS (SELECT term, count(*) AS n_approx FROM occ GROUP BY term)
SELECT * FROM counts WHERE n_approx > 0.001 * (SELECT count(*) FROM occ)
"""

TOKEN_TEXT_SCHEMA = T.StructType(
    [T.StructField("comment_id", T.LongType()), T.StructField("tokens_text", T.StringType())]
)


def token_rows(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Lower-cased, tokenised, stop-word-free comments (every curated column kept)."""
    tokens = txt.tokenize(cleaned_comments(spark, folder, study))
    return txt.remove_stopwords(tokens, stop_word_list(spark, folder))


def tokenize(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Cleaned, lower-cased comments split into word tokens."""
    tokens = txt.tokenize(cleaned_comments(spark, folder, study))
    return tokens.select("comment_id", "sub", "date", "tokens")


def remove_stopwords(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Token lists without stop words; rows left empty are dropped."""
    return token_rows(spark, folder, study).select("comment_id", "sub", "date", "tokens")


def stem_corpus(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Every token of the stop-word-free corpus reduced to its stem."""
    return stem_tokens(remove_stopwords(spark, folder, study))


def prepared_tokens(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Stemmed token lists with the curated columns (not written)."""
    rows = token_rows(spark, folder, study).select(
        "comment_id", "sub", "date", "post_id", "author", "tokens", "score", "url"
    )
    return stem_tokens(rows)


def prepare_tokens(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """The whole tokenising job: cleaned, stop-word-free, stemmed token lists, stored
    (partitioned by community) as the stage table the classifier reads."""
    out = prepared_tokens(spark, folder, study)
    return write_and_reload(out, new_work_dir(spark, "prepared_tokens"), partition_by=["sub"])


def format_token_list(tokens: F.Column) -> F.Column:
    """A printed list: ``['a', 'b']``; a token holding a quote is escaped."""
    quoted = F.transform(
        tokens,
        lambda t: F.concat(
            F.lit("'"), F.replace(F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")), F.lit("'")
        ),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def parse_token_list(text: F.Column) -> F.Column:
    """Parse a printed list back into an array of strings."""
    return F.from_json(
        text,
        T.ArrayType(T.StringType()),
        {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "mode": "FAILFAST"},
    )


def token_list_roundtrip(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Write the token lists as printed text to a CSV stage file, read it back with the
    declared schema and parse the lists again."""
    tokens = remove_stopwords(spark, folder, study)
    printed = tokens.select("comment_id", format_token_list(F.col("tokens")).alias("tokens_text"))
    path = new_work_dir(spark, "token_lists")
    stage.write_csv(printed, path)
    back = stage.read_csv(spark, path, TOKEN_TEXT_SCHEMA)
    return back.select("comment_id", "tokens_text", parse_token_list(F.col("tokens_text")).alias("tokens"))


def approx_term_frequencies(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Approximate counts of the tokens above 0.1% of all occurrences (error at most 0.05%)."""
    return txt.frequent_terms(remove_stopwords(spark, folder, study), share=0.001, error=0.0005)


DISTINCTIVE_WORDS_SQL = f"""
WITH {TOKEN_CTES},
words AS (SELECT sub, unnest(tokens) AS term FROM token_rows),
counts AS (
  SELECT term, count(*) FILTER (WHERE sub = 'c/Harbor') AS n_a, count(*) FILTER (WHERE sub <> 'c/Harbor') AS n_b, count(*) AS m
  FROM words GROUP BY term
),
sums AS (SELECT *, sum(n_a) OVER () AS t_a, sum(n_b) OVER () AS t_b, sum(m) OVER () AS t FROM counts)
SELECT term, n_a, n_b,
       (ln((n_a + m) / nullif(t_a + t - n_a - m, 0)) - ln((n_b + m) / nullif(t_b + t - n_b - m, 0)))
       / sqrt(1 / (n_a + m) + 1 / (n_b + m)) AS score
FROM sums
"""


def distinctive_words(spark: SparkSession, folder: str, study: Study = DEFAULT) -> DataFrame:
    """Which words mark each community, common words held in check."""
    counts = community_term_counts(remove_stopwords(spark, folder, study), study)
    return score_words(write_and_reload(counts, new_work_dir(spark, "community_terms")))
