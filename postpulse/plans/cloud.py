"""Word-cloud jobs over the stored metrics text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import wordcloud
from postpulse.sources import tables


def wordcloud_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 heaviest single terms (phrase detection off), case and plurals merged."""
    metrics = tables.poll_metrics(spark, tables_dir)
    return wordcloud.cloud_terms(metrics, "post_text", tables.stop_words(spark, tables_dir))


def wordcloud_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word-free word pairs with counts and likelihood-ratio scores."""
    metrics = tables.poll_metrics(spark, tables_dir)
    return wordcloud.collocations(metrics, "post_text", tables.stop_words(spark, tables_dir))


def wordcloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 heaviest terms and phrases, phrase counts taken from their words."""
    metrics = tables.poll_metrics(spark, tables_dir)
    return wordcloud.cloud_weights(metrics, "post_text", tables.stop_words(spark, tables_dir))


# Reference SQL (DuckDB) for the single-word cloud.

CLOUD_TERMS_SQL = r"""
WITH toks AS (SELECT unnest(regexp_extract_all(coalesce(post_text, ''), '[\p{L}\p{N}_][\p{L}\p{N}_'']*')) AS t0
              FROM poll_metrics),
s AS (SELECT regexp_replace(t0, '''[sS]$', '') AS t FROM toks),
k AS (SELECT t FROM s WHERE t <> '' AND NOT regexp_matches(t, '^\p{Nd}+$')
        AND lower(t) NOT IN (SELECT word FROM stop_words)),
cnt AS (SELECT t AS spelling, lower(t) AS lw, count(*) AS n FROM k GROUP BY t),
lowers AS (SELECT DISTINCT lw FROM cnt),
folded AS (
  SELECT CASE WHEN l.lw IS NOT NULL THEN substr(c.spelling, 1, length(c.spelling) - 1) ELSE c.spelling END AS spelling,
         coalesce(l.lw, c.lw) AS lw, c.n
  FROM cnt c LEFT JOIN lowers l
    ON c.lw LIKE '%s' AND c.lw NOT LIKE '%ss' AND l.lw = substr(c.lw, 1, length(c.lw) - 1)),
per AS (SELECT lw, spelling, sum(n) AS n FROM folded GROUP BY lw, spelling),
terms AS (SELECT first(spelling ORDER BY n DESC, spelling) AS term, sum(n)::BIGINT AS frequency FROM per GROUP BY lw),
top AS (SELECT term, frequency FROM terms ORDER BY frequency DESC, term LIMIT 200)
SELECT term, frequency, frequency / max(frequency) OVER () AS weight FROM top
"""
