"""Column functions that read post bodies.

Every function takes and returns a :class:`~pyspark.sql.Column` and is built
from Spark's own expressions, so it runs inside whole-stage code generation on
the executors with no Python in the row path.  Null text is treated as the
empty string everywhere: it yields empty lists and zero counts, never null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.patterns import (
    CLOUD_TOKEN_PATTERN,
    COMMUNITY_PATTERN,
    DEFAULT_KEYWORDS,
    DEFAULT_TICKERS,
    SENTIMENT_LABELS,
    TOKEN_PATTERN,
    URL_PATTERN,
    USER_PATTERN,
    keyword_pattern,
    ticker_pattern,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """The text with null replaced by ''."""
    return F.coalesce(_col(text), F.lit(""))


def user_mentions(text) -> Column:
    """Names after '/u/', in order of appearance, repeats and case kept."""
    return F.regexp_extract_all(clean_text(text), F.lit(USER_PATTERN), 1)


def community_mentions(text) -> Column:
    """Names after '/r/', in order of appearance; also found inside URLs."""
    return F.regexp_extract_all(clean_text(text), F.lit(COMMUNITY_PATTERN), 1)


def shared_urls(text) -> Column:
    """URLs exactly as the pattern finds them, not normalized."""
    return F.regexp_extract_all(clean_text(text), F.lit(URL_PATTERN), 0)


def keyword_count(text, word: str) -> Column:
    """Whole-word occurrences of ``word`` in any case, as an int."""
    return F.regexp_count(clean_text(text), F.lit(keyword_pattern(word))).cast("int")


def keyword_counts(text, keywords: Mapping[str, str] = DEFAULT_KEYWORDS) -> dict[str, Column]:
    """One count column per ``{column name: keyword}`` entry."""
    return {name: keyword_count(text, word) for name, word in keywords.items()}


def ticker_mentions(text, tickers: Iterable[str] = DEFAULT_TICKERS) -> Column:
    """Every ticker occurrence in order, whole word and case-sensitive."""
    return F.regexp_extract_all(clean_text(text), F.lit(ticker_pattern(tuple(tickers))), 1)


def ticker_count(text, tickers: Iterable[str] = DEFAULT_TICKERS) -> Column:
    """Number of ticker occurrences in the text."""
    return F.regexp_count(clean_text(text), F.lit(ticker_pattern(tuple(tickers))))


def fanout_weight(text, tickers: Iterable[str] = DEFAULT_TICKERS) -> Column:
    """How many times the dashboard counts a stored row: its ticker occurrences, at least 1."""
    return F.greatest(ticker_count(text, tickers), F.lit(1)).cast("long")


def word_tokens(text) -> Column:
    """Lower-case tokens of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(clean_text(text)), F.lit(TOKEN_PATTERN), 0)


def cloud_tokens(text) -> Column:
    """Word-cloud tokens (word characters and apostrophes), case kept."""
    return F.regexp_extract_all(clean_text(text), F.lit(CLOUD_TOKEN_PATTERN), 0)


def sentiment_label(text) -> Column:
    """Placeholder sentiment: MD5 of the UTF-8 text, first 8 hex digits mod 3.

    This is a stable hash, not a model; it only gives the dashboard's
    sentiment chart the same labels on every run and machine.
    """
    bucket = F.pmod(F.conv(F.substring(F.md5(clean_text(text)), 1, 8), 16, 10).cast("long"), F.lit(3))
    labels = F.array(*[F.lit(x) for x in SENTIMENT_LABELS])
    return F.element_at(labels, (bucket + 1).cast("int"))


def entity_columns(text) -> dict[str, Column]:
    """The three entity lists the metrics job extracts, by output name."""
    return {
        "mentions": user_mentions(text),
        "communities": community_mentions(text),
        "urls": shared_urls(text),
    }


# Entity kinds as reported by the distinct-count queries, and the metrics
# column each one fills.
ENTITY_KINDS = (("user", "mentioned_users"), ("community", "referenced_posts"), ("url", "urls_shared"))


def tagged_entities(text) -> Column:
    """All users, communities and URLs of a text as one array of (kind, value) structs.

    Concatenating the three lists lets a single ``explode`` and a single
    ``groupBy`` count all three kinds in one pass over the data.
    """
    def tag(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    return F.concat(
        tag("user", user_mentions(text)),
        tag("community", community_mentions(text)),
        tag("url", shared_urls(text)),
    )
