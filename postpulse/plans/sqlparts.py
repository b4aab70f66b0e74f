"""SQL fragments (DuckDB dialect) shared by the reference queries of the jobs.

The reference queries restate each job's result in plain SQL over the same
tables, registered as views under their names.  DuckDB's regex engine has no
look-around, so whole-word matches are found as maximal runs of word
characters that equal the word.
"""

from __future__ import annotations

WORD_RUNS = r"regexp_extract_all(coalesce({t}, ''), '[\p{{L}}\p{{N}}_]+')"
USERS = r"regexp_extract_all(coalesce({t}, ''), '/u/([\p{{L}}\p{{N}}_]+)', 1)"
COMMUNITIES = r"regexp_extract_all(coalesce({t}, ''), '/r/([\p{{L}}\p{{N}}_]+)', 1)"
URLS = r"regexp_extract_all(coalesce({t}, ''), 'https?://[!$-_a-z]+', 0)"
TOKENS = r"regexp_extract_all(lower(coalesce({t}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
TICKER_LIST = "['GME', 'AMC', 'TSLA', 'AAPL', 'MSFT', 'AMZN', 'NFLX', 'FB']"
TICKERS = "list_filter(" + WORD_RUNS + ", lambda x: list_contains(" + TICKER_LIST + ", x))"
KEYWORD = "len(list_filter(" + WORD_RUNS + ", lambda x: lower(x) = '{w}'))"
SENTIMENT = (
    "(['positive', 'negative', 'neutral'])"
    "[(('0x' || substr(md5(coalesce({t}, '')), 1, 8))::UBIGINT % 3)::INTEGER + 1]"
)
FANOUT = "greatest(len(" + TICKERS + "), 1)"


def users(t: str) -> str:
    return USERS.format(t=t)


def communities(t: str) -> str:
    return COMMUNITIES.format(t=t)


def urls(t: str) -> str:
    return URLS.format(t=t)


def tokens(t: str) -> str:
    return TOKENS.format(t=t)


def tickers(t: str) -> str:
    return TICKERS.format(t=t)


def keyword(t: str, word: str) -> str:
    return KEYWORD.format(t=t, w=word.lower())


def sentiment(t: str) -> str:
    return SENTIMENT.format(t=t)


def fanout(t: str) -> str:
    return FANOUT.format(t=t)


# Raw rows with the first poll at or after their landing (ties on polled_at
# go to the smallest poll_id); defines CTEs ``p`` and ``a``.
ASSIGNED = """
p AS (SELECT polled_at, min(poll_id) AS poll_id FROM poll_times GROUP BY polled_at),
a AS (SELECT r.*, p.poll_id, p.polled_at FROM raw_posts r ASOF LEFT JOIN p ON r.landed_at <= p.polled_at)
"""

# Per poll with rows: the high-water mark before and after it; CTE ``m``.
MARKS = """
pp AS (SELECT poll_id, polled_at, max(created_date) AS newest FROM a WHERE poll_id IS NOT NULL
       GROUP BY poll_id, polled_at),
m AS (SELECT poll_id, polled_at,
        greatest('2020-01-01 00:00:00', coalesce(max(newest) OVER (ORDER BY polled_at, poll_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '2020-01-01 00:00:00')) AS mark,
        greatest('2020-01-01 00:00:00', coalesce(max(newest) OVER (ORDER BY polled_at, poll_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '2020-01-01 00:00:00')) AS mark_after
      FROM pp)
"""



def entity_counts(rows: str, group: str) -> str:
    """CTEs ``ue``, ``ce``, ``le``: distinct users, communities and URLs per ``group`` of ``rows``."""
    return f"""
ue AS (SELECT {group}, count(DISTINCT v) AS n FROM (SELECT {group}, unnest({users('text')}) AS v FROM {rows}) GROUP BY {group}),
ce AS (SELECT {group}, count(DISTINCT v) AS n FROM (SELECT {group}, unnest({communities('text')}) AS v FROM {rows}) GROUP BY {group}),
le AS (SELECT {group}, count(DISTINCT v) AS n FROM (SELECT {group}, unnest({urls('text')}) AS v FROM {rows}) GROUP BY {group})
"""


def keyword_sums(t: str) -> str:
    """Summed keyword counts as the three metrics columns."""
    return (
        f"coalesce(sum({keyword(t, 'NVDA')}), 0)::BIGINT AS nvidia_count, "
        f"coalesce(sum({keyword(t, 'AAPL')}), 0)::BIGINT AS aapl_count, "
        f"coalesce(sum({keyword(t, 'Elon')}), 0)::BIGINT AS elon_count"
    )
