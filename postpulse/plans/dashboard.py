"""Dashboard jobs over the stored metrics rows.

The dashboard shows headline totals, the most mentioned ticker, ticker and
sentiment bar charts, the top words and a word cloud.  Each is an
aggregation over all stored metrics rows; every stored row counts once.

A dashboard that expands each row once per ticker occurrence before
computing anything else counts a row with k tickers k times.  The
``*_fanout`` jobs compute those inflated figures, for comparison, by
weighting each row with ``max(1, k)`` instead of copying its text k times.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.dedup import collapse_copies
from postpulse.operators.wordcloud import followed, kept_tokens, pair_weights
from postpulse.operators.words import remove_stop_words, top_k
from postpulse.operators.words import term_frequencies as count_terms
from postpulse.plans import sqlparts as q
from postpulse.plans.extraction import label_counts, top_words_sql
from postpulse.session import new_workspace
from postpulse.sources import stores, tables
from postpulse.sources.schemas import METRIC_COUNT_COLUMNS, POLL_METRICS

NO_DATA = "No data"


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def headline_totals(metrics: DataFrame, weight: Column | None = None) -> DataFrame:
    """Summed URL, community and user counts and their total; no row for no input."""
    w = weight if weight is not None else F.lit(1)
    sums = metrics.agg(
        _sum0(F.col("urls_shared") * w).alias("urls_referenced"),
        _sum0(F.col("referenced_posts") * w).alias("posts_referenced"),
        _sum0(F.col("mentioned_users") * w).alias("users_mentioned"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return sums.where(F.col("_rows") > 0).select(
        "urls_referenced",
        "posts_referenced",
        "users_mentioned",
        (F.col("urls_referenced") + F.col("posts_referenced") + F.col("users_mentioned")).alias("total_reactions"),
    )


def kpi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals over all stored metrics rows, each row counted once."""
    return headline_totals(tables.poll_metrics(spark, tables_dir))


def kpi_totals_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals with each row counted once per ticker occurrence (at least once)."""
    return headline_totals(tables.poll_metrics(spark, tables_dir), T.fanout_weight("post_text"))


def keyword_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of the stored keyword counts; no row for an empty table."""
    metrics = tables.poll_metrics(spark, tables_dir)
    names = ("nvidia_count", "aapl_count", "elon_count")
    sums = metrics.agg(*[_sum0(F.col(c)).alias(c) for c in names], F.count(F.lit(1)).alias("_rows"))
    return sums.where(F.col("_rows") > 0).select(*names)


def ticker_counts_of(metrics: DataFrame) -> DataFrame:
    """Occurrences per ticker over all post texts, ranked 1, 2, 3 (ties by ticker)."""
    exploded = metrics.select(F.explode(T.ticker_mentions("post_text")).alias("ticker"))
    return ranked_tickers(exploded.groupBy("ticker").agg(F.count(F.lit(1)).alias("mentions")))


def ranked_tickers(counts: DataFrame) -> DataFrame:
    """``ticker`` and ``mentions`` with their rank."""
    # At most one row per watched ticker, so a single ordered window is tiny.
    order = Window.orderBy(F.col("mentions").desc(), F.col("ticker").asc())
    return counts.select("ticker", "mentions", F.row_number().over(order).alias("rank"))


def ticker_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per ticker over all stored metrics text, ranked."""
    return ticker_counts_of(tables.poll_metrics(spark, tables_dir))


def top_ticker_of(spark: SparkSession, ranked: DataFrame) -> DataFrame:
    """The rank-1 ticker and its count, or 'No data' and 0."""
    one = spark.range(1).select(F.lit(1).alias("_k"))
    top = ranked.where(F.col("rank") == 1).select(F.lit(1).alias("_k"), "ticker", "mentions")
    return one.join(top, "_k", "left").select(
        F.coalesce("ticker", F.lit(NO_DATA)).alias("ticker"),
        F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
    )


def top_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most mentioned ticker over all stored metrics text, or 'No data'."""
    return top_ticker_of(spark, ticker_counts_of(tables.poll_metrics(spark, tables_dir)))


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placeholder sentiment label of every stored row."""
    metrics = tables.poll_metrics(spark, tables_dir)
    return metrics.select("row_id", T.sentiment_label("post_text").alias("sentiment"))


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored metrics rows per placeholder sentiment label."""
    return label_counts(tables.poll_metrics(spark, tables_dir), "post_text")


def sentiment_counts_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment counts with each row counted once per ticker occurrence (at least once)."""
    return label_counts(tables.poll_metrics(spark, tables_dir), "post_text", T.fanout_weight("post_text"))


def term_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lower-case token of every stored text, with its position from 1."""
    metrics = tables.poll_metrics(spark, tables_dir)
    exploded = metrics.select("row_id", F.posexplode(T.word_tokens("post_text")).alias("pos", "token"))
    return exploded.select("row_id", (F.col("pos") + 1).cast("int").alias("position"), "token")


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every non-stop-word token over all stored metrics text."""
    return count_terms(tables.poll_metrics(spark, tables_dir), "post_text", tables.stop_words(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop-word tokens over all stored metrics text."""
    return top_k(term_frequencies(spark, tables_dir), k)


def top_words_fanout(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top words with each row's tokens counted once per ticker occurrence in it."""
    metrics = tables.poll_metrics(spark, tables_dir)
    counts = count_terms(metrics, "post_text", tables.stop_words(spark, tables_dir), T.fanout_weight("post_text"))
    return top_k(counts, k)


COUNT_KEYS = ["kind", "a", "b"]
COUNTS_SCHEMA = "kind string, a string, b string, n bigint"
TOTALLED = ("urls_shared", "referenced_posts", "mentioned_users")


def report_counts(metrics: DataFrame) -> DataFrame:
    """Everything the dashboard's reports are made of, as counts that can be added up.

    One row per ``kind, a, b`` with its count ``n``: summed columns (and ``rows``)
    as ``total``, then ``sentiment`` labels, ``ticker`` and ``word`` occurrences,
    and each word-cloud token with the one after it as ``pair``.  The text is read
    and shuffled once for all of them.
    """
    def entry(kind: str, a: Column, b: Column | None = None, n: Column | None = None) -> Column:
        b = F.lit(None).cast("string") if b is None else b
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), (F.lit(1) if n is None else n).cast("long").alias("n"))

    read = metrics.select(
        *[F.coalesce(c, F.lit(0)).alias(c) for c in TOTALLED], T.sentiment_label("post_text").alias("sentiment"),
        T.ticker_mentions("post_text").alias("tickers"), T.word_tokens("post_text").alias("words"),
        kept_tokens("post_text").alias("tokens"),
    )
    pairs = F.when(F.size("tokens") > 0, F.transform(followed("tokens"), lambda p: entry("pair", p["a"], p["b"])))
    entries = F.concat(
        F.array(
            entry("total", F.lit("rows")), *[entry("total", F.lit(c), n=F.col(c)) for c in TOTALLED],
            entry("sentiment", F.col("sentiment")),
        ),
        F.transform("tickers", lambda t: entry("ticker", t)),
        F.transform("words", lambda w: entry("word", w)),
        F.coalesce(pairs, F.array()),
    )
    return read.select(F.inline(entries)).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))


def write_reports(spark: SparkSession, counts: DataFrame, stop_words: DataFrame, out_dir: str) -> None:
    """Write ``top_words``, ``wordcloud``, ``sentiment_counts``, ``ticker_counts`` and ``headline``.

    ``counts`` are :func:`report_counts`.  Each report reads only its own kind, and
    all are written at the same time.
    """
    def of(kind: str, a: str, n: str) -> DataFrame:
        return counts.where(F.col("kind") == kind).select(F.col("a").alias(a), F.col("n").alias(n))

    totals = of("total", "total", "n").agg(*[
        F.coalesce(F.sum(F.when(F.col("total") == c, F.col("n"))), F.lit(0)).alias(c) for c in ("rows", *TOTALLED)
    ])
    tickers = ranked_tickers(of("ticker", "ticker", "mentions"))
    top = top_ticker_of(spark, tickers).select(F.col("ticker").alias("most_mentioned_stock"))
    reports = {
        "wordcloud": pair_weights(counts.where("kind = 'pair'").select("a", "b", "n"), stop_words),
        "top_words": top_k(remove_stop_words(of("word", "word", "frequency"), stop_words), 10),
        "sentiment_counts": of("sentiment", "sentiment", "row_count"),
        "ticker_counts": tickers,
        "headline": headline_totals(totals.where("rows > 0")).crossJoin(top),
    }
    write = inheritable_thread_target(spark)(lambda name: reports[name].write.parquet(f"{out_dir}/{name}"))
    with ThreadPoolExecutor(len(reports)) as pool:
        list(pool.map(write, reports))


def run_dashboard_refresh(spark: SparkSession, metrics: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Write every dashboard report under ``out_dir`` from all ``metrics`` and return the headline row.

    The headline row has the summed counts, total reactions and the most
    mentioned ticker; an empty table gives no row.  The folder appears whole or
    not at all, so an interrupted refresh can be run again; one that was published
    is returned as it is.
    """
    def write(tmp: str) -> None:
        report_counts(metrics).write.partitionBy("kind").parquet(f"{tmp}/counts")
        write_reports(spark, spark.read.schema(COUNTS_SCHEMA).parquet(f"{tmp}/counts"), stop_words, tmp)

    stores.publish(spark, out_dir, write)
    return spark.read.parquet(f"{out_dir}/headline")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dashboard as metrics rows arrive: every report, then the headline row.

    The stored metrics table is read as a stream; each arrival adds its counts
    to the stored ones, from which the reports are made.  The headline of the
    newest refresh is returned.
    """
    from postpulse.streaming.dashboard import run_dashboard_on_arrival

    stream = tables.read_stream(spark, tables_dir, "poll_metrics")
    return run_dashboard_on_arrival(spark, stream, tables.stop_words(spark, tables_dir), new_workspace(spark, "dashboard"))


METRICS_COLUMNS = ("row_id", *METRIC_COUNT_COLUMNS, "post_text")


def metrics_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse metrics rows a restarted writer inserted again; write the cleaned table."""
    metrics = tables.poll_metrics(spark, tables_dir)
    cleaned = collapse_copies(metrics, (*METRIC_COUNT_COLUMNS, "post_text"), ("row_id",), METRICS_COLUMNS)
    target = f"{new_workspace(spark, 'metrics_dedup')}/metrics"
    cleaned.write.parquet(target)
    return spark.read.schema(POLL_METRICS + ", copies bigint").parquet(target)


def read_metrics_table(spark: SparkSession, path: str) -> DataFrame:
    """The whole metrics table; no rows (with the schema) before the first append."""
    return stores.read_parquet_or_empty(spark, path, POLL_METRICS)


def append_metrics(df: DataFrame, path: str) -> None:
    """Append rows to the metrics table; the first append creates it."""
    stores.append_parquet(df.select(*METRICS_COLUMNS), path)


def row_id_batches(metrics: DataFrame, parts: int = 4) -> list[DataFrame]:
    """Split the table into ``parts`` consecutive ``row_id`` ranges."""
    b = metrics.agg(F.min("row_id").alias("lo"), F.max("row_id").alias("hi")).first()
    if b is None or b["lo"] is None:
        return []
    lo, hi = b["lo"], b["hi"]
    step = max(1, (hi - lo + parts) // parts)
    return [metrics.where((F.col("row_id") >= lo + i * step) & (F.col("row_id") < lo + (i + 1) * step)) for i in range(parts)]


def metrics_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the metrics rows in several writes to a new table, then read it all back."""
    path = f"{new_workspace(spark, 'metrics_store')}/metrics"
    read_metrics_table(spark, path)
    for batch in row_id_batches(tables.poll_metrics(spark, tables_dir)):
        append_metrics(batch, path)
    return read_metrics_table(spark, path)


# Reference SQL (DuckDB).

_TICKER_COUNTS = f"""
c AS (SELECT ticker, count(*)::BIGINT AS mentions
      FROM (SELECT unnest({q.tickers('post_text')}) AS ticker FROM poll_metrics) GROUP BY ticker)
"""

HEADLINE_TOTALS_SQL = """
SELECT coalesce(sum(urls_shared), 0)::BIGINT AS urls_referenced,
       coalesce(sum(referenced_posts), 0)::BIGINT AS posts_referenced,
       coalesce(sum(mentioned_users), 0)::BIGINT AS users_mentioned,
       (coalesce(sum(urls_shared), 0) + coalesce(sum(referenced_posts), 0) + coalesce(sum(mentioned_users), 0))::BIGINT
         AS total_reactions
FROM poll_metrics HAVING count(*) > 0
"""

FANOUT_HEADLINE_TOTALS_SQL = f"""
WITH w AS (SELECT *, {q.fanout('post_text')} AS w FROM poll_metrics)
SELECT coalesce(sum(urls_shared * w), 0)::BIGINT AS urls_referenced,
       coalesce(sum(referenced_posts * w), 0)::BIGINT AS posts_referenced,
       coalesce(sum(mentioned_users * w), 0)::BIGINT AS users_mentioned,
       (coalesce(sum(urls_shared * w), 0) + coalesce(sum(referenced_posts * w), 0)
        + coalesce(sum(mentioned_users * w), 0))::BIGINT AS total_reactions
FROM w HAVING count(*) > 0
"""

STORED_KEYWORD_TOTALS_SQL = """
SELECT coalesce(sum(nvidia_count), 0)::BIGINT AS nvidia_count, coalesce(sum(aapl_count), 0)::BIGINT AS aapl_count,
       coalesce(sum(elon_count), 0)::BIGINT AS elon_count
FROM poll_metrics HAVING count(*) > 0
"""

RANKED_TICKERS_SQL = "WITH" + _TICKER_COUNTS + """
SELECT ticker, mentions, row_number() OVER (ORDER BY mentions DESC, ticker)::INTEGER AS rank FROM c
"""

TOP_TICKER_SQL = "WITH" + _TICKER_COUNTS + """
, top AS (SELECT ticker, mentions FROM c ORDER BY mentions DESC, ticker LIMIT 1)
SELECT coalesce((SELECT ticker FROM top), 'No data') AS ticker, coalesce((SELECT mentions FROM top), 0)::BIGINT AS mentions
"""

DASHBOARD_HEADLINE_SQL = "WITH" + _TICKER_COUNTS + """
, top AS (SELECT ticker FROM c ORDER BY mentions DESC, ticker LIMIT 1)
SELECT coalesce(sum(urls_shared), 0)::BIGINT AS urls_referenced,
       coalesce(sum(referenced_posts), 0)::BIGINT AS posts_referenced,
       coalesce(sum(mentioned_users), 0)::BIGINT AS users_mentioned,
       (coalesce(sum(urls_shared), 0) + coalesce(sum(referenced_posts), 0) + coalesce(sum(mentioned_users), 0))::BIGINT
         AS total_reactions,
       coalesce((SELECT ticker FROM top), 'No data') AS most_mentioned_stock
FROM poll_metrics HAVING count(*) > 0
"""

ROW_SENTIMENT_SQL = f"SELECT row_id, {q.sentiment('post_text')} AS sentiment FROM poll_metrics"

SENTIMENT_COUNTS_SQL = f"""
SELECT {q.sentiment('post_text')} AS sentiment, count(*)::BIGINT AS row_count FROM poll_metrics GROUP BY 1
"""

FANOUT_SENTIMENT_COUNTS_SQL = f"""
SELECT {q.sentiment('post_text')} AS sentiment, sum({q.fanout('post_text')})::BIGINT AS row_count
FROM poll_metrics GROUP BY 1
"""

TOKEN_POSITIONS_SQL = f"""
WITH r AS (SELECT row_id, {q.tokens('post_text')} AS t FROM poll_metrics),
x AS (SELECT row_id, t, unnest(generate_series(1, len(t))) AS position FROM r WHERE len(t) > 0)
SELECT row_id, position::INTEGER AS position, t[position] AS token FROM x
"""

TERM_FREQUENCIES_SQL = f"""
SELECT word, count(*)::BIGINT AS frequency
FROM (SELECT unnest({q.tokens('post_text')}) AS word FROM poll_metrics)
WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word
"""

TOP_WORDS_SQL = top_words_sql("poll_metrics", "post_text")

FANOUT_TOP_WORDS_SQL = top_words_sql("poll_metrics", "post_text", weight=q.fanout("post_text"))

DISTINCT_METRICS_ROWS_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY mentioned_users, referenced_posts,
             urls_shared, nvidia_count, aapl_count, elon_count, post_text) AS copies
           FROM poll_metrics
           WINDOW w AS (PARTITION BY mentioned_users, referenced_posts, urls_shared, nvidia_count, aapl_count,
                        elon_count, post_text ORDER BY row_id))
SELECT row_id, mentioned_users, referenced_posts, urls_shared, nvidia_count, aapl_count, elon_count, post_text,
       copies::BIGINT AS copies
FROM r WHERE rn = 1
"""

METRICS_TABLE_SQL = """
SELECT row_id, mentioned_users, referenced_posts, urls_shared, nvidia_count, aapl_count, elon_count, post_text
FROM poll_metrics
"""
