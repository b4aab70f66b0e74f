"""Jobs over the landed post feed: relay, dedup, upserts and the wire encoding.

The forum's API delivers submissions, and a post id can land again later
with an edited or deleted body.  The relay sends each post of one community
once, as a JSON line, the first landing winning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.jsonlines import decode_post_lines, post_line
from postpulse.functions.timefmt import utc_date_string, whole_seconds
from postpulse.operators.dedup import first_per_key, latest_per_key
from postpulse.session import new_workspace
from postpulse.sources import keyed, stores, tables
from postpulse.sources.schemas import FEED_POSTS

DEFAULT_COMMUNITY = "wallstreetbets"

FEED_COLUMNS = ("post_id", "fetch_seq", "community", "title", "created_utc", "selftext", "fetched_at")


def in_community(feed: DataFrame, community: str) -> DataFrame:
    """Rows whose community equals ``community`` ignoring case (no trimming)."""
    return feed.where(F.lower(F.col("community")) == F.lower(F.lit(community)))


def community_feed(spark: SparkSession, tables_dir: str, community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """One community's landed rows, repeats included, body renamed to ``text``."""
    feed = tables.feed_posts(spark, tables_dir)
    return in_community(feed, community).select(
        "fetch_seq", "post_id", "title", "created_utc", F.col("selftext").alias("text")
    )


def first_landings(feed: DataFrame) -> DataFrame:
    """Each post id's first landing (smallest ``fetch_seq``) plus ``landings``."""
    return first_per_key(feed, "post_id", "fetch_seq", FEED_COLUMNS, count_as="landings")


def dedup_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch dedup of the whole feed: first landing of every post id."""
    return first_landings(tables.feed_posts(spark, tables_dir))


def relay_rows(feed: DataFrame, community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """The relay's output: first landing per post id of one community, with its JSON line."""
    first = first_per_key(
        in_community(feed, community), "post_id", "fetch_seq", ("post_id", "fetch_seq", "title", "created_utc", "selftext")
    )
    return first.select(
        "post_id",
        "fetch_seq",
        "title",
        "created_utc",
        F.col("selftext").alias("text"),
        post_line("title", "created_utc", "selftext").alias("line"),
    )


RELAY_SCHEMA = "post_id string, fetch_seq bigint, title string, created_utc double, text string, line string"


def run_feed_relay(spark: SparkSession, feed: DataFrame, out_dir: str, community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """Relay a community's posts: write relayed rows and their JSON lines.

    Every run that finds new post ids writes ``out_dir/sent/batch=N`` (the
    relayed rows, Parquet) and then ``out_dir/lines/batch=N`` (the wire text,
    one JSON object per line).  The sent batches are the relay's memory: a
    rerun only sends ids not in them, and first rewrites the lines of any
    batch whose lines were not written, so a restart neither repeats nor
    loses a line.  Returns every relayed row.
    """
    sent_root, lines_root = f"{out_dir}/sent", f"{out_dir}/lines"

    def write_lines(batch_name: str) -> None:
        rows = spark.read.schema(RELAY_SCHEMA).parquet(f"{sent_root}/{batch_name}")
        stores.publish(spark, f"{lines_root}/{batch_name}", lambda tmp: rows.select("line").write.text(tmp))

    batches = [b for b in stores.list_children(spark, sent_root) if b.startswith("batch=")]
    for name in batches:
        write_lines(name)
    sent = stores.read_parquet_or_empty(spark, sent_root, "post_id string")
    fresh = relay_rows(feed, community).join(sent, "post_id", "left_anti")
    name = f"batch={len(batches):06d}"
    stores.publish(spark, f"{sent_root}/{name}", lambda tmp: fresh.write.parquet(tmp))
    write_lines(name)
    return spark.read.schema(RELAY_SCHEMA).parquet(sent_root).drop("batch")


def feed_relay(spark: SparkSession, tables_dir: str, community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """Relay the landed feed of one community into a fresh folder and return the log."""
    out = new_workspace(spark, "feed_relay")
    return run_feed_relay(spark, tables.feed_posts(spark, tables_dir), out, community)


def encode_posts(feed: DataFrame) -> DataFrame:
    """``fetch_seq`` and the JSON wire line of every landed row."""
    return feed.select("fetch_seq", post_line("title", "created_utc", "selftext").alias("line"))


def post_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every landed row as a JSON line; the lines are also written as text."""
    out = new_workspace(spark, "post_to_json")
    encoded = encode_posts(tables.feed_posts(spark, tables_dir))
    encoded.write.parquet(f"{out}/encoded")
    written = spark.read.parquet(f"{out}/encoded")
    written.select("line").write.text(f"{out}/lines")
    return written


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every landed row and decode it again under the wire rules."""
    decoded = decode_post_lines(encode_posts(tables.feed_posts(spark, tables_dir)), "line")
    return decoded.select("fetch_seq", "title", "created_utc", "text")


def normalize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-second epoch and the UTC date string of every landed row."""
    feed = tables.feed_posts(spark, tables_dir)
    secs = whole_seconds("created_utc")
    return feed.select("fetch_seq", secs.alias("created_utc"), utc_date_string(secs).alias("created_date"))


def edit_report(feed: DataFrame) -> DataFrame:
    """Post ids whose body differs between landings, with first and latest body."""
    versions = F.count_distinct("selftext") + F.max(F.when(F.col("selftext").isNull(), 1).otherwise(0))
    grouped = feed.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("landings"),
        versions.cast("long").alias("versions"),
        F.min_by("selftext", "fetch_seq").alias("first_text"),
        F.max_by("selftext", "fetch_seq").alias("last_text"),
    )
    return grouped.where(F.col("versions") > 1)


def feed_edit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose body changed between landings, with first and latest body."""
    return edit_report(tables.feed_posts(spark, tables_dir))


# Bodies the forum shows for posts that were taken down.
GONE_BODIES = ("[deleted]", "[removed]")


def without_gone_bodies(feed: DataFrame) -> DataFrame:
    """The landing history with the bodies of posts that are gone by now erased.

    A post is gone when its latest landing has one of ``GONE_BODIES``; all its
    rows then show that.  Only the ids of gone posts are joined back.
    """
    notice = F.when(F.col("selftext").isin(*GONE_BODIES), F.col("selftext"))
    latest = feed.groupBy("post_id").agg(F.max_by(notice, "fetch_seq").alias("_notice"))
    joined = feed.join(latest.where(F.col("_notice").isNotNull()), "post_id", "left")
    return joined.withColumn("selftext", F.coalesce("_notice", "selftext")).select(*feed.columns)


def deleted_post_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the landing history without earlier bodies of deleted posts and read it back."""
    target = f"{new_workspace(spark, 'purge')}/feed_posts"
    without_gone_bodies(tables.feed_posts(spark, tables_dir)).write.parquet(target)
    return spark.read.schema(FEED_POSTS).parquet(target)


LATEST_SCHEMA = (
    "post_id string, fetch_seq bigint, community string, title string, created_utc double, "
    "selftext string, fetched_at timestamp, first_fetched_at timestamp"
)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landings into the post table keyed by ``post_id``.

    The later landing (larger ``fetch_seq``) replaces all values;
    ``first_fetched_at`` keeps the earliest landing time.  Both are
    idempotent, so re-applying a batch changes nothing.
    """
    incoming = batch.select(*FEED_COLUMNS, F.col("fetched_at").alias("first_fetched_at"))
    both = current.select(*FEED_COLUMNS, "first_fetched_at").unionByName(incoming)
    return latest_per_key(
        both, "post_id", "fetch_seq", FEED_COLUMNS, extra_aggs=[F.min("first_fetched_at").alias("first_fetched_at")]
    )


def run_latest_upsert(spark: SparkSession, batches: list[DataFrame], table_root: str) -> DataFrame:
    """Merge each batch into the keyed post table stored at ``table_root``."""
    for batch in batches:
        keyed.merge(table_root, batch, "post_id", merge_latest, LATEST_SCHEMA)
    return keyed.read(spark, table_root, LATEST_SCHEMA)


def landing_day_batches(feed: DataFrame, days: int = 3) -> list[DataFrame]:
    """Split the feed into consecutive landing-time batches of ``days`` days each.

    The split uses the ``fetched_at`` day, which every landing has, so each
    batch is a filter that reaches the Parquet scan.
    """
    bounds = feed.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    start = bounds["lo"].replace(hour=0, minute=0, second=0, microsecond=0)
    out = []
    cur = start
    while cur <= bounds["hi"]:
        nxt = cur + dt.timedelta(days=days)
        out.append(feed.where((F.col("fetched_at") >= F.lit(cur)) & (F.col("fetched_at") < F.lit(nxt))))
        cur = nxt
    return out


def feed_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed into a keyed post table, one batch per few landing days."""
    feed = tables.feed_posts(spark, tables_dir)
    return run_latest_upsert(spark, landing_day_batches(feed), new_workspace(spark, "feed_latest"))


def community_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased community: posts, landings, repeat landings and creation range."""
    feed = tables.feed_posts(spark, tables_dir)
    return (
        feed.groupBy(F.lower("community").alias("community"))
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count(F.lit(1)).alias("landings"),
            F.min("created_utc").alias("first_created"),
            F.max("created_utc").alias("last_created"),
        )
        .select(
            "community",
            "posts",
            "landings",
            (F.col("landings") - F.col("posts")).alias("repeat_landings"),
            "first_created",
            "last_created",
        )
    )


# Reference SQL (DuckDB) for the jobs above whose result is fully determined.

COMMUNITY_FEED_SQL = """
SELECT fetch_seq, post_id, title, created_utc, selftext AS text
FROM feed_posts WHERE lower(community) = 'wallstreetbets'
"""

FIRST_LANDINGS_SQL = """
WITH f AS (SELECT *, count(*) OVER (PARTITION BY post_id) AS landings,
                  row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq) AS rn
           FROM feed_posts)
SELECT post_id, fetch_seq, community, title, created_utc, selftext, fetched_at, landings::BIGINT AS landings
FROM f WHERE rn = 1
"""

NORMALIZED_TIME_SQL = """
SELECT fetch_seq, trunc(created_utc)::BIGINT AS created_utc,
       strftime(to_timestamp(trunc(created_utc)::BIGINT) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_date
FROM feed_posts
"""

EDITED_POSTS_SQL = """
WITH f AS (SELECT post_id, selftext,
             first_value(selftext) OVER w AS first_text, last_value(selftext) OVER w AS last_text
           FROM feed_posts
           WINDOW w AS (PARTITION BY post_id ORDER BY fetch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT post_id, count(*)::BIGINT AS landings,
       (count(DISTINCT selftext) + max(CASE WHEN selftext IS NULL THEN 1 ELSE 0 END))::BIGINT AS versions,
       min(first_text) AS first_text, min(last_text) AS last_text
FROM f GROUP BY post_id
HAVING count(DISTINCT selftext) + max(CASE WHEN selftext IS NULL THEN 1 ELSE 0 END) > 1
"""

LATEST_POSTS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq DESC) AS rn,
                  min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at
           FROM feed_posts)
SELECT post_id, fetch_seq, community, title, created_utc, selftext, fetched_at, first_fetched_at FROM f WHERE rn = 1
"""

PURGED_HISTORY_SQL = """
WITH l AS (SELECT post_id, selftext AS notice, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq DESC) AS rn
           FROM feed_posts)
SELECT f.post_id, community, title, created_utc,
       CASE WHEN notice IN ('[deleted]', '[removed]') THEN notice ELSE selftext END AS selftext, fetched_at, fetch_seq
FROM feed_posts f JOIN l ON l.post_id = f.post_id AND rn = 1
"""

COMMUNITY_ACTIVITY_SQL = """
SELECT lower(community) AS community, count(DISTINCT post_id)::BIGINT AS posts, count(*)::BIGINT AS landings,
       (count(*) - count(DISTINCT post_id))::BIGINT AS repeat_landings,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM feed_posts GROUP BY lower(community)
"""

STREAM_FIRST_LANDINGS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_seq) AS rn FROM feed_posts)
SELECT post_id, fetch_seq, community, title, created_utc, selftext FROM f WHERE rn = 1
"""

JSON_ROUNDTRIP_SQL = """
SELECT fetch_seq, title, created_utc, selftext AS text FROM feed_posts
"""
