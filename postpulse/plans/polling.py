"""Jobs over polls of the raw store: per-poll metrics and the high-water mark.

The metrics job polled the raw store from time to time.  Each poll first
sees the rows landed since the previous poll; :func:`assign_polls` recovers
that as-of relation from ``landed_at`` and ``poll_times``.  On top of it:

* per-poll metrics rows, counting every stored row once (the intended
  semantics), and
* a replay of the high-water-mark rule on ``created_date``, which drops
  rows whose date is not newer than the newest date seen so far, to show
  what that rule loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions.patterns import INITIAL_MARK
from postpulse.operators.metrics import aggregate_metrics, joined_text, metrics_features, text_chunks
from postpulse.operators.polls import KEPT, LATE, TIE, assign_polls, poll_marks, replay_mark
from postpulse.plans import sqlparts as q
from postpulse.plans.rawstore import after_mark
from postpulse.session import new_workspace
from postpulse.sources import keyed, stores, tables

METRIC_NAMES = ("mentioned_users", "referenced_posts", "urls_shared", "nvidia_count", "aapl_count", "elon_count")


def assigned_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the poll that first sees them (null poll when none does)."""
    return assign_polls(tables.raw_posts(spark, tables_dir), tables.poll_times(spark, tables_dir))


def seen_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows some poll sees, with that poll."""
    return assigned_posts(spark, tables_dir).where(F.col("poll_id").isNotNull())


def poll_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with the poll that first sees it (nulls when none does)."""
    return assigned_posts(spark, tables_dir).select("write_id", "landed_at", "created_date", "poll_id", "polled_at")


def batch_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: rows it first sees and their newest stored ``created_date``."""
    return (
        seen_posts(spark, tables_dir)
        .groupBy("poll_id", "polled_at")
        .agg(F.count(F.lit(1)).alias("posts"), F.max("created_date").alias("max_created_date"))
    )


def poll_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: how long its rows waited between landing and being polled.

    Columns: ``poll_id``, ``polled_at``, ``posts`` (rows it first sees),
    ``first_landed_at`` and ``last_landed_at`` among them, and
    ``max_wait_seconds`` from the earliest landing to the poll.
    """
    seen = seen_posts(spark, tables_dir)
    return seen.groupBy("poll_id", "polled_at").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).select(
        "*",
        ((F.unix_micros("polled_at") - F.unix_micros("first_landed_at")) / 1_000_000).cast("long").alias("max_wait_seconds"),
    )


def batch_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: the bodies it first sees joined by spaces in landing order."""
    return joined_text(seen_posts(spark, tables_dir), ["poll_id"], ["landed_at", "write_id", "created_utc"])


def poll_text_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of :func:`batch_text` in rows of bounded size, so that a poll over a long backlog fits too."""
    return text_chunks(seen_posts(spark, tables_dir), "poll_id", ["landed_at", "write_id", "created_utc"])


def seen_features(spark: SparkSession, tables_dir: str, keywords=None) -> DataFrame:
    """Metrics inputs of every raw row a poll sees, extracted before the rows move.

    Entities and keyword counts are computed where the raw rows are read;
    only those, not the post bodies, go through the poll assignment.
    """
    from postpulse.functions.patterns import DEFAULT_KEYWORDS

    raw = tables.raw_posts(spark, tables_dir)
    features = metrics_features(raw, ["landed_at"], keywords=DEFAULT_KEYWORDS if keywords is None else keywords)
    return assign_polls(features, tables.poll_times(spark, tables_dir)).where(F.col("poll_id").isNotNull())


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: the metrics row over every row it first sees, each counted once."""
    return aggregate_metrics(seen_features(spark, tables_dir), ["poll_id"]).select("poll_id", "posts", *METRIC_NAMES)


def high_water_mark(spark: SparkSession, tables_dir: str, initial_mark: str = INITIAL_MARK) -> DataFrame:
    """Every raw row classified by the replayed mark: kept, tie, late or unseen."""
    replayed = replay_mark(assigned_posts(spark, tables_dir), initial_mark=initial_mark)
    return replayed.select("write_id", "landed_at", "created_date", "poll_id", "mark", "fate")


def mark_loss_report(spark: SparkSession, tables_dir: str, initial_mark: str = INITIAL_MARK) -> DataFrame:
    """Per poll: rows the mark kept, dropped as ties and dropped as late; the mark after."""
    seen = seen_posts(spark, tables_dir)
    marks = poll_marks(seen, initial_mark=initial_mark)
    fate = F.when(F.col("created_date") > F.col("mark"), KEPT).when(F.col("created_date") == F.col("mark"), TIE).otherwise(LATE)
    classified = seen.select("poll_id", "created_date").join(marks.select("poll_id", "mark", "mark_after"), "poll_id")
    return classified.groupBy("poll_id").agg(
        F.count(F.when(fate == KEPT, 1)).alias("kept"),
        F.count(F.when(fate == TIE, 1)).alias("ties"),
        F.count(F.when(fate == LATE, 1)).alias("late"),
        F.max("mark_after").alias("mark_after"),
    )


# The metrics store written by the high-water-mark job: one row per poll
# that kept rows, with the mark it ended on and the joined post text.
METRICS_STORE_SCHEMA = (
    "poll_id bigint, polled_at timestamp, max_created_date string, posts bigint, "
    "mentioned_users bigint, referenced_posts bigint, urls_shared bigint, "
    "nvidia_count bigint, aapl_count bigint, elon_count bigint, post_text string"
)


STORED_FEATURES = ["landed_at", "created_date", "write_id", "created_utc", "text"]


def metrics_past_mark(seen: DataFrame, start_mark: str) -> DataFrame:
    """One metrics-store row per poll that has rows newer than the mark it starts from.

    ``seen`` holds :func:`metrics_features` rows with their ``poll_id`` and ``polled_at``.
    """
    marks = poll_marks(seen, initial_mark=start_mark).select("poll_id", "mark", F.col("mark_after").alias("max_created_date"))
    kept = seen.join(marks, "poll_id").where(F.col("created_date") > F.col("mark"))
    metrics = aggregate_metrics(kept, ["poll_id", "polled_at", "max_created_date"])
    out = metrics.join(joined_text(kept, ["poll_id"], ["landed_at", "write_id", "created_utc"]), "poll_id")
    return out.select(*[c.split(" ")[0] for c in METRICS_STORE_SCHEMA.split(", ")])


def run_poll_metrics_etl(spark: SparkSession, raw: DataFrame, polls: DataFrame, store: str) -> DataFrame:
    """Process every poll not yet in the metrics store at ``store`` and append its row.

    The store holds the mark each poll ended on, so a restart resumes from
    the last stored poll and its mark; polls already stored are never
    written again.  Each run's rows are published as one folder, so a run is
    stored whole or not at all.
    """
    existing = stores.read_runs(spark, store, METRICS_STORE_SCHEMA)
    at, poll_id, mark = (
        existing.agg(F.max(F.struct("polled_at", "poll_id")).alias("last"), F.max("max_created_date").alias("mark"))
        .select(F.unix_micros("last.polled_at"), "last.poll_id", "mark")
        .first()
    )
    start_mark = max(INITIAL_MARK, mark or INITIAL_MARK)
    # Only newer dates can pass the mark or raise it; both filters reach the scan.
    rows = after_mark(raw, start_mark)
    if at is not None:
        # A later poll with the same time as the last stored one can still own
        # rows landed exactly then.
        last_at = F.timestamp_micros(F.lit(at))
        rows = rows.where(F.col("landed_at") >= last_at)
    # Entities are extracted where the rows are read; branches that need no text do not carry it.
    features = metrics_features(rows, STORED_FEATURES)
    seen = assign_polls(features, polls).where(F.col("poll_id").isNotNull())
    if at is not None:
        seen = seen.where(F.struct("polled_at", "poll_id") > F.struct(last_at, F.lit(poll_id).cast("long")))
    stores.append_run(spark, store, metrics_past_mark(seen, start_mark))
    return stores.read_runs(spark, store, METRICS_STORE_SCHEMA)


def poll_metrics_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the high-water-mark metrics job over all polls into a fresh store."""
    store = f"{new_workspace(spark, 'poll_metrics_etl')}/metrics"
    out = run_poll_metrics_etl(spark, tables.raw_posts(spark, tables_dir), tables.poll_times(spark, tables_dir), store)
    return out.drop("post_text")


ENTITY_KIND_NAMES = ("user", "community", "url")


def _kinds(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(k,) for k in ENTITY_KIND_NAMES], "kind string")


def global_distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity kind: global distinct values vs. per-poll distinct counts added up."""
    seen = seen_features(spark, tables_dir, keywords={})
    per_poll = (
        seen.select("poll_id", F.explode("_entities").alias("_e"))
        .select("poll_id", F.col("_e.kind").alias("kind"), F.col("_e.value").alias("value"))
        .distinct()
    )
    per_value = per_poll.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("_polls"))
    per_kind = per_value.groupBy("kind").agg(
        F.count(F.lit(1)).alias("global_distinct"), F.sum("_polls").alias("summed_per_poll")
    )
    return _kinds(spark).join(per_kind, "kind", "left").select(
        "kind",
        F.coalesce("global_distinct", F.lit(0)).cast("long").alias("global_distinct"),
        F.coalesce("summed_per_poll", F.lit(0)).cast("long").alias("summed_per_poll"),
    )


def poll_ticker_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and ticker: occurrences in the rows the poll first sees."""
    raw = tables.raw_posts(spark, tables_dir).select("landed_at", T.ticker_mentions("text").alias("_tickers"))
    seen = assign_polls(raw, tables.poll_times(spark, tables_dir)).where(F.col("poll_id").isNotNull())
    exploded = seen.select("poll_id", F.explode("_tickers").alias("ticker"))
    return exploded.groupBy("poll_id", "ticker").agg(F.count(F.lit(1)).alias("mentions"))


UPSERT_SCHEMA = "poll_id bigint, posts bigint, users bigint, deliveries bigint, last_delivery bigint"


def merge_deliveries(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert deliveries keyed by ``poll_id``; a newer delivery replaces the values.

    ``batch`` has ``poll_id, posts, users, delivery``.  A delivery whose number
    is not above the stored ``last_delivery`` was applied before and changes
    nothing, so replaying a batch is harmless.
    """
    incoming = batch.select(
        "poll_id", "posts", "users", F.lit(1).cast("long").alias("deliveries"), F.col("delivery").alias("last_delivery")
    )
    known = current.select("poll_id", F.col("last_delivery").alias("_known"))
    fresh = incoming.join(known, "poll_id", "left").where(
        F.col("_known").isNull() | (F.col("last_delivery") > F.col("_known"))
    ).drop("_known")
    both = current.select(*[c.split(" ")[0] for c in UPSERT_SCHEMA.split(", ")]).unionByName(fresh)
    return both.groupBy("poll_id").agg(
        F.max_by(F.struct("posts", "users", "last_delivery"), "last_delivery").alias("_v"),
        F.sum("deliveries").alias("deliveries"),
    ).select("poll_id", "_v.posts", "_v.users", "deliveries", "_v.last_delivery")


def run_metrics_upsert(spark: SparkSession, batches: list[DataFrame], table_root: str) -> DataFrame:
    """Merge each batch of deliveries into the keyed table at ``table_root``; return the table."""
    for batch in batches:
        keyed.merge(table_root, batch, "poll_id", merge_deliveries, UPSERT_SCHEMA)
    return keyed.read(spark, table_root, UPSERT_SCHEMA)


def poll_user_counts(seen_features: DataFrame) -> DataFrame:
    """Per poll: rows and distinct users mentioned, from :func:`seen_features` rows."""
    return aggregate_metrics(seen_features, ["poll_id", "polled_at"], keywords=None).select(
        "poll_id", "polled_at", "posts", F.col("mentioned_users").alias("users")
    )


APPROX_LG_K = 14


def approx_batch_metrics(spark: SparkSession, tables_dir: str, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Per poll: exact row count and HyperLogLog estimates of distinct entities.

    Sketches are combined on the map side and are a few KB per poll, so the
    shuffle no longer grows with the number of distinct values.
    """
    seen = seen_features(spark, tables_dir, keywords={})
    exploded = seen.select("poll_id", F.posexplode_outer("_entities").alias("_pos", "_e"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0

    def est(kind: str, name: str):
        v = F.when(F.col("_e.kind") == kind, F.col("_e.value"))
        return F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).cast("double").alias(name)

    return exploded.groupBy("poll_id").agg(
        F.count(F.when(first, 1)).alias("posts"),
        est("user", "mentioned_users"),
        est("community", "referenced_posts"),
        est("url", "urls_shared"),
    )


# Reference SQL (DuckDB).  ``q.ASSIGNED`` matches rows to polls with an ASOF
# join; ``q.MARKS`` replays the high-water mark as a running maximum.

POLL_ASSIGNMENT_SQL = "WITH" + q.ASSIGNED + """
SELECT write_id, landed_at, created_date, poll_id, polled_at FROM a
"""

POLL_PROGRESS_SQL = "WITH" + q.ASSIGNED + """
SELECT poll_id, polled_at, count(*)::BIGINT AS posts, max(created_date) AS max_created_date
FROM a WHERE poll_id IS NOT NULL GROUP BY poll_id, polled_at
"""

POLL_TEXT_SQL = "WITH" + q.ASSIGNED + """
SELECT poll_id, string_agg(coalesce(text, ''), ' '
         ORDER BY landed_at, write_id, created_utc NULLS FIRST, coalesce(text, '')) AS post_text
FROM a WHERE poll_id IS NOT NULL GROUP BY poll_id
"""

POLL_TEXT_CHUNKS_SQL = "WITH" + q.ASSIGNED + """
, t AS (SELECT poll_id, coalesce(text, '') AS text, row_number() OVER w AS n,
               coalesce(sum(length(coalesce(text, '')) + 1) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
        FROM a WHERE poll_id IS NOT NULL
        WINDOW w AS (PARTITION BY poll_id ORDER BY landed_at, write_id, created_utc NULLS FIRST, coalesce(text, '')))
SELECT poll_id, (start // 1000000)::BIGINT AS chunk, string_agg(text, ' ' ORDER BY n) AS text FROM t GROUP BY ALL
"""

POLL_METRICS_SQL = "WITH" + q.ASSIGNED + ", s AS (SELECT * FROM a WHERE poll_id IS NOT NULL)," + q.entity_counts("s", "poll_id") + f"""
, base AS (SELECT poll_id, count(*)::BIGINT AS posts, {q.keyword_sums('text')} FROM s GROUP BY poll_id)
SELECT base.poll_id, posts, coalesce(ue.n, 0)::BIGINT AS mentioned_users, coalesce(ce.n, 0)::BIGINT AS referenced_posts,
       coalesce(le.n, 0)::BIGINT AS urls_shared, nvidia_count, aapl_count, elon_count
FROM base LEFT JOIN ue USING (poll_id) LEFT JOIN ce USING (poll_id) LEFT JOIN le USING (poll_id)
"""

MARK_FATES_SQL = "WITH" + q.ASSIGNED + "," + q.MARKS + """
SELECT a.write_id, a.landed_at, a.created_date, a.poll_id, m.mark,
       CASE WHEN a.poll_id IS NULL THEN 'unseen' WHEN a.created_date > m.mark THEN 'kept'
            WHEN a.created_date = m.mark THEN 'tie' ELSE 'late' END AS fate
FROM a LEFT JOIN m USING (poll_id)
"""

MARK_LOSSES_SQL = "WITH" + q.ASSIGNED + "," + q.MARKS + """
SELECT a.poll_id,
       count(*) FILTER (WHERE a.created_date > m.mark)::BIGINT AS kept,
       count(*) FILTER (WHERE a.created_date = m.mark)::BIGINT AS ties,
       count(*) FILTER (WHERE a.created_date IS NULL OR a.created_date < m.mark)::BIGINT AS late,
       max(m.mark_after) AS mark_after
FROM a JOIN m USING (poll_id) GROUP BY a.poll_id
"""

_MARK_METRICS = q.MARKS + """
, s AS (SELECT a.* FROM a JOIN m USING (poll_id) WHERE a.created_date > m.mark),""" + q.entity_counts("s", "poll_id") + f"""
, base AS (SELECT poll_id, polled_at, max(created_date) AS max_created_date, count(*)::BIGINT AS posts,
                  {q.keyword_sums('text')} FROM s GROUP BY poll_id, polled_at)
SELECT base.poll_id, polled_at, max_created_date, posts, coalesce(ue.n, 0)::BIGINT AS mentioned_users,
       coalesce(ce.n, 0)::BIGINT AS referenced_posts, coalesce(le.n, 0)::BIGINT AS urls_shared,
       nvidia_count, aapl_count, elon_count
FROM base LEFT JOIN ue USING (poll_id) LEFT JOIN ce USING (poll_id) LEFT JOIN le USING (poll_id)
"""

MARK_METRICS_SQL = "WITH" + q.ASSIGNED + "," + _MARK_METRICS

# Each landing hour is a poll of its own.
HOURLY_MARK_METRICS_SQL = """WITH a AS (
    SELECT *, date_trunc('hour', landed_at) AS polled_at, epoch(date_trunc('hour', landed_at))::BIGINT AS poll_id FROM raw_posts
),""" + _MARK_METRICS.replace("SELECT base.poll_id, polled_at,", "SELECT polled_at AS landed_hour,")

STREAM_MARK_METRICS_SQL = "WITH mm AS (" + MARK_METRICS_SQL + """)
SELECT poll_id, max_created_date, posts, mentioned_users, referenced_posts, urls_shared FROM mm
"""

DISTINCT_ENTITY_TOTALS_SQL = "WITH" + q.ASSIGNED + f"""
, s AS (SELECT * FROM a WHERE poll_id IS NOT NULL),
e AS (SELECT DISTINCT poll_id, 'user' AS kind, unnest({q.users('text')}) AS value FROM s
      UNION SELECT DISTINCT poll_id, 'community', unnest({q.communities('text')}) FROM s
      UNION SELECT DISTINCT poll_id, 'url', unnest({q.urls('text')}) FROM s),
k AS (SELECT * FROM (VALUES ('user'), ('community'), ('url')) t(kind)),
g AS (SELECT kind, count(DISTINCT value)::BIGINT AS global_distinct, count(*)::BIGINT AS summed_per_poll
      FROM e GROUP BY kind)
SELECT k.kind, coalesce(global_distinct, 0)::BIGINT AS global_distinct, coalesce(summed_per_poll, 0)::BIGINT AS summed_per_poll
FROM k LEFT JOIN g USING (kind)
"""

POLL_TICKER_MENTIONS_SQL = "WITH" + q.ASSIGNED + f"""
SELECT poll_id, ticker, count(*)::BIGINT AS mentions
FROM (SELECT poll_id, unnest({q.tickers('text')}) AS ticker FROM a WHERE poll_id IS NOT NULL)
GROUP BY poll_id, ticker
"""

POLL_FRESHNESS_SQL = "WITH" + q.ASSIGNED + """
SELECT poll_id, polled_at, count(*)::BIGINT AS posts, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       trunc((epoch_us(polled_at) - epoch_us(min(landed_at))) / 1000000)::BIGINT AS max_wait_seconds
FROM a WHERE poll_id IS NOT NULL GROUP BY poll_id, polled_at
"""
