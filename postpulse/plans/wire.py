"""Jobs over received wire lines: decode, quarantine and append to the raw store.

A receiver gets JSON lines over a socket.  Blank lines are skipped, lines
that are not one well-typed JSON object are quarantined with a reason, and
accepted posts get a whole-second epoch and a UTC date string before they
are appended to the raw Parquet store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.jsonlines import BLANK, OK, REJECTED, decode_post_lines
from postpulse.functions.timefmt import utc_date_string, whole_seconds
from postpulse.plans.polling import MARK_METRICS_SQL, run_poll_metrics_etl
from postpulse.session import new_workspace
from postpulse.sources import stores, tables
from postpulse.sources.schemas import RAW_POSTS

# The columns of an accepted line; the store also holds those of a raw post.
INGESTED_SCHEMA = "line_id bigint, title string, text string, created_utc bigint, created_date string"
LATE_IDS = 1_000_000
QUARANTINE_SCHEMA = "line_id bigint, conn_id bigint, received_at timestamp, value string, reason string"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Every line with its decode result: ``status``, ``reason`` and the three values."""
    return decode_post_lines(lines, "value")


def json_lines_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status ('ok', 'blank', 'rejected') and decoded values of every wire line."""
    decoded = decode_lines(tables.wire_lines(spark, tables_dir))
    return decoded.select("line_id", "status", "title", "created_utc", "text")


def to_raw_posts(decoded: DataFrame) -> DataFrame:
    """Accepted lines as raw posts: whole-second epoch and UTC date string.

    A line lands when it is received, and counts as one write.
    """
    secs = whole_seconds("created_utc")
    return decoded.where(F.col("status") == OK).select(
        "line_id", "title", "text", secs.alias("created_utc"), utc_date_string(secs).alias("created_date"),
        F.col("received_at").alias("landed_at"), F.col("line_id").alias("write_id"),
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected lines, kept whole with their ``line_id`` and a reason."""
    return decoded.where(F.col("status") == REJECTED).select("line_id", "conn_id", "received_at", "value", "reason")


DECODED_SCHEMA = (
    "line_id bigint, conn_id bigint, received_at timestamp, value string, status string, reason string, "
    "title string, created_utc double, text string"
)


def _runs(spark: SparkSession, store_dir: str) -> list[str]:
    return [n for n in stores.list_children(spark, f"{store_dir}/runs") if n.startswith("run-")]


def read_ingested(spark: SparkSession, store_dir: str, part: str, schema: str) -> DataFrame:
    """One part (``raw`` or ``quarantine``) of every published ingest run."""
    if not _runs(spark, store_dir):
        return stores.empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(f"{store_dir}/runs/run-*/{part}")


def run_wire_ingest(spark: SparkSession, lines: DataFrame, store_dir: str, late_ids: int = LATE_IDS) -> DataFrame:
    """Decode new lines and append accepted posts and rejects under ``store_dir``.

    Each run publishes one folder ``runs/run-N`` holding the decoded lines,
    the accepted posts (``raw``, the raw post store) and the rejected lines
    with a reason (``quarantine``).  ``line_id`` is receipt order, but several
    receivers may deliver a little out of turn.  So a run takes the lines not
    decoded yet whose id is at most ``late_ids`` below the highest decoded one.
    Both sides of that comparison skip older lines in the scan, and a rerun
    appends nothing twice.  Returns the raw post store.
    """
    decoded_so_far = read_ingested(spark, store_dir, "decoded", DECODED_SCHEMA)
    last = decoded_so_far.agg(F.max("line_id").alias("m")).first()["m"]
    fresh = lines
    if last is not None:
        recent = F.col("line_id") > F.lit(last - late_ids)
        fresh = lines.where(recent).join(decoded_so_far.where(recent).select("line_id"), "line_id", "left_anti").select(*lines.columns)

    def write(tmp: str) -> None:
        decode_lines(fresh).where(F.col("status") != BLANK).write.parquet(f"{tmp}/decoded")
        decoded = spark.read.schema(DECODED_SCHEMA).parquet(f"{tmp}/decoded")
        to_raw_posts(decoded).write.parquet(f"{tmp}/raw")
        quarantine(decoded).write.parquet(f"{tmp}/quarantine")

    stores.publish(spark, f"{store_dir}/runs/run-{len(_runs(spark, store_dir)):06d}", write)
    return read_ingested(spark, store_dir, "raw", INGESTED_SCHEMA)


def ingested_posts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Everything ingested under ``store_dir`` as a raw post store that polls can read."""
    return read_ingested(spark, store_dir, "raw", RAW_POSTS)


def wire_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all received lines into a fresh raw store and return the stored posts."""
    return run_wire_ingest(spark, tables.wire_lines(spark, tables_dir), new_workspace(spark, "wire_ingest"))


def run_ingest_to_metrics(spark: SparkSession, lines: DataFrame, polls: DataFrame, out_dir: str) -> DataFrame:
    """Ingest new lines, then poll everything ingested past the stored mark; return the metrics table.

    Both steps keep their progress under ``out_dir``, so running again adds
    only new lines and the polls that were still to come.
    """
    run_wire_ingest(spark, lines, f"{out_dir}/ingest")
    return run_poll_metrics_etl(spark, ingested_posts(spark, f"{out_dir}/ingest"), polls, f"{out_dir}/metrics")


def ingest_to_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-poll metrics of the received lines, from the raw store they were ingested into."""
    metrics = run_ingest_to_metrics(
        spark, tables.wire_lines(spark, tables_dir), tables.poll_times(spark, tables_dir),
        new_workspace(spark, "ingest_to_metrics"),
    )
    return metrics.select("poll_id", "max_created_date", "posts", "mentioned_users", "referenced_posts", "urls_shared")


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Per connection: all lines, blank lines and rejected lines."""
    return decoded.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == BLANK, 1)).alias("blank"),
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("rejected"),
    )


def wire_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rejected lines and summarize blanks and rejects per connection."""
    out = new_workspace(spark, "wire_rejects")
    decoded = decode_lines(tables.wire_lines(spark, tables_dir))
    decoded.select("line_id", "conn_id", "status", "reason", "received_at", "value").write.parquet(f"{out}/decoded")
    written = spark.read.parquet(f"{out}/decoded")
    quarantine(written).write.parquet(f"{out}/quarantine")
    return reject_summary(written)


# Reference SQL (DuckDB).  White space is Unicode White_Space; a line is 'ok'
# when it is valid JSON, an object, and its three fields have allowed types.

_DECODED_LINES = r"""
v AS (SELECT line_id, conn_id, value, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS j FROM wire_lines),
d AS (
  SELECT line_id, conn_id, j AS value,
    CASE
      WHEN regexp_matches(value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]*$') THEN 'blank'
      WHEN NOT json_valid(value) OR json_type(j) <> 'OBJECT' THEN 'rejected'
      WHEN coalesce(json_type(j, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(j, '$.text'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(j, '$.created_utc'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NULL')
        THEN 'ok'
      ELSE 'rejected'
    END AS status
  FROM v)
"""

DECODED_LINES_SQL = "WITH" + _DECODED_LINES + """
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN json_extract_string(value, '$.title') END AS title,
       CASE WHEN status = 'ok' THEN json_extract_string(value, '$.created_utc')::DOUBLE END AS created_utc,
       CASE WHEN status = 'ok' THEN json_extract_string(value, '$.text') END AS text
FROM d
"""

POLLED_LINES_SQL = "WITH" + _DECODED_LINES + """
, raw_posts AS (
  SELECT json_extract_string(d.value, '$.text') AS text, w.received_at AS landed_at, w.line_id AS write_id,
         strftime(to_timestamp(trunc(json_extract_string(d.value, '$.created_utc')::DOUBLE)::BIGINT) AT TIME ZONE 'UTC',
                  '%Y-%m-%d %H:%M:%S') AS created_date
  FROM d JOIN wire_lines w USING (line_id) WHERE status = 'ok'),
mm AS (""" + MARK_METRICS_SQL + """)
SELECT poll_id, max_created_date, posts, mentioned_users, referenced_posts, urls_shared FROM mm
"""

INGESTED_POSTS_SQL = "WITH" + _DECODED_LINES + """
, ok AS (SELECT line_id, json_extract_string(value, '$.title') AS title, json_extract_string(value, '$.text') AS text,
           trunc(json_extract_string(value, '$.created_utc')::DOUBLE)::BIGINT AS created_utc
         FROM d WHERE status = 'ok')
SELECT line_id, title, text, created_utc,
       strftime(to_timestamp(created_utc) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_date
FROM ok
"""

REJECTS_PER_CONNECTION_SQL = "WITH" + _DECODED_LINES + """
SELECT conn_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected
FROM d GROUP BY conn_id
"""
