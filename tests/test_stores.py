"""Stores and restarts: idempotent merges, resumable jobs and empty reads."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F
from support import rows_of_spark

from postpulse.plans import feed, polling, wire
from postpulse.sources import keyed, tables

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def test_latest_upsert_is_idempotent(spark, tables_dir, scratch):
    f = tables.feed_posts(spark, tables_dir)
    batches = feed.landing_day_batches(f, days=2)
    once = feed.run_latest_upsert(spark, batches, f"{scratch}/a")
    twice = feed.run_latest_upsert(spark, batches + batches[::-1], f"{scratch}/b")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == f.select("post_id").distinct().count()


def test_relay_restart_sends_nothing_twice(spark, tables_dir, scratch):
    f = tables.feed_posts(spark, tables_dir)
    first = feed.run_feed_relay(spark, f.where(F.col("fetch_seq") < 100), scratch).count()
    total = feed.run_feed_relay(spark, f, scratch)
    assert total.count() == total.select("post_id").distinct().count()
    assert total.count() > first
    lines = spark.read.text(f"{scratch}/lines")
    assert lines.count() == total.count()


def test_relay_rewrites_lines_lost_in_a_crash(spark, tables_dir, scratch):
    import shutil

    f = tables.feed_posts(spark, tables_dir)
    feed.run_feed_relay(spark, f.where(F.col("fetch_seq") < 100), scratch)
    # Simulate a crash after the rows were recorded but before their lines were written.
    shutil.rmtree(f"{scratch}/lines/batch=000000")
    total = feed.run_feed_relay(spark, f, scratch)
    lines = spark.read.text(f"{scratch}/lines")
    assert lines.count() == total.count() == total.select("post_id").distinct().count()


def test_wire_ingest_rerun_appends_nothing(spark, tables_dir, scratch):
    lines = tables.wire_lines(spark, tables_dir)
    once = wire.run_wire_ingest(spark, lines, scratch).count()
    again = wire.run_wire_ingest(spark, lines, scratch).count()
    assert once == again > 0


def test_wire_ingest_takes_lines_that_come_out_of_turn(spark, tables_dir, scratch):
    """Every third line is delivered after lines with higher ids; only those far behind are left out."""
    lines = tables.wire_lines(spark, tables_dir)
    late = F.col("line_id") % 3 == 0
    wire.run_wire_ingest(spark, lines.where(~late), f"{scratch}/split")
    taken = wire.run_wire_ingest(spark, lines, f"{scratch}/split")
    whole = wire.run_wire_ingest(spark, lines, f"{scratch}/whole")
    assert rows_of_spark(taken) == rows_of_spark(whole)
    wire.run_wire_ingest(spark, lines.where(~late), f"{scratch}/near")
    near = wire.run_wire_ingest(spark, lines, f"{scratch}/near", late_ids=100)
    highest = lines.where(~late).agg(F.max("line_id")).first()[0]
    assert rows_of_spark(near) == rows_of_spark(whole.where(~late | (F.col("line_id") > highest - 100)))


def rows_scanned(df) -> int:
    """Rows that the scan of a query hands on, after skipping parts of files by their statistics."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_metrics_etl_resumes_from_stored_mark(spark, tables_dir, scratch):
    raw, polls = tables.raw_posts(spark, tables_dir), tables.poll_times(spark, tables_dir)
    cut = polls.orderBy("polled_at", "poll_id").collect()[len(polls.collect()) // 2]["polled_at"]
    polling.run_poll_metrics_etl(spark, raw, polls.where(F.col("polled_at") <= F.lit(cut)), f"{scratch}/split")
    resumed = polling.run_poll_metrics_etl(spark, raw, polls, f"{scratch}/split")
    polling.run_poll_metrics_etl(spark, raw, polls, f"{scratch}/split")
    whole = polling.run_poll_metrics_etl(spark, raw, polls, f"{scratch}/whole")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    assert resumed.count() == resumed.select("poll_id").distinct().count()


def test_metrics_upsert_replay_is_a_no_op(spark, scratch):
    # Deliveries made up for the test.
    first = spark.createDataFrame([(1, 5, 2, 1), (2, 3, 1, 1)], "poll_id long, posts long, users long, delivery long")
    again = spark.createDataFrame([(2, 6, 2, 2)], "poll_id long, posts long, users long, delivery long")
    out = polling.run_metrics_upsert(spark, [first, again, first, again], f"{scratch}/t")
    assert sorted(tuple(r) for r in out.select("poll_id", "posts", "users", "deliveries").collect()) == [
        (1, 5, 2, 1), (2, 6, 2, 2)
    ]


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    """Deliveries made up for the test: one key touches one bucket of 64, and a replay changes no row."""
    def merge(rows):
        batch = spark.createDataFrame(rows, "poll_id long, posts long, users long, delivery long")
        touched = keyed.merge(f"{scratch}/t", batch, "poll_id", polling.merge_deliveries, polling.UPSERT_SCHEMA)
        table = keyed.read(spark, f"{scratch}/t", polling.UPSERT_SCHEMA)
        return touched, {r.poll_id: (r.posts, r.deliveries) for r in table.collect()}, set(table.inputFiles())

    assert merge([])[:2] == ([], {})
    touched, rows, files = merge([(i, i, 0, 1) for i in range(500)])
    assert len(touched) == 64 and rows == {i: (i, 1) for i in range(500)}
    for _ in range(2):
        touched, found, now = merge([(7, 70, 0, 2)])
        assert len(touched) == 1 and found == rows | {7: (70, 2)}
        assert len(files - now) == len(now - files) == 1
    assert keyed.read(spark, f"{scratch}/none", polling.UPSERT_SCHEMA).count() == 0
