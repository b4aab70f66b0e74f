"""Streaming jobs: micro-batches from files, restarts from checkpoints, stream equals batch."""

from __future__ import annotations

import datetime as dt
import os
import random
from support import data_dir

from postpulse.sources import running
from postpulse.sources.schemas import FEED_POSTS, POLL_METRICS, RAW_POSTS, WIRE_LINES
from postpulse.streaming import dashboard as sd
from postpulse.streaming import feed as sf
from postpulse.streaming import wire as sw

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def land(spark, folder, rows, schema, name):
    """Write one file of rows into a landing folder, as one arrival."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "tmp-" + name))
    src = os.path.join(folder, "tmp-" + name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(folder, name + ".parquet"))


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.parquet").parquet(folder)


# Feed rows, wire lines, raw posts and metrics rows below are made up for the test.


def feed_row(post_id, seq, text="body"):
    return (post_id, "wallstreetbets", "t", 1000.0 + seq, text, T0 + dt.timedelta(minutes=seq), seq)


def test_first_landing_dedup_across_batches_and_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    # Batch 0 holds two landings of 'a'; the smaller fetch_seq must win.
    land(spark, landing, [feed_row("a", 2, "edited"), feed_row("a", 1)], FEED_POSTS, "b0")
    land(spark, landing, [feed_row("b", 3), feed_row("c", 4), feed_row("a", 5)], FEED_POSTS, "b1")
    first = sf.run_first_landing(spark, stream(spark, landing, FEED_POSTS), out)
    assert sorted((r["post_id"], r["fetch_seq"], r["selftext"]) for r in first.collect()) == [
        ("a", 1, "body"), ("b", 3, "body"), ("c", 4, "body")
    ]
    # A restart with one new file emits only the new id; seen ids never expire.
    land(spark, landing, [feed_row("d", 6), feed_row("b", 7)], FEED_POSTS, "b2")
    again = sf.run_first_landing(spark, stream(spark, landing, FEED_POSTS), out)
    assert sorted(r["post_id"] for r in again.collect()) == ["a", "b", "c", "d"]
    # Restarting with nothing new emits nothing.
    assert sf.run_first_landing(spark, stream(spark, landing, FEED_POSTS), out).count() == 4


def test_dedup_remembers_ids_without_reading_sent_posts(spark, scratch):
    landing, out = f"{scratch}/land ing", f"{scratch}/out"
    os.makedirs(landing)
    land(spark, landing, [feed_row("a", 2), feed_row("b", 1), feed_row("b", 1)], FEED_POSTS, "b0")
    assert sf.run_first_landing(spark, stream(spark, landing, FEED_POSTS), out).count() == 2
    os.rename(f"{out}/sink", f"{scratch}/sent")
    os.rename(f"{landing}/b0.parquet", f"{scratch}/read")
    land(spark, landing, [feed_row("b", 3), feed_row("a", 0), feed_row("c", 4)], FEED_POSTS, "b1")
    again = sf.run_first_landing(spark, stream(spark, landing, FEED_POSTS), out)
    assert [r.post_id for r in again.collect()] == ["c"]


def test_wire_ingest_restart_appends_nothing_twice(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    rows = [
        (1, 0, T0, '{"title":"a","created_utc":1704067200.75,"text":"x"}'),
        (2, 0, T0, "   "),
        (3, 1, T0, "{bad"),
        (4, 1, T0, '{"title":"b","created_utc":5}'),
    ]
    land(spark, landing, rows[:2], WIRE_LINES, "b0")
    land(spark, landing, rows[2:], WIRE_LINES, "b1")
    got = sw.run_stream_wire_ingest(spark, stream(spark, landing, WIRE_LINES), out)
    again = sw.run_stream_wire_ingest(spark, stream(spark, landing, WIRE_LINES), out)
    expected = [(1, "a", "x", 1704067200, "2024-01-01 00:00:00"), (4, "b", None, 5, "1970-01-01 00:00:05")]
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected
    assert [r["line_id"] for r in sw.read_quarantine(spark, out).collect()] == [3]


def raw_row(write_id, minute, text, date="2024-01-01 00:00:00"):
    return ("t", 1704067200 + write_id, text, date, T0 + dt.timedelta(minutes=minute), write_id)


def test_stream_dashboard_running_totals(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    land(spark, landing, [(0, 1, 2, 3, 0, 0, 0, "GME"), (1, None, 1, 1, 0, 0, 0, "")], POLL_METRICS, "b0")
    first = sd.run_stream_dashboard(spark, stream(spark, landing, POLL_METRICS), out).first()
    assert tuple(first) == (4, 3, 1, 8)
    land(spark, landing, [(2, 5, 0, 0, 0, 0, 0, "x")], POLL_METRICS, "b1")
    second = sd.run_stream_dashboard(spark, stream(spark, landing, POLL_METRICS), out).first()
    assert tuple(second) == (4, 3, 6, 13)


def test_stream_top_words_merges_changed_counts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    stop = spark.createDataFrame([("the",)], "word string")
    land(spark, landing, [raw_row(1, 1, "moon moon the rocket")], RAW_POSTS, "b0")
    land(spark, landing, [raw_row(2, 2, "rocket rocket rocket apes")], RAW_POSTS, "b1")
    top = sd.run_stream_top_words(spark, stream(spark, landing, RAW_POSTS), stop, out, k=2)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, "rocket", 4), (2, "moon", 2)]


def test_refreshes_equal_a_rebuild_without_reading_old_rows(spark, scratch):
    """After arrivals of random size, every report is that of the whole table; earlier rows are gone by then."""
    from postpulse.plans.dashboard import run_dashboard_refresh
    from postpulse.sources import tables

    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    tables_dir = data_dir("sf0.01")
    stop, metrics = tables.stop_words(spark, tables_dir), tables.poll_metrics(spark, tables_dir)
    rows = sorted(metrics.collect(), key=lambda r: hash(r.row_id * 7919 % 1009))
    cuts = [0, *sorted(random.Random(3).sample(range(1, len(rows)), 6)), len(rows)]
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        land(spark, landing, rows[start:end], POLL_METRICS, f"b{i}")
        sd.run_dashboard_on_arrival(spark, stream(spark, landing, POLL_METRICS), stop, out)
        os.rename(f"{landing}/b{i}.parquet", f"{scratch}/read-{i}")
    run_dashboard_refresh(spark, metrics, stop, f"{scratch}/whole")
    for report in ("headline", "top_words", "ticker_counts", "sentiment_counts", "wordcloud"):
        newest = spark.read.parquet(f"{out}/reports/batch_id={len(cuts) - 2:010d}/{report}")
        whole = spark.read.parquet(f"{scratch}/whole/{report}")
        assert sorted(map(tuple, newest.collect())) == sorted(map(tuple, whole.collect())), report
        assert newest.count()


def test_running_counts_lie_in_few_folders(spark, scratch):
    keys, schema = ["kind", "a"], "kind string, a string, n bigint"
    for arrival in range(11):
        counts = spark.createDataFrame([("x", "every", 1), ("x", f"only {arrival}", arrival), ("y", None, 2)], schema)
        for _ in range(2):  # a replayed arrival adds nothing
            running.add(f"{scratch}/c", arrival, counts, keys, schema)
        found = {(r.kind, r.a): r.n for r in running.read(spark, f"{scratch}/c", arrival, keys, schema).collect()}
        assert found == {("x", "every"): arrival + 1, ("y", None): 2 * arrival + 2} | {("x", f"only {i}"): i for i in range(arrival + 1)}
    assert running.covering(11) == [(10, 10), (8, 9), (0, 7)]


def test_continuous_trigger_matches_drain(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    rows = [
        (1, 0, T0, '{"title":"a","created_utc":1704067200.75,"text":"x"}'),
        (2, 0, T0, "{bad"),
        (3, 1, T0, '{"title":"b","created_utc":5}'),
    ]
    land(spark, landing, rows, WIRE_LINES, "b0")
    drained = sw.run_stream_wire_ingest(spark, stream(spark, landing, WIRE_LINES), f"{scratch}/drained")
    running = sw.run_stream_wire_ingest(
        spark, stream(spark, landing, WIRE_LINES), f"{scratch}/running", processing_time="1 second", run_seconds=15
    )
    assert sorted(map(tuple, running.collect())) == sorted(map(tuple, drained.collect()))
