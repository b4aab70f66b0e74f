"""Jobs without reference SQL: exact round trips of the wire lines and the end-to-end run."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from postpulse.plans import app, dashboard, feed
from postpulse.sources import tables
from postpulse.sources.schemas import TABLE_SCHEMAS


def test_relay_lines_decode_to_the_relayed_posts(spark, tables_dir):
    relayed = feed.feed_relay(spark, tables_dir).collect()
    first = feed.first_landings(feed.in_community(tables.feed_posts(spark, tables_dir), "wallstreetbets"))
    expected = {r["post_id"]: (r["title"], r["created_utc"], r["selftext"]) for r in first.collect()}
    assert len(relayed) == len(expected) > 0
    for r in relayed:
        decoded = json.loads(r["line"])
        assert (decoded.get("title"), decoded.get("created_utc"), decoded.get("text")) == expected[r["post_id"]]
        assert (r["title"], r["created_utc"], r["text"]) == expected[r["post_id"]]


def test_post_to_json_lines_round_trip(spark, tables_dir):
    feed_rows = tables.feed_posts(spark, tables_dir).collect()
    rows = {r["fetch_seq"]: r for r in feed_rows}
    lines = feed.post_to_json(spark, tables_dir).collect()
    assert len(lines) == len(feed_rows)
    for r in lines:
        assert "\n" not in r["line"]
        decoded = json.loads(r["line"])
        src = rows[r["fetch_seq"]]
        assert (decoded.get("title"), decoded.get("created_utc"), decoded.get("text")) == (
            src["title"], src["created_utc"], src["selftext"]
        )


def test_app_takes_up_what_arrived_since_its_last_run(spark, scratch):
    """Received lines reach the headline, and a second run in the same folder goes on from the first."""
    t0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    folder, out = f"{scratch}/tables", f"{scratch}/out"

    def add(name, *rows):
        spark.createDataFrame(list(rows), TABLE_SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def line(n, text):
        return (n, 0, t0 + dt.timedelta(minutes=n), json.dumps({"title": "t", "created_utc": 1.7e9 + n, "text": text}))

    # Made-up posts, lines and polls.
    add("feed_posts", ("p", "wallstreetbets", "t", 1.0, "body", t0, 1))
    add("raw_posts", ("t", 1, "/u/ann AMC", "2022-01-01 00:00:00", t0, 1))
    add("stop_words", ("the",))
    add("wire_lines", line(1, "/u/bob /u/eve GME GME"), (2, 0, t0, "{bad"))
    add("poll_times", (1, t0 + dt.timedelta(minutes=5)))
    assert tuple(app.run_app(spark, folder, out).first()) == (0, 0, 3, 3, "GME")
    assert tuple(app.run_app(spark, folder, out).first()) == (0, 0, 3, 3, "GME")
    add("wire_lines", line(7, "/r/stocks /u/ann TSLA TSLA TSLA"))
    add("poll_times", (2, t0 + dt.timedelta(minutes=10)))
    assert tuple(app.run_app(spark, folder, out).first()) == (0, 1, 4, 5, "TSLA")


def test_interrupted_refresh_can_run_again(spark, scratch, monkeypatch):
    """A refresh that stops after its first reports leaves nothing half done."""
    metrics = spark.createDataFrame([(0, 1, 2, 3, 0, 0, 0, "GME moon")], TABLE_SCHEMAS["poll_metrics"])
    stop = spark.createDataFrame([("the",)], "word string")
    with monkeypatch.context() as patch:
        patch.setattr(dashboard, "pair_weights", None)
        with pytest.raises(TypeError):
            dashboard.run_dashboard_refresh(spark, metrics, stop, f"{scratch}/reports")
    assert tuple(dashboard.run_dashboard_refresh(spark, metrics, stop, f"{scratch}/reports").first()) == (3, 2, 1, 6, "GME")


def test_stream_relay_equals_batch_relay(spark, tables_dir):
    from postpulse.streaming import feed as stream_feed

    streamed = sorted(map(tuple, stream_feed.stream_feed_relay(spark, tables_dir).select("post_id", "fetch_seq", "title", "created_utc", "text").collect()), key=repr)
    batch = sorted(map(tuple, feed.feed_relay(spark, tables_dir).select("post_id", "fetch_seq", "title", "created_utc", "text").collect()), key=repr)
    assert streamed == batch and streamed
