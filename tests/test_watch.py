"""Watched terms: the lookup against one pattern per term, and alerts over deliveries and restarts."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from support import data_dir, diff, duck_rows_utc, duckdb_with_tables, spark_rows_utc

from postpulse.operators.watch import term_posts
from postpulse.sources.schemas import RAW_POSTS, WATCH_TERMS
from postpulse.streaming import alerts

# Made-up posts and terms: phrases, symbols, near misses and other scripts.
TERMS = [
    (1, "GME", "ticker"), (2, "gme", "keyword"), (3, "Elon Musk", "keyword"), (4, "$GME", "ticker"), (5, "C++", "keyword"),
    (6, "🚀", "keyword"), (7, "to the  moon", "ticker"), (8, "", "keyword"), (9, "GME", "other"), (10, "été", "keyword"), (11, "a.b", "ticker"),
    (12, None, "ticker"),
]
TEXTS = [
    "GME", "GME GME gme", "xGME GMEs $GME", "a$GME", "$$GME!", "elon musk's", "Elon  Musk", "melon musk", "C++", "c++ and c+++", "xC++ C++x",
    "🚀", "x🚀", "🚀🚀x", "to the  moon", "To the  moon", "ÉTÉ", "a.b a.bc", "a.b.c", "", None, "GME\nC++", "moon 🚀 GME",
]


def expected(texts, terms) -> Counter:
    found = Counter()
    for text in texts:
        for term_id, term, kind in terms:
            if term and kind in ("ticker", "keyword"):
                flags = re.IGNORECASE if kind == "keyword" else 0
                found[term_id] += bool(re.search(rf"(?<!\w){re.escape(term)}(?!\w)", text or "", flags))
    return +found


def looked_up(spark, texts, terms) -> Counter:
    posts = spark.createDataFrame([(t, 0) for t in texts], "text string, n int")
    rows = term_posts(posts, spark.createDataFrame(terms, "term_id bigint, term string, kind string"), "n").collect()
    return Counter(r.term_id for r in rows)


def test_lookup_equals_one_pattern_per_term(spark):
    assert looked_up(spark, TEXTS, TERMS) == expected(TEXTS, TERMS)
    assert looked_up(spark, TEXTS, []) == looked_up(spark, [], TERMS) == Counter()


def test_ten_thousand_terms(spark):
    chosen = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    terms = [(i, " ".join(chosen.choices(words, k=1 + i % 3)), ("ticker", "keyword")[i % 2]) for i in range(10_000)]
    texts = [" ".join(chosen.choices(words, k=5)) + " " + chosen.choice(terms)[1].upper() for _ in range(30)]
    assert looked_up(spark, texts, terms) == expected(texts, terms)


def test_alerts_equal_reference_sql(spark):
    found = spark_rows_utc(alerts.watchlist_alerts(spark, data_dir("sf0.1")))
    want = duck_rows_utc(duckdb_with_tables(data_dir("sf0.1")), alerts.WATCHLIST_ALERTS_SQL)
    assert found == want and found, diff(found, want)


def test_an_hour_in_several_deliveries_raises_one_alert(spark, scratch):
    start = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    terms = spark.createDataFrame([(1, "GME", "ticker", None)], WATCH_TERMS)

    def deliver(hour, count):
        rows = [("t", 0, "GME", None, start + dt.timedelta(hours=hour, minutes=i), i) for i in range(count)]
        spark.createDataFrame(rows, RAW_POSTS).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        stream = spark.readStream.schema(RAW_POSTS).parquet(f"{scratch}/raw")
        found = alerts.run_watchlist_alerts(spark, stream, terms, f"{scratch}/out").collect()
        return [(r.landed_hour.timestamp() - start.timestamp(), r.posts, r.usual) for r in found]

    assert deliver(0, 6) == deliver(30, 3) == deliver(30, 4) == []
    assert deliver(31, 1) == deliver(32, 9) == [(30 * 3600, 7, 0.0)]
