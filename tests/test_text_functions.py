"""Entity, keyword, ticker, token and sentiment functions on hand-made texts."""

from __future__ import annotations

import hashlib

import pytest

from postpulse.functions import text as T


# All texts below are made up for the test.


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "text string").select(column.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, users",
    [
        ("/u/Ann /u/ann u/bob /u/a-b /u/José", ["Ann", "ann", "a", "José"]),
        ("https://example.com/r/stocks/u/zed", ["zed"]),
        ("", []),
        (None, []),
    ],
)
def test_user_mentions(spark, text, users):
    assert one(spark, text, T.user_mentions("text")) == users


def test_community_inside_url(spark):
    assert one(spark, "https://example.com/r/stocks/u/zed", T.community_mentions("text")) == ["stocks"]


@pytest.mark.parametrize(
    "text, urls",
    [
        ("[x](https://a.com/b), http://a.com/p#frag http://a.com/~me HTTP://A.COM",
         ["https://a.com/b),", "http://a.com/p", "http://a.com/"]),
        ("[https://a.com](https://a.com)", ["https://a.com](https://a.com)"]),
        ("https://example.com/r/stocks/u/zed", ["https://example.com/r/stocks/u/zed"]),
    ],
)
def test_shared_urls(spark, text, urls):
    assert one(spark, text, T.shared_urls("text")) == urls


def test_very_long_url_is_one_match(spark):
    text = "http://" + "a1" * 20000
    assert one(spark, text, T.shared_urls("text")) == [text]


def test_keywords_whole_word_any_case(spark):
    text = "NVDA nvda $NVDA NVDAX Elon's melon éElon AAPL_"
    counts = T.keyword_counts("text")
    assert one(spark, text, counts["nvidia_count"]) == 3
    assert one(spark, text, counts["elon_count"]) == 1
    assert one(spark, text, counts["aapl_count"]) == 0
    assert one(spark, None, counts["nvidia_count"]) == 0


@pytest.mark.parametrize(
    "text, tickers",
    [
        ("$GME gme GME, FBI FB AAPL aapl", ["GME", "GME", "FB", "AAPL"]),
        ("❤️GME", ["GME"]),
        ("AMC,TSLA GMEs éGME AAPL_", ["AMC", "TSLA"]),
    ],
)
def test_ticker_mentions(spark, text, tickers):
    assert one(spark, text, T.ticker_mentions("text")) == tickers


def test_fanout_weight_is_at_least_one(spark):
    assert one(spark, "no tickers here", T.fanout_weight("text")) == 1
    assert one(spark, "GME GME AMC", T.fanout_weight("text")) == 3


def test_word_tokens(spark):
    assert one(spark, "It's a MOON-shot, José 😀 x2 _a", T.word_tokens("text")) == ["it", "moon", "shot", "josé", "x2", "_a"]


@pytest.mark.parametrize("text", ["", None, "GME to the moon", "José 😀", "x" * 5000])
def test_sentiment_matches_md5_rule(spark, text):
    digest = hashlib.md5((text or "").encode("utf-8")).hexdigest()
    expected = ["positive", "negative", "neutral"][int(digest[:8], 16) % 3]
    assert one(spark, text, T.sentiment_label("text")) == expected


def test_empty_text_is_negative(spark):
    assert one(spark, None, T.sentiment_label("text")) == "negative"


def test_tagged_entities_cover_all_kinds(spark):
    got = one(spark, "/u/a /r/b https://c.io", T.tagged_entities("text"))
    assert [(e["kind"], e["value"]) for e in got] == [("user", "a"), ("community", "b"), ("url", "https://c.io")]


def test_no_python_in_text_plans(spark):
    df = spark.createDataFrame([("GME /u/a",)], "text string").select(
        T.user_mentions("text"), T.ticker_mentions("text"), T.sentiment_label("text"), *T.keyword_counts("text").values()
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_any_epoch_number_formats_without_error(spark):
    """Milliseconds stored as seconds, values before the epoch and the largest numbers."""
    from postpulse.functions.timefmt import utc_date_string

    want = {0: "1970-01-01 00:00:00", -1: "1969-12-31 23:59:59", 1704067200: "2024-01-01 00:00:00", None: None}
    want |= {253402300799: "9999-12-31 23:59:59", 253402300800: None, 1704067200000: None, 2**63 - 1: None, -(2**63): None}
    rows = spark.createDataFrame([(s,) for s in want], "s bigint").select("s", utc_date_string("s").alias("d"))
    assert {r.s: r.d for r in rows.collect()} == want


def test_value_counts_with_many_repeats_in_one_row(spark):
    from pyspark.sql import functions as F

    from postpulse.operators.words import value_occurrences

    made = spark.createDataFrame([([f"n{i % 1000}" for i in range(4000)],), (["n1", "n1", "x"],), ([],)], "v array<string>")
    found = {r.name: (r.times, r.held) for r in value_occurrences(made, F.col("v"), "name", "times", "held").collect()}
    assert found["n1"] == (6, 2) and found["n2"] == (4, 1) and found["x"] == (1, 1) and len(found) == 1001
