"""Strict decoding of wire lines and the JSON encoding of posts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from postpulse.functions.jsonlines import decode_post_lines, post_line

# Wire lines made up for the test, including deliberately malformed ones.
CASES = [
    ('{"title":"a","created_utc":1704067200.75,"text":"x\\ny"}', "ok", ("a", 1704067200.75, "x\ny")),
    ('{"title":"a","created_utc":5,"text":"x","z":1}', "ok", ("a", 5.0, "x")),
    ('{"title":"a"}', "ok", ("a", None, None)),
    ('{"title":null,"text":null,"created_utc":null}', "ok", (None, None, None)),
    ('{"text":"caf\\u00e9 \\ud83d\\ude00","title":"t"}', "ok", ("t", None, "café 😀")),
    ("", "blank", (None, None, None)),
    (" \t ", "blank", (None, None, None)),
    ("{bad", "rejected", (None, None, None)),
    ("null", "rejected", (None, None, None)),
    ('[{"title":"a"}]', "rejected", (None, None, None)),
    ('"just a string"', "rejected", (None, None, None)),
    ('{"title":"a","created_utc":"5"}', "rejected", (None, None, None)),
    ('{"title":"a"}}', "rejected", (None, None, None)),
    ('{"title":"a"}] {}', "rejected", (None, None, None)),
    ('{"title":"a"} x', "rejected", (None, None, None)),
    ('{"title":1}', "rejected", (None, None, None)),
    ('{"title":"a","text":{"x":1}}', "rejected", (None, None, None)),
    ('{"title":"a",}', "rejected", (None, None, None)),
    ('{"title":"a"},{"title":"b"}', "rejected", (None, None, None)),
    ('{"x":1,"x":2,"title":"a","text":"t"}', "ok", ("a", None, "t")),
    ('{"title":"a","text":"t","title":"b"}', "ok", ("b", None, "t")),
    ('{"title":"a","title":5}', "rejected", (None, None, None)),
    ('{"title":"a"},"k":{"title":"b"}', "rejected", (None, None, None)),
    ('{"title":"a"}],"x":[1', "rejected", (None, None, None)),
    ("{'title':'a'}", "rejected", (None, None, None)),
    ('{"created_utc":NaN}', "rejected", (None, None, None)),
    ('  {"title":" a ","x":{"y":[1,{}]}}  ', "ok", (" a ", None, None)),
]


def test_decode_statuses_and_values(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(CASES)], "i long, value string")
    got = {r["i"]: r for r in decode_post_lines(df, "value").collect()}
    for i, (line, status, values) in enumerate(CASES):
        row = got[i]
        assert row["status"] == status, line
        assert (row["title"], row["created_utc"], row["text"]) == values, line
        assert (row["reason"] is None) == (status != "rejected"), line


def test_encoded_lines_round_trip(spark):
    # Made-up post values with characters that need escaping.
    rows = [
        ("quote \" and backslash \\", 1704067200.25, "line\nbreak\ttab 😀 café"),
        (None, None, None),
        ("", 0.0, ""),
    ]
    df = spark.createDataFrame(rows, "title string, created_utc double, text string")
    lines = df.select(post_line("title", "created_utc", "text").alias("line"))
    for (title, created, text), (line,) in zip(rows, lines.collect()):
        assert "\n" not in line
        decoded = json.loads(line)
        assert decoded.get("title") == title
        assert decoded.get("created_utc") == created
        assert decoded.get("text") == text
    back = decode_post_lines(lines, "line").select("status", "title", "created_utc", "text").collect()
    assert [tuple(r) for r in back] == [("ok", *r) for r in rows]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_normalization_ignores_session_zone(spark, tz):
    from postpulse.functions.timefmt import parse_utc_date_string, utc_date_string, whole_seconds

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(1704067200.75,), (-1.5,), (None,)], "c double")
        secs = whole_seconds("c")
        rows = df.select(secs.alias("s"), utc_date_string(secs).alias("d")).collect()
        assert [tuple(r) for r in rows] == [(1704067200, "2024-01-01 00:00:00"), (-1, "1969-12-31 23:59:59"), (None, None)]
        back = spark.range(1).select(parse_utc_date_string(F.lit("2024-01-01 00:00:00")).alias("s")).first()["s"]
        assert back == 1704067200
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
