"""Approximate reports stay within their promised error of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import rows_of_duckdb, rows_of_spark

from postpulse.plans import approx, polling, reach
from postpulse.session import new_workspace
from postpulse.sources import keyed, tables


def test_batch_estimates_within_five_percent(spark, tables_dir):
    exact = {r["poll_id"]: r for r in polling.batch_metrics(spark, tables_dir).collect()}
    estimates = polling.approx_batch_metrics(spark, tables_dir).collect()
    assert len(estimates) == len(exact)
    for r in estimates:
        e = exact[r["poll_id"]]
        assert r["posts"] == e["posts"]
        for col in ("mentioned_users", "referenced_posts", "urls_shared"):
            if e[col] == 0:
                assert r[col] == 0
            else:
                assert abs(r[col] - e[col]) <= 0.05 * e[col]


def test_heavy_hitters_stand_out_from_more_words_than_are_tracked(spark):
    """Made-up words: ten frequent ones among 200,000 that occur once, with room for 4,096."""
    often = F.explode(F.sequence(F.lit(1), F.lit(10))).alias("n")
    frequent = spark.range(0, 5_000, 1, 8).select(often, "id").where("id < 500 * n").select(F.concat(F.lit("often"), "n").alias("word"))
    rare = spark.range(0, 200_000, 1, 8).select(F.concat(F.lit("once"), "id").alias("word"))
    found = {r.word: r.frequency for r in approx.heavy_hitters(frequent.union(rare), 5, tracked=4096).collect()}
    assert set(found) == {f"often{n}" for n in range(6, 11)}
    assert all(abs(found[f"often{n}"] - 500 * n) < 5 / 4096 * 230_000 for n in range(6, 11))
    assert approx.heavy_hitters(rare.limit(0), 5).count() == 0


def test_weekly_reach_from_summaries(spark, tables_dir, duck):
    """Sketches of few values are exact; summaries added day by day, or twice, give the same report."""
    exact = rows_of_duckdb(duck, reach.WEEKLY_REACH_SQL)
    assert rows_of_spark(reach.audience_reach(spark, tables_dir)) == exact and exact[-1][4]
    table = f"{new_workspace(spark, 'reach')}/daily"
    raw = tables.raw_posts(spark, tables_dir)
    early = F.col("landed_at") < "2026-02-06 12:00:00"
    for part in (raw.where(early), raw.where(~early), raw.where(early)):
        reach.add_landings(part, table)
    assert rows_of_spark(reach.weekly_reach(keyed.read(spark, table, reach.SUMMARY_SCHEMA))) == exact
    assert reach.weekly_reach(keyed.read(spark, f"{table}-none", reach.SUMMARY_SCHEMA)).count() == 0
