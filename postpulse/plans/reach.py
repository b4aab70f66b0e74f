"""Weekly reach from stored daily summaries.

How many different users, communities and links the posts of a week mention, and
how many of the users come back, cannot be added up from daily counts.  So each
landing day keeps a sketch of the values it saw: of bounded size, whatever the
day's traffic, and such that the sketches of several days can be united and
intersected.  Every span of days is answered from these summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import tagged_entities
from postpulse.functions.timefmt import utc_date
from postpulse.plans import sqlparts as q
from postpulse.session import new_workspace
from postpulse.sources import keyed, tables

SUMMARY_SCHEMA = "day date, kind string, seen binary"
# Sketches keep up to 2**16 values, half a MB: a standard error of 0.4 %, and none for fewer values.
LG_SIZE = 16
WEEK = 7


def daily_summaries(raw: DataFrame) -> DataFrame:
    """One sketch per landing day and kind of entity; days without entities keep one of kind null."""
    seen = raw.select(utc_date(F.unix_seconds("landed_at")).alias("day"), F.explode_outer(tagged_entities("text")).alias("e"))
    return seen.groupBy("day", F.col("e.kind").alias("kind")).agg(F.theta_sketch_agg("e.value", LG_SIZE).alias("seen"))


def merge_summaries(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """Stored and new summaries united; posts that are in both change nothing."""
    both = current.unionByName(arrived)
    return both.groupBy("day", "kind").agg(F.theta_union_agg("seen", LG_SIZE).alias("seen"))


def add_landings(raw: DataFrame, table: str) -> None:
    """Add newly landed posts to the summaries stored at ``table``; only their days are rewritten."""
    keyed.merge(table, daily_summaries(raw), "day", merge_summaries, SUMMARY_SCHEMA)


def weekly_reach(summaries: DataFrame) -> DataFrame:
    """Per day, the distinct entities of the week that ends with it and the users kept from the week before.

    Every day from the first summary to the last has a row.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"), "last")
    # A day's sketch counts in the week of that day and the six after it, then in the week before.
    later = F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("later")
    spread = summaries.where("kind is not null").select("kind", "seen", "day", later)
    spread = spread.where((F.col("kind") == "user") | (F.col("later") < WEEK))
    weeks = spread.groupBy(F.date_add("day", F.col("later")).alias("day")).agg(*[
        F.theta_union_agg(F.when((F.col("kind") == kind) & F.col("later").between(first, first + WEEK - 1), F.col("seen")), LG_SIZE).alias(name)
        for name, kind, first in (("users", "user", 0), ("communities", "community", 0), ("urls", "url", 0), ("earlier", "user", WEEK))
    ])
    counts = [F.coalesce(F.theta_sketch_estimate(c), F.lit(0)).cast("long").alias(c) for c in ("users", "communities", "urls")]
    returning = F.theta_sketch_estimate(F.theta_intersection("users", "earlier"))
    return days.join(weeks, "day", "left").select(
        "day", *counts, F.coalesce(returning, F.lit(0)).cast("long").alias("returning_users")
    )


def audience_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize all landed posts by day, then report the reach of every week."""
    table = f"{new_workspace(spark, 'reach')}/daily"
    add_landings(tables.raw_posts(spark, tables_dir), table)
    return weekly_reach(keyed.read(spark, table, SUMMARY_SCHEMA))


# Reference SQL (DuckDB): the exact counts.
WEEKLY_REACH_SQL = f"""
WITH e AS (SELECT DISTINCT landed_at::DATE AS day, 'user' AS kind, unnest({q.users('text')}) AS v FROM raw_posts
           UNION SELECT landed_at::DATE, 'community', unnest({q.communities('text')}) FROM raw_posts
           UNION SELECT landed_at::DATE, 'url', unnest({q.urls('text')}) FROM raw_posts),
d AS (SELECT unnest(generate_series(min(landed_at::DATE), max(landed_at::DATE), INTERVAL 1 DAY))::DATE AS day FROM raw_posts),
s AS (SELECT d.day, kind, v, bool_or(e.day > d.day - 7) AS now, bool_or(e.day <= d.day - 7) AS earlier
      FROM d JOIN e ON e.day BETWEEN d.day - 13 AND d.day GROUP BY d.day, kind, v)
SELECT day, count(*) FILTER (kind = 'user' AND now)::BIGINT AS users,
       count(*) FILTER (kind = 'community' AND now)::BIGINT AS communities,
       count(*) FILTER (kind = 'url' AND now)::BIGINT AS urls,
       count(*) FILTER (kind = 'user' AND now AND earlier)::BIGINT AS returning_users
FROM d LEFT JOIN s USING (day) GROUP BY day
"""
