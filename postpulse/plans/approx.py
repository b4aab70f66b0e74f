"""Approximate reports for very large raw stores.

Distinct counts use mergeable HyperLogLog sketches: each task builds a few
KB of sketch per group instead of shuffling every distinct value.  The most
frequent words come from mergeable sketches too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.words import remove_stop_words
from postpulse.sources import tables

GLOBAL_LG_K = 16
TRACKED_WORDS = 50_000
MERGE_GROUPS = 64


def approx_global_distinct_entities(spark: SparkSession, tables_dir: str, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """Per entity kind, a HyperLogLog estimate of distinct values over the whole store."""
    raw = tables.raw_posts(spark, tables_dir)
    entities = raw.select(F.explode(T.tagged_entities("text")).alias("e"))
    sketches = entities.groupBy(F.col("e.kind").alias("kind")).agg(F.hll_sketch_agg("e.value", lg_k).alias("sk"))
    kinds = spark.createDataFrame([("user",), ("community",), ("url",)], "kind string")
    return kinds.join(sketches, "kind", "left").select(
        "kind", F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("double").alias("estimate")
    )


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop-word terms over the raw store."""
    words = tables.raw_posts(spark, tables_dir).select(F.explode(T.word_tokens("text")).alias("word"))
    return heavy_hitters(remove_stop_words(words, tables.stop_words(spark, tables_dir)), k)


def heavy_hitters(words: DataFrame, k: int, tracked: int = TRACKED_WORDS) -> DataFrame:
    """The ``k`` most frequent values of ``word`` with their estimated ``frequency``.

    Each task keeps a sketch of at most ``tracked`` words, so what is shuffled does
    not grow with the vocabulary.  Sketches are merged in groups and then into one.
    A count is off by at most about 5 / ``tracked`` of all words, and exact as long
    as fewer different words occur.  No words give no rows.
    """
    group = F.spark_partition_id() % MERGE_GROUPS
    parts = words.groupBy(group.alias("part")).agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"))
    # Grouping by a constant gives no row, instead of an error, where there is no sketch.
    merged = parts.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    top = merged.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})")))
    return top.select(F.col("item").alias("word"), F.col("count").cast("double").alias("frequency"))
