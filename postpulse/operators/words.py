"""Counting values and words: occurrence counts, stop words and top-k.

All counts are ``explode`` + ``groupBy``, so map-side partial aggregation
shrinks frequent values (a hot ticker, 'the') before they are shuffled, and
top-k is ``orderBy().limit()``, which Spark plans as a per-partition top-k
followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import word_tokens


def value_occurrences(df: DataFrame, values: Column, name: str, occurrences: str, rows: str) -> DataFrame:
    """Per distinct value of an array column: occurrences and rows holding it.

    Each row emits all its values and then its distinct ones, so that both
    counts are plain sums and a row with very many values costs no more per value.
    """
    def counted(array: Column, occurrence: int, row: int) -> Column:
        return F.transform(array, lambda v: F.struct(v.alias("v"), F.lit(occurrence).alias("n"), F.lit(row).alias("r")))

    # The array is a column of its own, so it is extracted once.
    arrays = df.select(values.alias("_values"))
    both = F.concat(counted(F.col("_values"), 1, 0), counted(F.array_distinct("_values"), 0, 1))
    emitted = arrays.select(F.explode(both).alias("_e"))
    return emitted.groupBy(F.col("_e.v").alias(name)).agg(
        F.sum("_e.n").alias(occurrences), F.sum("_e.r").alias(rows)
    )


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Drop tokens equal to a stop word (a left anti join on the small stop-word table)."""
    return tokens.join(stop_words.select(F.col("word").alias(col)), col, "left_anti")


def term_frequencies(df: DataFrame, text_col: str, stop_words: DataFrame, weight: Column | None = None) -> DataFrame:
    """``word`` and ``frequency`` over all rows: lower-case tokens minus stop words.

    With ``weight``, each token occurrence counts that many times.
    """
    w = weight if weight is not None else F.lit(1)
    # The weight is computed once per row, before the row becomes one row per token.
    per_row = df.select(word_tokens(text_col).alias("_tokens"), w.cast("long").alias("_w"))
    exploded = per_row.select(F.explode("_tokens").alias("word"), "_w")
    kept = remove_stop_words(exploded, stop_words)
    return kept.groupBy("word").agg(F.sum("_w").cast("long").alias("frequency"))


def top_k(counts: DataFrame, k: int = 10, value_col: str = "word", count_col: str = "frequency") -> DataFrame:
    """The ``k`` largest counts, ties by value in code-point order, with ``rank`` from 1."""
    top = counts.orderBy(F.col(count_col).desc(), F.col(value_col).asc()).limit(k)
    order = Window.orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return top.select(F.row_number().over(order).alias("rank"), value_col, count_col)
