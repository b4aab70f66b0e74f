"""Keeping one row per key: first landings, latest landings, and copies.

All of these are ``groupBy`` aggregations with ``min_by``/``max_by`` rather
than ``row_number`` windows: an aggregation combines rows on the map side,
so a key that lands millions of times (or a group of exact copies holding a
third of the table) shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def first_per_key(df: DataFrame, key: str, order_col: str, cols: Sequence[str], count_as: str | None = None) -> DataFrame:
    """For each ``key``, the ``cols`` of its row with the smallest ``order_col``."""
    aggs = [F.min_by(_row(cols), F.col(order_col)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    rest = [count_as] if count_as else []
    return out.select(*[F.col(f"_first.{c}").alias(c) for c in cols], *rest)


def latest_per_key(df: DataFrame, key: str, order_col: str, cols: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """For each ``key``, the ``cols`` of its row with the largest ``order_col``."""
    out = df.groupBy(key).agg(F.max_by(_row(cols), F.col(order_col)).alias("_last"), *extra_aggs)
    extra = [c for c in out.columns if c not in (key, "_last")]
    return out.select(*[F.col(f"_last.{c}").alias(c) for c in cols], *extra)


def collapse_copies(df: DataFrame, match_cols: Sequence[str], order_cols: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per group of copies (equal ``match_cols``, null matching null).

    Keeps the values of the copy first in ``order_cols`` order and adds
    ``copies``, the rows in the group.  Grouping treats nulls as equal, and
    string keys compare exactly.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        df.groupBy(*match_cols)
        .agg(F.min_by(_row(cols), order).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(*[F.col(f"_first.{c}").alias(c) for c in cols], "copies")
    )
