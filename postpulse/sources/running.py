"""Running counts: keyed sums that grow by one folder per arrival.

Each arrival adds its own counts and never touches what is stored.  Arrivals are
numbered from 0.  The folder that arrival ``i`` writes covers the last ``b`` of
the ``i + 1`` arrivals so far, where ``b`` is the lowest set bit of ``i + 1``: most
folders hold one arrival, every second one two, every fourth one four, and so on.

So the counts up to any arrival lie in at most as many folders as its number has
binary digits, a count is rewritten that many times at most, and both follow from
the number alone.  Folders are published whole; a replayed arrival finds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources import stores


def covering(arrivals: int) -> list[tuple[int, int]]:
    """The folders, as ``(first, last)`` arrival, that together cover the first ``arrivals``."""
    found = []
    while arrivals:
        first = arrivals - (arrivals & -arrivals)
        found.append((first, arrivals - 1))
        arrivals = first
    return found


def _folder(root: str, span: tuple[int, int]) -> str:
    return f"{root}/arrivals-{span[0]:010d}-{span[1]:010d}"


def _read(spark: SparkSession, root: str, spans: list[tuple[int, int]], schema: str) -> DataFrame:
    found = stores.empty_frame(spark, schema)
    for span in spans:
        found = found.unionByName(spark.read.schema(schema).parquet(_folder(root, span)))
    return found


def _summed(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])


def add(root: str, arrival: int, counts: DataFrame, keys: list[str], schema: str) -> None:
    """Store the counts of one arrival, merged with those of the arrivals its folder covers too.

    ``counts`` has one row per ``keys``; all other columns of ``schema`` are summed.
    All earlier arrivals must be stored.
    """
    spark = counts.sparkSession
    span = covering(arrival + 1)[0]
    merged = [s for s in covering(arrival) if s[0] >= span[0]]
    if merged:
        counts = _summed(counts.unionByName(_read(spark, root, merged, schema)), keys)
    # One folder per kind, the first key, so that a report reads only its own counts.
    stores.publish(spark, _folder(root, span), lambda tmp: counts.write.partitionBy(keys[0]).parquet(tmp))


def read(spark: SparkSession, root: str, arrival: int, keys: list[str], schema: str) -> DataFrame:
    """The counts after the given arrival, one row per key."""
    return _summed(_read(spark, root, covering(arrival + 1), schema), keys)
