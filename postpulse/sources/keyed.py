"""Keyed tables: one row per key, kept in hash buckets that merges rewrite one by one.

``root/data`` holds bucket folders, which never change once written.
``root/manifest`` holds numbered lists that say which folder each bucket is in at
present.  A merge reads and writes only the buckets that its keys fall in and then
publishes the next list, so readers see all of a merge or nothing of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources import stores

BUCKETS = 64
MANIFEST_SCHEMA = "bucket int, folder string, buckets int"


def _manifest(spark: SparkSession, root: str) -> tuple[int, dict[int, str], int | None]:
    """Number of the newest list, the folder of each bucket with rows, and how many buckets there are."""
    numbers = [int(n) for n in stores.list_children(spark, f"{root}/manifest") if n.isdigit()]
    if not numbers:
        return -1, {}, None
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest/{max(numbers):010d}").collect()
    return max(numbers), {r.bucket: r.folder for r in rows if r.folder}, rows[0].buckets


def _read_buckets(spark: SparkSession, folders: dict[int, str], schema: str) -> DataFrame:
    if not folders:
        return stores.empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/bucket={bucket}" for bucket, folder in folders.items()])


def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table as of its newest merge; no rows before the first."""
    return _read_buckets(spark, _manifest(spark, root)[1], schema)


def merge(
    root: str, batch: DataFrame, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame], schema: str, buckets: int = BUCKETS
) -> list[int]:
    """Merge ``batch`` into the table and return the buckets that were rewritten.

    ``combine(current, batch)`` gives the new rows of the keys in both; ``current``
    has the rows of the touched buckets only.  ``buckets`` counts when the table
    is created: choose it so that a bucket is a few files.  The merge fails when
    another one was published since it started, since it has not seen its rows.
    """
    spark = batch.sparkSession
    number, folders, existing = _manifest(spark, root)
    buckets = existing or buckets

    def bucket() -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    touched = sorted(r.bucket for r in batch.select(bucket()).distinct().collect())
    if not touched:
        return []
    current = _read_buckets(spark, {b: folders[b] for b in touched if b in folders}, schema)
    target = f"{root}/data/{number + 1:010d}-{uuid.uuid4().hex[:8]}"
    # Large buckets are split over several tasks and files.
    combine(current, batch).select("*", bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(target)
    written = {int(n.removeprefix("bucket=")) for n in stores.list_children(spark, target) if n.startswith("bucket=")}
    folders = {b: f for b, f in folders.items() if b not in touched} | {b: target for b in written}
    rows = spark.createDataFrame([(b, f, buckets) for b, f in folders.items()] or [(None, None, buckets)], MANIFEST_SCHEMA)
    path = f"{root}/manifest/{number + 1:010d}"
    if not stores.publish(spark, path, lambda tmp: rows.coalesce(1).write.parquet(tmp)):
        raise OSError(f"{path} was written by another job; merge again")
    return touched
