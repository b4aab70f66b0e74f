"""Stores the jobs write: the raw post store and the metrics table.

All stores are plain Parquet folders under a root the caller chooses.

* The raw store takes appends (one folder per write) and reads back with a
  fixed schema; reading a store that does not exist yet yields no rows.
* Batches that must be written exactly once are published: written under a
  hidden staging folder and renamed into place, skipped if already there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """A DataFrame with ``schema`` and no rows."""
    return spark.createDataFrame([], schema)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder with a fixed schema; a missing folder gives no rows."""
    if not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the Parquet folder at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(spark: SparkSession, final_path: str, write) -> bool:
    """Write a folder once: ``write(tmp_path)`` under a hidden staging folder, then rename.

    If ``final_path`` already exists (a replay of work that was published
    before), nothing is written.  A crash leaves only an unpublished staging
    folder, which readers skip (its name starts with '_'); nothing is ever
    deleted.  Returns True when this call published the folder.
    """
    if path_exists(spark, final_path):
        return False
    parent, _, name = final_path.rstrip("/").rpartition("/")
    tmp = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    write(tmp)
    fs, src = _fs(spark, tmp)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final_path)
    if not fs.rename(src, dst):
        if path_exists(spark, final_path):
            return False
        raise OSError(f"could not publish {tmp} as {final_path}")
    return True


# Run-structured stores ----------------------------------------------------

_RUN = "run-"


def append_run(spark: SparkSession, root: str, df: DataFrame) -> None:
    """Append ``df`` to the store at ``root`` as one published run folder.

    A run is visible whole or not at all, even if the process stops while
    Spark is committing the files.  When another writer takes the run's number
    first, the next one is used.
    """
    published = False
    while not published:
        runs = [n for n in list_children(spark, root) if n.startswith(_RUN)]
        published = publish(spark, f"{root}/{_RUN}{len(runs):06d}", lambda tmp: df.write.parquet(tmp))


def read_runs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every published run under ``root``; no rows when there is none yet."""
    if not any(n.startswith(_RUN) for n in list_children(spark, root)):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def stream_runs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The store at ``root`` as a stream of its published runs."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(root)
