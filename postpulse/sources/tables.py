"""Readers for the input tables.

Each table lives at ``<tables_dir>/<name>.parquet``, a single file or a folder
of part files.  All readers apply the fixed schema, so column pruning and
filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources import stores
from postpulse.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Where a named table lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """Deal a small table out over ``partitions`` tasks.

    For callers who know that their input is one small file: it is a single
    split, so regex and JSON work on it would run in one task.  Readers never
    do this by themselves, because it shuffles every row.
    """
    return df.repartition(partitions)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one named table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts")


def wire_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wire_lines")


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def poll_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poll_times")


def poll_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poll_metrics")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def watch_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_terms")


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one named table.

    A table stored as a single file is streamed from its folder with a file
    name filter, since Spark's file source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if stores.is_file(spark, path):
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)

