"""Streaming wire ingest: decode lines as they arrive and append raw posts.

Each micro-batch is decoded in the JVM; accepted posts go to the raw store
and rejected lines to the quarantine, both in folders keyed by the
micro-batch id, so a replayed micro-batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.jsonlines import BLANK
from postpulse.plans.wire import INGESTED_SCHEMA, QUARANTINE_SCHEMA, decode_lines, quarantine, to_raw_posts
from postpulse.session import new_workspace
from postpulse.sources import tables
from postpulse.streaming.common import read_batches, run_until_drained, write_batch


def run_stream_wire_ingest(spark: SparkSession, lines_stream: DataFrame, out_dir: str, **run) -> DataFrame:
    """Drain the line stream into ``out_dir/raw`` and ``out_dir/quarantine``; return the raw posts."""
    raw_root, bad_root = f"{out_dir}/raw", f"{out_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(batch.where(~F.col("value").isNull())).where(F.col("status") != BLANK)
        decoded = decoded.persist()
        write_batch(to_raw_posts(decoded), raw_root, batch_id)
        write_batch(quarantine(decoded), bad_root, batch_id)
        decoded.unpersist()

    run_until_drained(lines_stream, f"{out_dir}/checkpoint", foreach_batch=sink, **run)
    return read_batches(spark, raw_root, INGESTED_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected line quarantined by the stream under ``out_dir``."""
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def stream_wire_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain all received lines as a stream, then restart once: nothing is appended twice."""
    out = new_workspace(spark, "stream_wire_ingest")
    for _ in range(2):
        result = run_stream_wire_ingest(spark, tables.read_stream(spark, tables_dir, "wire_lines"), out)
    return result
