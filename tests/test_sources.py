"""Readers: tables stored as folders, streaming reads, and plans without hidden shuffles."""

from __future__ import annotations

from postpulse.sources import stores, tables
from postpulse.sources.schemas import STOP_WORDS


def test_folder_tables_read_in_batch_and_stream(spark, scratch):
    # Stop words made up for the test, stored as a folder of several part files.
    words = spark.createDataFrame([(w,) for w in ("the", "a", "an", "of", "to")], STOP_WORDS)
    words.repartition(3).write.parquet(f"{scratch}/stop_words.parquet")
    assert not stores.is_file(spark, f"{scratch}/stop_words.parquet")
    assert sorted(r["word"] for r in tables.stop_words(spark, scratch).collect()) == ["a", "an", "of", "the", "to"]
    stream = tables.read_stream(spark, scratch, "stop_words")
    query = stream.writeStream.format("memory").queryName("stop_words_read").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.sql("select count(*) from stop_words_read").first()[0] == 5


def test_readers_do_not_repartition(spark, tables_dir):
    plan = tables.raw_posts(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan
    assert tables.spread(spark.range(10), 3).rdd.getNumPartitions() == 3


def test_single_file_table_is_detected(spark, tables_dir):
    assert stores.is_file(spark, tables.table_path(tables_dir, "poll_times"))

