"""Very many small appends: one Parquet file for each write, and a log that lists them.

A writer that appends every post by itself leaves as many files as posts.
Folders of that many files are slow to list and their files slow to plan, so the
log, a Parquet table, names the file of each write.  Tasks write and read the
files directly.  A write counts once it is in the log, so files left by a task
that failed are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from postpulse.sources import stores

# Names start with '_', so that Spark leaves them out when it reads the store's folder.
LOG, WRITES = "_log", "_writes"
LOG_SCHEMA = "write_id bigint, file string"
WRITES_PER_TASK = 4000
BATCH_BYTES = 8_000_000


def _appender(folder: str):
    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each run of equal ``write_id`` as one file and name it."""
        store, root = fs.FileSystem.from_uri(folder)
        part, number, writer, latest = uuid.uuid4().hex, 0, None, None
        for batch in batches:
            if writer is None:
                store.create_dir(f"{root}/{part}")
            log, first = [], 0
            for write_id, rows in groupby(batch.column("write_id").to_pylist()):
                size = len(list(rows))
                if writer is None or write_id != latest:
                    if writer is not None:
                        writer.close()
                    file, latest, number = f"{part}/{number}.parquet", write_id, number + 1
                    writer = pq.ParquetWriter(
                        f"{root}/{file}", batch.schema, filesystem=store,
                        use_dictionary=False, write_statistics=False, store_schema=False,
                    )
                    log.append((write_id, file))
                writer.write_batch(batch.slice(first, size))
                first += size
            ids, files = [i for i, _ in log], [f for _, f in log]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(files, pa.string())], ["write_id", "file"])
        if writer is not None:
            writer.close()

    return append


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows of the named files, those of small files together."""
        store, root = fs.FileSystem.from_uri(folder)
        tables, size = [], 0
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_file(f"{root}/{name}") as stream:
                    file = pq.ParquetFile(stream)
                    for group in range(file.num_row_groups):
                        tables.append(file.read_row_group(group, use_threads=False))
                        size += tables[-1].nbytes
                        if size >= BATCH_BYTES:
                            yield from pa.concat_tables(tables).combine_chunks().to_batches()
                            tables, size = [], 0
        if tables:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return read


def append_writes(df: DataFrame, store: str) -> None:
    """Append ``df`` to ``store``, every distinct ``write_id`` as a write of its own, in their order.

    Tasks take ranges of writes.  A null id is one write too.
    """
    tasks = df.count() // WRITES_PER_TASK + 1
    ordered = df.repartitionByRange(tasks, "write_id").sortWithinPartitions("write_id")
    ordered.mapInArrow(_appender(f"{store}/{WRITES}"), LOG_SCHEMA).write.mode("append").parquet(f"{store}/{LOG}")


def has_writes(spark: SparkSession, store: str) -> bool:
    """True when writes were appended to ``store`` one by one."""
    return stores.path_exists(spark, f"{store}/{LOG}")


def read_writes(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The rows of all writes in the log of ``store``."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/{LOG}")
    tasks = log.count() // WRITES_PER_TASK + 1
    return log.select("file").repartition(tasks, "file").mapInArrow(_reader(f"{store}/{WRITES}"), schema)
