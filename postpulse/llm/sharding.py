"""A uniform shuffle of rows into shards of exact size.

Rows fall into parts by a hash of their key.  How many rows of each part go to
each cell of each shard is drawn before any row moves, as in dealing cards: a
matrix of hypergeometric counts whose columns sum to the exact cell sizes.
Every part orders its rows at random and deals them out by its counts; every
cell orders what it received at random again.  Cell sizes are known, so each
row's final slot is too, without counting or gathering a shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.texts import plain, read
from postpulse.session import new_workspace

MOST_PARTS = 1000
EXACT_DRAWS = 10**9


def _drawn(random: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn from ``good + bad`` are good.

    Above numpy's range the count is rounded from a normal distribution of the
    same mean and variance; shard sizes stay exact.
    """
    total = good + bad
    if total < EXACT_DRAWS:
        return int(random.hypergeometric(good, bad, sample)) if sample else 0
    mean = sample * good / total
    spread = (mean * bad / total * (total - sample) / (total - 1)) ** 0.5
    return int(np.clip(round(random.normal(mean, spread)), max(0, sample - bad), min(sample, good)))


def communication_matrix(rows_in_part: list[int], cell_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each part sends to each cell, drawn as a uniform shuffle would deal them."""
    random = np.random.default_rng(seed)
    room, matrix = list(cell_sizes), []
    for rows in rows_in_part:
        sent, left, open_room = [], rows, sum(room)
        for cell, free in enumerate(room):
            open_room -= free
            count = _drawn(random, free, open_room, left)
            sent.append(count)
            room[cell] -= count
            left -= count
        matrix.append(sent)
    return matrix


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` split into ``parts`` sizes that differ by one at most."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffled_into_shards(rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0).

    Shard sizes differ by one row at most, and every arrangement is equally
    likely over seeds.  The same rows and seed always give the same result, so
    a repeated task deals alike.  Input columns named ``shard`` or ``slot`` are
    replaced.  Null keys and repeated rows are dealt like any other; an empty
    table gives no rows.
    """
    spark = rows.sparkSession
    parts = min(MOST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cells_per_shard = max(1, parts // shards)
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(parts)).cast("int")

    counts = dict(rows.groupBy(part.alias("part")).count().collect())
    shard_sizes = even_sizes(sum(counts.values()), shards)
    cell_sizes = [size for total in shard_sizes for size in even_sizes(total, cells_per_shard)]
    matrix = communication_matrix([counts.get(p, 0) for p in range(parts)], cell_sizes, seed)
    plan = json.dumps([np.cumsum(sent).tolist() for sent in matrix])
    deals = spark.range(1).select(F.posexplode(F.from_json(F.lit(plan), "array<array<bigint>>")).alias("part", "ends"))
    firsts = [0, *np.cumsum(cell_sizes).tolist()]
    offsets = F.lit(json.dumps([
        firsts[c] - firsts[c - c % cells_per_shard] for c in range(len(cell_sizes))
    ]))
    cells = spark.range(1).select(F.posexplode(F.from_json(offsets, "array<bigint>")).alias("cell", "offset"))

    def at_random(step: int, by: str) -> F.Column:
        return F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64(F.lit(seed + step), "tie"), "tie")) - 1

    held = rows.select(F.struct("*").alias("row"), part.alias("part"), F.xxhash64(*rows.columns).alias("tie"))
    dealt = held.withColumn("rank", at_random(1, "part")).join(F.broadcast(deals), "part").select(
        "row", "tie", F.expr("size(filter(ends, e -> e <= rank))").alias("cell")
    )
    placed = dealt.withColumn("rank", at_random(2, "cell")).join(F.broadcast(cells), "cell")
    return placed.select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")],
        F.expr(f"cell div {cells_per_shard}").cast("int").alias("shard"),
        (F.col("offset") + F.col("rank")).alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """All documents dealt into written shards with equal row counts; sizes and checksums of the texts there."""
    path = f"{new_workspace(spark, 'shards')}/documents"
    dealt = shuffled_into_shards(read(spark, tables_dir, "documents"), shards)
    dealt.write.option("compression", "zstd").parquet(path)
    text = plain(F.col("text")).cast("binary")
    return spark.read.parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
