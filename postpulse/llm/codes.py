"""Compression of vectors to one byte per part, by codebooks fitted on all of them.

Vectors become integers and are cut into equal parts; each part is stored as the
index of the nearest entry of its codebook.  The nearest entry is found by an
equal-average search: entries are sorted by the sum of their components, and the
search moves outward from the part's own sum.  By the Cauchy-Schwarz inequality
the squared gap of two sums, divided by the width, never exceeds the squared
distance, so a side is done once that bound is over the best distance so far.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import read, saved

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
TOGETHER = 128
STEP = 32
LARGEST = np.iinfo(np.int64).max


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` with a complete, finite vector, and that vector in whole units as ``units``.

    Vectors that are null, or hold a null, NaN or infinite component, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    return rows.where(F.col(vector_col).isNotNull() & finite).withColumn("units", units)


def as_parts(units: pa.ListArray, parts: int) -> np.ndarray:
    """Unit vectors as an array ``[part, row, component]``."""
    sizes = np.diff(units.offsets.to_numpy())
    width = int(sizes[0])
    if (sizes != width).any() or width % parts:
        raise ValueError(f"vectors must have one length that {parts} divides, not {sorted(set(sizes.tolist()))[:5]}")
    values = units.flatten().to_numpy(zero_copy_only=False)
    if width and np.abs(values).max() > math.isqrt(LARGEST) // (2 * width):
        raise OverflowError("components are too large for exact distances")
    return values.reshape(len(units), parts, width // parts).transpose(1, 0, 2)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry; of equal ones the lowest index.

    Points with close sums move outward together, some entries at a time, until
    no side can hold a better entry for any of them.
    """
    width = max(1, points.shape[1])
    index = np.argsort(entries.sum(axis=1), kind="stable")
    entries = entries[index]
    sums, lengths = entries.sum(axis=1), (entries**2).sum(axis=1)
    best, found = np.full(len(points), LARGEST // width), np.full(len(points), len(entries))
    order = np.argsort(points.sum(axis=1))
    for at in range(0, len(points), TOGETHER):
        rows = order[at:at + TOGETHER]
        group = points[rows]
        own, length = group.sum(axis=1), (group**2).sum(axis=1)
        low = high = int(np.searchsorted(sums, own[len(own) // 2]))
        distance, chosen = best[rows], found[rows]

        def open_side(total: int, beyond: np.ndarray) -> bool:
            """Whether an entry of this sum, or one further out, can be as near as the best so far."""
            return bool((~beyond | ((own - total) ** 2 <= distance * width)).any())

        while True:
            below = low > 0 and open_side(sums[low - 1], own >= sums[low - 1])
            above = high < len(sums) and open_side(sums[high], own <= sums[high])
            if not below and not above:
                break
            for start, end in ([(max(0, low - STEP), low)] if below else []) + ([(high, high + STEP)] if above else []):
                apart = length[:, None] + lengths[start:end] - 2 * (group @ entries[start:end].T)
                nearest_here = apart.min(axis=1)
                lowest = np.where(apart == nearest_here[:, None], index[start:end], len(index)).min(axis=1)
                better = (nearest_here < distance) | ((nearest_here == distance) & (lowest < chosen))
                distance, chosen = np.where(better, nearest_here, distance), np.where(better, lowest, chosen)
            low, high = max(0, low - STEP) if below else low, min(len(sums), high + STEP) if above else high
        best[rows], found[rows] = distance, chosen
    return found, best


def _part_sums(codebooks: np.ndarray):
    """Per task and codebook entry: the number and component sums of the parts nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for batch in batches:
            if batch.num_rows:
                for part, points in enumerate(as_parts(batch.column("units"), len(codebooks))):
                    entry, _ = nearest(points, codebooks[part])
                    order = np.argsort(entry)
                    used, starts, n = np.unique(entry[order], return_index=True, return_counts=True)
                    counts[part, used] += n
                    sums[part, used] += np.add.reduceat(points[order], starts)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], list(sums[part, entry])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())], strict=True)],
            ["part", "entry", "n", "sums"],
        )

    return run


def fit_codebooks(vectors: DataFrame, id_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[part, entry, component]`` after ``rounds`` of assigning every vector and averaging.

    They start as the ``entries`` vectors of :func:`whole_vectors` with the
    smallest ids.  Each round moves an entry to the average, rounded down, of the
    parts nearest to it; entries without any stay.  The driver only ever holds the
    codebooks and their sums, never vectors beyond the first ones.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), "units").limit(entries).select("units").toArrow()["units"]
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = as_parts(first.combine_chunks(), parts).copy()
    width = codebooks.shape[2]
    for _ in range(rounds):
        sums = vectors.select("units").mapInArrow(_part_sums(codebooks), "part int, entry int, n bigint, sums array<bigint>")
        totals = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
            codebooks[part, entry] = np.array(total, np.int64) // n
    return codebooks


def _encoder(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest(p, codebooks[i]) for i, p in enumerate(as_parts(batch.column("units"), len(codebooks)))]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                error = np.sum([distance for _, distance in found], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())],
                    ["row", "code", "error"],
                )

    return run


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` as ``row`` (all columns but the vector in units), ``code`` (a byte per part) and ``error``.

    ``error`` is the squared distance between the vector and what its code stands for.
    """
    rows = vectors.select(F.struct(*[c for c in vectors.columns if c != "units"]).alias("row"), "units")
    schema = rows.select("row").schema.add("code", "binary").add("error", "long")
    return rows.mapInArrow(_encoder(codebooks), schema)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding, its error and the total error of its label.

    Rows with a null label share a total.  Repeated rows are coded like any
    other.  A table without usable vectors gives no rows.
    """
    embeddings = read(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    vectors = whole_vectors(embeddings, "embedding").drop("embedding")
    codebooks = fit_codebooks(vectors, "vec_id")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode(vectors, codebooks).select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"))
    # Summing before the join leaves one row per label, however common it is.
    labels = coded.groupBy(F.col("label").alias("shared_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("shared_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
