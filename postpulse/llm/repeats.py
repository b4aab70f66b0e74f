"""Removal of long passages that occur more than once in a corpus.

The work follows prefix doubling on suffixes: strings get ranks, the rank of a
longer string is made from the pair of ranks of its two halves, and positions
whose rank is unique drop out before the next, longer round.

Ranks are 64-bit names, so a task builds them for its own texts, and Spark only
has to find out which occur again.  The first round ranks strings of
``ANCHOR`` bytes at anchors alone: the string with the lowest name inside each
passage-long window.  Equal windows have equal anchors, and consecutive windows
with one anchor travel as a single run.  Runs that occur again as a whole are
settled.  Where only the anchor recurs, the second round ranks each window of
the run at the full passage length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.texts import read, saved, utf8

PASSAGE = 400
ANCHOR = 256
STRETCH = 100_000
POSITION_BITS = np.uint64(24)

RUN_SCHEMA = "doc_key bigint, start bigint, windows bigint, rank bigint, whole bigint, repeated boolean, open boolean"
Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    name = first * np.uint64(0x9E3779B97F4A7C15)
    name ^= name >> np.uint64(29)
    name += second
    name *= np.uint64(0xC2B2AE3D27D4EB4F)
    name ^= name >> np.uint64(32)
    return name


def ranks(data: np.ndarray, length: int, anchor: int, family: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Names of all strings of ``anchor`` and of ``length`` bytes, by doubling from single bytes.

    Different families give names that are independent of each other.
    """
    name, size, anchors = paired(data.astype(np.uint64) + np.uint64(family), np.uint64(length)), 1, None
    while size < length:
        for target in (anchor, length):
            if size <= target < 2 * size:
                offset = target - size
                reached = paired(name[: len(name) - offset], name[offset:]) if offset else name
                anchors = reached if target == anchor else anchors
                if target == length:
                    return anchors, reached
        name = paired(name[:-size], name[size:])
        size *= 2
    return (name if anchors is None else anchors), name


def sliding_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size:]) if width > size else values


def anchored_runs(pieces: list[bytes], length: int, anchor: int) -> Runs:
    """Runs of windows with one anchor: piece, first window, windows, anchor's rank, name of the whole run.

    Every piece has at least ``length`` bytes.
    """
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    anchors, full = ranks(data, length, anchor)
    firsts, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    window = np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)
    if anchor == length:
        # One name in 64 bits is not enough to tell all windows of a very large corpus apart.
        second = ranks(data, length, anchor, family=1000)[1]
        return piece, window - firsts[piece], np.ones_like(window), full[window], second[window]
    # The position in the lower bits makes the leftmost of equal names the anchor.
    placed = (anchors >> POSITION_BITS << POSITION_BITS) | np.arange(len(anchors), dtype=np.uint64)
    at = (sliding_lowest(placed, length - anchor + 1)[window] & np.uint64((1 << 24) - 1)).astype(np.int64)
    begins = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0))
    ends = np.append(begins[1:], len(at)) - 1
    first, last = window[begins], window[ends]
    # A run is shorter than two passages, so its first and last window cover it.
    whole = paired(full[first], full[last] + (last - first).astype(np.uint64))
    return piece[begins], first - firsts[piece[begins]], last - first + 1, anchors[at[begins]], whole


def _between(rank: np.ndarray, whole: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Those of ``rows`` whose ``whole`` is neither the lowest nor the highest of their rank."""
    rows = rows[np.lexsort((whole[rows], rank[rows]))]
    changes = rank[rows][1:] != rank[rows][:-1]
    return rows[~(np.append(True, changes) | np.append(changes, True))] if len(rows) else rows


def _run_rows(keys: np.ndarray, pieces: Iterator[tuple[int, int, bytes]], length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Runs of many ``(document, offset, bytes)`` pieces, combined before they are sent.

    Of runs that occur several times here, all are known to be repeated and one
    is enough to tell the others elsewhere.  Of different runs with one anchor,
    all are known to be open and two are enough.  The rest get a rank of their
    own, so that no rank gathers all copies of a large group in one task.
    """
    found: list[list[np.ndarray]] = []

    def add(group: list[tuple[int, int, bytes]]) -> None:
        piece, start, windows, rank, whole = anchored_runs([data for _, _, data in group], length, anchor)
        document, offset = (np.array([g[i] for g in group])[piece] for i in (0, 1))
        found.append([keys[document], start + offset, windows, rank, whole])

    group, size = [], 0
    for piece in pieces:
        group.append(piece)
        size += len(piece[2])
        if size >= STRETCH:
            add(group)
            group, size = [], 0
    if group:
        add(group)
    if not found:
        return
    key, start, windows, rank, whole = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((whole, rank))
    changes = (np.diff(rank[order]) != 0) | (np.diff(whole[order]) != 0)
    heads = np.flatnonzero(np.append(True, changes))
    first, copies = order[heads], np.diff(heads, append=len(order))
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(copies > 1, copies)
    spare = repeated.copy()
    spare[first] = False
    is_open = np.zeros_like(spare)
    is_open[_between(rank, whole, first)] = True
    own = spare | is_open
    rank[own] = paired(paired(key[own].view(np.uint64), start[own].astype(np.uint64)), whole[own])
    columns = [key, start, windows, rank.view(np.int64), whole.view(np.int64), repeated, is_open]
    names = ["doc_key", "start", "windows", "rank", "whole", "repeated", "open"]
    for at in range(0, len(key), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 50_000]) for c in columns], names)


def _all_runs(length: int, anchor: int):
    """Runs of whole texts; very long ones are read in overlapping stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            pieces = (
                (i, at, text[at:at + STRETCH + length - 1])
                for i in range(len(texts)) for text in [texts[i].as_py()]
                for at in range(0, len(text) - length + 1, STRETCH)
            )
            yield from _run_rows(batch.column("doc_key").to_numpy(), pieces, length, anchor)

    return run


def _open_windows(length: int):
    """Every single window of the given runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column("text"), batch.column("runs")
            pieces = (
                (i, r["start"], text[r["start"]:r["start"] + r["windows"] + length - 1])
                for i in range(len(texts)) for text in [texts[i].as_py()] for r in runs[i].as_py()
            )
            yield from _run_rows(batch.column("doc_key").to_numpy(), pieces, length, length)

    return run


def _compared(runs: DataFrame) -> DataFrame:
    """Runs that occur again, as ``repeated``, or share an anchor with different ones, as ``open``."""
    same, anchor = Window.partitionBy("rank", "whole"), Window.partitionBy("rank")
    return (
        runs.withColumn("nth", F.row_number().over(same.orderBy("doc_key", "start")))
        .withColumn("repeated", F.col("repeated") | (F.count("*").over(same) > 1))
        .withColumn("open", F.col("open") | (F.min("whole").over(anchor) != F.max("whole").over(anchor)) & (F.col("nth") == 1))
        .where("repeated or open")
        .select("doc_key", "start", "windows", "repeated", "open")
    )


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _border(text: bytes, at: int, step: int) -> int:
    """The nearest start of a UTF-8 character from ``at`` on, in the direction of ``step``."""
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at


def _cut(text: bytes, runs: list[dict] | None, length: int, whole_characters: bool) -> tuple[bytes, int]:
    """The text without every byte the runs cover, and the number of gaps."""
    if not runs:
        return text, 0
    starts = np.array([r["start"] for r in runs])
    ends = starts + np.array([r["windows"] for r in runs]) + length - 1
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    gap_starts, gap_ends = starts[opens].tolist(), reach[np.append(opens[1:], len(starts)) - 1].tolist()
    if whole_characters:
        gap_starts, gap_ends = [_border(text, s, -1) for s in gap_starts], [_border(text, e, 1) for e in gap_ends]
    kept = [text[a:b] for a, b in zip([0, *gap_ends], [*gap_starts, len(text)], strict=True)]
    return b"".join(kept), len(gap_starts)


def _remover(length: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column("text").to_pylist(), batch.column("runs").to_pylist()
            cut = [_cut(t, r, length, whole_characters) for t, r in zip(texts, runs, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text"), pa.array([c[0] for c in cut], pa.binary()), pa.array([c[1] for c in cut], pa.int64())],
                ["doc", "text", "kept", "n_spans"],
            )

    return run


def without_repeats(docs: DataFrame, length: int = PASSAGE, anchor: int = ANCHOR, whole_characters: bool = False) -> DataFrame:
    """``docs`` as ``doc`` (all columns but the text), ``text``, ``kept`` and ``n_spans``.

    ``kept`` is the text as UTF-8 bytes without each byte that lies in a string
    of ``length`` bytes which also starts anywhere else in the table, the same
    document included.  Strings never cross documents and are judged on the
    given texts, so every copy is removed.  With ``whole_characters`` a character
    that a cut would split goes as a whole.  ``n_spans`` counts the gaps.  Null
    texts are empty; texts shorter than ``length`` stay whole.  Repeated rows
    repeat each other.  An empty table gives no rows.
    """
    others = [F.col(c) for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*others).alias("doc"), utf8(F.col("text")).alias("text"))
    keyed = keyed.withColumn("doc_key", F.xxhash64("doc.doc_id", "text"))
    runs = keyed.select("doc_key", "text").mapInArrow(_all_runs(length, anchor), RUN_SCHEMA)
    compared = saved(_compared(runs))
    # Both joins read the same columns of the documents, so their shuffle is shared.
    windows = keyed.join(_by_document(compared.where("open")), "doc_key").mapInArrow(_open_windows(length), RUN_SCHEMA)
    repeated = compared.union(_compared(windows)).where("repeated").select("doc_key", "start", "windows")
    joined = keyed.join(_by_document(repeated), "doc_key", "left")
    schema = keyed.select("doc", "text").schema.add("kept", "binary").add("n_spans", "long")
    return joined.mapInArrow(_remover(length, whole_characters), schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from each document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length("text").cast("long")
    return without_repeats(documents).select(
        "doc.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
