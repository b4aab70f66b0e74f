"""Benchmark passages inside documents, by MinHash containment search.

Test items are short and documents can be very long, so their Jaccard
similarity says little.  What counts is containment: the share of an item's
word shingles that a document holds.  Items are partitioned by size, and each
partition keeps as many of an item's smallest shingle hashes as are needed for
one of them to appear in every document that reaches the wanted containment.
A document that holds any of them is compared with the whole item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import WordHashes, plain, read

BLOCK_SHINGLES = 2_000_000
FILTER_BITS = 22


def words_of(text: str) -> list[str]:
    """Runs of letters, digits and ``_`` in lower case, so that case and punctuation hide no passage."""
    return re.findall(r"\w+", text.lower())


def shingle_hashes(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's shingles in order; a shorter text is one shingle, no word is none."""
    words = words_of(text)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(min(1, len(words)), len(words) - width + 1)
    found = np.zeros(count, np.uint64)
    for offset in range(min(width, len(words))):
        found = (found ^ each[offset:offset + count]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def sketch_size(shingles: int, threshold: float) -> int:
    """Hashes to keep for items of a size partition.

    An item can miss ``(1 - threshold)`` of its shingles, so one more than that
    many always includes a shared one.  The partition's largest size decides.
    """
    largest = (1 << shingles.bit_length()) - 1
    return min(shingles, int((1 - threshold) * largest + 1e-9) + 1)


class ItemIndex:
    """Search structure over one block of test items."""

    def __init__(self, items: list[tuple[int, str]], width: int, threshold: float):
        hashes = WordHashes()
        self.threshold = threshold
        self.widths = sorted({min(width, len(words_of(text))) for _, text in items})
        self.ids = [item_id for item_id, _ in items]
        self.shingles = [np.unique(shingle_hashes(text, width, hashes)) for _, text in items]
        kept = [s[: sketch_size(len(s), threshold)] for s in self.shingles]
        owners = np.repeat(np.arange(len(items)), [len(k) for k in kept])
        sketch = np.concatenate([*kept, np.zeros(0, np.uint64)])
        order = np.argsort(sketch, kind="stable")
        self.sketch, self.owners = sketch[order], owners[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.sketch >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, text: str, hashes: WordHashes) -> list[tuple[int, float]]:
        """``(item id, containment)`` of every item the text holds."""
        found = np.concatenate([shingle_hashes(text, width, hashes) for width in self.widths])
        hits = np.unique(found[self.maybe[found >> np.uint64(64 - FILTER_BITS)]])
        first, last = np.searchsorted(self.sketch, hits), np.searchsorted(self.sketch, hits, "right")
        near = {int(o) for a, b in zip(first, last, strict=True) for o in self.owners[a:b]}
        held = []
        for item in sorted(near):
            shingles = self.shingles[item]
            share = float(np.isin(shingles, found).sum() / len(shingles))
            if share >= self.threshold - 1e-12:
                held.append((self.ids[item], share))
        return held


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Test items in blocks of bounded size, read one after the other."""
    block, size = [], 0
    for row in items.toLocalIterator():
        words = len(words_of(row["text"]))
        if words:
            block.append((row["item_id"], row["text"]))
        size += words
        if size >= BLOCK_SHINGLES:
            yield block
            block, size = [], 0
    if block:
        yield block


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Rows ``doc_id, item_id, containment`` for test items held by documents.

    Every document is compared with every item, in as many passes as the items
    fill blocks of ``BLOCK_SHINGLES`` words.  A shingle is ``width`` words in
    lower case; an item with fewer words is one shingle, found wherever these
    words follow each other.  Items without words are found nowhere.  Null text counts as empty.  Repeated rows are reported
    each; empty tables give no rows.
    """
    context = docs.sparkSession.sparkContext
    wanted = items.select("item_id", plain(F.col("text")).alias("text"))
    result = None
    for block in _blocks(wanted):
        search = _searcher(context.broadcast(block), width, threshold)
        found = docs.select("doc_id", F.explode(search(plain(F.col("text")))).alias("held"))
        result = found if result is None else result.union(found)
    if result is None:
        result = docs.select("doc_id", F.expr("struct(cast(null as bigint) item_id, 0D containment)").alias("held")).limit(0)
    return result.select("doc_id", "held.item_id", "held.containment")


def _searcher(block, width: int, threshold: float):
    @F.pandas_udf("array<struct<item_id:bigint,containment:double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, hashes = ItemIndex(block.value, width, threshold), WordHashes()
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in index.search(t, hashes)] for t in texts])

    return search


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items held by each document."""
    return contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
