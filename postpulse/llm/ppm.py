"""Log-probabilities of texts by prediction by partial matching.

The model is a trie of byte contexts up to ``ORDER`` bytes, pretrained on the
whole training part of a corpus.  A byte unseen in its longest known context
escapes to the next shorter one, where the bytes already ruled out are excluded.
Its probability then depends on nothing but the context and the byte, so it is
worked out once for each distinct string of ``ORDER + 1`` bytes.

Those strings and their number grow with the corpus.  Documents are therefore
put into blocks of bounded size: each block lists the strings and words it
holds, receives their values by a join, and scores its documents with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import WordHashes, read, utf8

ORDER = 5
BLOCK_BYTES = 20_000_000
STRETCH = 1_000_000
MERGED_KEYS = 500_000
COUNT_BITS = 40
END = b"\n"
PADDING = END * ORDER
WORD = np.uint64(1 << 63)  # word keys have the sign bit, byte strings never do

# Words up to this many bytes are hashed all at once, by sums of byte values times powers
# of an odd number.  Longer ones can be built to have equal sums.
SUMMED_BYTES = 64
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
POWER = 0xD6E8FEB86659FD93


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2 to the 64th."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-case words of a text, then one end, which is the empty word."""
    return [*text.lower().split(), b""]


class Stretch:
    """Byte strings and word keys of several texts, one after the other."""

    def __init__(self, texts: list[bytes], hashes: WordHashes):
        tokens = [tokens_of(t) for t in texts]
        # Words are joined by single spaces, and the end is a line break.
        plain = [b" ".join(words[:-1]) + END for words in tokens]
        self.token_counts = np.array([len(words) for words in tokens])
        data = np.frombuffer(PADDING + PADDING.join(plain), np.uint8)
        self._data, self._hashes = data, hashes
        self.sizes = np.array([len(p) for p in plain])
        firsts = np.cumsum(self.sizes + ORDER) - self.sizes - ORDER
        places = np.arange(self.sizes.sum()) + np.repeat(firsts - (np.cumsum(self.sizes) - self.sizes), self.sizes)
        strings = np.zeros(len(data) - ORDER, np.uint64)
        for offset in range(ORDER + 1):
            strings <<= np.uint64(8)
            strings |= data[offset:offset + len(strings)]
        self.strings = strings[places]

    def words(self) -> np.ndarray:
        """Keys of all tokens."""
        data = self._data
        apart = (data == ord(" ")) | (data == ord(END))
        edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(BYTE_VALUES[data] * powers(POWER, len(data)))
        # The inverse power moves each word to the same place.
        hashed = (sums[ends - 1] - sums[starts - 1]) * powers(pow(POWER, -1, 1 << 64), len(data))[starts]
        for i in np.flatnonzero(ends - starts > SUMMED_BYTES).tolist():
            hashed[i] = self._hashes[data[starts[i]:ends[i]].tobytes()]
        keys = np.full(self.token_counts.sum(), self._hashes[b""], np.uint64)
        is_word = np.ones(len(keys), bool)
        is_word[np.cumsum(self.token_counts) - 1] = False
        keys[is_word] = hashed
        return keys | WORD


def stretches(texts: Iterable[pa.Scalar], hashes: WordHashes) -> Iterator[tuple[int, Stretch]]:
    """Texts in stretches of bounded size, each with the number of its first text."""
    group, size, first = [], 0, 0
    for number, text in enumerate(texts):
        group.append(text.as_py())
        size += len(group[-1])
        if size >= STRETCH:
            yield first, Stretch(group, hashes)
            group, size, first = [], 0, number + 1
    if group:
        yield first, Stretch(group, hashes)


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    key = np.concatenate(keys)
    order = np.argsort(key)
    key = key[order]
    firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[firsts], np.add.reduceat(np.concatenate(counts)[order], firsts)


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct byte strings and words of each block with their counts in training texts."""
    hashes = WordHashes()
    for batch in batches:
        blocks, training = batch.column("block").to_numpy(), ~np.array(batch.column("held_out").to_pylist(), bool)
        text = batch.column("text")
        for block in np.unique(blocks):
            rows = np.flatnonzero(blocks == block)
            keys, counts, size = [], [], 0
            for first, part in stretches((text[i] for i in rows.tolist()), hashes):
                counted = training[rows[first:first + len(part.sizes)]]
                for values, sizes in ((part.strings, part.sizes), (part.words(), part.token_counts)):
                    trained = np.repeat(counted, sizes)
                    distinct, total = np.unique(values[trained], return_counts=True)
                    unseen = np.unique(values[~trained])
                    keys += [distinct, unseen]
                    counts += [total, np.zeros(len(unseen), np.int64)]
                    size += len(distinct) + len(unseen)
                if size > 1.5 * len(keys[0]) + MERGED_KEYS:  # keeps the lists near the size of their union
                    merged = _totals(keys, counts)
                    keys, counts, size = [merged[0]], [merged[1]], len(merged[0])
            key, count = _totals(keys, counts)
            packed = (np.int64(block) << COUNT_BITS) | count
            for at in range(0, len(key), 50_000):
                part = slice(at, at + 50_000)
                yield pa.RecordBatch.from_arrays([pa.array(key[part].view(np.int64)), pa.array(packed[part])], ["key", "packed"])


def _byte_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other byte."""
    hashes, totals = WordHashes(), np.zeros(1 << 16, np.int64)
    for batch in batches:
        for _, part in stretches(batch.column("text"), hashes):
            totals += np.bincount((part.strings & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
    pairs = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals[pairs])], ["pair", "n"])


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, zero where a key is missing; ``keys`` ascend."""
    if not len(keys):
        return np.zeros(len(wanted))
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0)


def string_log10(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log-probability of the last byte of each string after the others.

    ``strings`` are distinct and complete for their last two context bytes;
    ``pairs`` holds the 256 by 256 counts for the shorter contexts.  With ``t``
    bytes and ``d`` distinct ones left after exclusion, a byte seen ``n`` times
    has probability ``(2n - 1) / 2t`` and an escape ``d / 2t``.
    """
    result, undecided = np.zeros(len(strings)), np.ones(len(strings), bool)
    seen = counts > 0
    known, known_counts = strings[seen], counts[seen]
    longer = None
    for order in range(ORDER, -1, -1):
        within = np.uint64((1 << 8 * (order + 1)) - 1)
        if order >= 2:
            string, inverse = np.unique(known & within, return_inverse=True)
            count = np.bincount(inverse, known_counts, len(string))
        else:
            table = pairs if order else pairs.sum(axis=0, keepdims=True)
            string = np.flatnonzero(table).astype(np.uint64)
            count = table.ravel()[string.astype(np.int64)]
        context, inverse = np.unique(string >> np.uint64(8), return_inverse=True)
        total, distinct = np.bincount(inverse, count, len(context)), np.bincount(inverse, minlength=len(context))
        own = (strings & within) >> np.uint64(8)
        left, fresh = _at(context, total, own), _at(context, distinct, own)
        if longer:
            # Every byte seen after the longer context is excluded here.
            longer_string, longer_context, longer_inverse, longer_distinct = longer
            excluded = np.bincount(longer_inverse, _at(string, count, longer_string & within), len(longer_context))
            before = (strings >> np.uint64(8)) & within
            left = left - _at(longer_context, excluded, before)
            fresh = fresh - _at(longer_context, longer_distinct, before)
        occurs = _at(string, count, strings & within)
        possible = undecided & (fresh > 0)
        decided, escaped = possible & (occurs > 0), possible & (occurs == 0)
        result[decided] += np.log10((2 * occurs[decided] - 1) / (2 * left[decided]))
        result[escaped] += np.log10(fresh[escaped] / (2 * left[escaped]))
        undecided &= ~decided
        longer = string, context, inverse, distinct
    result[undecided] -= np.log10(256 - len(longer[0]))
    return result


def _valuer(pairs):
    def values(group: pd.DataFrame) -> pd.DataFrame:
        key, count = group["key"].to_numpy(np.int64), group["n"].to_numpy(np.float64)
        # Single precision leaves zero bytes in each value, which shrinks the shuffle to the blocks.
        value = count if key[0] < 0 else string_log10(key.view(np.uint64), count, pairs.value).astype(np.float32)
        return pd.DataFrame({"key": key, "value": value})

    return values


class Lookup:
    """Values by key through a table of slots; keys whose slot another key took have a smaller table.

    A key may repeat with the same value.  A missing key has the value zero.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, factor: int = 0x9E3779B97F4A7C15):
        self.keys, self.values, self.factor = keys, values, np.uint64(factor)
        self.shift = np.uint64(62 - max(1, len(keys)).bit_length())
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        slots = self._slot(keys)
        self.slots[slots] = np.arange(len(keys))
        left = np.flatnonzero(keys[self.slots[slots]] != keys)
        # Another factor parts keys that met in a slot.
        self.others = Lookup(keys[left], values[left], factor * 0xD6E8FEB86659FD93 % (1 << 64)) if len(left) else None

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * self.factor) >> self.shift

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        place = self.slots[self._slot(wanted)]
        found = self.values[place]
        others = np.flatnonzero(self.keys[place] != wanted)
        found[others] = self.others(wanted[others]) if self.others else 0
        return found


def _score_block(documents: pa.Table, values: pa.Table) -> pa.Table:
    """Sums over the tokens and bytes of each document of one block."""
    value_of = Lookup(values.column("key").to_numpy().view(np.uint64), values.column("value").to_numpy())
    hashes, sums = WordHashes(), []
    for _, part in stretches(documents.column("text"), hashes):
        counts = value_of(part.words())
        tokens, sizes = np.cumsum(part.token_counts) - part.token_counts, np.cumsum(part.sizes) - part.sizes
        sums.append([
            part.token_counts, np.add.reduceat((counts > 0).astype(np.int64), tokens),
            np.add.reduceat(np.log10(counts + 1), tokens), np.add.reduceat(value_of(part.strings), sizes),
        ])
    columns = [np.concatenate(column) for column in zip(*sums, strict=True)] if sums else [np.zeros(0)] * 4
    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
    return pa.Table.from_arrays(
        [documents.column("doc_id"), documents.column("held_out"), *arrays],
        ["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "score"],
    )


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all documents under a byte model and under word counts.

    Rows whose ``crc32`` of the id as text leaves 2 when divided by seven are
    held out; all others train both models.  ``score`` is the byte model's
    log10 probability of the lower-cased words, single spaces between them, and
    the end.  ``base_score`` sums ``log10((c + 1) / (N + V + 1))`` over the
    tokens: ``c`` counts the token, ``N`` all and ``V`` distinct tokens of the
    training texts; ``n_known`` tokens have ``c > 0``.  Null text is empty and
    consists of its end.  Repeated rows count and score each; a null id trains.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), utf8(F.col("text")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) + 1

    pairs = np.zeros((256, 256))
    found = texts.where("not held_out").select("text").mapInArrow(_byte_pairs, "pair bigint, n bigint")
    for pair, n in found.groupBy("pair").agg(F.sum("n")).collect():  # 65,536 rows at most
        pairs[pair >> 8, pair & 255] = n

    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")
    # Block and count share a number, so that both uses below read one shuffle.
    observed = blocked.mapInArrow(_observed, "key bigint not null, packed bigint not null").repartition("key")
    counts = observed.groupBy("key").agg(F.sum(F.expr(f"packed & {(1 << COUNT_BITS) - 1}")).alias("n"))
    # Byte strings meet by their last two context bytes, words in as many groups.
    family = F.when(F.col("key") < 0, -1 - F.pmod("key", F.lit(256))).otherwise(F.expr("shiftright(key, 8) & 65535"))
    values = counts.groupBy(family.alias("family")).applyInPandas(
        _valuer(spark.sparkContext.broadcast(pairs)), "key bigint, value double"
    )
    sent = observed.join(values, "key").select(F.expr(f"shiftright(packed, {COUNT_BITS})").alias("block"), "key", "value")
    scored = blocked.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        _score_block, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, score double"
    )
    is_word = F.col("key") < 0
    training = counts.agg(F.struct(
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).alias("tokens"),
        F.count(F.when(is_word & (F.col("n") > 0), 1)).alias("distinct"),
    ).alias("training")).scalar()
    return scored.withColumn("training", training).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.col("training.tokens").alias("train_tokens"),
        F.expr("log_counts - n_tokens * log10(training.tokens + training.distinct + 1)").alias("base_score"), "score",
    )


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read(spark, tables_dir, "documents"))
