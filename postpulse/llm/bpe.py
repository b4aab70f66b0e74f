"""Byte-pair encoding of documents through an index of pair occurrences.

Texts are cut into words as the tokenizer does, and every distinct new word of
a stretch of documents goes into one array of symbols.  An index maps each
mergeable pair to all its positions.  Merges then run in ascending rank, each
over its own positions only, and the pairs a merge creates join the index.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import plain, read

STRETCH_BYTES = 2_000_000
CACHED_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 up, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE tokenizer with word ends, read from its JSON description."""

    def __init__(self, description: bytes):
        spec = json.loads(description)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in {**vocab, **special}.items()}
        self.width = len(vocab)
        self.merges, self.ranks = [], {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair = vocab[left], vocab[right]
            self.merges.append((*pair, vocab[left + right]))
            self.ranks[pair[0] * self.width + pair[1]] = rank
        self.inner = [vocab[s] for s in byte_symbols()]
        self.last = [vocab[s + suffix] for s in byte_symbols()]
        self.special = special
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall
        self.known = {s: np.uint32(i).tobytes() for s, i in special.items()}

    def words(self, text: str) -> list[str]:
        """Special tokens and normalized words of a text, in order."""
        if not any(s in text for s in self.special):
            return self._plain_words(text)
        found = []
        for part in self.cut_special.split(text):
            found += [part] if part in self.special else self._plain_words(part)
        return found

    def _plain_words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Lower case goes character by character: a sigma has one form wherever it stands.
        return self.find_words(text.replace("Σ", "σ").lower())

    def learn(self, words: set[str]) -> None:
        """Encode new words together and remember their ids."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {s: np.uint32(i).tobytes() for s, i in self.special.items()}
            new = [w for w in words if w not in self.known]
        symbols, after, before, starts = [], [], [], []
        for word in new:
            data = word.encode()
            start = len(symbols)
            starts.append(start)
            symbols += [self.inner[b] for b in data]
            symbols[-1] = self.last[data[-1]]
            after += [*range(start + 1, start + len(data)), -1]
            before += [-1, *range(start, start + len(data) - 1)]
        self._merge(symbols, after, before)
        for word, start in zip(new, starts, strict=True):
            ids, at = [], start
            while at >= 0:
                ids.append(symbols[at])
                at = after[at]
            self.known[word] = np.array(ids, "<u4").tobytes()

    def _merge(self, symbols: list[int], after: list[int], before: list[int]) -> None:
        rank_of, width, places = self.ranks.get, self.width, {}
        for at, following in enumerate(after):
            if following >= 0 and (rank := rank_of(symbols[at] * width + symbols[following])) is not None:
                places.setdefault(rank, []).append(at)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            positions = places.pop(rank)
            if left == right:
                positions.sort()  # in a run of equal symbols the leftmost pair merges first
            for at in positions:
                gone = after[at]
                if symbols[at] != left or gone < 0 or symbols[gone] != right:
                    continue
                symbols[at], symbols[gone] = merged, -1
                after[at] = following = after[gone]
                preceding = before[at]
                created = []
                if following >= 0:
                    before[following] = at
                    created.append((at, merged * width + symbols[following]))
                if preceding >= 0:
                    created.append((preceding, symbols[preceding] * width + merged))
                for place, pair in created:
                    new = rank_of(pair)
                    if new is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(active, new)
                        places[new].append(place)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.words(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The token strings of encoded ids, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows of about ``STRETCH_BYTES`` of text, so that little is in memory at once."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.flatnonzero(np.diff(sizes // STRETCH_BYTES, append=-1)) + 1
    start = 0
    for end in ends.tolist():
        yield batch.slice(start, end - start)
        start = end


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: ``doc_id, tokens, decoded``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the
    layout of packed training shards; ``decoded`` is the text read back from
    them.  Null, empty and blank texts have no tokens and decode to ''.
    Repeated rows are encoded each.  The vocabulary file is read once, where
    the job starts, and sent to the workers.
    """
    with open(tokenizer_path, "rb") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordBpe(description.value)
        for batch in batches:
            for rows in stretches(batch):
                tokens = tokenizer.encode_all(rows.column("text").to_pylist())
                decoded = pa.array([tokenizer.decode(t) for t in tokens], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(tokens, pa.binary()), decoded], ["doc_id", "tokens", "decoded"]
                )

    schema = docs.select("doc_id").schema.add("tokens", "binary").add("decoded", "string")
    return docs.select("doc_id", plain(F.col("text")).alias("text")).mapInArrow(encoded, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenize(read(spark, tables_dir, "documents"), path).select(
        "doc_id",
        F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
