"""A quality classifier for documents: random-indexing word vectors and a small network.

Every word has a sparse random index vector.  Its word vector adds the index
vectors of the words around it in the training texts.  A document is the mean
of its word vectors, and a two-layer network turns that into a probability,
calibrated by a temperature on rows the network did not learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import plain, read

BUCKETS = 1 << 15
DIMENSIONS = 48
NEIGHBOURS = 2
HIDDEN = 32
TRAINING_ROWS = 4_000
TEXTS_AT_ONCE = 100
CACHED_WORDS = 400_000
THRESHOLD = 0.3

# Words that stand for how a token is written rather than which one it is.
UPPER, MARKED, AGAIN, EARLIER, LINE_AGAIN = range(5)
MARKS = 5
find_tokens = re.compile(r"\w+|[^\w\s]+").findall


class WordIds(dict):
    """Vector rows of tokens: a hash bucket, plus flags for upper case and marks."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        flags = (len(token) > 1 and token.isupper()) << UPPER | (not token[0].isalnum() and token not in ".,") << MARKED
        bucket = MARKS + xxhash.xxh64_intdigest(token.lower()) % BUCKETS
        self[token] = found = bucket << MARKS | flags
        return found


def token_rows(text: str, ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Vector rows of a text's tokens, and how often each writing mark occurs."""
    tokens = find_tokens(text)
    coded = np.fromiter(map(ids.__getitem__, tokens), np.int64, len(tokens))
    rows = coded >> MARKS
    marks = np.zeros(MARKS)
    marks[UPPER] = np.count_nonzero(coded & 1 << UPPER)
    marks[MARKED] = np.count_nonzero(coded & 1 << MARKED)
    marks[AGAIN] = np.count_nonzero(rows[1:] == rows[:-1])
    marks[EARLIER] = len(rows) - len(np.unique(rows))
    lines = [line for line in text.split("\n") if line]
    marks[LINE_AGAIN] = len(rows) * (1 - len(set(lines)) / len(lines)) if lines else 0
    return rows, marks


def index_vectors() -> np.ndarray:
    """Sparse ternary index vectors, the same in every process."""
    draws = np.random.default_rng(7).random((MARKS + BUCKETS, DIMENSIONS), np.float32)
    vectors = (draws < 0.1).astype(np.float32) - (draws > 0.9)
    vectors[:MARKS] = 0
    return vectors


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Index vectors plus the direction of the neighbours' index vectors in the given texts."""
    index = index_vectors()
    context = np.zeros_like(index)
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        rows = np.concatenate([np.append(t, np.zeros(NEIGHBOURS, np.int64)) for t in texts[at:at + TEXTS_AT_ONCE]])
        order = np.argsort(rows, kind="stable")
        firsts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        for offset in (o for o in range(-NEIGHBOURS, NEIGHBOURS + 1) if o):
            context[rows[order][firsts]] += np.add.reduceat(index[np.roll(rows, offset)[order]], firsts, axis=0)
    context /= np.linalg.norm(context, axis=1, keepdims=True) + 1e-9
    index += context
    index[:MARKS] = 0
    return index


def pooled(rows: np.ndarray, marks: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of a text, its length, and the shares of its writing marks."""
    features = np.zeros(DIMENSIONS + MARKS + 2, np.float32)
    if len(rows):
        counts = len(rows)
        features[:DIMENSIONS] = vectors[rows].mean(axis=0)
        features[DIMENSIONS] = np.linalg.norm(features[:DIMENSIONS]) * min(counts, 400) ** 0.5
        features[DIMENSIONS + 1:-1] = np.sqrt(marks / counts)
        features[-1] = np.log1p(counts)
    return features


@dataclass
class Network:
    """Two dense layers over standardized features, with a calibration temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((features - self.mean) / self.scale @ a + b) @ c + d

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, steps: int = 600) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest."""
    random = np.random.default_rng(11)
    held = random.permutation(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
    x, y = features[~held].astype(np.float64), labels[~held].astype(np.float64)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, [
        random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
    ])
    x = (x - net.mean) / net.scale
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    for step in range(1, steps + 1):
        a, b, c, d = net.layers
        hidden = np.tanh(x @ a + b)
        error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y) / len(y)
        back = np.outer(error, c) * (1 - hidden**2)
        gradients = [x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c, error.sum(keepdims=True)]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            net.layers[i] = net.layers[i] - 0.02 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        logits, truth = net.logits(features[held]), labels[held]
        candidates = np.geomspace(0.5, 8, 60)
        losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in candidates]
        net.temperature = float(candidates[int(np.argmin(losses))])
    return net


def fit(texts: list[str], labels: list[int]) -> tuple[np.ndarray, Network]:
    """Word vectors and a network learned from labelled texts."""
    ids = WordIds()
    split = [token_rows(t, ids) for t in texts]
    vectors = word_vectors([rows for rows, _ in split])
    return vectors, train_network(np.array([pooled(r, m, vectors) for r, m in split]), np.array(labels))


def quality_scorer(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = TRAINING_ROWS):
    """A function of a text column giving the probability of good quality.

    It learns from at most ``max_rows`` labelled documents, picked by a hash of
    their id so that every source and length can be among them; ``usable``
    narrows the choice.  Only this bounded sample reaches the driver.  Without
    both good and bad examples every text scores 0.5.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = docs.where(usable) if usable is not None else docs
    # Choosing ids first keeps texts out of the sort.
    ids = chosen.select("doc_id").join(known, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = chosen.select("doc_id", plain(F.col("text")).alias("text")).join(F.broadcast(ids), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    model = fit(rows["text"].tolist(), rows["quality"].tolist()) if rows["quality"].nunique() == 2 else None
    shared = docs.sparkSession.sparkContext.broadcast(model and (model[0], vars(model[1])))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if shared.value is None:
            for texts in batches:
                yield pd.Series(np.full(len(texts), 0.5))
            return
        vectors, network, ids = shared.value[0], Network(**shared.value[1]), WordIds()
        for texts in batches:
            features = np.array([pooled(*token_rows(t, ids), vectors) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(network.probabilities(features) if len(texts) else [], dtype=float)

    return lambda text: score(plain(text))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    Rows whose ``crc32`` of the id as text is divisible by five are held out:
    the model never sees their labels.  ``predicted`` is 1 from a score of 0.3.
    Null text scores like empty text; a null id is not held out and never used
    for learning.  Repeated rows score alike.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    score = quality_scorer(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
