"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's 64-bit fingerprint has a bit set where over half of its shingle
hashes have it.  Documents link when their fingerprints differ in few bits.
Distinct fingerprints are spread over shards by a vantage-point tree: each node
splits them by Hamming distance to one fingerprint, and the triangle inequality
tells which other shards can hold a partner.  A fingerprint lives in one shard
and visits the shards across every boundary it is close to, so each linked pair
meets exactly once.  Inside a shard the same splitting goes on in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.components import component_roots
from postpulse.llm.texts import read, saved, utf8

SHARD_FINGERPRINTS = 32_000
ROUTING_SAMPLE = 8_192
LEAF = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a text; zero when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-shingle_words] + 1))
    spans = zip(starts.tolist(), ends[shingle_words - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in spans), np.uint64, len(starts))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_udf(shingle_words: int):
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints


def _split(vantage, radius, points, home, reach):
    """Rows for both sides of a node: ``(inner rows, home there), (outer rows, home there)``.

    A resident goes to its own side.  Partners of an inner resident can lie
    outside only if it is within ``reach`` of the boundary, and then it visits
    the outer side.  Visitors go wherever the triangle inequality allows.
    """
    distance = np.bitwise_count(points ^ vantage).astype(np.int16)
    inner = distance <= radius
    into = np.flatnonzero(np.where(home, inner, distance <= radius + reach))
    out = np.flatnonzero(distance > radius - reach)
    return (into, home[into]), (out, home[out] & ~inner[out])


def routing_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage points and radii of a full tree, level by level, fitted on a sample."""
    nodes, level = [], [sample]
    for _ in range(depth):
        below = []
        for points in level:
            vantage = points[len(points) // 2] if len(points) else np.uint64(0)
            distance = np.bitwise_count(points ^ vantage)
            radius = int(np.median(distance)) if len(points) else 32
            nodes.append((int(vantage), radius))
            below += [points[distance <= radius], points[distance > radius]]
        level = below
    return nodes


def _shards(nodes, node, points, rows, home, reach) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, rows, home there)`` for every shard that the given rows live in or visit."""
    if node >= len(nodes):
        yield node - len(nodes), rows, home
        return
    vantage, radius = nodes[node]
    for side, (kept, at_home) in enumerate(_split(np.uint64(vantage), radius, points[rows], home, reach)):
        if len(kept):
            yield from _shards(nodes, 2 * node + 1 + side, points, rows[kept], at_home, reach)


def _router(nodes: list[tuple[int, int]], reach: int):
    @F.pandas_udf("array<struct<shard:int,home:boolean>>")
    def shards(fingerprints: pd.Series) -> pd.Series:
        points = fingerprints.to_numpy(np.int64).view(np.uint64)
        visits = [[] for _ in points]
        everyone = np.arange(len(points))
        for shard, rows, home in _shards(nodes, 0, points, everyone, np.ones(len(points), bool), reach):
            for row, at_home in zip(rows.tolist(), home.tolist(), strict=True):
                visits[row].append({"shard": shard, "home": at_home})
        return pd.Series(visits)

    return shards


def _leaf_links(points, rows, home, reach):
    """Links ``(row, row)`` that join residents of a leaf with all they reach, one per row."""
    residents = rows[home]
    near = np.bitwise_count(points[residents][:, None] ^ points[rows]) <= reach
    if np.count_nonzero(near) == len(residents):
        return rows[:0], rows[:0]
    label, none = np.arange(len(residents)), len(residents)
    while True:
        touched = np.where(near, label[:, None], none).min(axis=0)
        lower = np.where(near, touched, none).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    linked = touched < none
    return rows[linked], residents[touched[linked]]


def _search(points, rows, home, reach, links) -> None:
    """Collect the links of a shard, splitting it further until leaves are small."""
    if not home.any():
        return
    if home.sum() > LEAF:
        residents = points[rows[home]]
        vantage = residents[len(residents) // 2]
        radius = int(np.median(np.bitwise_count(residents ^ vantage)))
        sides = _split(vantage, radius, points[rows], home, reach)
        if all(at_home.any() for _, at_home in sides):
            for kept, at_home in sides:
                _search(points, rows[kept], at_home, reach, links)
            return
    residents = np.flatnonzero(home)
    for at in range(0, len(residents), LEAF):  # residents that no distance separates meet in blocks
        block = np.zeros(len(rows), bool)
        block[residents[at:at + LEAF]] = True
        links.append(_leaf_links(points, rows, block, reach))


def lowest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row is linked with, directly or through others."""
    root = np.arange(size)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _linker(reach: int):
    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("fingerprint")
        points = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        links: list = []
        _search(points, np.arange(len(points)), shard["home"].to_numpy(bool), reach, links)
        a, b = (np.concatenate([x[i] for x in links] or [np.zeros(0, np.int64)]) for i in (0, 1))
        root = lowest_linked(len(points), a, b)
        linked = np.flatnonzero(root != np.arange(len(points)))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[root[linked]].view(np.int64)})

    return link


def fingerprint_links(distinct: DataFrame, reach: int, shard_size: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``reach`` bits.

    Each shard returns at most one link per fingerprint it holds: enough to
    connect what belongs together without listing every pair of a large group.
    The tree's upper levels are fitted on ``ROUTING_SAMPLE`` fingerprints; all
    fingerprints are routed through it.
    """
    count = distinct.count()
    depth = max(0, math.ceil(math.log2(max(1, count / shard_size))))
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(ROUTING_SAMPLE).toPandas()
    nodes = routing_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), depth)
    routed = distinct.select("fingerprint", F.explode(_router(nodes, reach)("fingerprint")).alias("at"))
    return (
        routed.select("fingerprint", "at.shard", "at.home")
        .groupBy("shard")
        .applyInPandas(_linker(reach), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits.  A text with fewer than ``shingle_words`` words is one shingle; null
    text and text without words have fingerprint zero and link like any other.
    Repeated rows share a component.  A null ``doc_id`` never names one unless
    all ids in it are null.  An empty table gives no rows.
    """
    prints = saved(docs.select("doc_id", _fingerprint_udf(shingle_words)(utf8(F.col("text"))).alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))
