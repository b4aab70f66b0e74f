"""SimHash groups and link components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from postpulse.llm import simhash
from postpulse.llm.components import component_roots


def brute_groups(points: list[int], reach: int) -> list[int]:
    group = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= reach and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two three four five two three four five six".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"One two THREE four\nfive two three four five six", 4) == want
    assert simhash.fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("shard_size", [40, 10_000])
def test_links_connect_what_brute_force_connects(spark, shard_size):
    """Random fingerprints with chains, dense groups and extremes, over one or many shards."""
    random.seed(5)
    points = {0, 1, 2**64 - 1, 2**63}
    while len(points) < 600:
        start = random.getrandbits(64)
        for _ in range(random.choice([1, 1, 30])):
            points.add(start)
            for _ in range(random.randint(1, 5)):
                start ^= 1 << random.randrange(64)
    points = sorted(points)
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    distinct = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    links = simhash.fingerprint_links(distinct, 4, shard_size).collect()
    at = {p: i for i, p in enumerate(signed)}
    a, b = np.array([[at[x.a], at[x.b]] for x in links]).T
    assert simhash.lowest_linked(len(points), a, b).tolist() == brute_groups(points, 4)
    assert all((points[i] ^ points[j]).bit_count() <= 64 for i, j in zip(a, b, strict=True))


def test_component_roots_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (101, 101)]
    random.shuffle(chain)
    found = dict(component_roots(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 103: 100}
    assert component_roots(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_groups_name_the_smallest_document(spark):
    base = " ".join(f"word{i}" for i in range(6000))
    rows = [(5, base, "x"), (3, base.replace("word200", "other"), "x"), (9, "something else entirely is written here", "x")]
    rows += [(7, None, "x"), (8, " ", "x"), (9, rows[2][1], "x"), (None, base, None)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    found = sorted((str(r.doc_id), r.component_id) for r in simhash.near_duplicates(made).collect())
    assert found == [("3", 3), ("5", 3), ("7", 7), ("8", 7), ("9", 9), ("9", 9), ("None", 3)]
    assert simhash.near_duplicates(made.limit(0)).count() == 0
