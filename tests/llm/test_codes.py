"""Vector codes against an exhaustive search, on small and odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, units string, row string"


def exhaustive(rows: list[tuple]) -> tuple[dict, np.ndarray]:
    """Code and error per id, comparing every part with every entry."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    units = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * codes.SCALE).astype(np.int64)
    points = units.reshape(len(kept), codes.PARTS, -1)
    entries = points[np.lexsort((*units.T[::-1], [r[0] for r in kept]))[:codes.ENTRIES]].copy()

    def assigned():
        distance = ((points[:, None] - entries[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(codes.ROUNDS):
        found, _ = assigned()
        for part in range(codes.PARTS):
            for entry in range(len(entries)):
                if (found[:, part] == entry).any():
                    entries[entry, part] = points[found[:, part] == entry, part].sum(axis=0) // (found[:, part] == entry).sum()
    found, distance = assigned()
    return {r[0]: (bytes(f.tolist()), int(d.sum())) for r, f, d in zip(kept, found, distance, strict=True)}, entries


def coded(spark, rows):
    frame = spark.createDataFrame([(*r, None, "x", "x") for r in rows], SCHEMA)
    vectors = codes.whole_vectors(frame.select("vec_id", "label", "embedding", "code"), "embedding")
    books = codes.fit_codebooks(vectors, "vec_id")
    return {r.row.vec_id: (bytes(r.code), r.error) for r in codes.encode(vectors, books).collect()}, books


def test_codes_equal_an_exhaustive_search(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=8).astype(np.float32).tolist(), i % 3) for i in range(600)]
    rows += [(1000 + i, rows[3][1], None) for i in range(200)]  # a third of the rows are one vector
    rows += [(2000, None, 1), (2001, [1.0] * 7 + [None], 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 1)]
    found, books = coded(spark, rows)
    expected, entries = exhaustive(rows)
    assert found == expected
    assert (books.transpose(1, 0, 2) == entries).all()


def test_tables_smaller_than_a_codebook(spark):
    rows = [(3, [0.5] * 4, 1), (1, [-0.25] * 4, None), (2, [0.5] * 4, 1)]
    assert coded(spark, rows)[0] == exhaustive(rows)[0] == {1: (b"\0" * 4, 0), 2: (b"\1" * 4, 0), 3: (b"\1" * 4, 0)}
    assert coded(spark, [(1, None, 1)])[0] == coded(spark, [])[0] == {}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(-6, 6), min_size=3, max_size=3), min_size=1, max_size=40), st.integers(1, 20))
def test_search_outward_from_the_sum_finds_the_lowest_nearest_entry(rows, n_entries):
    points = np.array(rows, np.int64)
    entries = points[:n_entries] // 2
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    found, best = codes.nearest(points, entries)
    assert (found == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_unusable_shapes_are_named(spark):
    with pytest.raises(Exception, match="one length"):
        coded(spark, [(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)])
