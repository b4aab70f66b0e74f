"""Merkle proofs against a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from postpulse.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, path string, n string, tree string"


def joined(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climbed(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some digests and, for each, what stands beside it on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                beside = ("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop]))
                for leaf in owners[i]:
                    paths[leaf].append(beside)
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [joined(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, s or ""))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources]
    trees = [climbed([leaf_of(r) for r in group]) for group in groups]
    root, upper = climbed([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), above in zip(groups, trees, upper, strict=True):
        for row, path in zip(group, paths, strict=True):
            beside = joined(*[a + b for a, b in path + above])
            found.append((str(row[0]), leaf_of(row), subroot, root, beside))
    return sorted(found)


def table(spark, rows, copied="text"):
    made = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    return made.withColumn("received", F.struct("doc_id", "source", "lang", "n_chars", F.expr(copied).alias("text")))


def rows_of(source: str | None, count: int, first: int = 0) -> list[tuple]:
    return [(first + i, f"tèxt {i}", "en", source, i) for i in range(count)]


ODD = [*rows_of("b", 260), *rows_of(None, 4, 500), *rows_of("é", 1, 700), *rows_of("a", 82, 800), (None, None, None, "b", None)]


def test_proofs_equal_those_of_a_plain_tree(spark):
    rows = ODD + [(3, "tèxt 3", "en", "b", 3)] * 100 + [(3, "other text", "en", "b", 3)]
    found = manifest.audited(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_copies_are_found(spark):
    found = manifest.audited(table(spark, ODD, "if(doc_id % 7 = 0, concat(text, '.'), text)")).collect()
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in ODD if r[0] is not None and r[0] % 7 == 0}


@pytest.mark.parametrize("count", [0, 1, 3, 81, 82])
def test_small_tables(spark, count):
    rows = rows_of("only", count)
    found = manifest.audited(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == (expected(rows) if rows else [])
