"""Community influence against an exact solution of its equations."""

from __future__ import annotations

import numpy as np
from support import diff, rows_of_duckdb, rows_of_spark

from postpulse.plans import influence
from postpulse.sources import tables


def solved(names: list[str], weights: dict[tuple[str, str], int]) -> dict[str, float]:
    """Scores from a dense linear system."""
    n, place = len(names), {name: i for i, name in enumerate(names)}
    w = np.zeros((n, n))
    for (a, b), weight in weights.items():
        if a != b:
            w[place[a], place[b]] = weight
    out = w.sum(axis=1, keepdims=True)
    steps = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * steps.T, np.full(n, 0.15 / n)), strict=True))


def test_references_equal_the_reference_sql(spark, duck, tables_dir):
    found = rows_of_spark(influence.community_references(tables.feed_posts(spark, tables_dir)))
    expected = rows_of_duckdb(duck, influence.COMMUNITY_REFERENCES_SQL)
    assert found == expected, diff(found, expected)


def test_scores_solve_their_equations(spark, duck, tables_dir):
    weights = {(a, b): n for a, b, n in duck.execute(influence.COMMUNITY_REFERENCES_SQL).fetchall()}
    names = {c for (c,) in duck.execute("SELECT DISTINCT lower(community) FROM feed_posts").fetchall()} | {b for _, b in weights}
    expected = solved(sorted(names), weights)
    found = {r.community: r for r in influence.community_influence(spark, tables_dir).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[c].score - expected[c]) for c in expected) < 1e-11
    assert all(found[c].references == sum(n for (a, b), n in weights.items() if b == c != a) for c in expected)


def test_no_posts_have_no_influence(spark, scratch):
    tables_dir = f"{scratch}/tables"
    spark.createDataFrame([], "post_id string, community string, selftext string").write.parquet(f"{tables_dir}/feed_posts.parquet")
    assert influence.community_influence(spark, tables_dir).count() == 0
