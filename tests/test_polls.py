"""Poll assignment and the high-water mark against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from postpulse.operators.polls import assign_polls, prefix_max, replay_mark

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def brute_force_assign(rows, polls):
    """For each row time, the first (polled_at, poll_id) at or after it."""
    out = []
    for landed in rows:
        seen = [(p_at, pid) for pid, p_at in polls if p_at >= landed]
        out.append(min(seen)[1] if seen else None)
    return out


def make_case(seed: int):
    """Random landing and poll times made up for the test."""
    rng = random.Random(seed)
    polls = [(pid, ts(rng.choice([rng.uniform(0, 20000), 600 * rng.randint(0, 30)]))) for pid in rng.sample(range(1000), 25)]
    polls.append((5000, polls[0][1]))  # two polls at the same time
    rows = [ts(rng.uniform(-100, 21000)) for _ in range(300)]
    rows += [rows[0]] * 40  # many copies of one landing time
    rows += [polls[3][1]]  # a row landing exactly at a poll
    return rows, polls


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize(
    "bucket_seconds, per_partition, broadcast",
    [(900, 1_000_000, True), (7, 1, True), (900, 1_000_000, False), (60, 2, False), (7, 1, False)],
)
def test_assignment_matches_brute_force(spark, seed, bucket_seconds, per_partition, broadcast):
    rows, polls = make_case(seed)
    rows_df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i long, landed_at timestamp")
    polls_df = spark.createDataFrame(polls, "poll_id long, polled_at timestamp")
    got = assign_polls(
        rows_df, polls_df, bucket_seconds=bucket_seconds, rows_per_partition=per_partition, broadcast=broadcast
    )
    by_row = {r["i"]: r["poll_id"] for r in got.collect()}
    assert len(by_row) == len(rows)
    assert [by_row[i] for i in range(len(rows))] == brute_force_assign(rows, polls)


def test_prefix_max_matches_running_max(spark):
    rng = random.Random(7)
    rows = [(i, ts(rng.uniform(0, 50000)), rng.choice([None, f"v{rng.randint(0, 99):02d}"])) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, t timestamp, v string")
    got = {r["k"]: (r["_max_before"], r["_max_through"]) for r in prefix_max(df, "t", "k", "v", 300).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best = None
    for k, _, v in ordered:
        through = max([x for x in (best, v) if x is not None], default=None)
        assert got[k] == (best, through)
        best = through


def test_mark_replay_example(spark):
    # Poll 0 sees four rows, poll 1 two, poll 2 two; dates are stored strings.
    rows = [
        (0, "2020-01-01 00:00:00"), (0, "2024-01-01 00:00:10"), (0, "2024-01-01 00:00:10"),
        (1, "2024-01-01 00:00:10"), (1, "2024-01-01 00:00:05"), (1, None),
        (2, "2024-01-01 00:00:20"), (2, "2024-01-01 00:00:11"),
    ]
    df = spark.createDataFrame(
        [(i, p, ts(100 * p), d) for i, (p, d) in enumerate(rows)],
        "write_id long, poll_id long, polled_at timestamp, created_date string",
    )
    fates = {r["write_id"]: (r["fate"], r["mark"]) for r in replay_mark(df).collect()}
    assert [fates[i][0] for i in range(len(rows))] == ["tie", "kept", "kept", "tie", "late", "late", "kept", "kept"]
    assert fates[3][1] == "2024-01-01 00:00:10"
    assert fates[6][1] == "2024-01-01 00:00:10"


def test_no_polls_means_no_assignment(spark):
    rows_df = spark.createDataFrame([(1, ts(10))], "i long, landed_at timestamp")
    polls_df = spark.createDataFrame([], "poll_id long, polled_at timestamp")
    assert [r["poll_id"] for r in assign_polls(rows_df, polls_df).collect()] == [None]


def test_rows_after_last_poll_are_unseen(spark):
    rows_df = spark.createDataFrame([(1, ts(10)), (2, ts(1000))], "i long, landed_at timestamp")
    polls_df = spark.createDataFrame([(7, ts(500))], "poll_id long, polled_at timestamp")
    got = {r["i"]: r["poll_id"] for r in assign_polls(rows_df, polls_df).collect()}
    assert got == {1: 7, 2: None}


def test_one_poll_a_second_needs_no_shuffle_of_the_rows(spark):
    polls = spark.createDataFrame([(i, ts(i)) for i in range(3000)], "poll_id long, polled_at timestamp")
    rows = spark.createDataFrame([(i, ts(i * 7.3)) for i in range(400)], "i long, landed_at timestamp")
    assigned = assign_polls(rows, polls)
    assert "_salt" not in assigned._jdf.queryExecution().optimizedPlan().toString()
    times = [(i, ts(i)) for i in range(3000)]
    got = {r["i"]: r["poll_id"] for r in assigned.collect()}
    assert [got[i] for i in range(400)] == brute_force_assign([ts(i * 7.3) for i in range(400)], times)
