"""Poll assignment and the high-water mark, as distributed Spark plans.

The metrics job polls the raw store; a poll sees every row landed at or
before its ``polled_at``.  A row therefore belongs to the *first* poll, in
``(polled_at, poll_id)`` order, at or after its ``landed_at`` -- an as-of join,
which Spark does not have.  :func:`assign_polls` builds it two ways:

* **Broadcast intervals**, when one small aggregation over the poll table
  shows it is within fixed bounds.  Poll times cut the timeline into
  disjoint intervals ``(previous poll, poll]``; each interval is listed under
  the time buckets it overlaps and broadcast, and every row finds its
  interval with a hash lookup on its bucket.  The rows are never shuffled.
* **A windowed lookup** otherwise.  Distinct landing times and polls are
  unioned and cut into time buckets; ordering each bucket by time descending
  and taking the running minimum of the poll struct gives every time the
  next poll in its bucket, and a small carry table with one row per bucket
  supplies the first poll of a later bucket.  A bucket with many landing
  times is split into salted sub-partitions (the salt is a hash of the time,
  stable across task retries) and its polls are copied into each.  The
  result is joined back to the rows on landing time.

Neither way forms row/poll pairs or collects data to the driver.

The high-water mark is a running maximum over polls (:func:`prefix_max`),
computed per time bucket plus one carry row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.patterns import INITIAL_MARK

DEFAULT_BUCKET_SECONDS = 900
DEFAULT_ROWS_PER_PARTITION = 1_000_000

_POLL = "_poll"
_BUCKET = "_bucket"
_SALT = "_salt"
_KIND = "_kind"
_TIME = "_time"


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Whole time buckets of ``bucket_seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def poll_order(polls: DataFrame) -> DataFrame:
    """Polls with a ``_poll`` struct that orders them by (polled_at, poll_id)."""
    return polls.select(
        "poll_id", "polled_at", F.struct("polled_at", "poll_id").alias(_POLL)
    )


def poll_lookup(
    times: DataFrame,
    polls: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
) -> DataFrame:
    """Map each distinct ``_time`` in ``times`` to the first poll at or after it.

    Returns ``_time``, ``poll_id`` and ``polled_at`` (null when no poll comes at
    or after that time).  ``times`` must hold distinct, non-null values.
    """
    keys = times.withColumn(_BUCKET, time_bucket(F.col(_TIME), bucket_seconds))

    # Keys per bucket decide how many salted sub-partitions each bucket gets.
    # One row per bucket: the table is bounded by the time span, not the data.
    salts = (
        keys.groupBy(_BUCKET)
        .count()
        .select(
            _BUCKET,
            F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(rows_per_partition))).cast("long").alias("_salts"),
        )
    )
    keys_s = (
        keys.join(salts, _BUCKET)
        .withColumn(_SALT, F.pmod(F.xxhash64(_TIME), F.col("_salts")))
        .select(_BUCKET, _SALT, _TIME, F.lit(0).alias(_KIND),
                F.lit(None).cast("struct<polled_at:timestamp,poll_id:bigint>").alias(_POLL))
    )

    ordered = poll_order(polls).withColumn(_BUCKET, time_bucket(F.col("polled_at"), bucket_seconds))
    # Each poll is copied into every salted sub-partition of its bucket.
    polls_s = (
        ordered.join(salts, _BUCKET)
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1)))
        .select(_BUCKET, _SALT, F.col("polled_at").alias(_TIME), F.lit(1).alias(_KIND), _POLL)
    )

    events = keys_s.unionByName(polls_s)
    latest_first = Window.partitionBy(_BUCKET, _SALT).orderBy(
        F.col(_TIME).desc(), F.col(_KIND).desc(), F.col(f"{_POLL}.poll_id").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = events.withColumn("_next", F.min(_POLL).over(latest_first)).where(F.col(_KIND) == 0)

    # First poll strictly after each bucket, from one row per bucket.
    firsts = ordered.groupBy(_BUCKET).agg(F.min(_POLL).alias("_first"))
    buckets = salts.select(_BUCKET).join(firsts, _BUCKET, "full_outer")
    later = Window.orderBy(F.col(_BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(_BUCKET, F.min("_first").over(later).alias("_carry"))

    found = F.coalesce(F.col("_next"), F.col("_carry"))
    return in_bucket.join(carry, _BUCKET, "left").select(
        _TIME, found.poll_id.alias("poll_id"), found.polled_at.alias("polled_at")
    )


# Poll intervals are broadcast only under these bounds: at most this many
# polls, and at most this many polls in any one bucket (each row compares
# against the intervals of its bucket).
BROADCAST_MAX_POLLS = 200_000
BROADCAST_MAX_PER_BUCKET = 64


def _interval_plan(polls: DataFrame):
    """Size facts of the poll table, from one small aggregation.

    Buckets are as wide as polls are apart on average, so there are about as
    many buckets as polls, whatever the polling rate.
    """
    per_time = polls.groupBy("polled_at").agg(F.min("poll_id").alias("poll_id"))
    at = F.unix_micros("polled_at")
    n, first, last = per_time.agg(F.count(F.lit(1)), F.min(at), F.max(at)).first()
    if not n:
        return None
    width = (last - first) // (n * 1_000_000) + 1
    busiest = (
        per_time.groupBy(time_bucket(F.col("polled_at"), width).alias("b")).count().agg(F.max("count")).first()[0]
    )
    return n, width, busiest, first // (width * 1_000_000)


def _assign_by_broadcast(rows: DataFrame, polls: DataFrame, time_col: str, width: int, first: int) -> DataFrame:
    """As-of assignment by a broadcast lookup of poll intervals.

    Polls sharing a ``polled_at`` keep the smallest ``poll_id``; sorted by
    time they cut the timeline into disjoint intervals ``(previous, polled_at]``
    (the first one open to the past).  Each interval is listed under every
    bucket it overlaps, and each row looks up its bucket -- clamped to the
    first poll's bucket, which covers all earlier landings -- and keeps the
    interval holding its landing time.
    """
    per_time = polls.groupBy("polled_at").agg(F.min("poll_id").alias("poll_id"))
    # One row per distinct poll time, bounded by BROADCAST_MAX_POLLS.
    ordered = Window.orderBy("polled_at")
    intervals = per_time.select(
        "poll_id", "polled_at", F.lag("polled_at").over(ordered).alias("_after")
    )
    first_bucket = F.lit(first).cast("long")
    lo = F.coalesce(time_bucket(F.col("_after"), width), first_bucket)
    spread = intervals.select(
        "poll_id", "polled_at", "_after",
        F.explode(F.sequence(lo, time_bucket(F.col("polled_at"), width))).alias(_BUCKET),
    )
    t = F.col(time_col)
    keyed = rows.withColumn(_BUCKET, F.greatest(time_bucket(t, width), first_bucket))
    inside = (F.col("_after").isNull() | (t > F.col("_after"))) & (t <= F.col("polled_at"))
    joined = keyed.join(F.broadcast(spread), (keyed[_BUCKET] == spread[_BUCKET]) & inside, "left")
    return joined.select(*rows.columns, "poll_id", "polled_at")


def assign_polls(
    rows: DataFrame,
    polls: DataFrame,
    time_col: str = "landed_at",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
    broadcast: bool = True,
) -> DataFrame:
    """Add ``poll_id`` and ``polled_at`` of the first poll that sees each row.

    ``polls`` needs ``poll_id`` and ``polled_at``.  A row is seen by a poll
    whose ``polled_at`` is at or after the row's ``time_col``; among those the
    first by ``(polled_at, poll_id)`` wins.  Rows landed after the last poll
    get nulls.  Every input row appears once in the output.

    When the poll table is within the broadcast bounds (checked by one small
    aggregation over it), the poll intervals are broadcast and the rows are
    never shuffled.  Otherwise the lookup runs over distinct landing times
    (copies collapse before any shuffle) and is joined back on that time;
    adaptive execution broadcasts a small lookup or splits a landing time
    shared by very many rows.
    """
    if broadcast:
        plan = _interval_plan(polls)
        if plan is None:
            return rows.select("*", F.lit(None).cast("bigint").alias("poll_id"), F.lit(None).cast("timestamp").alias("polled_at"))
        n, width, busiest, first = plan
        if n <= BROADCAST_MAX_POLLS and busiest <= BROADCAST_MAX_PER_BUCKET:
            return _assign_by_broadcast(rows, polls, time_col, width, first)
    times = rows.select(F.col(time_col).alias(_TIME)).where(F.col(_TIME).isNotNull()).distinct()
    lookup = poll_lookup(times, polls, bucket_seconds, rows_per_partition)
    joined = rows.join(lookup, rows[time_col] == lookup[_TIME], "left")
    return joined.drop(_TIME)


def prefix_max(
    df: DataFrame,
    time_col: str,
    tie_col: str,
    value_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``_max_before`` and ``_max_through``: the running maximum of ``value_col``.

    Rows are ordered by ``(time_col, tie_col)``; ``_max_before`` covers the
    rows strictly before, ``_max_through`` includes the row itself.  It is
    computed per time bucket and across buckets from one row per bucket, so
    no window spans the whole table.
    """
    b = time_bucket(F.col(time_col), bucket_seconds)
    with_b = df.withColumn(_BUCKET, b)
    w = Window.partitionBy(_BUCKET).orderBy(time_col, tie_col)
    within = with_b.withColumn(
        "_in_before", F.max(value_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_in_through", F.max(value_col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = with_b.groupBy(_BUCKET).agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(_BUCKET, F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = within.join(carried, _BUCKET, "left")
    return joined.select(
        *df.columns,
        F.greatest(F.col("_in_before"), F.col("_carry")).alias("_max_before"),
        F.greatest(F.col("_in_through"), F.col("_carry")).alias("_max_through"),
    )


def prefix_sum(df: DataFrame, time_col: str, value_col: str, key: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``total``: per ``key``, the sum of ``value_col`` over all rows up to this one's time.

    As in :func:`prefix_max`, each time bucket is summed on its own and earlier
    buckets come in as one row each.
    """
    with_b = df.withColumn(_BUCKET, time_bucket(F.col(time_col), bucket_seconds))
    so_far = Window.partitionBy(key, _BUCKET).orderBy(time_col)
    earlier = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = with_b.groupBy(key, _BUCKET).agg(F.sum(value_col).alias("_bucket_sum"))
    carried = per_bucket.select(key, _BUCKET, F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)).alias("_carry"))
    joined = with_b.withColumn("_within", F.sum(value_col).over(so_far)).join(carried, [key, _BUCKET])
    return joined.select(*df.columns, (F.col("_within") + F.col("_carry")).alias("total"))


def poll_marks(
    assigned: DataFrame,
    date_col: str = "created_date",
    initial_mark: str = INITIAL_MARK,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per poll that first sees rows: the high-water mark before and after it.

    The mark after a poll is the largest date it keeps; kept dates exceed the
    mark before, so the mark is simply the running maximum of every poll's
    newest date, floored at ``initial_mark``.
    """
    per_poll = (
        assigned.where(F.col("poll_id").isNotNull())
        .groupBy("poll_id", "polled_at")
        .agg(F.max(date_col).alias("_newest"))
    )
    running = prefix_max(per_poll, "polled_at", "poll_id", "_newest", bucket_seconds)
    init = F.lit(initial_mark)
    return running.select(
        "poll_id",
        "polled_at",
        F.greatest(init, F.col("_max_before")).alias("mark"),
        F.greatest(init, F.col("_max_through")).alias("mark_after"),
    )


KEPT, TIE, LATE, UNSEEN = "kept", "tie", "late", "unseen"


def classify_against_mark(date: Column, mark: Column, poll_id: Column) -> Column:
    """The fate of a row under the high-water mark rule."""
    return (
        F.when(poll_id.isNull(), F.lit(UNSEEN))
        .when(date > mark, F.lit(KEPT))
        .when(date == mark, F.lit(TIE))
        .otherwise(F.lit(LATE))
    )


def replay_mark(
    assigned: DataFrame,
    date_col: str = "created_date",
    initial_mark: str = INITIAL_MARK,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``mark`` and ``fate`` to rows that already carry ``poll_id``/``polled_at``."""
    marks = poll_marks(assigned, date_col, initial_mark, bucket_seconds).select("poll_id", "mark")
    joined = assigned.join(marks, "poll_id", "left")
    return joined.withColumn("fate", classify_against_mark(F.col(date_col), F.col("mark"), F.col("poll_id")))
