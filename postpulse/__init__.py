"""postpulse: a Spark engine for streams and tables of forum posts about stocks.

It relays and deduplicates landed posts, decodes JSON wire lines into a raw
Parquet store, assigns stored posts to the polls of a metrics job, and
computes per-poll metrics (distinct users, communities and URLs mentioned,
keyword counts) and dashboard reports (totals, ticker rankings, top words,
word-cloud weights, placeholder sentiment) -- as batch jobs and as
Structured Streaming queries built from the same DataFrame transforms.

Subpackages:

* :mod:`postpulse.functions` -- Column functions (patterns, JSON lines, time).
* :mod:`postpulse.sources` -- table schemas, readers and stores.
* :mod:`postpulse.operators` -- reusable DataFrame operators (poll as-of
  assignment, metrics, dedup, word counts, word cloud).
* :mod:`postpulse.plans` -- batch jobs, each ``(spark, tables_dir) -> DataFrame``.
* :mod:`postpulse.streaming` -- streaming jobs over the same tables.

Importing the package starts nothing.
"""
