"""Fixed schemas of the tables the jobs read and write.

Reading with an explicit schema avoids schema inference (a full listing and
footer read per file at scale) and makes a missing column fail loudly.
"""

from __future__ import annotations

# Submissions as landed from the forum API; a post id may land several times.
FEED_POSTS = (
    "post_id string, community string, title string, created_utc double, "
    "selftext string, fetched_at timestamp, fetch_seq bigint"
)

# JSON lines as received over the socket, one row per line.
WIRE_LINES = "line_id bigint, conn_id bigint, received_at timestamp, value string"

# The fixed schema every wire line is decoded into.
WIRE_POST = "title string, created_utc double, text string"

# The raw post store: one row per post written, plus when and by which write.
RAW_POSTS = (
    "title string, created_utc bigint, text string, created_date string, "
    "landed_at timestamp, write_id bigint"
)

# Readers' judgement of single landings of the feed.
POST_LABELS = "fetch_seq bigint, sentiment string"

# When the metrics job read the raw store.
POLL_TIMES = "poll_id bigint, polled_at timestamp"

# Stored metrics rows, one per non-empty poll.
POLL_METRICS = (
    "row_id bigint, mentioned_users bigint, referenced_posts bigint, urls_shared bigint, "
    "nvidia_count bigint, aapl_count bigint, elon_count bigint, post_text string"
)

STOP_WORDS = "word string"

WATCH_TERMS = "term_id bigint, term string, kind string, metric string"

TABLE_SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "wire_lines": WIRE_LINES,
    "raw_posts": RAW_POSTS,
    "poll_times": POLL_TIMES,
    "post_labels": POST_LABELS,
    "poll_metrics": POLL_METRICS,
    "stop_words": STOP_WORDS,
    "watch_terms": WATCH_TERMS,
}

METRIC_COUNT_COLUMNS = (
    "mentioned_users",
    "referenced_posts",
    "urls_shared",
    "nvidia_count",
    "aapl_count",
    "elon_count",
)
