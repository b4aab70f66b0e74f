"""Regular expressions and word lists used to read forum post bodies.

All patterns are written for Java's regex engine, which Spark uses for
``regexp_extract_all``, ``regexp_count`` and ``rlike``.  Java's ``\\w`` and
``\\b`` are ASCII-only, so a "word character" is spelled out as a Unicode
class: a letter, a digit (any script) or an underscore.
"""

from __future__ import annotations

# A word character: any Unicode letter, any Unicode digit, or '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"
OTHER_CHAR = r"[^\p{L}\p{N}_]"

# Names after '/u/' and '/r/'; group 1 is the longest run of word characters.
USER_PATTERN = r"/u/(" + WORD_CHAR + r"+)"
COMMUNITY_PATTERN = r"/r/(" + WORD_CHAR + r"+)"

# A shared URL: lower-case scheme, then the longest run of '!', ASCII '$'
# through '_', or 'a' through 'z'.  One character class (not an alternation)
# keeps the regex engine from recursing on very long URLs.
URL_PATTERN = r"https?://[!$-_a-z]+"

# Word tokens used for word counts: two or more word characters.
TOKEN_PATTERN = WORD_CHAR + r"{2,}"

# Word-cloud tokens: a word character, then word characters or apostrophes.
CLOUD_TOKEN_PATTERN = WORD_CHAR + r"[\p{L}\p{N}_']*"

# Tickers charted by the dashboard, matched case-sensitively as whole words.
DEFAULT_TICKERS = ("GME", "AMC", "TSLA", "AAPL", "MSFT", "AMZN", "NFLX", "FB")

# Keywords counted into the metrics row, matched as whole words in any case,
# mapped to the metrics column each one fills.
DEFAULT_KEYWORDS = {"nvidia_count": "NVDA", "aapl_count": "AAPL", "elon_count": "Elon"}

# Labels of the placeholder sentiment, indexed by hash value mod 3.
SENTIMENT_LABELS = ("positive", "negative", "neutral")

# The metrics store's high-water mark before any poll.
INITIAL_MARK = "2020-01-01 00:00:00"


def whole_word(alternatives: str, ignore_case: bool = False) -> str:
    """Wrap a regex so that it only matches with no word character on either side."""
    flags = "(?iu)" if ignore_case else ""
    return f"{flags}(?<!{WORD_CHAR})({alternatives})(?!{WORD_CHAR})"


def literal(word: str) -> str:
    """Quote a word so that regex metacharacters in it are taken literally."""
    if word.isalnum():
        return word
    return r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E"


def keyword_pattern(word: str) -> str:
    """Whole-word, case-insensitive pattern for one keyword."""
    return whole_word(literal(word), ignore_case=True)


def ticker_pattern(tickers=DEFAULT_TICKERS) -> str:
    """Whole-word, case-sensitive pattern that captures any of ``tickers``."""
    return whole_word("|".join(literal(t) for t in tickers))
