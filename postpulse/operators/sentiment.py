"""Sentiment of post bodies, learned from readers' labels.

Readers judge a post by the words that lean one way.  The model finds the words
that clearly favour positive or negative posts, scores a text by the balance of
both kinds in it, and places the cut-offs where most labels come out right.
The balance is a share, so many posts joined into one text are judged like a
single one.  Training is a word count over all labelled posts; scoring is one
projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.patterns import SENTIMENT_LABELS
from postpulse.functions.text import clean_text

# Words with their apostrophes, and single symbols such as emoji.
LEANING_TOKENS = r"[\p{L}\p{N}_']+|\p{So}"
MIN_LEAN = 4.0
MAX_WORDS = 1_000
MAX_SCORE = 20
# Words that a text is taken to hold besides its own, half of each kind: one word alone proves little.
PRIOR_WORDS = 2
# The same per word of a text that may be many posts joined: the few leaning words that
# neutral posts hold add up there, and must not outweigh the rest.
PRIOR_PER_WORD = 1 / 3


def leaning_tokens(text) -> Column:
    """Lower-case words and symbols of a text, in order."""
    return F.regexp_extract_all(F.lower(clean_text(text)), F.lit(LEANING_TOKENS), 0)


@dataclass(frozen=True)
class SentimentModel:
    """Words that lean, and the scores from which a text counts as negative or positive."""

    positive_words: tuple[str, ...]
    negative_words: tuple[str, ...]
    negative_to: int = -1
    positive_from: int = 1
    prior_per_word: float = PRIOR_PER_WORD

    def score(self, text) -> Column:
        """Positive minus negative words as a share of both, in whole steps from ``-MAX_SCORE`` to ``MAX_SCORE``."""
        tokens = leaning_tokens(text)

        def held(words: tuple[str, ...]) -> Column:
            return F.size(F.filter(tokens, lambda w: w.isin(*words))) if words else F.lit(0)

        positive, negative = held(self.positive_words), held(self.negative_words)
        weight = positive + negative + PRIOR_WORDS + F.size(tokens) * self.prior_per_word
        return F.round(MAX_SCORE * (positive - negative) / weight).cast("int")

    def label(self, text) -> Column:
        """``positive``, ``negative`` or ``neutral``; null text is empty."""
        score = self.score(text)
        return F.when(score >= self.positive_from, "positive").when(score <= self.negative_to, "negative").otherwise("neutral")


def leaning_words(labelled: DataFrame) -> DataFrame:
    """Words whose share of positive posts clearly differs from that of negative ones: ``word, lean``.

    ``lean`` is the log of the ratio of both shares in standard errors.
    """
    def posts(label: str) -> Column:
        return F.count(F.when(F.col("sentiment") == label, 1))

    judged = labelled.where("sentiment <> 'neutral'")
    totals = judged.agg(posts("positive").alias("all_positive"), posts("negative").alias("all_negative"))
    words = judged.select("sentiment", F.explode(F.array_distinct(leaning_tokens("text"))).alias("word"))
    counts = words.groupBy("word").agg((posts("positive") + 0.5).alias("p"), (posts("negative") + 0.5).alias("n"))
    lean = F.expr("(ln(p / (all_positive + 1)) - ln(n / (all_negative + 1))) / sqrt(1 / p + 1 / n)")
    return counts.crossJoin(F.broadcast(totals)).select("word", lean.alias("lean")).where(F.abs("lean") > MIN_LEAN)


def best_cutoffs(counts: dict[tuple[int, str], int]) -> tuple[int, int]:
    """The highest negative and the lowest positive score that get most labels right.

    ``counts`` holds the posts per score and label.  Among equally good pairs
    the one closest to zero on both sides wins.
    """
    def right(low: int, high: int) -> int:
        return sum(n for (score, label), n in counts.items()
                   if label == ("negative" if score <= low else "positive" if score >= high else "neutral"))

    scores = range(-MAX_SCORE - 1, MAX_SCORE + 2)
    pairs = [(low, high) for low in scores for high in scores if low < high]
    return max(pairs, key=lambda pair: (right(*pair), -abs(pair[0] + 1) - abs(pair[1] - 1)))


def train_sentiment(labelled: DataFrame, prior_per_word: float = PRIOR_PER_WORD) -> SentimentModel:
    """Learn from rows of ``text`` and ``sentiment``; other sentiments than the three known are ignored.

    At most ``MAX_WORDS`` leaning words, the clearest ones, reach the driver.
    Without labels every text is neutral.  For single posts only, a
    ``prior_per_word`` of 0 gets slightly more labels right.
    """
    known = labelled.where(F.col("sentiment").isin(*SENTIMENT_LABELS))
    words = leaning_words(known).orderBy(F.abs("lean").desc(), "word").limit(MAX_WORDS).collect()
    model = SentimentModel(tuple(w.word for w in words if w.lean > 0), tuple(w.word for w in words if w.lean < 0), prior_per_word=prior_per_word)
    scored = known.groupBy(model.score("text").alias("score"), "sentiment").count()
    counts = {(r.score, r.sentiment): r["count"] for r in scored.collect()}
    return SentimentModel(model.positive_words, model.negative_words, *best_cutoffs(counts), prior_per_word)
