"""Word-cloud weights: term counts with case, plural and phrase merging.

The cloud's rules, applied to every stored post text:

1. Tokens are a word character followed by word characters or apostrophes.
   A trailing "'s" is removed and tokens of only digits are dropped.
2. Single words whose lower-case form is a stop word are dropped; adjacent
   word pairs are dropped if either word is a stop word.
3. A spelling whose lower-case form ends in 's' (not 'ss') is counted as its
   singular when that singular occurs; spellings equal up to case merge
   under their most frequent spelling.
4. A pair is a phrase when its log-likelihood ratio score (Dunning, 1993)
   exceeds 30; its count then moves from its two words to the phrase.
5. The 200 heaviest terms are kept, weighted by count over the largest count.

Everything is a join or aggregation over the vocabulary (one row per
distinct spelling or pair), never over the concatenated text.  Pairs never
span two stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import cloud_tokens

MAX_WORDS = 200
COLLOCATION_THRESHOLD = 30.0
_FLOOR = 1e-10


def kept_tokens(text_col: str) -> Column:
    """The cloud tokens in order, with "'s" removed and digit-only tokens dropped."""
    stripped = F.transform(cloud_tokens(text_col), lambda t: F.regexp_replace(t, "'[sS]$", ""))
    return F.filter(stripped, lambda t: ~t.rlike(r"^\p{Nd}+$") & (F.length(t) > 0))


def followed(tokens: str) -> Column:
    """Each token ``a`` of a list column with the token ``b`` after it, null at the end."""
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.arrays_zip(F.col(tokens).alias("a"), F.concat(rest, F.array(F.lit(None).cast("string"))).alias("b"))


def cloud_token_lists(df: DataFrame, text_col: str) -> DataFrame:
    """Per row, its :func:`kept_tokens`."""
    return df.select(kept_tokens(text_col).alias("tokens"))


def _not_stop(df: DataFrame, col: Column, stop_words: DataFrame, name: str) -> DataFrame:
    keyed = df.withColumn(name, F.lower(col))
    return keyed.join(stop_words.select(F.col("word").alias(name)), name, "left_anti").drop(name)


def pair_counts(df: DataFrame, text_col: str) -> DataFrame:
    """``a, b, n``: every token ``a`` with the token after it (``b`` null at a row's end).

    One aggregation over the text yields both the word counts (sum over
    ``b``) and the adjacent-pair counts, so the text is tokenized once.
    """
    tokens = cloud_token_lists(df, text_col)
    pairs = tokens.where(F.size("tokens") > 0).select(F.explode(followed("tokens")).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("n"))


def unigram_counts(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``spelling, n``: non-stop single-word counts, case kept."""
    words = pairs.groupBy(F.col("a").alias("spelling")).agg(F.sum("n").alias("n"))
    return _not_stop(words, F.col("spelling"), stop_words, "_lw")


def bigram_counts(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``spelling, n``: adjacent pairs 'first second' without stop words, case kept."""
    adjacent = pairs.where(F.col("b").isNotNull())
    kept = _not_stop(_not_stop(adjacent, F.col("a"), stop_words, "_la"), F.col("b"), stop_words, "_lb")
    return kept.select(F.concat_ws(" ", "a", "b").alias("spelling"), "n")


def fuse_spellings(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge plurals into singulars and case variants into one spelling.

    Returns ``(terms, standard)``: ``terms`` has ``term, lower, frequency``;
    ``standard`` maps every original lower-case form (plurals included) to
    the term it was counted under.

    A plural candidate (lower-case form ending in 's', not 'ss') and its
    singular share a key -- the candidate without its 's' -- and such a key
    never ends in 's' itself, so every spelling that can merge with another
    has the same key.  After one shuffle on that key, all folding and merging
    are windows and aggregations over the same partitions.
    """
    lw = F.lower("spelling")
    candidate = lw.endswith("s") & ~lw.endswith("ss")
    stem = F.expr("substring(lower(spelling), 1, char_length(spelling) - 1)")
    keyed = counts.select(
        "spelling", "n", lw.alias("orig_lower"), candidate.alias("_plural"),
        F.when(candidate, stem).otherwise(lw).alias("_key"),
    )
    has_singular = F.max(F.when(~F.col("_plural"), 1).otherwise(0)).over(Window.partitionBy("_key")) == 1
    folds = F.col("_plural") & has_singular
    folded = keyed.select(
        "_key",
        "orig_lower",
        F.when(folds, F.col("_key")).otherwise(F.col("orig_lower")).alias("lower"),
        F.when(folds, F.expr("substring(spelling, 1, char_length(spelling) - 1)")).otherwise(F.col("spelling")).alias("spelling"),
        "n",
    )
    per_spelling = F.sum("n").over(Window.partitionBy("_key", "lower", "spelling"))
    by_lower = Window.partitionBy("_key", "lower")
    ranked = folded.select(
        "_key", "orig_lower", "lower", "spelling", per_spelling.alias("_spelling_n"), F.sum("n").over(by_lower).alias("frequency")
    )
    with_term = ranked.select(
        "*",
        F.min_by("spelling", F.struct((-F.col("_spelling_n")).alias("k"), F.col("spelling").alias("s"))).over(by_lower).alias("term"),
    )
    terms = with_term.select("_key", "term", "lower", F.col("frequency").cast("long").alias("frequency")).distinct().drop("_key")
    standard = with_term.select("_key", "orig_lower", "term").distinct().drop("_key")
    return terms, standard


def llr_score(together: Column, first: Column, second: Column, total: Column) -> Column:
    """How surely two words belong together: Dunning's log-likelihood ratio.

    ``first`` of ``total`` words are the first one, and ``together`` of these
    are followed by the second, which occurs ``second`` times.  Two rates of
    the second word, after the first one and elsewhere, are weighed against a
    common rate: each outcome adds its count times the log of how much likelier
    the two rates make it.
    """
    together, first, second, total = (c.cast("double") for c in (together, first, second, total))
    apart, elsewhere = second - together, total - first
    common, after_first, otherwise = second / total, together / first, apart / elsewhere

    def gain(count: Column, own: Column, shared: Column) -> Column:
        return count * (F.log(F.greatest(own, F.lit(_FLOOR))) - F.log(F.greatest(shared, F.lit(_FLOOR))))

    gains = (
        gain(together, after_first, common)
        + gain(first - together, 1 - after_first, 1 - common)
        + gain(apart, otherwise, common)
        + gain(elsewhere - apart, 1 - otherwise, 1 - common)
    )
    return F.when((total <= first) | (total <= second), F.lit(0.0)).otherwise(2 * gains)


def scale(terms: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Top ``max_words`` terms by frequency (ties in code-point order) with weights."""
    top = terms.orderBy(F.col("frequency").desc(), F.col("term").asc()).limit(max_words)
    largest = top.agg(F.max("frequency").alias("_max"))
    return top.crossJoin(largest).select(
        "term", "frequency", (F.col("frequency") / F.col("_max")).alias("weight")
    )


def cloud_terms(df: DataFrame, text_col: str, stop_words: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Single-word cloud weights (phrase detection off): ``term, frequency, weight``."""
    words = cloud_token_lists(df, text_col).select(F.explode("tokens").alias("a"), F.lit(1).alias("n"))
    terms, _ = fuse_spellings(unigram_counts(words, stop_words))
    return scale(terms.select("term", "frequency"), max_words)


def _score_pairs(pairs: DataFrame, stop_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fused words, and every fused pair with its count, its words' counts and its score."""
    unigrams = unigram_counts(pairs, stop_words)
    words, standard = fuse_spellings(unigrams)
    fused_pairs, _ = fuse_spellings(bigram_counts(pairs, stop_words))
    total = unigrams.agg(F.sum("n").cast("long").alias("_total"))
    parts = F.split("term", " ", 2)
    split = fused_pairs.select(
        F.col("term").alias("phrase"),
        F.col("frequency").alias("count"),
        F.lower(parts.getItem(0)).alias("_l1"),
        F.lower(parts.getItem(1)).alias("_l2"),
    )
    std1 = standard.select(F.col("orig_lower").alias("_l1"), F.col("term").alias("first"))
    std2 = standard.select(F.col("orig_lower").alias("_l2"), F.col("term").alias("second"))
    c1 = words.select(F.col("term").alias("first"), F.col("frequency").alias("first_count"))
    c2 = words.select(F.col("term").alias("second"), F.col("frequency").alias("second_count"))
    scored = (
        split.join(std1, "_l1").join(std2, "_l2").join(c1, "first").join(c2, "second").crossJoin(total)
        .withColumn("score", llr_score(F.col("count"), F.col("first_count"), F.col("second_count"), F.col("_total")))
    )
    out = scored.select(
        "phrase", "first", "second", "count", "first_count", "second_count", "score",
        (F.col("score") > COLLOCATION_THRESHOLD).alias("is_phrase"),
    )
    return words, out


def collocations(df: DataFrame, text_col: str, stop_words: DataFrame) -> DataFrame:
    """Every fused word pair with its count, its words' counts and its score.

    Columns: ``phrase, first, second, count, first_count, second_count,
    score, is_phrase`` (score above the threshold).
    """
    return _score_pairs(pair_counts(df, text_col), stop_words)[1]


def cloud_weights(df: DataFrame, text_col: str, stop_words: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Full cloud weights: words and phrases, phrase counts taken from their words."""
    return pair_weights(pair_counts(df, text_col), stop_words, max_words)


def pair_weights(pairs: DataFrame, stop_words: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Full cloud weights from counted neighbours (``a, b, n``, see :func:`pair_counts`)."""
    words, scored = _score_pairs(pairs, stop_words)
    phrases = scored.where("is_phrase")
    taken = phrases.select(F.explode(F.array("first", "second")).alias("term"), "count").groupBy("term").agg(
        F.sum("count").alias("_taken")
    )
    adjusted = words.join(taken, "term", "left").select(
        "term", (F.col("frequency") - F.coalesce("_taken", F.lit(0))).cast("long").alias("frequency")
    )
    all_terms = adjusted.unionByName(phrases.select(F.col("phrase").alias("term"), F.col("count").cast("long").alias("frequency")))
    return scale(all_terms.where(F.col("frequency") > 0), max_words)
