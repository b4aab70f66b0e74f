"""Finding any number of watched terms in posts.

A pattern with one alternative per term gets slower with every term.  Here terms
are looked up instead: a text is cut into runs of word characters and of other
characters, and each stretch of as many words as a term can have is joined with
the terms on its exact text.  Every word run of a term is a whole word of the text,
since no word character may stand directly beside the term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.patterns import OTHER_CHAR, WORD_CHAR
from postpulse.functions.text import clean_text

TICKER, KEYWORD = "ticker", "keyword"
EDGE = "\n"  # stands before and after each text; any character that is no word character will do


def _runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}+|{OTHER_CHAR}+"), 0)


def _is_word(run: Column) -> Column:
    return run.rlike(f"^{WORD_CHAR}")


def term_index(terms: DataFrame) -> DataFrame:
    """``terms`` (``term_id, term, kind``) cut for the lookup; other kinds and empty terms match nothing.

    ``core`` reaches from the first to the last of its ``n_words`` words; ``lead`` and
    ``tail`` are what stands around it.  A term without words is all ``lead``.
    """
    usable = terms.where(F.col("kind").isin(TICKER, KEYWORD) & (F.col("term") != ""))
    cut = usable.withColumn("runs", _runs(F.col("term")))
    n_words = F.size(F.filter("runs", _is_word))
    first, last = F.get("runs", F.lit(0)), F.try_element_at("runs", F.lit(-1))
    lead = F.when(_is_word(first), "").otherwise(first)
    tail = F.when((n_words == 0) | _is_word(last), "").otherwise(last)
    parts = cut.select("term_id", "term", "kind", n_words.alias("n_words"), lead.alias("lead"), tail.alias("tail"))
    core = F.expr("substring(term, length(lead) + 1, length(term) - length(lead) - length(tail))")
    return parts.withColumn("core", core).withColumn("key", F.lower("core"))


def term_posts(posts: DataFrame, terms: DataFrame, keep: str, text_col: str = "text") -> DataFrame:
    """One row per post and term it mentions: ``keep``, ``term_id`` and ``term``.

    A ticker is matched in exact case, a keyword in any.  Repeated posts each count.
    """
    index = term_index(terms)
    widths = sorted(r.n_words for r in index.select("n_words").distinct().collect())  # as many as the longest phrase has words
    numbered = posts.select(F.monotonically_increasing_id().alias("post"), keep, F.concat(F.lit(EDGE), clean_text(text_col), F.lit(EDGE)).alias("text"))
    # The text begins and ends with a run of other characters, so words have the odd positions.
    runs = numbered.select("post", keep, _runs(F.col("text")).alias("runs"))

    def stretches(n_words: int) -> Column:
        starts = F.when(F.size("runs") >= 2 * n_words + 1, F.sequence(F.lit(1), F.size("runs") - 2 * n_words, F.lit(2)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.struct(
            F.array_join(F.slice("runs", at + 1, 2 * n_words - 1), "").alias("found"),
            F.get("runs", at - 1).alias("before"), F.get("runs", at + 2 * n_words - 1).alias("after"),
        ))

    held = F.concat(*[stretches(n) for n in widths if n], F.array().cast("array<struct<found:string,before:string,after:string>>"))
    looked_up = runs.select("post", keep, F.inline(held)).withColumn("key", F.lower("found")).join(index.where("n_words > 0"), "key")

    def same(part: Column, of_term: Column) -> Column:
        return F.when(F.col("kind") == TICKER, part == of_term).otherwise(F.lower(part) == F.lower(of_term))

    # Symbols around the words must be there too, with no word directly beyond them.
    beside = (F.col("lead") == "") | (F.length("before") > F.length("lead")) & same(F.expr("right(before, length(lead))"), F.col("lead"))
    beyond = (F.col("tail") == "") | (F.length("after") > F.length("tail")) & same(F.expr("left(after, length(tail))"), F.col("tail"))
    found = looked_up.where(same(F.col("found"), F.col("core")) & beside & beyond).select("post", keep, "term_id", "term")
    if 0 in widths:  # terms of symbols only, such as emoji, can begin anywhere between two words
        symbols = runs.select("post", keep, F.explode(F.filter("runs", lambda r: ~_is_word(r))).alias("between"))
        inside = F.expr("substring(between, 2, length(between) - 2)").contains(F.col("lead"))
        found = found.union(symbols.join(index.where("n_words = 0"), inside).select("post", keep, "term_id", "term"))
    return found.distinct().drop("post")
