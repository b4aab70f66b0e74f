"""Quality rules for documents: a threshold table compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import plain, read

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be by at are this "
    "der die und das zu den von mit ist im für nicht ein eine auf dem "
    "de la le et les des en un une du est que pour dans qui sur pas au "
    "el y los se del las por con no para su al es"
).split()


@dataclass(frozen=True)
class Rule:
    """A named SQL measure of a document that has to lie within bounds."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


# Measures see the counts of `measured`; bounds are inclusive.
RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", 2.0, 12.0),
    Rule("symbols per word", "try_divide(n_symbols, n_words)", most=0.1),
    Rule("stop-word share", "try_divide(n_stop_words, n_words)", least=0.05),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", most=0.75),
    Rule("upper-case share", "try_divide(n_upper, word_chars)", most=0.5),
)

# Words found in three-word windows that occur at least twice.  Windows are
# sorted by hash, which makes equal ones neighbours, and keep their position.
WINDOWS = """transform(slice(hashes, 1, greatest(n_words - 2, 0)),
    (h, i) -> struct(xxhash64(h, hashes[i + 1], hashes[i + 2]) as hash, i as at))"""
REPEATED = """filter(windows, (w, i) ->
    w.hash <=> get(windows, i - 1).hash or w.hash <=> get(windows, i + 1).hash)"""
COVERED = "size(array_distinct(flatten(transform(repeated, w -> array(w.at, w.at + 1, w.at + 2)))))"


def measured(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every text, by ``doc_id``.

    Each step is a projection of its own because its arrays are used by the
    next one element by element.
    """
    text = docs.select("doc_id", plain(F.col("text")).alias("text"))
    split = text.select(
        "doc_id", "text",
        F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')").alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
    )
    stop_words = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"size(filter(words, w -> lower(w) in ({stop_words})))").cast("long").alias("n_stop_words"),
        F.expr("transform(words, w -> xxhash64(w))").alias("hashes"),
    )
    windows = counted.withColumn("windows", F.sort_array(F.expr(WINDOWS))).drop("hashes")
    repeated = windows.withColumn("repeated", F.expr(REPEATED)).drop("windows")
    return repeated.withColumn("n_repeat_words", F.expr(COVERED).cast("long")).drop("repeated")


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict per document.

    ``base_failed`` holds for fewer than 50 words or when over half the words
    lie in repeated three-word windows.  ``failed_rules`` names the rules a
    text breaks, and ``kept`` is true when nothing speaks against it.  Null,
    empty and blank texts have no words and fail.  Repeated rows are judged
    each.
    """
    broken = [
        F.when(F.expr(f"{r.measure} not between double('{r.least}') and double('{r.most}')"), r.name)
        for r in rules
    ]
    judged = measured(docs).select(
        "*",
        F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words").alias("base_failed"),
        F.array_compact(F.array(*broken)).alias("failed_rules"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdicts of all documents."""
    return apply_rules(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
