"""The corpus pipeline: from raw documents to tokens, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.bpe import tokenize
from postpulse.llm.contamination import contained_items
from postpulse.llm.quality import THRESHOLD, quality_scorer
from postpulse.llm.repeats import without_repeats
from postpulse.llm.simhash import near_duplicates
from postpulse.llm.texts import read
from postpulse.session import new_workspace

# In prose, passages of just over 50 words have about 300 bytes, and hardly any has under 200.
SHORTEST_PASSAGE = 200
PASSAGE_ANCHOR = 64


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_scorer(docs, read(spark, tables_dir, "labels"))
    return docs.where(score(F.col("text")) >= THRESHOLD)


def row_key(docs: DataFrame) -> Column:
    """A key of each row's own: ids can be missing or stand for several texts."""
    return F.xxhash64(docs.doc_id, docs.text)


def one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if no id is known."""
    by_id = F.struct(docs.doc_id.isNull().alias("unknown"), docs.doc_id, row_key(docs).alias("row_key"))
    groups = near_duplicates(docs.select(by_id.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    kept = groups.select(F.col("component_id.row_key").alias("kept_key")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("row_key"))
    return rows.join(kept, rows.row_key == kept.kept_key, "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def unrepeated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long passages that also occur elsewhere; ``n_chars`` follows the text.

    A character that a cut leaves incomplete goes with the passage.
    """
    cut = without_repeats(docs, SHORTEST_PASSAGE, PASSAGE_ANCHOR, whole_characters=True)
    text = F.when(F.col("n_spans") > 0, F.col("kept").cast("string")).otherwise(F.col("text").cast("string"))
    columns = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    held = contained_items(keyed, read(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("held_key")).distinct()
    return docs.join(held, row_key(docs) == held.held_key, "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each remaining document, as packed training shards hold them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenize(docs, path).select("doc_id", "tokens", F.expr("octet_length(tokens) div 4").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_per_group),
    ("repeated passages", unrepeated),
    ("benchmark decontamination", uncontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before it wrote."""
    workspace = new_workspace(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{workspace}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
