"""The corpus pipeline stage by stage on the small tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from postpulse.llm.texts import read


def test_stages_narrow_the_documents_and_end_in_tokens(spark, tables_dir):
    docs = read(spark, tables_dir, "documents")
    labels = {r.doc_id: r.quality for r in read(spark, tables_dir, "labels").collect()}
    ids = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables_dir).cache()
        assert kept.columns == docs.columns, name
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert ids[-1] <= ids[-2] and ids[-1], name
        docs = kept
    judged = [i for i in ids[0] if i in labels]
    assert sum((i in ids[1]) == (labels[i] == 1) for i in judged) / len(judged) > 0.9
    tokens = corpus_pipeline.run(spark, tables_dir)
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == ids[-1]
    assert tokens.where("n_tokens <> octet_length(tokens) / 4").count() == 0


# Made-up texts that have no words in common.
DISTINCT = [" ".join(f"{name}{i}" for i in range(40)) for name in ("oak", "elm", "fir", "ash", "yew", "bay")]


@pytest.fixture()
def shared_ids(spark):
    """Different texts without an id and with one id, a copy of one of them, and a repeated row."""
    rows = [(None, DISTINCT[0]), (None, DISTINCT[1]), (None, DISTINCT[2]), (7, DISTINCT[3]), (7, DISTINCT[4]), (7, DISTINCT[5])]
    return spark.createDataFrame([*rows, (3, DISTINCT[0]), (None, DISTINCT[1])], "doc_id bigint, text string")


def test_near_duplicates_keep_different_texts_without_own_ids(spark, tables_dir, shared_ids):
    kept = corpus_pipeline.one_per_group(spark, shared_ids, tables_dir)
    ids = [3, None, None, 7, 7, 7]
    assert Counter(map(tuple, kept.collect())) == Counter(zip(ids, DISTINCT, strict=True))


def test_decontamination_drops_only_the_rows_that_hold_an_item(spark, scratch, shared_ids):
    items = [(1, DISTINCT[1]), (2, DISTINCT[4])]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.uncontaminated(spark, shared_ids, scratch)
    clean = [(None, DISTINCT[0]), (None, DISTINCT[2]), (7, DISTINCT[3]), (7, DISTINCT[5]), (3, DISTINCT[0])]
    assert Counter(map(tuple, kept.collect())) == Counter(clean)


def test_passages_of_just_over_fifty_words_are_removed(spark, tables_dir):
    passage = " ".join(f"{w}{i}" for i in range(17) for w in ("so", "the", "old"))
    rows = [(i, f"{DISTINCT[i]} {passage} {DISTINCT[i + 2]}", 0) for i in range(2)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    assert len(passage.split()) == 51 and len(passage) < 300
    for r in corpus_pipeline.unrepeated(spark, made, tables_dir).collect():
        assert "the" not in r.text and r.n_chars == len(r.text)
        assert r.text.startswith(DISTINCT[r.doc_id][:-2]) and r.text.endswith(DISTINCT[r.doc_id + 2])


def test_removed_passages_take_no_replacement_characters_along(spark, tables_dir):
    """Made-up damaged text: U+FFFD stands in the original, and the passage's ends share bytes with other characters."""
    rows = [(1, "a\ufffdb \u00e9" + DISTINCT[0] * 2 + "\u00e9 c\ufffd", 0), (2, "d \u0129" + DISTINCT[0] * 2 + "\u00ea e", 0)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: r.text for r in corpus_pipeline.unrepeated(spark, made, tables_dir).collect()}
    assert found == {1: "a\ufffdb  c\ufffd", 2: "d  e"}
