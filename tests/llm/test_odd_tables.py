"""Every corpus operator and pipeline stage on an odd table: all results are defined, none crashes.

The rows are made up: each column is null somewhere, texts are missing, blank,
tied or very long, rows repeat, and extra columns have the names that the
operators use for their own.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from postpulse.llm import bpe, chat, contamination, pieces, ppm, quality, repeats, rules, sharding, simhash
from postpulse.llm.texts import read

CLASHING = (
    "a b at block cell component_id count counts decoded doc doc_key e encoded fingerprint first_id found hashes held "
    "held_out home item_id kept key learned n n_spans n_tokens n_words node open packed pair part predicted quality rank "
    "ranks root row runs score segments shard size slot start tie tokens training value whole windows words"
).split()

PASSAGE = " ".join(f"passage{i}" for i in range(60))
PROSE = "the quiet river runs past {} old stones and the town sleeps while a boat drifts by the far bank".format
TEXTS = {
    1: None, 2: "", 3: " \n\t ", 4: PROSE(4), 5: PROSE(4), 6: PROSE("seven hundred"), 7: "word",
    8: " ".join(f"long{i % 5003}" for i in range(150_000)), 9: "x" * 300_000, 10: "début 🚀 " * 40 + PASSAGE, 11: PASSAGE + " 終わり",
}


@pytest.fixture(scope="module")
def odd(spark):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()]
    rows += [rows[3], rows[0], (None, PROSE("no"), None, None, None), (12, PROSE("twelve"), None, "web", None)]
    made = spark.createDataFrame([(*r, *[None if i % 2 else "extra"] * len(CLASHING)) for i, r in enumerate(rows)],
                                 columns + "".join(f", {c} string" for c in CLASHING))
    return made.repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1), (6, 1), (7, 0), (9, 0), (9, None), (None, 1)], "doc_id bigint, quality int")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


PER_DOCUMENT = {
    "quality": lambda docs, labels: quality.score_documents(docs, labels),
    "probabilities": lambda docs, _: ppm.score_texts(docs),
    "rules": lambda docs, _: rules.apply_rules(docs),
    "token counts": lambda docs, _: pieces.count_tokens(docs, vocabulary("piece_bpe_32k.model")),
    "tokens": lambda docs, _: bpe.tokenize(docs, vocabulary("word_bpe_49k.json")),
    "repeats": lambda docs, _: repeats.without_repeats(docs).select("doc.doc_id", "kept", "n_spans"),
    "shards": lambda docs, _: sharding.shuffled_into_shards(docs, 3),
    "near-duplicates": lambda docs, _: simhash.near_duplicates(docs),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_each_row_gets_one_result(odd, labels, name):
    found = PER_DOCUMENT[name](odd, labels).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in odd.select("doc_id").collect())
    assert PER_DOCUMENT[name](odd.limit(0), labels).count() == 0


def test_items_with_odd_texts_are_found_where_they_lie(spark, odd):
    items = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, PASSAGE, "x"), (3, PASSAGE, None), (None, PROSE("no"), "x")],
        "item_id bigint, text string, doc_id string",
    )
    found = Counter((r.doc_id, r.item_id) for r in contamination.contained_items(odd, items).collect())
    assert found[10, 3] == found[11, 3] == 2 and found[None, None] == 1
    assert all(doc in (10, 11) for doc, item in found if item == 3)
    assert contamination.contained_items(odd, items.limit(0)).count() == 0
    assert contamination.contained_items(odd.limit(0), items).count() == 0


def test_odd_conversations_are_formatted(spark):
    """Null roles, texts and turns, tied turns, and columns named like results."""
    columns = "conv_id bigint, turn int, role string, text string, segments string, merged string"
    rows = [(1, 0, "user", None, "x", "x"), (1, 0, "user", None, "x", "x"), (1, None, None, "t", None, None), (None, 1, "assistant", "", "x", None)]
    made = spark.createDataFrame(rows, columns)
    found = {r.conv_id: r for r in chat.conversation_digests(made).collect()}
    assert {c: r.n_turns for c, r in found.items()} == {1: 3, None: 1}
    assert chat.conversation_digests(made.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_documents(spark, odd, tables_dir, stage):
    kept = stage(spark, odd, tables_dir)
    rows = kept.select("doc_id").collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in odd.select("doc_id").collect()}
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert kept.columns == odd.columns
    if stage is corpus_pipeline.one_per_group:
        # Of texts without words, and of equal texts, the smallest id stays.
        ids = sorted(r.doc_id for r in rows if r.doc_id is not None)
        assert ids[:2] == [1, 4] and not {2, 3, 5} & set(ids)
    assert stage(spark, odd.limit(0), tables_dir).count() == 0


def test_pipeline_starts_from_stored_documents(spark, odd, scratch):
    """All stages in a row over the odd table as stored, with odd labels and items."""
    odd.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(4, 1), (5, None)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    tokens = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert 4 in tokens and not {5, 2, 3} & tokens
    assert read(spark, scratch, "documents").count() == odd.count()
