"""Token counts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text.  A Viterbi
pass over those matches carries the best score and its number of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import plain, read

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_SEGMENTS = 400_000


def vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Ordinary pieces of a SentencePiece model with their scores; control and byte pieces match no text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ordinary = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ordinary]


class PieceCounter(dict):
    """Best-path piece counts of text segments, each computed once while it stays in memory.

    Ties follow the tokenizer: of equally good paths to a position, the one
    whose last piece starts earliest stays.  A character without a piece of its
    own can also be spelled as one unknown, which costs as many tokens as it
    has UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Where no piece continues past the start of a space, segments can be scored on their own.
        inner_space = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.segments = regex.compile(".+" if inner_space else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", regex.DOTALL).findall

    def __missing__(self, segment: str) -> int:
        if len(self) >= CACHED_SEGMENTS:
            self.clear()
        ends: list[list[tuple[int, float]]] = [[] for _ in segment]
        for end, piece in self.automaton.iter(segment):  # longest first
            ends[end].append(piece)
        scores, counts = [0.0], [0]
        for end, (char, matches) in enumerate(zip(segment, ends, strict=True), 1):
            best, count = float("-inf"), 0
            for length, score in matches:
                if scores[end - length] + score > best:
                    best, count = scores[end - length] + score, counts[end - length] + 1
            if char not in self.single and scores[-1] + self.unknown > best:
                best, count = scores[-1] + self.unknown, counts[-1] + len(char.encode())
            scores.append(best)
            counts.append(count)
        self[segment] = counts[-1]
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty text has none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.segments(SPACE + text.replace(" ", SPACE))))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id, n_tokens``.

    The model file's pieces and scores serve as a unigram vocabulary.  Null and
    empty texts count zero.  Repeated rows are counted each.  The vocabulary is
    read where the job starts and sent to the workers.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary(model_path))

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.select("doc_id", counted(plain(F.col("text"))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Unigram token counts of all documents."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, tables_dir, "documents"), path)
