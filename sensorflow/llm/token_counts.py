"""Counting the tokens of a unigram tokenizer without building them.

The vocabulary is that of a sentencepiece model, its scores taken as unigram
scores.  An Aho-Corasick automaton lists the pieces that match in a text, and
a forward pass keeps only the best score and the number of pieces up to each
character.  The pass has no back-pointers and makes no strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import read_documents, tokenizer_file
from sensorflow.llm.remembered import Remembered

SPACE = "▁"  # how pieces write a space
#: How far an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Number of pieces on the best path through a text.

    Ties go as in the unigram model of the tokenizers library: a path replaces
    another to the same character only if its score is greater, and longer last
    pieces come first.  A character that is no piece by itself may be unknown,
    and counts as many pieces as it has bytes.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.automaton, self.single, lowest = ahocorasick.Automaton(), set(), 0.0
        for i in range(model.get_piece_size()):
            if model.is_byte(i) or model.is_control(i) or model.is_unknown(i):
                continue
            piece, score = model.id_to_piece(i), model.get_score(i)
            if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                raise ValueError(f"piece {piece!r} reaches over a space or a line end")
            self.automaton.add_word(piece, (len(piece), score))
            lowest = min(lowest, score)
            if len(piece) == 1:
                self.single.add(piece)
        self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY
        # No piece reaches over a line end or from a word into the next space, so these parts are counted apart.
        self.parts = re.compile(r"\n| +[^ \n]*|[^ \n]+").findall
        self.known = Remembered(self._count)

    def _count(self, part: str, known: Remembered) -> int:
        text = part.replace(" ", SPACE)
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(text)
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            matches[end].append(match)
        for end, char in enumerate(text):
            found = None
            for length, score in sorted(matches[end], reverse=True):
                before = best[end + 1 - length]
                if found is None or before[0] + score > found[0]:
                    found = before[0] + score, before[1] + 1
            if char not in self.single:
                before = best[end]
                if found is None or before[0] + self.unknown > found[0]:
                    found = before[0] + self.unknown, before[1] + len(char.encode())
            best[end + 1] = found
        return best[-1][1]

    def count(self, text: str) -> int:
        """Pieces of a whole text, which the tokenizer starts with a space of its own unless it is empty."""
        return sum(map(self.known.__getitem__, self.parts(" " + text))) if text else 0


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens)`` per row of ``docs``; null and empty texts have 0 tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_file)
        for batch in batches:
            counts = [counter.count((t or b"").decode("utf-8", "replace")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(count, f"id {kind}, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram tokens of every document."""
    return (token_counts(read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
            .withColumnRenamed("id", "doc_id"))
