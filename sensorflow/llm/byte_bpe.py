"""Byte-level BPE: texts to ids with character offsets, and ids back to bytes.

The vocabulary is a file of ranks, one base64-encoded token per line.  The
tokenizers library runs the merges; results equal those of the tiktoken
library over the same ranks.  A token may hold part of a character, so ids are
decoded to bytes first and to text only where the bytes are complete.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import read_documents, tokenizer_file
from sensorflow.llm.remembered import Remembered

#: Splits a text into the parts that are encoded on their own.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Unicode white space, as \s means it in the pattern.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Byte to printable character: bytes that are not printable in Latin-1 move up to 256 and beyond.
_ALPHABET = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def _printable(data: bytes) -> str:
    return data.decode("latin-1").translate(_ALPHABET)


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank, which is also their id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


#: Size at which a batch of encoded texts leaves the Python worker.
BATCH_BYTES = 4_000_000


class ByteBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers
        self.tokens = read_ranks(path)
        names = [_printable(token) for token in self.tokens]
        vocabulary = {name: i for i, name in enumerate(names) if name}
        # Two neighbours merge if together they are a token, the lowest rank first, whichever way it is split.
        merges = [(name[:i], name[i:]) for name in names for i in range(1, len(name))
                  if name[:i] in vocabulary and name[i:] in vocabulary]
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.in_word = self.tokenizer.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.lengths = np.array([len(token) for token in self.tokens])
        # The pattern never matches across the end of a word, so a text can be encoded word by word.
        self.words = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
        self.known = Remembered(self._encode_word)

    def _encode_word(self, word: str, known: Remembered) -> bytes:
        letters = word.rstrip(".,;:!?*$%&#|")
        if letters[-1:].isalpha() and len(letters) < len(word):
            return known[letters] + known[word[len(letters):]]
        if letters.removeprefix(" ").isalpha() and max(letters) < "\u0250":  # one match of the pattern
            name = letters.replace(" ", _printable(b" ")) if letters.isascii() else _printable(letters.encode())
            return b"".join([self.packed[t.id] for t in self.in_word(name)])
        return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.words(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: bytes, ids: bytes) -> np.ndarray:
        """Two columns: first character of each token and the one after its last.

        A character split over tokens belongs to all of them.
        """
        if not ids:
            return np.zeros((0, 2), "<u4")
        ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        starts = np.concatenate([[0], ends[:-1]])
        if not text.isascii():
            character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return np.column_stack([starts, ends]).astype("<u4")


@lru_cache(maxsize=1)
def shared_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker, which keeps the words it knows for its next task."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                     with_offsets: bool = False) -> DataFrame:
    """``(id, n_tokens, n_split, ids)`` and, if asked, ``offsets``.

    ``ids`` are little-endian 32-bit integers, ``n_split`` counts tokens that
    begin inside a character.  ``offsets`` holds two such integers for each
    token: its first character and the one after its last.  A null text counts
    as empty and has no ids.  Rows leave in batches of about ``BATCH_BYTES``,
    so only a single very long text takes more memory.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(ranks)
        for batch in batches:
            rows, size, first = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or b""
                ids = bpe.encode(text.decode("utf-8", "replace"))
                row = [len(ids) // 4, 0, ids]
                if with_offsets or not text.isascii():
                    offsets = bpe.offsets(text, ids)
                    row[1] = int((offsets[1:, 0] < offsets[:-1, 1]).sum())
                    row += [offsets.tobytes()] * with_offsets
                rows.append(row)
                size += sum(map(len, row[2:]))
                if size > BATCH_BYTES or i == len(batch) - 1:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), *columns],
                                                     ["id", "n_tokens", "n_split", "ids", "offsets"][:1 + len(columns)])
                    rows, size, first = [], 0, i + 1

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).cast("binary"))
            .mapInArrow(encode, f"id {kind}, n_tokens bigint, n_split bigint, ids binary" + ", offsets binary" * with_offsets))


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that the ids stand for; cast to string once they hold whole characters."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = read_ranks(ranks)
        for batch in batches:
            yield pa.array([None if x is None else b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist()))
                            for x in batch.to_pylist()], pa.binary())
    return decode(ids)


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document, the bytes they decode to and the tokens' character offsets, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_documents(spark, tables_dir), ranks, with_offsets=True).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"), "n_split",
        F.xxhash64("offsets").alias("offsets_xxhash64"))
