"""Packing documents into training sequences of a fixed length, by sum of squares.

Every document is tokenized, ended with a separator and, only where it is
longer than a sequence, cut into pieces.  A piece goes where the squared
numbers of open sequences per free space add up to the least afterwards.
That keeps free spaces of all sizes at hand, so later pieces find exact fits.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorflow.llm.batches import slices
from sensorflow.llm.documents import free_name, read_documents, tokenizer_file
from sensorflow.llm.remembered import Remembered
from sensorflow.session import work_path

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that one task packs; more pieces make more tasks.
PIECES_PER_TASK = 40_000
#: Text that is tokenized at once.
BATCH_BYTES = 8_000_000

PIECES = "piece int, start bigint, length bigint, ids binary"


@lru_cache(maxsize=1)
def word_ids(path: str) -> Remembered:
    """Maps white-space-separated parts of a text to their ids as little-endian 32-bit bytes.

    For byte-level tokenizers that normalize to NFC and lower case, drop white
    space and never join letters with punctuation, so that the parts of a text
    can be encoded one by one and a word of letters is one input to the model.
    A Python worker keeps what it knows for its next task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    # The byte-level alphabet moves bytes that are not printable in Latin-1 up to 256 and beyond.
    hidden = [*range(33), *range(127, 161), 173]
    alphabet = {byte: 256 + i for i, byte in enumerate(hidden)}
    packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
    in_word = tokenizer.model.tokenize

    def encode(part: bytes, known: Remembered) -> bytes:
        if part.isalpha():  # ASCII letters, which the alphabet leaves as they are
            return b"".join([packed[t.id] for t in in_word(part.lower().decode())])
        word = part.rstrip(b".,;:!?*$%&#|")
        if len(word) < len(part) and word[-1:].isalnum():
            return known[word] + known[part[len(word):]]
        text = part.decode("utf-8", "replace")
        if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text:  # Latin letters, each lowered by itself
            text = normalize("NFC", text).lower().encode().decode("latin-1").translate(alphabet)
            return b"".join([packed[t.id] for t in in_word(text)])
        return b"".join([packed[i] for i in tokenizer.encode(text, add_special_tokens=False).ids])

    return Remembered(encode)


def encode_texts(texts: pa.Array, ids: Remembered) -> pa.Array:
    """Ids of each text; Arrow finds the distinct words, so each is looked up once."""
    texts = pc.fill_null(texts, b"").view(pa.string())
    # Special tokens are written in lower case, so upper case must stay where one might be.
    parts = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
    words = parts.values.dictionary_encode()
    found = pa.array([ids[word] for word in words.dictionary.view(pa.binary()).to_pylist()], pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, found.take(words.indices)), b"")


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: id, ``piece`` number, ``start`` in the document, ``length`` and ``ids``.

    A null text counts as empty, which gives one piece that holds the
    separator alone.  ``ids`` are little-endian 32-bit integers.  Very long texts
    are encoded whole.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer)
        end, width = np.array([END_ID], "<u4").tobytes(), capacity * 4
        for batch in (part for batch in batches for part in slices(batch, 1, BATCH_BYTES)):
            rows, columns = [], ([], [], [], [])
            for i, data in enumerate(encode_texts(batch.column(1), ids).to_pylist()):
                data += end
                for piece, at in enumerate(range(0, len(data), width)):
                    part = data[at:at + width]
                    rows.append(i)
                    for column, value in zip(columns, (piece, at // 4, len(part) // 4, part)):
                        column.append(value)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), *arrays]
            yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).cast("binary"))
            .mapInArrow(cut, f"`{id_col}` {kind}, {PIECES}"))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, all between 1 and ``capacity``, placed in the given order."""
    never = len(lengths) + 1
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by free space
    stacks: dict[int, list[int]] = defaultdict(list)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, size in enumerate(lengths.tolist()):
        # By the space left over: moving a sequence from free space g to g - size changes the sum of
        # squares by 2 (count[g - size] - count[g] + 1); full sequences leave the count, new ones enter it.
        before, after = counts[size:], counts[:capacity - size + 1]
        growth = np.where(before > 0, 2 * (after - before + 1), 2 * never)
        if before[0]:
            growth[0] = 1 - 2 * before[0]
        if size == capacity:
            growth[0] = 0
        else:
            growth[-1] = 2 * after[-1] + 1
        left = int(growth.argmin())
        space = left + size
        if space == capacity:
            number, made = made, made + 1
        else:
            number = stacks[space].pop()
            counts[space] -= 1
        sequence[i], offset[i] = number, capacity - space
        if left:
            stacks[left].append(number)
            counts[left] += 1
    return sequence, offset


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece in a sequence of ``capacity``.

    Pieces are dealt at random to tasks of about ``PIECES_PER_TASK``, and each
    task packs its longest pieces first.  A task ends with a few sequences that
    are not full, so the waste does not grow with the number of pieces in it.
    Lengths must lie between 1 and ``capacity``.
    """
    pieces = pieces.checkpoint()  # one numbering and one dealing for all later reads
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    task = free_name("task", pieces)
    schema = pieces.schema.simpleString()[len("struct<"):-1]

    def place(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.drop_columns([task])
        lengths = group.column(length_col).to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequence, offset = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        sequence[order], offset[order] = sum_of_squares(lengths[order], capacity)
        return (group.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn(task, F.pmod(F.xxhash64(*pieces.columns), F.lit(tasks)))
    return dealt.groupBy(task).applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents with their ids and their places in as few sequences as possible.

    The pieces are written once to a fresh folder under ``spark.checkpoint.dir``.
    Only their lengths are packed; the ids then join their places.
    """
    folder = work_path(docs.sparkSession, "pieces")
    pieces = token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"))
    row = free_name("row", pieces)
    pieces.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    places = pack(pieces.select(row, "length")).drop("length")
    # Places are small, so they are hashed and the ids need no sorting.
    return pieces.join(places.hint("shuffle_hash"), row).drop(row)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table, tokenized and packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
