"""Dropping lines that repeat across documents, such as notices and boilerplate.

Lines travel as hashes.  They are range-partitioned by hash, document and
position together, so that one very common line spreads over many tasks, and
each task streams its lines in that order.  The first document of a line is
the one that keeps it.  A line that reaches over the edge of a task is settled
from short summaries, two at most per task.  What comes back per document is a
compressed bitmap of the lines that stay, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import BLANKS, free_name, read_documents, row_key, with_text

MIN_CHARS = 20
MIN_DOCS = 3
NO_ID = -2**63

DROPPED, OPEN, SUMMARY = 0, 1, 2
MARKS = "kind int, key1 bigint, key2 bigint, owner bigint, line int, docs array<bigint>"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The line without outer white space and with A-Z lowered; None if it is shorter than ``min_chars``."""
    key = line.strip(BLANKS.encode()).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line that is long enough: 128-bit hash, document id, key of the document's row, line number."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, hashes = [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                for n, line in enumerate((text or b"").split(b"\n")):
                    key = line_key(line, min_chars)
                    if key is not None:
                        rows.append(i)
                        lines.append(n)
                        hashes.append(xxhash.xxh3_128_digest(key))
            keys = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(keys[:, 0])), pa.array(np.ascontiguousarray(keys[:, 1])),
                 batch.column(0).take(rows), batch.column(1).take(rows), pa.array(lines, pa.int32())],
                names=["key1", "key2", "doc", "owner", "line"])

    return (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), row_key(id_col, text_col),
                        F.col(text_col).cast("binary"))
            .mapInArrow(split, "key1 bigint, key2 bigint, doc bigint, owner bigint, line int"))


def later_occurrences(rows: Iterable[tuple], min_docs: int) -> Iterator[tuple]:
    """Marks from rows ``(key1, key2, doc, owner, line)`` in order of key, falling doc and line.

    Yields dropped lines; lines that stay open because their key may go on in
    a neighbouring task; and a summary of up to ``min_docs`` documents for each
    key at an edge.
    """
    first, key, docs, waiting = True, None, [], []
    for key, run in groupby(rows, key=itemgetter(0, 1)):
        docs, waiting = [], []
        for _, _, doc, owner, line in run:
            if len(docs) < min_docs and (not docs or doc != docs[-1]):
                docs.append(doc)
            if first:
                yield OPEN, *key, owner, line, [doc]
            elif len(docs) >= min_docs and doc != docs[0]:
                yield from ((DROPPED, *key, *w, None) for w in waiting)
                waiting = []
                yield DROPPED, *key, owner, line, None
            elif doc != docs[0]:
                waiting.append((owner, line))
        if first:
            yield SUMMARY, *key, None, None, docs
        first, edge = False, first
    if key is not None and not edge:
        yield SUMMARY, *key, None, None, docs
        yield from ((OPEN, *key, *w, [NO_ID]) for w in waiting)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(owner, n_dropped, keep)`` for each row of ``docs`` that loses lines.

    ``owner`` is the row's :func:`row_key`.  ``keep`` is a zlib-compressed
    bitmap with a set bit for each line that stays; lines past its end stay.
    Lines found in at least ``min_docs`` documents stay only in the greatest
    id that holds them.  Rows with the same id count as one document, and all
    rows without an id as one that comes last.
    """
    order = [F.col("key1"), F.col("key2"), F.col("doc").desc(), F.col("line"), F.col("owner")]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_numpy().tolist() for c in batch.columns)))
        marks = later_occurrences(rows, min_docs)
        while some := list(islice(marks, 50_000)):
            arrays = [pa.array(c, t) for c, t in zip(zip(*some), (
                pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(arrays, names=["kind", "key1", "key2", "owner", "line", "docs"])

    marks = (line_hashes(docs, id_col, text_col, min_chars)
             .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(mark, MARKS).checkpoint())
    # At most two summaries per task: small enough for every executor, however large the table.
    edges = (marks.where(F.col("kind") == SUMMARY).groupBy("key1", "key2")
             .agg(F.array_distinct(F.flatten(F.collect_list("docs"))).alias("holders")).where(F.size("holders") >= min_docs)
             .select("key1", "key2", F.array_max("holders").alias("keeper")))
    settled = (marks.where(F.col("kind") == OPEN).join(F.broadcast(edges), ["key1", "key2"])
               .where(F.col("docs")[0] != F.col("keeper")))
    dropped = marks.where(F.col("kind") == DROPPED).select("owner", "line").unionByName(settled.select("owner", "line"))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for lines in batch.column(1).to_pylist():
                bits = np.ones(max(lines) // 8 * 8 + 8, bool)
                bits[lines] = False
                kept.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).value_lengths().cast(pa.int64()), pa.array(kept, pa.binary())],
                names=["owner", "n_dropped", "keep"])

    return (dropped.groupBy("owner").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(bitmaps, "owner bigint, n_dropped bigint, keep binary"))


def keep_lines(text: bytes, keep: bytes) -> bytes:
    """The lines of ``text`` whose bit is set in the compressed bitmap, or lies past its end."""
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    return b"\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])


def _kept_text(text: Column, keep: Column) -> Column:
    @F.arrow_udf("binary")
    def apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.array([t if k is None or t is None else keep_lines(t, k)
                         for t, k in zip(texts.to_pylist(), bitmaps.to_pylist())], pa.binary())
    return apply(text.cast("binary"), keep).cast("string")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, count_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that repeat across documents; null and empty texts stay as they are.

    With ``count_col``, the number of lines dropped is added under that name.
    """
    bitmaps = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    owner, keep, n = (free_name(c, docs) for c in ("owner", "keep", "n_dropped"))
    bitmaps = bitmaps.toDF(owner, n, keep)
    found = docs.withColumn(owner, row_key(id_col, text_col)).join(bitmaps, owner, "left")
    out = with_text(found, _kept_text(F.col(text_col), F.col(keep)), text_col)
    counted = [F.coalesce(n, F.lit(0)).cast("long").alias(count_col)] if count_col else []
    return out.select(*docs.columns, *counted)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them repeat elsewhere and are dropped, and a digest of what stays."""
    docs = read_documents(spark, tables_dir).select(
        "doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"))
    return drop_repeated_lines(docs, count_col="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
