"""Document fingerprints by consistent weighted sampling.

The terms of a document are its words, weighted by how often they occur.  Each
place of the fingerprint samples one term with gamma-distributed draws that
depend on the term alone, so two documents agree at a place with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the greater ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import read_documents

SAMPLES = 128
ROWS = 4096
TERMS_AT_ONCE = 8192
NO_ID = -2**63


class Sampler:
    """Draws for every term and place, looked up by three separate parts of the term's hash."""

    def __init__(self, samples: int = SAMPLES, seed: int = 1) -> None:
        # RandomState gives the same numbers in every release, so stored fingerprints stay comparable.
        uniform = lambda: 1 - np.random.RandomState(seed).random_sample((5, ROWS, samples))
        u = uniform()
        self.samples = samples
        self.r = -np.log(u[0] * u[1]).astype(np.float32)
        self.log_c = np.log(-np.log(u[2] * u[3])).astype(np.float32)
        self.beta = (1 - u[4]).astype(np.float32)

    def fingerprint(self, text: bytes) -> np.ndarray:
        """One 16-bit value per place; all 0 for a text without words."""
        counts = Counter(text.lower().split())
        least = np.full(self.samples, np.inf, np.float32)
        drawn = np.zeros(self.samples, np.uint64)
        terms = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))
        weights = np.log(np.fromiter(counts.values(), np.float32, len(counts)))
        for at in range(0, len(terms), TERMS_AT_ONCE):
            term, weight = terms[at:at + TERMS_AT_ONCE], weights[at:at + TERMS_AT_ONCE, None]
            r, log_c, beta = (table[(term >> np.uint64(shift)).astype(np.int64) % ROWS]
                              for table, shift in ((self.r, 0), (self.log_c, 12), (self.beta, 24)))
            level = np.floor(weight / r + beta)
            rank = log_c - r * (level - beta + 1)
            best = rank.argmin(0), np.arange(self.samples)
            better = rank[best] < least
            least[better] = rank[best][better]
            # The sample is the term together with its level.
            drawn[better] = ((term[best[0]] >> np.uint64(36)) + level[best].astype(np.uint64) * np.uint64(40503))[better]
        return drawn.astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places at which two fingerprints agree."""
    return float((a == b).mean())


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, copy)``, partitioned and sorted by falling id, each partition followed by the row that comes next.

    The first row of every partition is also sent to the partition before it,
    marked ``copy``, and the very first to the last one.  So each text is
    shuffled once, and every row finds its successor beside it.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).cast("binary").alias("text"))
    cuts = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    part = F.size(F.filter(F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>"), lambda cut: cut > F.col("id")))
    # One row per partition, so the list is short however large the table is.
    first = sorted(rows.groupBy(part.alias("part")).agg(F.max("id")).collect())
    sent = [(first[i][1], first[i - 1][0]) for i in range(len(first))]
    sent = spark.createDataFrame(sent, "id bigint, before int")
    places = F.array_compact(F.array(
        F.struct(part.alias("part"), F.lit(False).alias("copy")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("copy")))))
    return (rows.join(F.broadcast(sent), "id", "left").select("id", "text", F.inline(places))
            .repartitionById(parts, "part").sortWithinPartitions("copy", F.desc("id"), F.xxhash64("text"))
            .select("id", "text", "copy"))


COLUMNS = ("id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text, and of the text with its last third replaced by the start of the next one.

    The next row is the one with the next lower id, and after the last row
    comes the first.  A null text counts as empty, rows without an id come
    last, and rows with equal ids follow each other in a fixed order.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last = Sampler(samples), None
        for batch in batches:
            out = []
            for id_, data, copy in zip(*(c.to_pylist() for c in batch.columns)):
                data = data or b""
                text = data.decode("utf-8", "replace")
                here = id_, text, sampler.fingerprint(data)
                if last:
                    out.append(compare(sampler, *last, *here[1:]))
                last = None if copy else here
                if copy:
                    break
            yield pa.RecordBatch.from_pylist(out, schema)
            if batch.num_rows and last is None:
                break

    schema = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs, id_col, text_col).mapInArrow(sample, COLUMNS).withColumn("id", F.nullif("id", F.lit(NO_ID)))


def compare(sampler: Sampler, id_: int, text: str, print_: np.ndarray, next_text: str, next_print: np.ndarray) -> dict:
    third = len(text) // 3
    edited = (text[:len(text) - third] + next_text[:third]).encode()
    edited_print = sampler.fingerprint(edited)
    return {"id": id_, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited).hexdigest(),
            "fingerprint": print_.astype(">u2").tobytes().hex(), "edited_fingerprint": edited_print.astype(">u2").tobytes().hex(),
            "near_edited": likeness(print_, edited_print), "near_next": likeness(print_, next_print)}


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they respond to an edit and to another text."""
    return fingerprint_edits(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
