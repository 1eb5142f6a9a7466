"""A learned quality score: ridge regression on random Fourier features of text statistics.

Each text is reduced to a few statistics of its characters, words and lines.
Cosines of random projections of them approximate a Gaussian kernel, so a linear
model on top draws curved boundaries.  Its normal equations are sums over rows:
tasks add up their parts and the driver solves one small system.  An isotonic
step, learned from labelled rows that the regression has not seen, turns its
output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.llm.batches import slices, split_words
from sensorflow.llm.documents import read_documents
from sensorflow.sources.tables import table_path

BATCH_BYTES = 8_000_000
FEATURES = 192
#: Distance, in standard deviations of all statistics, over which texts count as alike.
KERNEL_WIDTH = 4.0
RIDGE = 1.0
SEED = 12
#: Tasks that add up normal equations; each sends one matrix to the driver.
SUM_TASKS = 16
#: Steps of the regression's output that the isotonic fit tells apart.
SCORE_STEPS = 1000

#: Bytes whose share of a text is a statistic: capitals, digits, symbols, ends of sentences, pauses, letters beyond ASCII.
CHARACTERS = (bytes(range(65, 91)), b"0123456789", b"#*$%&|<>{}[]=_/\\^~@", b".!?", b",;:", bytes(range(192, 256)))
STATISTICS = len(CHARACTERS) + 9


def _distinct(text: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Number of different codes in each of ``n`` texts."""
    keys = np.sort(text.astype(np.int64) << 32 | codes)
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return np.bincount(keys[new] >> 32, minlength=n)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null text has those of an empty one."""
    texts, n = pc.fill_null(texts, b""), len(texts)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
    size = np.maximum(1, np.diff(bounds))
    among = lambda values, edges: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])
    shares = []
    for group in CHARACTERS:
        table = np.zeros(256, bool)
        table[list(group)] = True
        shares.append(np.sqrt(among(table[data], bounds) / size))

    words, edges = split_words(texts)
    count, codes = np.diff(edges), words.dictionary_encode().indices.to_numpy()
    text, lengths = np.repeat(np.arange(n), count), pc.binary_length(words).to_numpy()
    some = np.maximum(1, count)
    echoes = np.concatenate([[False], (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])])[:len(codes)]
    lines = pc.split_pattern(texts.view(pa.string()), "\n")
    line_edges = lines.offsets.to_numpy()
    line_count = np.diff(line_edges)
    line_text = np.repeat(np.arange(n), line_count)
    return np.column_stack([
        *shares, np.log1p(count), np.log1p(among(lengths, edges) / some), np.log1p(np.sqrt(among(lengths.astype(np.int64) ** 2, edges) / some)),
        among(lengths <= 3, edges) / some, _distinct(text, codes, n) / some, np.log1p(_distinct(text, codes, n)), np.sqrt(among(echoes, edges) / some),
        np.log1p(count / line_count), _distinct(line_text, lines.values.dictionary_encode().indices.to_numpy(), n) / line_count])


class Model(NamedTuple):
    """Everything that scores a row of statistics."""
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def output(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.centre) / self.spread) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Chance of label 1, from 0 to 1."""
        return np.interp(self.output(statistics), self.outputs, self.chances)


def fourier_features(rows: np.ndarray) -> np.ndarray:
    """Cosines whose products average to a Gaussian kernel of the rows, and a constant."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(rows.shape[1], FEATURES)) / KERNEL_WIDTH
    waves = np.cos(np.clip(rows, -8, 8) @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
    return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(rows))])


def rising_fit(ones: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Never falling shares closest to ``ones / counts``: neighbours that fall are pooled."""
    blocks: list[list[float]] = []  # ones, rows and steps of each level
    for one, count in zip(ones.tolist(), counts.tolist()):
        blocks.append([one, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([one / count for one, count, _ in blocks], [int(steps) for *_, steps in blocks])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, statistics)`` of whole texts, the statistics packed as 32-bit floats."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, 1, BATCH_BYTES)):
            rows = text_statistics(batch.column(1)).astype("<f4")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in rows], pa.binary())], ["id", "statistics"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(measure, f"id {kind}, statistics binary")


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f4").reshape(-1, STATISTICS).astype(float)


def fit(labelled: DataFrame) -> Model | None:
    """Learns from rows of ``statistics, label, part``: the regression where ``part`` is true, the calibration elsewhere.

    Returns None if either part is empty.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, STATISTICS))
        for batch in batches:
            x = _rows(batch.column(0))
            total += np.stack([np.full(STATISTICS, len(x)), x.sum(0), (x ** 2).sum(0)])
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    labelled = labelled.repartition(SUM_TASKS).checkpoint()
    added = lambda df, shape: sum(np.frombuffer(r[0]).reshape(shape) for r in df.collect())
    seen = labelled.where("part")
    count, first, second = added(seen.select("statistics").mapInArrow(moments, "part binary"), (3, STATISTICS))
    if not count[0]:
        return None
    centre = first / count
    spread = np.sqrt(np.maximum(second / count - centre ** 2, 1e-6))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = fourier_features((_rows(batch.column(0)) - centre) / spread)
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    total = added(seen.select("statistics", F.col("label").cast("double")).mapInArrow(equations, "part binary"), (FEATURES + 1, FEATURES + 2))
    penalty = RIDGE * np.diag([*[1.0] * FEATURES, 0.0])
    model = Model(centre, spread, np.linalg.solve(total[:, :-1] + penalty, total[:, -1]), np.zeros(1), np.zeros(1))

    step = F.round(apply(F.col("statistics"), model.output) * SCORE_STEPS)
    steps = (labelled.where(~F.col("part")).groupBy(F.greatest(F.lit(-SCORE_STEPS), F.least(F.lit(2 * SCORE_STEPS), step)).alias("step"))
             .agg(F.sum("label").alias("ones"), F.count("label").alias("rows")).orderBy("step").toPandas())
    if not len(steps):
        return None
    return model._replace(outputs=steps.step.to_numpy() / SCORE_STEPS, chances=rising_fit(steps.ones.to_numpy(float), steps.rows.to_numpy()))


def apply(statistics: Column, score: object) -> Column:
    """``score``, a function of rows of statistics, for each packed row."""
    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(_rows(column)))
    return scored(statistics)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row of ``docs``: the chance that its text is labelled 1.

    ``labels`` has ``id, label, part``, see :func:`fit`; rows with nulls are left
    out.  Only the text enters a score, null texts as empty ones.  Without labels
    for both parts every score is 1/2.
    """
    measured = document_statistics(docs, id_col, text_col).checkpoint()
    known = labels.select(F.col("id").alias("labelled_id"), "label", "part").dropna()
    model = fit(measured.join(known, F.col("id") == F.col("labelled_id")).select("statistics", "label", "part"))
    return measured.select("id", (F.lit(0.5) if model is None else apply(F.col("statistics"), model.score)).alias("score"))


#: Documents whose id falls in fold 0 of these are held out, fold 1 calibrates, and the others train the regression.
FOLDS = 5
#: A document is kept from this chance on.
KEEP_FROM = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    fold = lambda column: F.crc32(F.col(column).cast("string")) % FOLDS
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(fold("doc_id") != 0)
    scores = quality_scores(read_documents(spark, tables_dir),
                            labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"), (fold("doc_id") > 1).alias("part")))
    return scores.select(F.col("id").alias("doc_id"), (fold("id") == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
