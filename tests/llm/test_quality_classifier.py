"""The learned quality score on made-up prose and junk."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sensorflow.llm import quality_classifier as qc
from tests.llm.rows import documents, odd_texts


def made_texts(n: int) -> list[tuple[int, str, int]]:
    """Id, text and label: prose of many words, or junk that repeats few of them between symbols."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 10))) for _ in range(800)]
    rows = []
    for i in range(n):
        good, size = rng.random() < 0.7, rng.randrange(20, 200)
        text = " ".join(rng.choices(words, k=size)).capitalize() + "." if good else " | ".join(rng.choices(words[:9], k=size // 2)) + " ###"
        rows.append((i, text, int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_texts(1500)
    docs = documents(spark, [(i, t) for i, t, _ in rows] + [(5000, None), (5001, ""), (5002, "word " * 200_000)])
    labels = spark.createDataFrame([(i, y, i % 5 > 1) for i, _, y in rows if i % 5], "id bigint, label int, part boolean")
    scores = {r.id: r.score for r in qc.quality_scores(docs, labels).collect()}
    assert len(scores) == 1503 and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert np.mean(held) > 0.97
    assert scores[5000] == scores[5001]


def test_odd_rows_empty_tables_and_missing_labels(spark):
    none = spark.createDataFrame([], "id bigint, label int, part boolean")
    out = qc.quality_scores(documents(spark, odd_texts()), none).collect()
    assert len(out) == len(odd_texts()) and {r.score for r in out} == {0.5}
    assert qc.quality_scores(documents(spark, []), none).count() == 0
    some = spark.createDataFrame([(i, i % 2, i % 3 > 0) for i in range(10, 40)] + [(None, 1, True), (11, None, True)], none.schema)
    clashing = documents(spark, odd_texts()).withColumnsRenamed({"lang": "label", "source": "id"})
    assert all(0 <= r.score <= 1 for r in qc.quality_scores(clashing, some).collect())


def test_statistics_of_a_text_do_not_depend_on_its_batch():
    texts = [None if t is None else t.encode() for _, t in odd_texts()]
    together = qc.text_statistics(pa.array(texts, pa.binary()))
    alone = np.concatenate([qc.text_statistics(pa.array([t], pa.binary())) for t in texts])
    assert together.shape == (len(texts), qc.STATISTICS) and np.allclose(together, alone)


def test_products_of_features_approximate_the_kernel():
    rows = np.random.default_rng(0).normal(size=(50, qc.STATISTICS))
    waves = qc.fourier_features(rows)[:, :-1]
    distance = ((rows[:, None] - rows[None]) ** 2).sum(-1)
    assert np.abs(waves @ waves.T - np.exp(-distance / (2 * qc.KERNEL_WIDTH ** 2))).max() < 0.4


def test_rising_fit():
    ones, counts = np.array([0, 3, 1, 4.0]), np.array([2, 4, 4, 4.0])
    assert qc.rising_fit(ones, counts).tolist() == [0, 0.5, 0.5, 1]
