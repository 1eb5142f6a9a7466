"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensorflow.llm.periodic_runs import periodic_runs, run_report, runs_of_texts
from tests.llm.rows import documents, odd_texts


def brute_force_runs(words: list, min_words: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(min_words, min_exponent * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("min_words, min_exponent", [(2, 2), (6, 3), (24, 3)])
def test_runs_match_brute_force(min_words, min_exponent):
    rng = random.Random(min_words)
    texts = []
    for _ in range(300):
        text = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            text += text[-rng.randrange(1, 9):] * rng.randrange(1, 30) + rng.choices(range(60), k=rng.randrange(4))
        texts.append(text)
    bounds = np.cumsum([0, *map(len, texts)])
    found = runs_of_texts(np.array(sum(texts, [])), bounds, min_words, min_exponent).tolist()
    expected = [[i, *run] for i, text in enumerate(texts) for run in brute_force_runs(text, min_words, min_exponent)]
    assert found == expected and len(expected) > 100


def test_collapsed_texts(spark):
    song = "la di da " * 10
    rows = [(1000, f"so {song} end"), (1001, f"{song}\n  {song}"), (1002, "x " * 23), (1003, " x" * 24), *odd_texts()]
    out = {r.id: r for r in periodic_runs(documents(spark, rows)).collect() if r.id is not None and r.id >= 6}
    assert out[1000].collapsed == "so la di da end" and [tuple(r) for r in out[1000].runs] == [(1, 30, 3)]
    assert out[1001].collapsed == "la di da" and [tuple(r) for r in out[1001].runs] == [(0, 60, 3)]
    assert out[1002].collapsed == " ".join("x" * 23) and not out[1002].runs
    assert out[1003].collapsed == "x" and out[6].collapsed == "longer than most"
    made = periodic_runs(documents(spark, rows)).collect()
    words = {(r.id, r.n_words) for r in made}
    assert len(made) == len(rows) and words == {(i, len((t or "").split())) for i, t in rows}
    assert periodic_runs(documents(spark, [])).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    text = "a b c d " * 6 + "stop " + "e f g " * 8 + "stop " + "h i j " * 8
    row = run_report(documents(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 25, 24, 3, 8000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256


def test_a_long_periodic_text(spark):
    text = "one two three " * 200_000
    row = periodic_runs(documents(spark, [(1, text)])).first()
    assert [tuple(r) for r in row.runs] == [(0, 600_000, 3)] and row.collapsed == "one two three"
