"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", "made", None if t is None else len(t)) for i, t in texts], SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, repeated, non-ASCII and very long texts; a repeated id; a missing id."""
    rng = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "naïve", "漢字", "the", "of", "Über", "x" * 40]
    made = [(i, "\n".join(" ".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(rng.randrange(1, 8)))) for i in range(10, 40)]
    return [(0, None), (1, ""), (2, " \t\n "), (3, "\n\n"), (4, "one"), (5, "one"), (5, "two"), (None, "lost id"), (None, None),
            (6, "longer than most " * 5000), (7, made[3][1]), (7, made[3][1]), (8, made[3][1].upper()), *made]
