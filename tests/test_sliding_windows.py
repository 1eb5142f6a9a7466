"""Sliding windows of a stream against a count of every window after every micro-batch."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sensorflow.streaming.sessions import sliding_parts, sliding_results

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
ROWS = "batch_id long, device_id string, event_time timestamp, received_at timestamp, temperature double"


@pytest.mark.parametrize("size, slide", [(20, 5), (11, 4)])
def test_each_batch_corrects_the_windows_that_it_reaches(spark, size, slide):
    rng, late, base = random.Random(5), 30, int(START.timestamp())
    rows = [(rng.randrange(3), rng.choice("ab"), t := rng.randrange(3560, 3700), t + rng.choice([-3, 0, 5, 30, 35, 44, 50, 51]),
             rng.choice([None, 1.0, 4.0])) for _ in range(150)]
    expected, so_far = {}, {}
    for batch in range(3):
        reached = set()
        for _, device, t, arrival, value in (r for r in rows if r[0] == batch):
            for start in range((base + t) // slide * slide - base, t - size, -slide):
                if arrival <= start + size + late:
                    so_far.setdefault((device, start), []).extend([] if value is None else [value])
                    reached.add((device, start))
        for key in reached:
            expected[(*key, batch)] = (len(so_far[key]), sum(so_far[key]))

    at = lambda s: START + dt.timedelta(seconds=s)
    readings = spark.createDataFrame([(b, d, at(t), at(a), v) for b, d, t, a, v in rows], ROWS)
    parts = [sliding_parts(readings.where(F.col("batch_id") == b), "device_id", "temperature", size, slide, late).withColumn(
        "batch_id", F.lit(b).cast("long")) for b in range(3)]
    found = sliding_results(parts[0].unionByName(parts[1]).unionByName(parts[2]), "device_id", size, slide).withColumn(
        "start", F.unix_micros("window_start") / 1_000_000 - base).collect()
    assert {(r.device_id, int(r.start), r.batch_id): (r.n, r.n and round(r.n * r["mean"], 6)) for r in found} == expected
    assert len(found) == len(expected)
    final = {(d, s): max(b for e, t, b in expected if (e, t) == (d, s)) for d, s, _ in expected}
    assert {(r.device_id, int(r.start)): r.batch_id for r in found if r.replaced_in is None} == final


def test_a_reading_is_kept_once_and_not_per_window(spark):
    readings = spark.createDataFrame([(0, "a", START, START, 1.0)], ROWS)
    assert sliding_parts(readings, "device_id", "temperature", 20, 5, 60).count() == 1
