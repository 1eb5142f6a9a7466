"""Session results over time against a replay that rebuilds all sessions at every instant."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from sensorflow import schemas
from sensorflow.plans import streams
from sensorflow.streaming import sinks
from sensorflow.streaming.corrections import joined_parts, session_parts, session_results
from tests.test_resumed_jobs import stop_after_a_batch

GAP, LATE = 600, 86_400
START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
ROWS = "device_id string, event_time timestamp, received_at timestamp, temperature double"


def brute_force_results(readings: list[tuple[int, int, float | None]]) -> list[tuple]:
    """``(emitted, start, end, n, mean, replaces, replaced)`` for one device's event times, arrivals and values, in seconds."""
    readings = [r for r in readings if r[1] <= r[0] + GAP + LATE]
    instants = sorted({a for _, a, _ in readings} | {t + GAP for t, _, _ in readings})
    results: list[list] = []
    for now in instants:
        sessions: list[list] = []
        for reading in sorted((r for r in readings if r[1] <= now), key=lambda r: r[0]):
            if sessions and reading[0] - sessions[-1][-1][0] < GAP:
                sessions[-1].append(reading)
            else:
                sessions.append([reading])
        for session in sessions:
            start, end = session[0][0], session[-1][0] + GAP
            if end == now or (end < now and any(a == now for _, a, _ in session)):
                values = [v for *_, v in session if v is not None]
                earlier = [r for r in results if r[-1] is None and start <= r[1] < end]
                for r in earlier:
                    r[-1] = now
                results.append([now, start, end, len(values), sum(values) / len(values) if values else math.nan, sorted(r[1] for r in earlier), None])
    return [tuple(r) for r in results]


def in_seconds(row) -> tuple:
    at = lambda t: None if t is None else (t.replace(tzinfo=t.tzinfo or dt.timezone.utc) - START).total_seconds()
    return (at(row.emitted_at), at(row.session_start), at(row.session_end), row.n, round(row.mean, 6), [at(t) for t in row.replaces], at(row.replaced_at))


def comparable(results: list[tuple]) -> list[str]:
    return sorted(str(tuple(float(v) if isinstance(v, int) else [float(x) for x in v] if isinstance(v, list) else v and round(v, 6) for v in r))
                  for r in results)


def made_readings() -> dict[str | None, list[tuple[int, int, float | None]]]:
    """Sparse, dense, bursty and jammed devices; many arrivals coincide, some come early or much too late."""
    rng = random.Random(9)
    devices = {}
    for i in range(60):
        step, t, rows = rng.choice([20, 150, 290, 450, 700]), 0, []
        outage = rng.randrange(0, 20_000)
        for _ in range(rng.randrange(1, 60)):
            t += rng.choice([step, step, 100, 299, 300, 301, 599, 600, 601, 1500 if i % 3 else step])
            delay = rng.choice([0, 1, 5, 30, 30, 299, 599, 600, 601, 1200, -40, rng.randrange(5000), 86_999, 87_000, 87_001 if i % 2 else 2])
            arrival = t + (delay if rng.random() < 0.4 else rng.randrange(4))
            if outage < t < outage + 4000:
                arrival = max(arrival, outage + 4000)
            rows.append((t, arrival, rng.choice([None, 1.0, 2.5, 20.0])))
        devices[f"d{i}" if i else None] = rows + rows[:2]
    return devices


def test_results_match_a_replay_of_every_instant(spark):
    devices = made_readings()
    at = lambda s: START + dt.timedelta(seconds=s)
    rows = [(d, at(t), at(a), v) for d, readings in devices.items() for t, a, v in readings]
    readings = spark.createDataFrame(rows + [("d1", None, at(5), 1.0)], ROWS)
    out = session_results(session_parts(readings, "device_id", "temperature", GAP, LATE), "device_id", GAP).collect()
    for device, of_device in devices.items():
        assert comparable([in_seconds(r) for r in out if r.device_id == device]) == comparable(brute_force_results(of_device)), device
    assert len(out) > 500 and any(len(r.replaces) > 1 for r in out)


def test_joined_parts_are_few_and_give_the_same_results(spark, capsys):
    devices = made_readings()
    at = lambda s: START + dt.timedelta(seconds=s)
    rows = [(d, at(t), at(a), v) for d, readings in devices.items() for t, a, v in readings]
    random.Random(3).shuffle(rows)
    log = None  # as a stream writes it: parts are joined in each of three batches
    for i in range(3):
        parts = joined_parts(session_parts(spark.createDataFrame(rows[i::3], ROWS), "device_id", "temperature", GAP, LATE), "device_id", GAP)
        log = parts if log is None else log.unionByName(parts)
    results = session_results(log, "device_id", GAP)
    results.explain()
    # Such a frame is read to its end for each of its rows.
    assert "unboundedfollowing" not in capsys.readouterr().out
    out = results.collect()
    for device, of_device in devices.items():
        assert comparable([in_seconds(r) for r in out if r.device_id == device]) == comparable(brute_force_results(of_device)), device
    steady = spark.createDataFrame([("d", at(i), at(i + 2), 1.0) for i in range(6000)], ROWS)
    assert joined_parts(session_parts(steady, "device_id", "temperature", GAP, LATE), "device_id", GAP).count() == 20


def test_sessions_far_apart_share_batches_of_any_size(spark, capsys):
    rows = [(d, START + dt.timedelta(seconds=5000 * i + j), START + dt.timedelta(seconds=5000 * i + j + 1), 1.0 * j)
            for d in (None, "a", "b") for i in range(20) for j in range(i % 3 + 1)]
    results = session_results(session_parts(spark.createDataFrame(rows, ROWS), "device_id", "temperature", GAP, LATE), "device_id", GAP)
    results.explain()
    # A call of its own for every lone session would cost more than the session.
    assert "FlatMapGroups" not in capsys.readouterr().out
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = results.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((str(r.device_id), in_seconds(r)[1], r.n) for r in found) == sorted(
        (str(d), 5000.0 * i, i % 3 + 1) for d in (None, "a", "b") for i in range(20))


def test_a_device_that_sends_all_the_time_costs_a_row_per_bucket(spark):
    from sensorflow.streaming import corrections
    rows = [("d", START + dt.timedelta(seconds=i), START + dt.timedelta(seconds=i + (i % 7 == 0) * 900 + 2), 1.0) for i in range(20_000)]
    parts = session_parts(spark.createDataFrame(rows, ROWS), "device_id", "temperature", GAP, LATE)
    # Only readings that arrive after the last session could have ended stay apart.
    assert parts.count() > 19_000 and corrections._merged(parts, "device_id", 300_000_000).count() < 200


def readings_table(spark, folder, name: str, rows: list[tuple]) -> None:
    at = lambda s: START + dt.timedelta(seconds=s)
    full = [(i, d, "Node", None, None, None, None, v, None, START.timestamp() + t, at(a)) for i, (d, t, a, v) in enumerate(rows)]
    spark.createDataFrame(full, schemas.READINGS).write.parquet(str(folder / f"{name}.parquet"))


def test_the_job_reads_both_feeds_and_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    devices = made_readings()
    rows = [(d, *r) for d, readings in devices.items() for r in readings]
    random.Random(1).shuffle(rows)
    readings_table(spark, tmp_path, "readings", rows[:900])
    readings_table(spark, tmp_path, "gateway_readings", rows[900:])
    folder = str(tmp_path / "run")
    with monkeypatch.context() as stopping:
        stopping.setattr(sinks, "await_query", stop_after_a_batch)
        with pytest.raises(InterruptedError):
            streams.late_session_corrections(spark, str(tmp_path), run_dir=folder)
    out = streams.late_session_corrections(spark, str(tmp_path), run_dir=folder).collect()
    expected = {d: brute_force_results(r) for d, r in devices.items()}
    assert len(out) == sum(map(len, expected.values()))
    assert {(r.device_id, r.n) for r in out} == {(d, r[3]) for d, results in expected.items() for r in results}


def test_sessions_far_in_the_future_are_kept(spark, tmp_path):
    far = 200 * 366 * 86_400
    readings_table(spark, tmp_path, "readings", [("d", 0, 1, 1.0), ("d", far, 10, 3.0)])
    assert sorted(r.mean_temperature for r in streams.late_corrected_session_means(spark, str(tmp_path)).collect()) == [1.0, 3.0]
