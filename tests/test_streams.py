"""Streaming jobs on small rows built here: late data, restarts, state processors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.session import work_path
from sensorflow.streaming import replay, state
from sensorflow.streaming.buffers import flush_chunks, keep_bags
from sensorflow.streaming.replay import replay_stream
from sensorflow.streaming.sinks import latest_per_key, read_log, run_append, run_update_log, use_rocksdb
from sensorflow.streaming.windows import arrival_window_means, merge_parts
from sensorflow.plans import streams
from sensorflow.plans.streams import WINDOW_MEANS, WINDOW_PARTS

BASE = 1603112400
UTC = dt.timezone.utc


def reading(seq, device, offset, value, arrived, **extra):
    row = {"seq": seq, "device_id": device, "device_type": "Node", "co": None, "co2": None,
           "humidity": None, "pressure": None, "temperature": value, "wind_speed": None,
           "timestamp": float(BASE + offset), "received_at": dt.datetime.fromtimestamp(BASE + arrived, UTC)}
    row.update(extra)
    return row


def land(spark, path, rows):
    """Append each group of rows as its own file, in order."""
    for group in rows:
        spark.createDataFrame(group, schemas.READINGS).coalesce(1).write.mode("append").parquet(path)


# One key, 20 s windows, a day of lateness, one row per micro-batch (offsets from BASE).
LATE_ROWS = [[reading(1, "k", 0, 10.0, 0)], [reading(2, "k", 3600, 1.0, 3600)],
             [reading(3, "k", 1, 30.0, 3601)], [reading(4, "k", 200000, 2.0, 200000)],
             [reading(5, "k", 200001, 4.0, 200001)], [reading(6, "k", 2, 1000.0, 200002)]]


def test_update_mode_emits_early_and_corrected_results(spark):
    use_rocksdb(spark)
    landing = work_path(spark, "t-late")
    land(spark, landing, LATE_ROWS)
    log, ckpt = work_path(spark, "t-late-log"), work_path(spark, "t-late-ckpt")
    run_update_log(arrival_window_means(replay_stream(spark, landing, "readings"), 20, 86_400), log, ckpt)
    rows = read_log(spark, log, WINDOW_MEANS).collect()
    got = sorted((r["batch_id"], r["window_start"].timestamp() - BASE, r["mean_temperature"]) for r in rows)
    assert got == [(0, 0, 10.0), (1, 3600, 1.0), (2, 0, 20.0), (3, 200000, 2.0), (4, 200000, 3.0)]
    final = latest_per_key(read_log(spark, log, WINDOW_MEANS), ["device_id", "window_start"])
    assert {(r["window_start"].timestamp() - BASE, r["n"]) for r in final.collect()} == {
        (0, 2), (3600, 1), (200000, 2)}


def test_append_mode_emits_each_window_once(spark):
    use_rocksdb(spark)
    landing = work_path(spark, "t-append")
    rows = LATE_ROWS + [[reading(7, "\u0000end-of-replay", 10**8, None, 10**8)]]
    land(spark, landing, rows)
    sink, ckpt = work_path(spark, "t-append-sink"), work_path(spark, "t-append-ckpt")
    run_append(arrival_window_means(replay_stream(spark, landing, "readings"), 20, 0), sink, ckpt)
    out = spark.read.schema(WINDOW_MEANS).parquet(sink).where(F.col("device_id") == "k").collect()
    # Only on-time rows count: the row at offset 1 arrived an hour late.
    assert sorted((r["window_start"].timestamp() - BASE, r["mean_temperature"]) for r in out) == [
        (0, 10.0), (3600, 1.0), (200000, 3.0)]


def test_a_clock_far_ahead_does_not_close_other_windows(spark):
    use_rocksdb(spark)
    landing = work_path(spark, "t-ahead")
    ahead = 40 * 86_400
    land(spark, landing, [[reading(1, "fast", ahead, 1.0, 0), reading(2, "k", 0, 10.0, 0)], [reading(3, "fast", ahead + 1, 3.0, 40)],
                          [reading(4, "k", 61, 20.0, 62)], [reading(5, "k", 100, 30.0, 100)],
                          [reading(7, "\u0000end-of-replay", 10**8, None, 10**8)]])
    sink, ckpt = work_path(spark, "t-ahead-sink"), work_path(spark, "t-ahead-ckpt")
    run_append(arrival_window_means(replay_stream(spark, landing, "readings"), 20, 0), sink, ckpt)
    out = merge_parts(spark.read.schema(WINDOW_PARTS).parquet(sink)).where("n > 0").collect()
    assert sorted((r["device_id"], r["window_start"].timestamp() - BASE, r["n"], r["mean_temperature"]) for r in out) == [
        ("fast", ahead, 2, 2.0), ("k", 0, 1, 10.0), ("k", 60, 1, 20.0), ("k", 100, 1, 30.0)]


def test_a_time_limit_raises_instead_of_returning_a_part(spark, sf0001):
    with pytest.raises(TimeoutError):
        streams.emit_on_interval(spark, sf0001, max_wait_s=0)


def test_restart_resumes_with_state(spark):
    use_rocksdb(spark)
    landing = work_path(spark, "t-restart")
    log, ckpt = work_path(spark, "t-restart-log"), work_path(spark, "t-restart-ckpt")
    land(spark, landing, LATE_ROWS[:3])
    run_update_log(arrival_window_means(replay_stream(spark, landing, "readings"), 20, 86_400), log, ckpt)
    land(spark, landing, LATE_ROWS[3:])
    run_update_log(arrival_window_means(replay_stream(spark, landing, "readings"), 20, 86_400), log, ckpt)
    final = latest_per_key(read_log(spark, log, WINDOW_MEANS), ["device_id", "window_start"]).collect()
    assert sorted((r["window_start"].timestamp() - BASE, r["n"], r["mean_temperature"]) for r in final) == [
        (0, 2, 20.0), (3600, 1, 1.0), (200000, 2, 3.0)]


def test_flushed_chunks_and_their_rest_survive_a_restart(spark):
    landing, log, ckpt = (work_path(spark, name) for name in ("t-flush", "t-flush-log", "t-flush-ckpt"))
    # Device e has no rest after the first part, f nothing in the second.
    parts = [[reading(i, d, i, float(i), i) for i in range(15) for d in ("d", "e", "f") if d != "e" or i < 10],
             [reading(i, d, i, float(i), i) for i in range(15, 25) for d in ("d", "g")], [reading(i, d, i, float(i), i) for i in range(25, 50) for d in "def"]]
    for part in parts:
        land(spark, landing, [part])
        chunks = flush_chunks(replay_stream(spark, landing, "readings"), "device_id", "temperature", 10, log, ckpt).collect()
    sent = {d: [r["temperature"] for part in parts for r in part if r["device_id"] == d] for d in "defg"}
    assert sorted((r.device_id, r.chunk_index, list(r["values"])) for r in chunks) == [
        (d, i, values[10 * i:10 * i + 10]) for d, values in sent.items() for i in range(len(values) // 10)]


def test_bags_keep_arrival_order_and_let_old_values_go(spark):
    landing, log, ckpt = (work_path(spark, name) for name in ("t-bag", "t-bag-log", "t-bag-ckpt"))
    stream = lambda: replay_stream(spark, landing, "readings").where("temperature IS NOT NULL")
    found = lambda bags: sorted((r.device_id, list(r["values"]), r.n) for r in bags.collect())
    land(spark, landing, [[reading(2, "d", 0, 2.0, 0), reading(1, "d", 0, 1.0, 0), reading(3, "d", 0, None, 0), reading(5, "e", 0, 5.0, 10)]])
    assert found(keep_bags(stream(), "device_id", "temperature", log, ckpt)) == [("d", [1.0, 2.0], 2), ("e", [5.0], 1)]
    land(spark, landing, [[reading(4, "d", 0, 4.0, 100)]])
    assert found(keep_bags(stream(), "device_id", "temperature", log, ckpt)) == [("d", [1.0, 2.0, 4.0], 3), ("e", [5.0], 1)]
    assert found(keep_bags(stream(), "device_id", "temperature", log, ckpt, ttl_s=90)) == [("d", [4.0], 1), ("e", [5.0], 1)]


def brute_force_dedupe(rows, window_s=86_400):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["seq"])):
        key = tuple(r[c] for c in state.READING_KEY)
        t = r["received_at"].timestamp()
        if key not in last or t - last[key] > window_s:
            kept.append(r["seq"])
            last[key] = t
    return sorted(kept)


def test_dedupe_stream_matches_brute_force(spark):
    use_rocksdb(spark)
    rows = [reading(1, "a", 10, 1.0, 10), reading(1, "a", 10, 1.0, 10), reading(2, "a", 10, 1.0, 500),
            reading(3, "a", 10, 1.0, 90_000), reading(4, None, 10, None, 90_001),
            reading(5, None, 10, None, 90_002), reading(6, "a", 11, 1.0, 90_003),
            reading(7, "a", 10, 1.0, 100_000), reading(9, "b", 5, 2.0, 100_001), reading(8, "b", 5, 2.0, 103_500)]
    landing = work_path(spark, "t-dedupe")
    land(spark, landing, [rows[:3], rows[3:6], rows[6:]])
    sink, ckpt = work_path(spark, "t-dedupe-sink"), work_path(spark, "t-dedupe-ckpt")
    run_append(state.dedupe_within(replay_stream(spark, landing, "readings")), sink, ckpt)
    got = sorted(r["seq"] for r in spark.read.schema(schemas.READINGS).parquet(sink).collect())
    assert got == brute_force_dedupe(rows) == [1, 3, 4, 6, 9]


def test_dedupe_stream_job_matches_brute_force_on_odd_tables(spark):
    import os
    from sensorflow.plans.streams import dedupe_readings_stream
    from tests.oracle import duck
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    odd = os.path.join(root, "odd")
    con = duck(odd)
    cols = ["seq", "device_id", "timestamp", "co", "co2", "humidity", "pressure", "temperature",
            "wind_speed", "received_at"]
    rows = [dict(zip(cols, r)) for r in con.sql(f"SELECT {', '.join(cols)} FROM readings").fetchall()]
    for r in rows:
        r["received_at"] = r["received_at"].replace(tzinfo=UTC)
    want = sorted(brute_force_dedupe(rows))
    got = sorted(r["seq"] for r in dedupe_readings_stream(spark, odd).select("seq").collect())
    assert got == want


def test_running_count_and_max_stream_matches_batch(spark):
    use_rocksdb(spark)
    rows = [reading(3, "a", 20, 1.0, 3), reading(1, "a", 10, 1.0, 1), reading(2, "b", 5, None, 2),
            reading(4, "a", 30, 2.0, 4), reading(5, "a", 5, 2.0, 5), reading(6, None, 1, 1.0, 6),
            reading(7, "b", 50, 1.0, 7, timestamp=None)]
    landing = work_path(spark, "t-running")
    land(spark, landing, [rows[:3], rows[3:5], rows[5:]])
    stream = replay_stream(spark, landing, "readings").withColumn(
        "event_time", F.timestamp_micros((F.col("timestamp") * 1_000_000).cast("long")))
    sink, ckpt = work_path(spark, "t-running-sink"), work_path(spark, "t-running-ckpt")
    run_append(state.running_count_and_max(stream), sink, ckpt)
    got = sorted((r["seq"], r["running_count"], r["max_time_seen"].timestamp() - BASE if r["max_time_seen"] else None)
                 for r in spark.read.schema(state.RUNNING_OUT).parquet(sink).collect())
    assert got == [(1, 1, 10), (2, 1, 5), (3, 2, 20), (4, 3, 30), (5, 4, 30), (7, 2, 5)]


def test_landing_resumes_without_loss_or_repeats(spark):
    from sensorflow.streaming import ingest
    # Notification records made up for the test; one body is deliberately malformed.
    rows = [{"note_id": i, "received_at": dt.datetime.fromtimestamp(BASE + i, UTC), "service": "s",
             "service_path": "/p", "content_type": "application/json",
             "body": '{"data": []}' if i % 3 else '{"data": [ oops'} for i in range(9)]
    landing = work_path(spark, "t-land")
    sink, ckpt = work_path(spark, "t-land-sink"), work_path(spark, "t-land-ckpt")
    for part in (rows[:4], rows[4:]):
        spark.createDataFrame(part, schemas.NOTIFICATIONS).coalesce(1).write.mode("append").parquet(landing)
        run_append(ingest.landed_notifications(replay_stream(spark, landing, "notifications")), sink, ckpt)
    out = spark.read.schema(schemas.NOTIFICATIONS).parquet(sink).collect()
    assert sorted(r["note_id"] for r in out) == list(range(9))
    assert {r["body"] for r in out} == {r["body"] for r in rows}


def test_daily_states_do_not_depend_on_the_size_of_days(spark, tmp_path, monkeypatch):
    """Days of 1, 1, 100 and 1 readings, in files of at most ten."""
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)
    day = 86_400
    rows = [reading(1, "a", 0, 1.0, 1), reading(2, "b", day, 2.0, day), reading(200, "a", 3 * day, 9.0, 3 * day)]
    rows += [reading(10 + i, "c" if i % 2 else "a", 2 * day + i, 1.0 * i, 2 * day + i) for i in range(100)]
    spark.createDataFrame(rows, schemas.READINGS).write.parquet(str(tmp_path / "readings.parquet"))
    found = streams.device_state_history(spark, str(tmp_path)).orderBy("batch_day", "device_id").collect()
    first = found[0].batch_day
    assert [((r.batch_day - first).days, r.device_id, r.readings_seen) for r in found] == [
        (0, "a", 1), (1, "a", 1), (1, "b", 1), (2, "a", 51), (2, "b", 1), (2, "c", 50), (3, "a", 52), (3, "b", 1), (3, "c", 50)]


def test_every_core_gets_a_file_of_a_range_that_is_worth_it(spark):
    rows = spark.range(40_000)
    landing = replay.land_in_arrival_order(rows, "id", work_path(spark, "t-files"), chunks=1)
    landed = spark.read.parquet(landing.path)
    assert landing.files == len(landed.inputFiles()) == min(8, spark.sparkContext.defaultParallelism) and landed.count() == 40_000
