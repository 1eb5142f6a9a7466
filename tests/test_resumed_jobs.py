"""Streaming jobs over stored tables: results, and going on in a named folder after a stop."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from sensorflow import schemas
from sensorflow.plans import streams
from sensorflow.streaming import sinks
from tests.conftest import data_root
from tests.oracle import assert_matches, duck

JOBS = ["live_session_monitor", "notification_session_means_stream", "device_state_history", "device_latest_state",
        "buffer_per_device", "flush_chunks_of_ten", "combine_udf_stream", "late_corrected_session_means", "node_report_stream"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_odd_tables(spark, name):
    tables = os.path.join(data_root(), "odd")
    assert_matches(getattr(streams, name)(spark, tables), duck(tables), getattr(streams, name.upper() + "_SQL"))


def stop_after_a_batch(query, timeout_s=None):
    while not query.recentProgress and query.isActive:
        time.sleep(0.05)
    query.stop()
    raise InterruptedError("stopped by the test")


@pytest.mark.parametrize("name", ["device_latest_state", "live_session_monitor", "land_notifications", "reading_history",
                                  "late_corrected_window_means", "late_corrected_session_means", "buffer_per_device",
                                  "flush_chunks_of_ten", "combine_udf_stream"])
def test_a_stopped_job_goes_on_in_its_folder(spark, sf0001, tmp_path, monkeypatch, name):
    job, folder = getattr(streams, name), str(tmp_path / "run")
    with monkeypatch.context() as stopping:
        stopping.setattr(sinks, "await_query", stop_after_a_batch)
        with pytest.raises(InterruptedError):
            job(spark, sf0001, run_dir=folder)
    for _ in range(2):  # the second call finds nothing left to do
        assert_matches(job(spark, sf0001, run_dir=folder), duck(sf0001), getattr(streams, name.upper() + "_SQL"))


def test_fleet_sessions_keep_readings_without_id_and_very_late_ones(spark, tmp_path):
    """Made-up notifications: no ids at all, and one that arrives eight days late."""
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

    def note(number, event_s, late_s):
        entity = {"temperature": {"value": 20 + number}, "timestamp": {"value": start.timestamp() + event_s}}
        return (number, start + dt.timedelta(seconds=event_s + late_s), "s", "/", "application/json", json.dumps({"data": [entity]}))

    notes = [note(0, 0, 1), note(1, 5, 8 * 86_400), note(2, 15, 1), note(3, 9 * 86_400, 1)]
    spark.createDataFrame(notes, schemas.NOTIFICATIONS).write.parquet(str(tmp_path / "notifications.parquet"))
    got = streams.live_session_monitor(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [(r["n"], r["mean_temperature"]) for r in got] == [(2, 20.5), (1, 22.0), (1, 23.0)]
