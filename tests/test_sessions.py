"""Session, window and ordered-scan operators on small rows built here, with odd cases."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sensorflow.operators import ordered, sessions
from sensorflow.operators.aggregates import bounded_mean, saturated_sum
from sensorflow.plans.windowed import session_mean, window_mean

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, value double, event_time timestamp, seq bigint")


def collect_sessions(df):
    return sorted(((r["id"], r["session_start"].timestamp(), r["session_end"].timestamp(), r["n"], r["mean"])
                   for r in df.collect()), key=lambda t: (t[0] or "", t[1]))


def test_rows_exactly_one_gap_apart_split(spark):
    df = frame(spark, [("a", 1.0, ts(1000), 1), ("a", 3.0, ts(1600), 2)])
    out = collect_sessions(session_mean(df, ["id"], "value", 600))
    assert [o[4] for o in out] == [1.0, 3.0]


def test_rows_just_under_one_gap_merge(spark):
    df = frame(spark, [("a", 1.0, ts(1000), 1), ("a", 3.0, ts(1599.999999), 2)])
    out = collect_sessions(session_mean(df, ["id"], "value", 600))
    assert len(out) == 1 and out[0][4] == 2.0 and out[0][3] == 2


def test_late_row_bridges_two_sessions_and_another_stays_apart(spark):
    # Arrival order differs from time order: the third row joins the first two.
    rows = [("d", 10.0, ts(5000), 1), ("d", 20.0, ts(6000), 2), ("d", 60.0, ts(5500), 3), ("d", 7.0, ts(9000), 4)]
    out = collect_sessions(session_mean(frame(spark, rows), ["id"], "value", 600))
    assert [(o[1], o[2], o[3], o[4]) for o in out] == [(5000, 6600, 3, 30.0), (9000, 9600, 1, 7.0)]


def test_sessions_across_bucket_blocks(spark, monkeypatch):
    # Tiny blocks force the cross-block carry of an open session.
    monkeypatch.setattr(sessions, "BUCKETS_PER_BLOCK", 2)
    rows = [("a", float(i), ts(1000 + 500 * i), i) for i in range(12)]
    rows += [("a", 100.0, ts(1000 + 500 * 11 + 5000), 99), (None, 7.0, ts(50), 100)]
    out = collect_sessions(session_mean(frame(spark, rows), ["id"], "value", 600))
    keyed = [o for o in out if o[0] == "a"]
    assert [(o[3], o[4]) for o in keyed] == [(12, 5.5), (1, 100.0)]
    assert [o for o in out if o[0] is None][0][3] == 1


def test_null_values_shape_sessions_and_mean_is_nan(spark):
    rows = [("a", None, ts(10), 1), ("a", None, ts(20), 2)]
    out = collect_sessions(session_mean(frame(spark, rows), ["id"], "value", 600))
    assert len(out) == 1 and out[0][3] == 0 and math.isnan(out[0][4])


def test_global_session_ignores_keys(spark):
    rows = [("a", 10.0, ts(100), 1), ("b", 20.0, ts(105), 2)]
    out = session_mean(frame(spark, rows), [], "value", 10).collect()
    assert len(out) == 1 and out[0]["mean"] == 15.0


def test_global_session_of_nothing_is_empty(spark):
    assert session_mean(frame(spark, []), [], "value", 10).count() == 0


def test_sliding_windows(spark):
    rows = [("a", 10.0, ts(100), 1), ("a", 20.0, ts(105), 2)]
    out = sorted((r["window_start"].timestamp(), r["mean"])
                 for r in window_mean(frame(spark, rows), ["id"], "value", 20, 5).collect())
    assert out == [(85, 10.0), (90, 15.0), (95, 15.0), (100, 15.0), (105, 20.0)]


def test_saturated_sum_and_bounded_mean(spark):
    rows = [("a", 30.0), ("a", 30.0), ("b", 40.0), ("b", 40.0), ("c", 60.0), ("c", 60.0), ("c", -60.0),
            ("d", None), ("e", 100.0), ("e", 700.0), ("f", 600.0), ("f", 800.0)]
    df = spark.createDataFrame(rows, "id string, v double")
    got = {r["id"]: (r["s"], r["m"]) for r in df.groupBy("id").agg(
        saturated_sum("v").alias("s"), bounded_mean("v").alias("m")).collect()}
    assert got["a"][0] == 60 and got["b"][0] == 70 and got["c"][0] == 60 and got["d"][0] == 0
    assert got["e"][1] == 400 and got["f"][1] == 500 and math.isnan(got["d"][1])


def test_running_scans_across_blocks(spark):
    rows = [("a", None, ts(10), 1), ("a", None, ts(30), 5), ("a", None, ts(20), 9), ("a", None, ts(20), 9)]
    df = frame(spark, rows)
    pos = ordered.running_position(df, ["id"], "seq", "k", block_size=4)
    assert sorted(r["k"] for r in pos.collect()) == [1, 2, 3, 4]
    mx = ordered.running_max(df, ["id"], "seq", "event_time", "m", block_size=4)
    assert [r["m"].timestamp() for r in mx.orderBy("seq").collect()] == [10, 30, 30, 30]
    before = ordered.running_max(df, ["id"], "seq", "event_time", "m", inclusive=False, block_size=4)
    got = sorted((r["seq"], r["m"].timestamp() if r["m"] else None) for r in before.collect())
    assert got == [(1, None), (5, 10), (9, 30), (9, 30)]


def test_assign_sessions_keeps_every_timed_row(spark):
    rows = [("a", 1.0, ts(0), 1), ("a", 2.0, ts(100), 2), ("b", 3.0, ts(0), 3), ("b", 4.0, None, 4)]
    out = sessions.assign_sessions(frame(spark, rows), ["id"], "event_time", 600)
    assert out.count() == 3
    assert out.select("session_start").distinct().count() == 1
    assert out.where(F.col("id") == "a").select("session_end").first()[0].timestamp() == 700


def test_days_and_hours_do_not_depend_on_session_time_zone(spark, sf0001):
    from sensorflow.plans import device_stats, models
    def snapshot():
        days = sorted((r["device_id"], str(r["day"]), r["n_rows"]) for r in
                      device_stats.device_daily_summary(spark, sf0001).collect())
        hods = sorted((r["device_id"], str(r["forecast_hour"].timestamp())) for r in
                      models.temperature_forecast(spark, sf0001).collect())
        return days, hods
    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
