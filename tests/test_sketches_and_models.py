"""Approximate and learned jobs, checked against exact answers and held-out data."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from sensorflow.plans import device_stats, models
from tests.oracle import duck


def test_approx_distinct_devices_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in device_stats.approx_distinct_devices_hourly(spark, sf001).collect()}
    exact = dict(duck(sf001).sql("""
        SELECT make_timestamp((CAST(round("timestamp" * 1000000) AS BIGINT) // 3600000000) * 3600000000),
               count(DISTINCT device_id)
        FROM readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1""").fetchall())
    assert len(got) == len(exact)
    for hour, n in exact.items():
        key = [k for k in got if k.replace(tzinfo=None) == hour.replace(tzinfo=None)][0]
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    out = device_stats.approx_temperature_quantiles_site_day(spark, sf001).collect()
    values = defaultdict(list)
    for site, day, t in duck(sf001).sql("""
        SELECT d.site_id, CAST(make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)) AS DATE), temperature
        FROM readings r JOIN devices d ON r.device_id = d.device_id JOIN sites s ON s.site_id = d.site_id
        WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL""").fetchall():
        values[(site, day)].append(t)
    assert len(out) == len(values)
    for r in out:
        v = sorted(values[(r["site_id"], r["day"])])
        n = len(v)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(v, est), bisect.bisect_right(v, est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_clusters_cover_every_profiled_device(spark, sf001):
    out = models.device_behaviour_clusters(spark, sf001)
    rows = out.collect()
    hourly = models.hourly_temperature(spark, sf001).select("device_id").distinct().count()
    assert len(rows) == hourly
    assert {r["cluster"] for r in rows} <= set(range(4))
    assert all(r["distance"] >= 0 for r in rows)


def test_forecast_beats_fleet_mean_on_held_out_hours(spark, sf001):
    hourly = models.hourly_temperature(spark, sf001)
    last = hourly.groupBy("device_id").agg(F.max("hour_start").alias("last"))
    held = hourly.join(last, "device_id").where(F.col("hour_start") == F.col("last"))
    train = hourly.join(last, "device_id").where(F.col("hour_start") < F.col("last")).drop("last")
    fc = models.forecast_next_hour(train)
    fleet = train.agg(F.avg("temp")).first()[0]
    j = fc.join(held, (fc.device_id == held.device_id) & (fc.forecast_hour == held.hour_start)).collect()
    assert len(j) > 10
    model_err = sum(abs(r["forecast_temperature"] - r["temp"]) for r in j) / len(j)
    naive_err = sum(abs(fleet - r["temp"]) for r in j) / len(j)
    assert model_err < naive_err


def test_latency_quantiles_within_one_percent_of_rank(spark, sf001):
    from sensorflow.plans import notifications
    from sensorflow.plans.notifications import _NUM, _PARSED, _STR
    out = notifications.notification_latency_quantiles(spark, sf001).collect()
    sql = _PARSED + f""",
    fe AS (SELECT received_at, {_STR.format(x="json_extract(j, '$.subscriptionId')")} AS sub,
                  {_NUM.format(x="json_extract(j, '$.data[0].timestamp.value')")} AS ts
           FROM v WHERE valid AND coalesce(json_array_length(j, '$.data'), 0) > 0)
    SELECT sub, CAST(received_at AS DATE),
           (epoch_us(received_at) - CAST(round(ts * 1000000) AS BIGINT)) / 1e6
    FROM fe WHERE ts IS NOT NULL"""
    delays = defaultdict(list)
    for sub, day, d in duck(sf001).sql(sql).fetchall():
        delays[(sub, day)].append(d)
    assert len(out) == len(delays)
    for r in out:
        v = sorted(delays[(r["subscription_id"], r["day"])])
        n = len(v)
        assert r["n"] == n
        for q, est in ((0.5, r["p50_delay_s"]), (0.99, r["p99_delay_s"])):
            lo, hi = bisect.bisect_left(v, est - 1e-9), bisect.bisect_right(v, est + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
