"""Per-device and fleet statistics over readings: all-time, daily, hourly, ranked.

Grouped aggregates run partial-then-final, so a hot device costs one
buffer per input partition before the shuffle.  Joins to the device
registry and sites happen *after* pre-aggregating readings to (device,
hour) or (device, day) granularity, so the join never carries raw rows;
AQE then picks broadcast or a skew-split sort-merge join from the measured
sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.time import hour_start, micros, utc_day
from sensorflow.operators.aggregates import bounded_mean, mean_or_nan, ratio_or_nan, saturated_sum
from sensorflow.operators.sessions import (count_of, rekey_buckets, sessions_from_buckets, sum_of,
                                           time_buckets)
from sensorflow.schemas import SENSOR_ERROR_CODES
from sensorflow.sources.readings import read_readings, timed_readings
from sensorflow.sources.tables import read_table

DAY_US = 86_400 * 1_000_000


def _keyed_timed(spark, tables_dir, *cols) -> DataFrame:
    """Readings with a device and an event time, projected to ``cols``."""
    r = timed_readings(spark, tables_dir, timed_only=True)
    return r.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()).select(*cols)


def mean_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time mean temperature per device (null device_id is a key of its own)."""
    r = read_readings(spark, tables_dir).select("device_id", "temperature")
    return r.groupBy("device_id").agg(F.count("temperature").alias("n"),
                                      mean_or_nan("temperature").alias("mean_temperature"))


def all_time_stats_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One all-time window per device: counts, mean/min/max temperature, first/last event."""
    r = timed_readings(spark, tables_dir).select("device_id", "temperature", "event_time")
    return r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("temperature").alias("n"),
        mean_or_nan("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def saturated_sum_device_day(spark: SparkSession, tables_dir: str, cap: float = 70.0) -> DataFrame:
    """Per device and UTC day, the temperature sum capped at ``cap`` (no lower bound)."""
    r = _keyed_timed(spark, tables_dir, "device_id", "event_time", "temperature")
    return r.groupBy("device_id", utc_day("event_time").alias("day")).agg(
        saturated_sum("temperature", cap).alias("capped_sum"))


def bounded_mean_device_day(spark: SparkSession, tables_dir: str, bound: float = 500.0) -> DataFrame:
    """Per device and UTC day, the mean temperature with a maximum of ``bound``."""
    r = _keyed_timed(spark, tables_dir, "device_id", "event_time", "temperature")
    return r.groupBy("device_id", utc_day("event_time").alias("day")).agg(
        F.count("temperature").alias("n"), bounded_mean("temperature", bound).alias("bounded_mean"))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: rows, temperature mean/min/max, mean pressure and humidity."""
    r = _keyed_timed(spark, tables_dir, "device_id", "event_time", "temperature", "pressure", "humidity")
    return r.groupBy("device_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), mean_or_nan("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        mean_or_nan("pressure").alias("mean_pressure"), mean_or_nan("humidity").alias("mean_humidity"))


def lateness_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: rows that arrived early, within a day, or over a day late."""
    r = _keyed_timed(spark, tables_dir, "device_id", "event_time", "received_at")
    delay = micros("received_at") - micros("event_time")
    r = r.withColumn("_d", delay)
    early = F.count(F.when(F.col("_d") < 0, 1))
    on_time = F.count(F.when((F.col("_d") >= 0) & (F.col("_d") <= DAY_US), 1))
    too_late = F.count(F.when(F.col("_d") > DAY_US, 1))
    return r.groupBy("device_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), early.alias("early"), on_time.alias("on_time"),
        too_late.alias("too_late"))


def top_devices_by_readings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with most readings, ties at the cut kept; rank = 1 + devices with more.

    The cut is found with a distributed top-k (per-partition heaps merged),
    then only devices at or above it are ranked, through the handful of
    distinct counts they hold -- nothing orders the whole device list.
    """
    r = read_readings(spark, tables_dir).select("device_id").where(F.col("device_id").isNotNull())
    counts = r.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_rows"))
    cut = counts.orderBy(F.desc("n_rows")).limit(k).select(F.min("n_rows")).scalar()
    kept = counts.where(F.col("n_rows") >= cut)
    per_count = kept.groupBy("n_rows").agg(F.count(F.lit(1)).alias("_c"))
    more = Window.orderBy(F.desc("n_rows")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select("n_rows", (F.coalesce(F.sum("_c").over(more), F.lit(0)) + 1)
                             .cast("bigint").alias("rank"))
    # ``ranks`` has at most k rows (one per distinct count at or above the cut).
    return kept.join(F.broadcast(ranks), "n_rows").select("device_id", "n_rows", "rank")


def temperature_anomalies(spark: SparkSession, tables_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from their device's mean."""
    r = timed_readings(spark, tables_dir).where(
        F.col("device_id").isNotNull() & F.col("temperature").isNotNull()).select(
        "seq", "device_id", "event_time", "temperature")
    stats = r.groupBy("device_id").agg(F.avg("temperature").alias("device_mean"),
                                       F.stddev_pop("temperature").alias("device_std"))
    # One row per device; AQE broadcasts it when small, else splits the hot device's partition.
    j = r.join(stats.where(F.col("device_std") > 0), "device_id")
    dev = F.col("temperature") - F.col("device_mean")
    return j.where(F.abs(dev) > F.lit(z_limit) * F.col("device_std")).select(
        "seq", "device_id", "event_time", "temperature", "device_mean", "device_std",
        (dev / F.col("device_std")).alias("z"))


def unregistered_device_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids absent from the registry: readings and first/last arrival, per id."""
    r = read_readings(spark, tables_dir).where(F.col("device_id").isNotNull())
    per_id = r.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.min("received_at").alias("first_received"),
                                        F.max("received_at").alias("last_received"))
    devices = read_table(spark, tables_dir, "devices").select("device_id")
    return per_id.join(devices, "device_id", "left_anti")


def _device_sites(spark, tables_dir) -> DataFrame:
    """device_id -> site_id, region for devices whose site exists."""
    devices = read_table(spark, tables_dir, "devices").select("device_id", "site_id").where(
        F.col("site_id").isNotNull())
    sites = read_table(spark, tables_dir, "sites").select("site_id", "region")
    return devices.join(sites, "site_id")


def site_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and hour: active devices, temperature count and mean."""
    r = timed_readings(spark, tables_dir, timed_only=True).where(
        F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    per_device = r.groupBy("device_id", hour_start("event_time").alias("hour_start")).agg(
        F.count("temperature").alias("_n"), F.sum("temperature").alias("_s"))
    j = per_device.join(_device_sites(spark, tables_dir), "device_id")
    out = j.groupBy("site_id", "region", "hour_start").agg(
        F.count(F.lit(1)).alias("n_devices"), F.sum("_n").cast("bigint").alias("n"),
        F.sum("_s").alias("_s"))
    return out.select("site_id", "region", "hour_start", "n_devices", "n",
                      ratio_or_nan("_s", "n").alias("mean_temperature"))


def owner_session_temperature(spark: SparkSession, tables_dir: str, gap_s: float = 600) -> DataFrame:
    """Per owner: mean temperature in sessions over all of the owner's devices.

    Readings are first bucketed per device (one row per device and gap-wide
    bucket), so the registry join and the re-keying to owners run on
    buckets, not on raw readings.
    """
    r = timed_readings(spark, tables_dir, timed_only=True).select("device_id", "event_time", "temperature").where(
        F.col("device_id").isNotNull())
    partials = [count_of("temperature", "n"), sum_of("temperature", "_sum")]
    buckets = time_buckets(r, ["device_id"], "event_time", gap_s, partials)
    owners = read_table(spark, tables_dir, "devices").select("device_id", "owner_id").where(
        F.col("owner_id").isNotNull())
    by_owner = rekey_buckets(buckets.join(owners, "device_id"), ["owner_id"], partials)
    s = sessions_from_buckets(by_owner, ["owner_id"], gap_s, partials)
    return s.select("owner_id", "session_start", "session_end", "n",
                    ratio_or_nan("_sum", "n").alias("mean_temperature"))


def approx_distinct_devices_hourly(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct active devices per UTC hour.

    A mergeable HLL sketch per hour (built partially per input partition);
    it counts small sets exactly and keeps the relative error near 0.8% at
    ``lg_config_k`` = 14, far inside 5%.
    """
    r = _keyed_timed(spark, tables_dir, "device_id", "event_time")
    # The sketch ignores empty strings; a fixed prefix keeps the empty id countable
    # without merging any two ids.
    ids = F.concat(F.lit("#"), F.col("device_id"))
    sketches = r.groupBy(hour_start("event_time").alias("hour_start")).agg(
        F.hll_sketch_agg(ids, lg_config_k).alias("_s"))
    return sketches.select("hour_start", F.hll_sketch_estimate("_s").cast("double").alias("approx_devices"))


def approx_temperature_quantiles_site_day(spark: SparkSession, tables_dir: str,
                                          sketch_k: int = 4096) -> DataFrame:
    """Approximate p50/p90/p99 temperature per site and day.

    Each (device, day) is summarised by a KLL sketch before the registry join;
    the sketches of a site's devices are merged and queried.  With
    ``sketch_k`` = 4096 the rank error stays well under 1% of n.
    """
    r = timed_readings(spark, tables_dir, timed_only=True).where(
        F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
        & F.col("temperature").isNotNull())
    per_device = r.groupBy("device_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double("temperature", F.lit(sketch_k)).alias("_k"))
    j = per_device.join(_device_sites(spark, tables_dir).select("device_id", "site_id"), "device_id")
    merged = j.groupBy("site_id", "day").agg(
        F.sum("_n").cast("bigint").alias("n"), F.kll_merge_agg_double("_k", F.lit(sketch_k)).alias("_k"))
    return merged.select("site_id", "day", "n",
                         *[F.kll_sketch_get_quantile_double("_k", F.lit(q)).alias(name)
                           for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


# ---------------------------------------------------------------- oracle SQL
_US = 'CAST(round("timestamp" * 1000000) AS BIGINT)'
_ET = f"make_timestamp({_US})"

MEAN_PER_DEVICE_SQL = """
SELECT device_id, count(temperature) AS n, coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature
FROM readings GROUP BY device_id"""

ALL_TIME_STATS_PER_DEVICE_SQL = f"""
SELECT device_id, count(*) AS n_rows, count(temperature) AS n,
       coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       min({_ET}) AS first_event, max({_ET}) AS last_event
FROM readings GROUP BY device_id"""

SATURATED_SUM_DEVICE_DAY_SQL = f"""
SELECT device_id, CAST({_ET} AS DATE) AS day, least(coalesce(sum(temperature), 0), 70.0) AS capped_sum
FROM readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""

BOUNDED_MEAN_DEVICE_DAY_SQL = f"""
SELECT device_id, CAST({_ET} AS DATE) AS day, count(temperature) AS n,
       CASE WHEN count(temperature) = 0 THEN 'NaN'::DOUBLE ELSE least(avg(temperature), 500.0) END AS bounded_mean
FROM readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""

DEVICE_DAILY_SUMMARY_SQL = f"""
SELECT device_id, CAST({_ET} AS DATE) AS day, count(*) AS n_rows,
       coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       coalesce(avg(pressure), 'NaN'::DOUBLE) AS mean_pressure,
       coalesce(avg(humidity), 'NaN'::DOUBLE) AS mean_humidity
FROM readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""

LATENESS_CENSUS_SQL = f"""
WITH r AS (SELECT device_id, CAST({_ET} AS DATE) AS day, epoch_us(received_at) - {_US} AS d
           FROM readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT device_id, day, count(*) AS n_rows, count(*) FILTER (WHERE d < 0) AS early,
       count(*) FILTER (WHERE d >= 0 AND d <= 86400000000) AS on_time,
       count(*) FILTER (WHERE d > 86400000000) AS too_late
FROM r GROUP BY ALL"""

TOP_DEVICES_BY_READINGS_SQL = """
WITH c AS (SELECT device_id, count(*) AS n_rows FROM readings WHERE device_id IS NOT NULL GROUP BY 1),
r AS (SELECT device_id, n_rows, rank() OVER (ORDER BY n_rows DESC) AS rank FROM c)
SELECT device_id, n_rows, rank FROM r WHERE rank <= 10"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH r AS (SELECT seq, device_id, {_ET} AS event_time, temperature FROM readings
           WHERE device_id IS NOT NULL AND temperature IS NOT NULL),
s AS (SELECT device_id, avg(temperature) AS device_mean, stddev_pop(temperature) AS device_std
      FROM r GROUP BY 1)
SELECT seq, device_id, event_time, temperature, device_mean, device_std,
       (temperature - device_mean) / device_std AS z
FROM r JOIN s USING (device_id)
WHERE device_std > 0 AND abs(temperature - device_mean) > 3 * device_std"""

UNREGISTERED_DEVICE_READINGS_SQL = """
SELECT device_id, count(*) AS n_rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM readings WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices)
GROUP BY 1"""

SITE_HOURLY_MEANS_SQL = f"""
SELECT d.site_id, s.region, date_trunc('hour', {_ET}) AS hour_start,
       count(DISTINCT r.device_id) AS n_devices, count(temperature) AS n,
       coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature
FROM readings r JOIN devices d ON r.device_id = d.device_id JOIN sites s ON s.site_id = d.site_id
WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

OWNER_SESSION_TEMPERATURE_SQL = f"""
WITH r AS (SELECT d.owner_id, {_US} AS us, temperature AS v FROM readings r
           JOIN devices d ON r.device_id = d.device_id
           WHERE "timestamp" IS NOT NULL AND d.owner_id IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY owner_id ORDER BY us) < 600000000
                     THEN 0 ELSE 1 END AS nf FROM r),
s AS (SELECT *, sum(nf) OVER (PARTITION BY owner_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT owner_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 600000000) AS session_end,
       count(v) AS n, coalesce(avg(v), 'NaN'::DOUBLE) AS mean_temperature
FROM s GROUP BY owner_id, sid"""


def sensor_error_codes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: readings, and how many carry a sensor error code in temperature or pressure.

    A data-quality view: error codes are ordinary numbers to the other jobs,
    so a device that starts sending them shows up here first.
    """
    r = _keyed_timed(spark, tables_dir, "device_id", "event_time", "temperature", "pressure")
    return r.groupBy("device_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("temperature").isin(*SENSOR_ERROR_CODES), 1)).alias("temperature_errors"),
        F.count(F.when(F.col("pressure").isin(*SENSOR_ERROR_CODES), 1)).alias("pressure_errors"))


SENSOR_ERROR_CODES_DAILY_SQL = f"""
SELECT device_id, CAST({_ET} AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE temperature IN (9999, -999)) AS temperature_errors,
       count(*) FILTER (WHERE pressure IN (9999, -999)) AS pressure_errors
FROM readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""
