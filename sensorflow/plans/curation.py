"""Jobs that turn raw readings into tables for analysis: clean rows, hourly series, sensors that read wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.time import MICROS, micros, utc_day
from sensorflow.schemas import MEASURES, SENSOR_ERROR_CODES
from sensorflow.session import work_path
from sensorflow.sources.readings import quarantine_reason, timed_readings
from sensorflow.sources.tables import read_table

HOUR_US = 3600 * MICROS

CURATED = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("device_type", T.StringType()), T.StructField("site_id", T.LongType()),
    T.StructField("owner_id", T.LongType()), *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("event_time", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("date", T.DateType())])


def without_error_codes(value: str) -> Column:
    """The measure, null where the sensor sent an error code in its place."""
    return F.when(~F.col(value).isin(*SENSOR_ERROR_CODES), F.col(value))


def curated_readings(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """One clean row per reading, with its device's registry data, from a table partitioned by date.

    Device ids lose the spaces around them and error codes become null before
    repeats are dropped, so copies that differ only in those are one reading.
    Rows without a device id or a time go to the quarantine, as landed, with a
    reason.  Both default to fresh folders under ``spark.checkpoint.dir``.
    """
    landed = timed_readings(spark, tables_dir)
    reason = landed.withColumn("_id", F.trim("device_id")).withColumn("reason", quarantine_reason("_id", "event_time")).drop("_id")
    reason.where(F.col("reason").isNotNull()).drop("event_time").write.mode("append").parquet(
        quarantine_path or work_path(spark, "curated-quarantine"))

    clean = landed.withColumns({"device_id": F.trim("device_id"), "temperature": without_error_codes("temperature"),
                                "pressure": without_error_codes("pressure")})
    clean = clean.where((F.col("device_id") != "") & F.col("event_time").isNotNull())
    # Grouping by the whole reading spreads a busy device over all tasks.
    once = clean.groupBy("device_id", "event_time", *MEASURES).agg(F.min(F.struct("seq", "received_at")).alias("_first"))
    devices = read_table(spark, tables_dir, "devices").select("device_id", "device_type", "site_id", "owner_id")
    rows = once.select("*", "_first.*", utc_day("event_time").alias("date")).join(devices, "device_id", "left")
    path = table_path or work_path(spark, "curated-readings")
    rows.select(*CURATED.fieldNames()).hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return spark.read.schema(CURATED).parquet(path).select(*CURATED.fieldNames())


def hourly_temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, one row for every hour from its first to its last; hours without readings are interpolated.

    Only hourly means are put in order, so a device counts by its hours, not its rows.
    """
    r = timed_readings(spark, tables_dir, timed_only=True).where(F.col("device_id").isNotNull())
    r = r.select("device_id", "event_time", without_error_codes("temperature").alias("temperature")).where(
        F.col("temperature").isNotNull())
    hours = r.groupBy("device_id", F.floor(micros("event_time") / F.lit(HOUR_US)).alias("_h")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("temperature"))
    following = F.lead(F.struct(F.col("_h").alias("h"), F.col("temperature").alias("t"))).over(
        Window.partitionBy("device_id").orderBy("_h"))
    gaps = hours.withColumn("_next", following)
    steps = gaps.select("*", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_next.h") - F.col("_h") - 1, F.lit(0)))).alias("_k"))
    slope = (F.col("_next.t") - F.col("temperature")) / (F.col("_next.h") - F.col("_h"))
    measured = F.col("_k") == 0
    return steps.select(
        "device_id", F.timestamp_micros((F.col("_h") + F.col("_k")) * F.lit(HOUR_US)).alias("hour_start"),
        F.when(measured, F.col("n")).otherwise(F.lit(0)).alias("n"),
        F.when(measured, F.col("temperature")).otherwise(F.col("temperature") + slope * F.col("_k")).alias("temperature"))


def site_peer_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day, how far its mean temperature lies from the median of its site's devices.

    Readings are reduced to one row per device and day before the registry is
    joined, so a median sees one number per device.
    """
    r = timed_readings(spark, tables_dir, timed_only=True).select(
        "device_id", "event_time", without_error_codes("temperature").alias("temperature"))
    days = r.where(F.col("temperature").isNotNull() & F.col("device_id").isNotNull()).groupBy(
        "device_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean_temperature"))
    devices = read_table(spark, tables_dir, "devices").select("device_id", "site_id").where(F.col("site_id").isNotNull())
    days = days.join(devices, "device_id")
    sites = days.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("n_devices"), F.median("mean_temperature").alias("site_median"))
    return days.join(sites, ["site_id", "day"]).select(
        "device_id", "day", "site_id", "n", "mean_temperature", "n_devices", "site_median",
        (F.col("mean_temperature") - F.col("site_median")).alias("deviation"))


# ---------------------------------------------------------------- oracle SQL
_US = 'CAST(round("timestamp" * 1000000) AS BIGINT)'

CURATED_READINGS_SQL = f"""
WITH c AS (SELECT seq, trim(device_id, ' ') AS device_id, co, co2, humidity,
                  CASE WHEN pressure NOT IN (9999, -999) THEN pressure END AS pressure,
                  CASE WHEN temperature NOT IN (9999, -999) THEN temperature END AS temperature,
                  wind_speed, make_timestamp({_US}) AS event_time, received_at
           FROM readings WHERE trim(device_id, ' ') <> '' AND "timestamp" IS NOT NULL),
o AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time, co, co2, humidity, pressure, temperature, wind_speed ORDER BY seq) = 1)
SELECT seq, o.device_id, d.device_type, d.site_id, d.owner_id, co, co2, humidity, pressure, temperature, wind_speed,
       event_time, received_at, CAST(event_time AS DATE) AS date
FROM o LEFT JOIN devices d ON d.device_id = o.device_id"""

HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH h AS (SELECT device_id, {_US} // 3600000000 AS h, count(*) AS n, avg(temperature) AS t FROM readings
           WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature NOT IN (9999, -999) GROUP BY 1, 2),
b AS (SELECT device_id, min(h) AS lo, max(h) AS hi FROM h GROUP BY 1),
g AS (SELECT device_id, unnest(range(lo, hi + 1)) AS k FROM b),
p AS (SELECT g.device_id, k, coalesce(n, 0) AS n, t,
             last_value(CASE WHEN t IS NOT NULL THEN {{'h': k, 't': t}} END IGNORE NULLS) OVER (
                 PARTITION BY g.device_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS a,
             first_value(CASE WHEN t IS NOT NULL THEN {{'h': k, 't': t}} END IGNORE NULLS) OVER (
                 PARTITION BY g.device_id ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
      FROM g LEFT JOIN h ON h.device_id = g.device_id AND h.h = g.k)
SELECT device_id, make_timestamp(k * 3600000000) AS hour_start, n,
       coalesce(t, a.t + (b.t - a.t) * (k - a.h) / (b.h - a.h)) AS temperature
FROM p"""

SITE_PEER_DEVIATION_SQL = f"""
WITH m AS (SELECT r.device_id, CAST(make_timestamp({_US}) AS DATE) AS day, d.site_id, count(*) AS n,
                  avg(temperature) AS mean_temperature
           FROM readings r JOIN devices d ON d.device_id = r.device_id
           WHERE "timestamp" IS NOT NULL AND temperature NOT IN (9999, -999) AND d.site_id IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, count(*) OVER w AS n_devices, median(mean_temperature) OVER w AS site_median
      FROM m WINDOW w AS (PARTITION BY site_id, day))
SELECT *, mean_temperature - site_median AS deviation FROM s"""
