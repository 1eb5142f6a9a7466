"""Per-device means over sliding, tumbling and session windows of event time.

These are the project's core analytics: the mean of one sensor attribute
per key and window.  Windows are built by :mod:`sensorflow.operators.windows`
and sessions by :mod:`sensorflow.operators.sessions`; every aggregate is a
mergeable (sum, count) pair, so Spark combines map-side before the shuffle.
Nulls in the measured attribute still shape windows and sessions but do not
count; a window or session with no value has mean NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.aggregates import mean_or_nan, ratio_or_nan
from sensorflow.operators.rows import rewindow
from sensorflow.operators.sessions import count_of, count_rows, session_agg, sum_of
from sensorflow.operators.windows import result_time, windowed_agg
from sensorflow.functions.time import seconds_between, utc_day
from sensorflow.sources.readings import timed_readings

SESSION_GAP_S = 600
SLIDING_SIZE_S, SLIDING_SLIDE_S = 20, 5
TUMBLING_SIZE_S = 11
GLOBAL_SESSION_GAP_S = 10


def session_mean(df: DataFrame, keys: list[str], value: str, gap_s: float = SESSION_GAP_S,
                 mean_name: str = "mean", time_col: str = "event_time") -> DataFrame:
    """Per key and session: ``n`` non-null values of ``value`` and their mean (NaN when none)."""
    s = session_agg(df, keys, time_col, gap_s, [count_of(value, "n"), sum_of(value, "_sum")])
    return s.select(*keys, "session_start", "session_end", "n",
                    ratio_or_nan("_sum", "n").alias(mean_name))


def window_mean(df: DataFrame, keys: list[str], value: str, size_s: float,
                slide_s: float | None = None, mean_name: str = "mean",
                time_col: str = "event_time") -> DataFrame:
    """Per key and fixed window: ``n`` non-null values and their mean (NaN when none)."""
    return windowed_agg(df, keys, time_col, size_s,
                        [F.count(value).alias("n"), mean_or_nan(value).alias(mean_name)], slide_s)


def session_mean_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pressure per device in 600 s sessions."""
    r = timed_readings(spark, tables_dir, timed_only=True).select("device_id", "event_time", "pressure")
    return session_mean(r, ["device_id"], "pressure", mean_name="mean_pressure")


def device_session_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per device in 600 s sessions."""
    r = timed_readings(spark, tables_dir, timed_only=True).select("device_id", "event_time", "temperature")
    return session_mean(r, ["device_id"], "temperature", mean_name="mean_temperature")


def type_session_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature in 600 s sessions keyed by device type as stored."""
    r = timed_readings(spark, tables_dir, timed_only=True).select("device_type", "event_time", "temperature")
    return session_mean(r, ["device_type"], "temperature", mean_name="mean_temperature")


def global_session_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide mean temperature in 10 s sessions; no rows for empty input."""
    r = timed_readings(spark, tables_dir, timed_only=True).select("event_time", "temperature")
    return session_mean(r, [], "temperature", GLOBAL_SESSION_GAP_S, mean_name="mean_temperature")


def window_result_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session pressure means stamped with their result time (end minus 1 microsecond)."""
    s = session_mean_pressure(spark, tables_dir)
    return s.select("device_id", "session_start", "session_end",
                    result_time("session_end").alias("result_time"), "n", "mean_pressure")


def sliding_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per device in 20 s windows sliding by 5 s."""
    r = timed_readings(spark, tables_dir, timed_only=True).select("device_id", "event_time", "temperature")
    return window_mean(r, ["device_id"], "temperature", SLIDING_SIZE_S, SLIDING_SLIDE_S,
                       mean_name="mean_temperature")


def tumbling_mean_11s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per device in 11 s tumbling windows aligned to the epoch."""
    r = timed_readings(spark, tables_dir, timed_only=True).select("device_id", "event_time", "temperature")
    return window_mean(r, ["device_id"], "temperature", TUMBLING_SIZE_S,
                       mean_name="mean_temperature")


def multi_metric_frames(r: DataFrame, key: str = "device_id") -> DataFrame:
    """Sliding temperature means and session pressure means, tagged by metric, in one frame."""
    temp = window_mean(r.select(key, "event_time", "temperature"), [key], "temperature",
                       SLIDING_SIZE_S, SLIDING_SLIDE_S)
    press = session_mean(r.select(key, "event_time", "pressure"), [key], "pressure")
    press = press.withColumnRenamed("session_start", "window_start").withColumnRenamed(
        "session_end", "window_end")
    cols = [key, "window_start", "window_end", "n", "mean"]
    return (temp.select(F.lit("temperature").alias("metric"), *cols)
            .unionByName(press.select(F.lit("pressure").alias("metric"), *cols)))


def multi_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One source, two aggregates tagged by metric."""
    return multi_metric_frames(timed_readings(spark, tables_dir, timed_only=True))


def rewindow_sessions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session pressure means re-windowed into hourly windows by their result time."""
    s = session_mean_pressure(spark, tables_dir).withColumn("_rt", result_time("session_end"))
    usable = F.when(~F.isnan("mean_pressure"), F.col("mean_pressure"))
    out = rewindow(s, ["device_id"], "_rt", 3600,
                   [F.count(F.lit(1)).alias("n_sessions"), mean_or_nan(usable).alias("mean_of_means")])
    return out.select("device_id", F.col("window_start").alias("hour_start"), "n_sessions", "mean_of_means")


def device_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day of session start: sessions, active seconds and rows."""
    r = timed_readings(spark, tables_dir, timed_only=True).select("device_id", "event_time").where(
        F.col("device_id").isNotNull())
    s = session_agg(r, ["device_id"], "event_time", SESSION_GAP_S, [count_rows("n_rows")])
    return (s.groupBy("device_id", utc_day("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.sum(seconds_between("session_end", "session_start")).alias("active_s"),
                 F.sum("n_rows").cast("bigint").alias("n_rows")))


# ---------------------------------------------------------------- oracle SQL
# DuckDB statements over the tables registered as views under their names.
# Event time in microseconds, rounded as the jobs round it.
_US = 'CAST(round("timestamp" * 1000000) AS BIGINT)'


def _session_sql(key: str | None, value: str, gap_s: int, mean_name: str, where: str = "TRUE") -> str:
    gap = gap_s * 1_000_000
    part = f"PARTITION BY {key} " if key else ""
    keycol = f"{key}, " if key else ""
    return f"""
WITH r AS (SELECT {keycol}{_US} AS us, {value} AS v FROM readings
           WHERE "timestamp" IS NOT NULL AND {where}),
f AS (SELECT *, CASE WHEN us - lag(us) OVER ({part}ORDER BY us) < {gap} THEN 0 ELSE 1 END AS nf FROM r),
s AS (SELECT *, sum(nf) OVER ({part}ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT {keycol}make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + {gap}) AS session_end,
       count(v) AS n, coalesce(avg(v), 'NaN'::DOUBLE) AS {mean_name}
FROM s GROUP BY {keycol}sid"""


SESSION_MEAN_PRESSURE_SQL = _session_sql("device_id", "pressure", 600, "mean_pressure")
DEVICE_SESSION_TEMPERATURE_SQL = _session_sql("device_id", "temperature", 600, "mean_temperature")
TYPE_SESSION_MEANS_SQL = _session_sql("device_type", "temperature", 600, "mean_temperature")
GLOBAL_SESSION_MEAN_SQL = _session_sql(None, "temperature", 10, "mean_temperature")

WINDOW_RESULT_TIME_SQL = f"""
SELECT device_id, session_start, session_end, session_end - INTERVAL 1 MICROSECOND AS result_time,
       n, mean_pressure FROM ({SESSION_MEAN_PRESSURE_SQL})"""

SLIDING_MEAN_TEMPERATURE_SQL = f"""
WITH r AS (SELECT device_id, {_US} AS us, temperature FROM readings WHERE "timestamp" IS NOT NULL),
w AS (SELECT device_id, (us // 5000000 - i) * 5000000 AS ws, temperature
      FROM r CROSS JOIN range(4) AS t(i))
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       count(temperature) AS n, coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature
FROM w GROUP BY device_id, ws"""

TUMBLING_MEAN_11S_SQL = f"""
WITH r AS (SELECT device_id, ({_US} // 11000000) * 11000000 AS ws, temperature FROM readings
           WHERE "timestamp" IS NOT NULL)
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 11000000) AS window_end,
       count(temperature) AS n, coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature
FROM r GROUP BY device_id, ws"""

MULTI_METRIC_REPORT_SQL = f"""
SELECT 'temperature' AS metric, device_id, window_start, window_end, n, mean_temperature AS mean
FROM ({SLIDING_MEAN_TEMPERATURE_SQL})
UNION ALL
SELECT 'pressure', device_id, session_start, session_end, n, mean_pressure
FROM ({SESSION_MEAN_PRESSURE_SQL})"""

REWINDOW_SESSIONS_HOURLY_SQL = f"""
WITH s AS ({SESSION_MEAN_PRESSURE_SQL})
SELECT device_id, date_trunc('hour', session_end - INTERVAL 1 MICROSECOND) AS hour_start,
       count(*) AS n_sessions,
       coalesce(avg(CASE WHEN NOT isnan(mean_pressure) THEN mean_pressure END), 'NaN'::DOUBLE) AS mean_of_means
FROM s GROUP BY ALL"""

DEVICE_ACTIVITY_DAILY_SQL = f"""
WITH r AS (SELECT device_id, {_US} AS us FROM readings
           WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY device_id ORDER BY us) < 600000000
                     THEN 0 ELSE 1 END AS nf FROM r),
s AS (SELECT *, sum(nf) OVER (PARTITION BY device_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f),
g AS (SELECT device_id, min(us) AS st, max(us) + 600000000 AS en, count(*) AS n FROM s GROUP BY device_id, sid)
SELECT device_id, CAST(make_timestamp(st) AS DATE) AS day, count(*) AS n_sessions,
       sum((en - st) / 1e6) AS active_s, sum(n) AS n_rows
FROM g GROUP BY ALL"""
