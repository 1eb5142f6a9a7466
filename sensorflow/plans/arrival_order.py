"""Jobs over a device's readings in arrival (``seq``) order.

These are the batch forms of the per-device state the live job keeps: a
running count, the latest event time seen, count-triggered panes and
silence timers.  Prefix scans go
through :mod:`sensorflow.operators.ordered`, which splits each device's
rows into ``seq`` blocks so a hot device is never scanned by one task.
Rows with equal ``seq`` are copies of one delivery; they count one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import seconds_between
from sensorflow.operators.aggregates import NAN
from sensorflow.operators.ordered import running_count_and_sum, running_max, running_position
from sensorflow.operators.sessions import assign_sessions, count_of, session_agg
from sensorflow.sources.readings import read_readings, timed_readings

SESSION_GAP_S = 600
SILENCE_S = 30


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull())


def running_count_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading, how many readings its device has sent so far."""
    r = _keyed(read_readings(spark, tables_dir).select("seq", "device_id"))
    return running_position(r, ["device_id"], "seq", "running_count").select(
        "seq", "device_id", "running_count")


def max_time_seen_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading, the latest event time its device has shown up to this seq."""
    r = _keyed(timed_readings(spark, tables_dir).select("seq", "device_id", "event_time"))
    return running_max(r, ["device_id"], "seq", "event_time", "max_time_seen").select(
        "seq", "device_id", "event_time", "max_time_seen")


def out_of_order_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings older than an event time their device already sent, and how far behind."""
    r = _keyed(timed_readings(spark, tables_dir, timed_only=True).select("seq", "device_id", "event_time")).where(
        F.col("event_time").isNotNull())
    m = running_max(r, ["device_id"], "seq", "event_time", "max_before", inclusive=False)
    return m.where(F.col("event_time") < F.col("max_before")).select(
        "seq", "device_id", "event_time", "max_before",
        seconds_between("max_before", "event_time").alias("behind_s"))


def _buffered(spark, tables_dir, *extra) -> DataFrame:
    """Non-null temperatures of keyed readings: what a device's bag holds."""
    r = _keyed(read_readings(spark, tables_dir).select("seq", "device_id", "temperature", *extra))
    return r.where(F.col("temperature").isNotNull())


def explode_buffer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per buffered value: position in the device's bag and the bag's time."""
    r = _keyed(read_readings(spark, tables_dir).select("seq", "device_id", "temperature", "received_at"))
    buffer_time = r.groupBy("device_id").agg(F.max("received_at").alias("buffer_time"))
    b = r.where(F.col("temperature").isNotNull()).select("seq", "device_id", "temperature")
    pos = running_position(b, ["device_id"], "seq", "_p")
    return pos.join(buffer_time, "device_id").select(
        "device_id", (F.col("_p") - 1).alias("pos"), F.col("temperature").alias("value"), "buffer_time")


def _panes(spark, tables_dir) -> DataFrame:
    r = timed_readings(spark, tables_dir, timed_only=True).select("seq", "device_id", "event_time", "temperature")
    s = assign_sessions(r, ["device_id"], "event_time", SESSION_GAP_S)
    return running_count_and_sum(s, ["device_id", "session_start"], "seq", "temperature",
                                 "n", "_sum", "_p")


def count_panes_discarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pane per reading in each device session; a pane's mean covers only its own row."""
    p = _panes(spark, tables_dir)
    return p.select("device_id", "session_start", (F.col("_p") - 1).alias("pane_index"),
                    F.coalesce(F.col("temperature"), F.lit(NAN)).alias("pane_mean"))


def count_panes_accumulating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pane per reading in each device session; a pane's mean covers all rows so far."""
    p = _panes(spark, tables_dir)
    mean = F.when(F.col("n") > 0, F.col("_sum") / F.col("n")).otherwise(F.lit(NAN))
    return p.select("device_id", "session_start", (F.col("_p") - 1).alias("pane_index"), "n",
                    mean.alias("pane_mean"))


def silence_expiry_event_time(spark: SparkSession, tables_dir: str, silence_s: float = SILENCE_S) -> DataFrame:
    """A 'fired' marker when a device falls silent for ``silence_s``, with how many values it cleared."""
    r = _keyed(timed_readings(spark, tables_dir, timed_only=True).select("device_id", "event_time", "temperature"))
    bursts = session_agg(r, ["device_id"], "event_time", silence_s, [count_of("temperature", "cleared")])
    return bursts.select("device_id", F.col("session_end").alias("fired_at"),
                         F.lit("fired").alias("status"), "cleared")


# ---------------------------------------------------------------- oracle SQL
_US = 'CAST(round("timestamp" * 1000000) AS BIGINT)'
_ET = f"make_timestamp({_US})"

RUNNING_COUNT_PER_DEVICE_SQL = """
SELECT seq, device_id, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS running_count
FROM readings WHERE device_id IS NOT NULL"""

MAX_TIME_SEEN_PER_DEVICE_SQL = f"""
SELECT seq, device_id, {_ET} AS event_time,
       max({_ET}) OVER (PARTITION BY device_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS max_time_seen
FROM readings WHERE device_id IS NOT NULL"""

OUT_OF_ORDER_READINGS_SQL = f"""
WITH r AS (SELECT seq, device_id, {_ET} AS event_time,
                  max({_ET}) OVER (PARTITION BY device_id ORDER BY seq
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
           FROM readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT seq, device_id, event_time, max_before,
       (epoch_us(max_before) - epoch_us(event_time)) / 1e6 AS behind_s
FROM r WHERE event_time < max_before"""

EXPLODE_BUFFER_SQL = """
WITH b AS (SELECT device_id, max(received_at) AS buffer_time FROM readings
           WHERE device_id IS NOT NULL GROUP BY 1)
SELECT r.device_id, row_number() OVER (PARTITION BY r.device_id ORDER BY seq) - 1 AS pos,
       temperature AS value, buffer_time
FROM readings r JOIN b USING (device_id) WHERE temperature IS NOT NULL"""

_PANES = f"""
WITH r AS (SELECT device_id, seq, {_US} AS us, temperature AS v FROM readings WHERE "timestamp" IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY device_id ORDER BY us) < 600000000
                     THEN 0 ELSE 1 END AS nf FROM r),
s AS (SELECT *, sum(nf) OVER (PARTITION BY device_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f),
t AS (SELECT *, min(us) OVER (PARTITION BY device_id, sid) AS st FROM s),
p AS (SELECT device_id, make_timestamp(st) AS session_start, v,
             row_number() OVER w - 1 AS pane_index,
             count(v) OVER (w ROWS UNBOUNDED PRECEDING) AS n,
             avg(v) OVER (w ROWS UNBOUNDED PRECEDING) AS m
      FROM t WINDOW w AS (PARTITION BY device_id, sid ORDER BY seq))"""

COUNT_PANES_DISCARDING_SQL = _PANES + """
SELECT device_id, session_start, pane_index, coalesce(v, 'NaN'::DOUBLE) AS pane_mean FROM p"""

COUNT_PANES_ACCUMULATING_SQL = _PANES + """
SELECT device_id, session_start, pane_index, n, coalesce(m, 'NaN'::DOUBLE) AS pane_mean FROM p"""

SILENCE_EXPIRY_EVENT_TIME_SQL = f"""
WITH r AS (SELECT device_id, {_US} AS us, temperature AS v FROM readings
           WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY device_id ORDER BY us) < 30000000
                     THEN 0 ELSE 1 END AS nf FROM r),
s AS (SELECT *, sum(nf) OVER (PARTITION BY device_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT device_id, make_timestamp(max(us) + 30000000) AS fired_at, 'fired' AS status, count(v) AS cleared
FROM s GROUP BY device_id, sid"""
