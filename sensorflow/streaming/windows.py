"""Streaming window means with an arrival-based lateness rule.

A row counts in its window only if it *arrived* (``received_at``) no later
than the window's end plus the allowed lateness.  That rule is applied as a
plain filter, so results do not depend on how rows fall into micro-batches.
The watermark only bounds state.  It follows a clock that is the event time
but never later than the arrival, so a device whose clock runs ahead does not
close the windows of others.  A row stamped ahead of its arrival is kept under
the window of its arrival too, which splits its event window into parts;
:func:`merge_parts` puts them together.

* ``append`` output emits each part once, when the watermark closes it;
* ``update`` output emits an early result and a corrected one each time a
  counted late row changes the part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.time import event_time
from sensorflow.operators.aggregates import mean_or_nan


def _secs(s: float) -> str:
    return f"{int(round(s * 1_000_000))} microseconds"


def arrival_window_means(readings: DataFrame, size_s: float, lateness_s: float,
                         key: str = "device_id", value: str = "temperature") -> DataFrame:
    """Per key and tumbling window: ``n`` counted non-null values and their mean.

    Works on batch and streaming readings alike; a stream gives parts of
    windows, told apart by ``clock_start``.
    """
    size_us = int(round(size_s * 1_000_000))
    r = readings.select(key, value, "received_at", event_time("timestamp").alias("event_time"))
    us = F.unix_micros("event_time")
    start = us - F.pmod(us, F.lit(size_us))
    r = r.where(F.col("event_time").isNotNull()).select(
        key, value, "received_at", F.least("event_time", "received_at").alias("_clock"),
        F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + size_us).alias("window_end"))
    keys = [key, "window_start", "window_end"]
    if readings.isStreaming:
        r = r.withWatermark("_clock", _secs(lateness_s + size_s)).withColumn("_c", F.window("_clock", _secs(size_s)))
        keys.append("_c")
    deadline = F.timestamp_micros(F.unix_micros("window_end") + F.lit(int(lateness_s * 1_000_000)))
    out = r.where(F.col("received_at") <= deadline).groupBy(*keys).agg(
        F.count(value).alias("n"), mean_or_nan(value).alias("mean_temperature"))
    clock = [F.col("_c.start").alias("clock_start")] if readings.isStreaming else []
    return out.select(key, "window_start", "window_end", "n", "mean_temperature", *clock)


def merge_parts(parts: DataFrame, key: str = "device_id", mean: str = "mean_temperature") -> DataFrame:
    """One row per key and window from the parts that a stream emitted."""
    total = F.sum(F.when(F.col("n") > 0, F.col("n") * F.col(mean)))
    merged = F.when(F.count(F.lit(1)) == 1, F.first(mean)).otherwise(
        F.coalesce(total / F.nullif(F.sum("n"), F.lit(0)), F.lit(float("nan"))))
    return parts.groupBy(key, "window_start", "window_end").agg(F.sum("n").alias("n"), merged.alias(mean))
