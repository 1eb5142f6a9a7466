"""Sliding-window means of a stream with an arrival-based lateness rule.

A stream only adds *parts* to a log: per key and pane (a stretch as long as the
slide) the count and sum of the readings in it.  Windows overlap, panes don't, so the
log grows with the readings and not with the windows that each of them is in.
:func:`sliding_results` puts windows together when the log is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.time import MICROS, micros

#: Slides whose windows one task builds together.
BLOCK = 720


def _us(s: float) -> int:
    return int(round(s * MICROS))


def sliding_schema(key: T.StructField) -> T.StructType:
    return T.StructType([key, *(T.StructField(c, T.LongType()) for c in ("pane", "reach", "n")), T.StructField("total", T.DoubleType())])


def sliding_parts(readings: DataFrame, key: str, value: str, size_s: float, slide_s: float, lateness_s: float) -> DataFrame:
    """Per key and pane, ``n`` and ``total`` of ``value`` over rows that count in the same windows.

    A row counts in a window that holds its ``event_time`` if it arrived at most
    ``lateness_s`` after the window's end.  Those are the last ``reach`` windows that start by its pane.
    """
    size, slide = _us(size_s), _us(slide_s)
    event = micros("event_time")
    pane = F.floor(event / F.lit(slide))
    earliest = F.greatest(event + 1, micros("received_at") - F.lit(_us(lateness_s))) - F.lit(size)
    reach = pane - F.ceil(earliest / F.lit(slide)) + 1
    rows = readings.where(event.isNotNull()).select(key, value, pane.alias("pane"), reach.alias("reach")).where(F.col("reach") > 0)
    return rows.groupBy(key, "pane", "reach").agg(F.count(value).alias("n"), F.coalesce(F.sum(value), F.lit(0.0)).alias("total")).select(
        key, "pane", "reach", "n", "total")


def sliding_results(parts: DataFrame, key: str, size_s: float, slide_s: float) -> DataFrame:
    """Every result of every window over time, from a log of :func:`sliding_parts` with its ``batch_id``.

    A window gives a result with the first micro-batch that has readings of it and a
    corrected one with each later such batch; ``replaced_in`` is that of the next one, null for final results.
    """
    slide = _us(slide_s)
    start = lambda number: F.timestamp_micros(number * F.lit(slide))
    block = lambda number: F.floor(number / F.lit(BLOCK))
    first = F.col("pane") - F.col("reach") + 1
    # A part goes to the one or two blocks that its windows start in, and is copied to the windows there.
    dealt = parts.withColumn("_block", F.explode(F.sequence(block(first), block(F.col("pane"))))).repartition(key, "_block")
    windows = F.sequence(F.greatest(first, F.col("_block") * BLOCK), F.least(F.col("pane"), F.col("_block") * BLOCK + BLOCK - 1))
    of_batch = dealt.withColumn("_window", F.explode(windows)).groupBy(key, "_block", "_window", "batch_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    over_time = Window.partitionBy(key, "_block", "_window").orderBy("batch_id")
    so_far = over_time.rowsBetween(Window.unboundedPreceding, 0)
    results = of_batch.select(key, "_window", "batch_id", F.sum("n").over(so_far).alias("n"), F.sum("total").over(so_far).alias("total"),
                              F.lead("batch_id").over(over_time).alias("replaced_in"))
    mean: Column = F.when(F.col("n") > 0, F.col("total") / F.col("n")).otherwise(F.lit(float("nan")))
    return results.select(key, start(F.col("_window")).alias("window_start"),
                          F.timestamp_micros(F.col("_window") * F.lit(slide) + F.lit(_us(size_s))).alias("window_end"),
                          "n", mean.alias("mean"), "batch_id", "replaced_in")
