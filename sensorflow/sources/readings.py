"""Sensor readings: flat rows as landed, one per delivery.

``seq`` is the arrival offset (a replayed row repeats it), ``timestamp`` the
event time in Unix seconds and ``received_at`` the arrival instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import event_time
from sensorflow.sources.tables import read_table

READING_COLUMNS = ["seq", "device_id", "device_type", "co", "co2", "humidity", "pressure",
                   "temperature", "wind_speed", "timestamp", "received_at"]


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def with_event_time(df: DataFrame, seconds: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the event-time timestamp (null when the seconds are null)."""
    return df.withColumn(out, event_time(seconds))


def timed_readings(spark: SparkSession, tables_dir: str, timed_only: bool = False) -> DataFrame:
    """Readings with ``event_time`` added.

    ``timed_only`` leaves out rows without a timestamp with a filter on the
    stored column, which the parquet scan can use.
    """
    r = read_readings(spark, tables_dir)
    if timed_only:
        r = r.where(F.col("timestamp").isNotNull())
    return with_event_time(r)


def non_blank_key(col: str = "device_id"):
    """Key is neither null nor the empty string; keys of spaces are kept as stored."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def quarantine_reason(key: str = "device_id", time: str = "timestamp"):
    """Why a reading fails validation, or null when it is valid."""
    return (F.when(F.col(key).isNull(), F.lit("missing device_id"))
            .when(F.col(key) == F.lit(""), F.lit("empty device_id"))
            .when(F.col(time).isNull(), F.lit("missing timestamp")))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``event_time``, quarantined rows with a ``reason``).

    Both sides come from one pass of expressions over the same input; the
    two outputs are complementary, so their counts add up to the input.
    """
    tagged = df.withColumn("reason", quarantine_reason())
    valid = with_event_time(tagged.where(F.col("reason").isNull()).drop("reason"))
    valid = valid.select("seq", "device_id", "device_type", "co", "co2", "humidity", "pressure",
                         "temperature", "wind_speed", "event_time", "received_at")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine
