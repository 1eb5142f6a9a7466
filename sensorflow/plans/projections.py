"""Row-level jobs over readings: event time, projections, validation, key filters, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import report_sentence_for
from sensorflow.operators.aggregates import ratio_or_nan
from sensorflow.schemas import MEASURES
from sensorflow.session import work_path
from sensorflow.sources.readings import READING_COLUMNS, non_blank_key, read_readings, split_valid
from sensorflow.functions.time import event_time
from sensorflow.operators.rows import drop_blank, key_value


def readings_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's Unix-seconds timestamp as an event-time timestamp."""
    r = read_readings(spark, tables_dir).select("seq", "device_id", "timestamp")
    return r.select("seq", "device_id", event_time("timestamp").alias("event_time"))


def key_value_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings reduced to key (device_id), value (temperature) and event time."""
    r = read_readings(spark, tables_dir).select("device_id", "temperature", "timestamp")
    return key_value(r, "device_id", "temperature")


def drop_blank_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose device_id is neither null nor empty (keys of spaces are kept)."""
    return drop_blank(read_readings(spark, tables_dir), "device_id")


def load_readings(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid readings with event time; invalid rows are written to a quarantine with a reason.

    The quarantine goes to ``quarantine_path`` (default: a fresh folder under
    ``spark.checkpoint.dir``) as parquet.
    """
    valid, quarantine = split_valid(read_readings(spark, tables_dir))
    target = quarantine_path or work_path(spark, "readings-quarantine")
    quarantine.write.mode("append").parquet(target)
    return valid


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct reading (device, timestamp and six measures; nulls equal), least seq.

    A grouped ``min`` over (seq, other columns) keeps the earliest delivery;
    it aggregates partially before the shuffle and spreads by reading, not by device.
    """
    key = ["device_id", "timestamp", *MEASURES]
    first = df.groupBy(*key).agg(F.min(F.struct("seq", "device_type", "received_at")).alias("_f"))
    return first.select(F.col("_f.seq").alias("seq"), "device_id", F.col("_f.device_type").alias("device_type"),
                        *MEASURES, "timestamp", F.col("_f.received_at").alias("received_at"))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without repeated deliveries (exact repeats and redeliveries under a new seq)."""
    return dedupe(read_readings(spark, tables_dir)).select(*READING_COLUMNS)


def format_report_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, mean temperature and pressure rendered as the report's sentences."""
    r = read_readings(spark, tables_dir).where(non_blank_key("device_id")).select(
        "device_id", "temperature", "pressure")
    means = r.groupBy("device_id").agg(
        F.count("temperature").alias("nt"), F.sum("temperature").alias("st"),
        F.count("pressure").alias("np"), F.sum("pressure").alias("sp"))
    per_metric = means.select("device_id", F.explode(F.array(
        F.struct(F.lit("temperature").alias("metric"), F.col("nt").alias("n"), F.col("st").alias("s")),
        F.struct(F.lit("pressure").alias("metric"), F.col("np").alias("n"), F.col("sp").alias("s")),
    )).alias("_m")).where(F.col("_m.n") > 0)
    out = per_metric.select("device_id", F.col("_m.metric").alias("metric"),
                            ratio_or_nan("_m.s", "_m.n").alias("mean"))
    return out.withColumn("sentence", report_sentence_for("metric", "device_id", "mean"))


# ---------------------------------------------------------------- oracle SQL
_ET = 'make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT))'

READINGS_EVENT_TIME_SQL = f"SELECT seq, device_id, {_ET} AS event_time FROM readings"

KEY_VALUE_PROJECTION_SQL = f"SELECT device_id AS key, temperature AS value, {_ET} AS event_time FROM readings"

DROP_BLANK_KEYS_SQL = "SELECT * FROM readings WHERE device_id IS NOT NULL AND device_id <> ''"

LOAD_READINGS_SQL = f"""
SELECT seq, device_id, device_type, co, co2, humidity, pressure, temperature, wind_speed,
       {_ET} AS event_time, received_at
FROM readings WHERE device_id IS NOT NULL AND device_id <> '' AND "timestamp" IS NOT NULL"""

DEDUPE_READINGS_SQL = """
SELECT seq, device_id, device_type, co, co2, humidity, pressure, temperature, wind_speed, "timestamp", received_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id, "timestamp", co, co2, humidity, pressure,
                                                temperature, wind_speed ORDER BY seq) AS rn FROM readings)
WHERE rn = 1"""
