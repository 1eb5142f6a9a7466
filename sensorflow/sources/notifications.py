"""Landed notification records: arrival metadata plus the raw JSON body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.envelope import with_envelope
from sensorflow.sources.tables import read_table

NOTIFICATION_COLUMNS = ["note_id", "received_at", "service", "service_path", "content_type", "body"]


def read_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "notifications")


def parsed_notifications(df: DataFrame) -> DataFrame:
    """Notifications with the envelope decoded (see :func:`with_envelope`)."""
    return with_envelope(df, "body")


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine of malformed rows with note_id, received_at and body)."""
    valid = parsed.where(F.col("valid"))
    quarantine = parsed.where(~F.col("valid")).select("note_id", "received_at", "body")
    return valid, quarantine
