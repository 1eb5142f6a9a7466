"""Landing, history and typed ingestion of the notification and reading streams.

All of these are stateless per row, so they scale with the input: the
file sink's commit log makes each exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.envelope import entity_columns, entity_event_time, with_envelope
from sensorflow.functions.time import event_time, utc_day
from sensorflow.schemas import MEASURES
from sensorflow.sources.notifications import NOTIFICATION_COLUMNS
from sensorflow.sources.readings import READING_COLUMNS


def landed_notifications(stream: DataFrame) -> DataFrame:
    """Landed records exactly as stored: no trimming, decoding or validation."""
    return stream.select(*NOTIFICATION_COLUMNS)


def history_rows(readings: DataFrame) -> DataFrame:
    """Every reading unchanged, plus ``event_time`` and the ``date`` partition it is filed under."""
    r = readings.select(*READING_COLUMNS).withColumn("event_time", event_time("timestamp"))
    return r.withColumn("date", utc_day(F.coalesce(F.col("event_time"), F.col("received_at"))))


INGEST_COLUMNS = ["note_id", "received_at", "subscription_id", "device_id", "device_type", *MEASURES,
                  "event_time", "date"]


def typed_first_entities(notifications: DataFrame) -> DataFrame:
    """One typed reading per valid notification with at least one entity, from ``data[0]``."""
    p = with_envelope(notifications.select("note_id", "received_at", "body"), "body")
    p = p.select("*", F.explode(F.slice("entities", 1, 1)).alias("_e"))
    out = p.select("note_id", "received_at", "subscription_id",
                   *entity_columns("_e", attrs=MEASURES),
                   entity_event_time("_e", "received_at").alias("event_time"))
    return out.withColumn("date", utc_day("event_time")).select(*INGEST_COLUMNS)


def malformed_notifications(notifications: DataFrame) -> DataFrame:
    """The quarantine: malformed rows with note_id, received_at and body."""
    p = with_envelope(notifications.select("note_id", "received_at", "body"), "body")
    return p.where(~F.col("valid")).select("note_id", "received_at", "body")
