"""Declared schemas of the landed tables.

Readers apply these instead of inferring, so a file with an extra or
re-typed column cannot silently change a job.  Arrival times are read as
``timestamp`` (instants); the session time zone is UTC.
"""

from pyspark.sql import types as T

MEASURES = ("co", "co2", "humidity", "pressure", "temperature", "wind_speed")

# Values sensors send in place of a measurement when they fail.
SENSOR_ERROR_CODES = (9999.0, -999.0)

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

NOTIFICATIONS = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("service", T.StringType()),
    T.StructField("service_path", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
    T.StructField("notes", T.StringType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("service_path", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("attrs", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
    T.StructField("throttling_s", T.LongType()),
])

RECIPE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("recipe", T.StringType()),
    T.StructField("fruit", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_cost", T.StringType()),
])

# The declared row type of a recipe line once conformed.
RECIPE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("recipe", T.StringType()),
    T.StructField("fruit", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_cost", T.DoubleType()),
])

TABLES = {
    "readings": READINGS,
    "gateway_readings": READINGS,
    "notifications": NOTIFICATIONS,
    "devices": DEVICES,
    "sites": SITES,
    "subscriptions": SUBSCRIPTIONS,
    "recipe_lines": RECIPE_LINES,
}
