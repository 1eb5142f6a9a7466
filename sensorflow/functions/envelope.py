"""Notification envelopes: ``{"data": [entity, ...], "subscriptionId": "..."}``.

A body is *valid* when it is exactly one JSON object (white space around it
allowed) whose ``data`` member, if present, is an array.  Everything else --
broken or truncated JSON, text after the object, ``null``, ``[]``, a
non-array ``data`` -- is *malformed* and never fails the job.

Bodies are parsed once into a VARIANT (``try_parse_json``), so every later
lookup is a JVM-side path navigation with the JSON type of each value kept:
a temperature given as the string ``"28.5"`` or as ``"n/a"`` is not a number
and yields null, while integer literals in Float fields are numbers.

``try_parse_json`` stops after the first value, so a body is parsed as the
single member of an object and must also count as the single element of an
array: no text after a value passes both.  An object that repeats a key is
malformed, as a VARIANT cannot hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.time import epoch_seconds_to_timestamp

NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body) -> Column:
    """``data`` and ``subscriptionId`` (VARIANTs) of a body that is one JSON object, else null."""
    body = _col(body)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    member = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(alone, F.try_variant_get(member, "$.v", "struct<data variant, subscriptionId variant>"))


def json_type(v) -> Column:
    """JSON type name of a VARIANT value (BIGINT, DOUBLE, DECIMAL(p,s), STRING, VOID, ...)."""
    return F.schema_of_variant(_col(v))


def json_number(v) -> Column:
    """The value as a double when it is a JSON number, else null."""
    v = _col(v)
    t = json_type(v)
    is_number = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def json_string(v) -> Column:
    """The value when it is a JSON string, else null."""
    v = _col(v)
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def attribute_value(entity, attr: str) -> Column:
    """``entity.<attr>.value`` as a double when it is a JSON number."""
    return json_number(F.variant_get(_col(entity), f"$.{attr}.value", "variant"))


def with_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (see :func:`parse_body`), ``valid``, ``entities``, ``n_entities`` and ``subscription_id``.

    ``entities`` is the ``data`` array (empty when absent) of valid bodies and
    null for malformed ones; so are ``n_entities`` and ``subscription_id``.
    """
    out = df.withColumn("_doc", parse_body(body))
    arr = F.try_variant_get(F.col("_doc.data"), "$", "array<variant>")
    out = out.withColumn("entities", F.when(F.col("_doc.data").isNotNull(), arr).when(
        F.col("_doc").isNotNull(), F.array().cast("array<variant>")))
    out = out.withColumn("valid", F.col("entities").isNotNull())
    return (out
            .withColumn("n_entities", F.when(F.col("valid"), F.size("entities").cast("int")))
            .withColumn("subscription_id", F.when(F.col("valid"), json_string("_doc.subscriptionId"))))


def entity_readings(doc, received_at, attr: str) -> Column:
    """``device_id``, the numeric ``attr`` and ``event_time`` of every entity in the ``data`` of a parsed body.

    Null where ``data`` is no array.  As an array to explode, it reads each entity
    once, however many filters follow; filters on an entity's own lookups repeat these.
    """
    values = ", ".join(f"`{a}` struct<value variant>" for a in sorted({attr, "timestamp"}))
    entities = F.try_variant_get(_col(doc)["data"], "$", f"array<struct<id variant, {values}>>")
    return F.transform(entities, lambda e: F.struct(
        json_string(e["id"]).alias("device_id"), json_number(e[attr]["value"]).alias(attr),
        F.coalesce(epoch_seconds_to_timestamp(json_number(e["timestamp"]["value"])), _col(received_at)).alias("event_time")))


def entity_columns(entity, received_at=None, attrs=("temperature", "pressure")) -> list[Column]:
    """id, type and the numeric attribute values of one entity (a VARIANT column)."""
    entity = _col(entity)
    cols = [json_string(F.variant_get(entity, "$.id", "variant")).alias("device_id"),
            json_string(F.variant_get(entity, "$.type", "variant")).alias("device_type")]
    cols += [attribute_value(entity, a).alias(a) for a in attrs]
    return cols


def entity_event_time(entity, received_at) -> Column:
    """Event time from the entity's ``timestamp`` attribute, else the arrival time."""
    ts = attribute_value(entity, "timestamp")
    return F.coalesce(epoch_seconds_to_timestamp(ts), _col(received_at))
