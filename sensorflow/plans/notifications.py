"""Jobs over raw broker notifications: validation, entity extraction, delivery stats.

Every body is parsed once into a VARIANT; malformed bodies are flagged,
never raised on.  Entity fields are read with their JSON types, so values
sent as strings, JSON null or "n/a" are not numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.envelope import attribute_value, entity_columns, entity_event_time, entity_readings, json_type
from sensorflow.functions.time import epoch_seconds_to_timestamp, hour_start, micros, utc_day
from sensorflow.operators.aggregates import ratio_or_nan
from sensorflow.operators.sessions import count_of, session_agg, sum_of
from sensorflow.schemas import MEASURES
from sensorflow.session import work_path
from sensorflow.sources.notifications import parsed_notifications, read_notifications, split_malformed
from sensorflow.sources.tables import read_table

SESSION_GAP_S = 600


def _parsed(spark, tables_dir, *cols) -> DataFrame:
    n = read_notifications(spark, tables_dir).select("note_id", "received_at", "body", *cols)
    return parsed_notifications(n)


def parse_notifications(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every landed row with ``valid``, ``n_entities`` and ``subscription_id`` (null when malformed).

    Malformed rows are also written to a quarantine at ``quarantine_path``
    (default: a fresh folder under ``spark.checkpoint.dir``).
    """
    p = _parsed(spark, tables_dir)
    split_malformed(p)[1].write.mode("append").parquet(quarantine_path or work_path(spark, "malformed-notifications"))
    return p.select("note_id", "received_at", "valid", "n_entities", "subscription_id", "body")


def first_entities(p: DataFrame) -> DataFrame:
    """Valid rows with at least one entity, with ``_e`` = data[0].

    ``entities`` is null for malformed bodies, so exploding its first
    element drops them and empty bodies without a filter -- a filter here
    would be pushed below the parse and run it twice.
    """
    return p.select("*", F.explode(F.slice("entities", 1, 1)).alias("_e"))


def all_entities(p: DataFrame) -> DataFrame:
    """One row per entity of each valid row, with its position ``pos`` and ``_e``.

    Rows without entities give one row of nulls: dropping them here would add
    a filter that is pushed below the parse and repeats it.
    """
    return p.select("*", F.posexplode_outer("entities").alias("pos", "_e"))


def extract_first_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device id, temperature and pressure of each valid notification's first entity."""
    e = first_entities(_parsed(spark, tables_dir)).select("note_id", *entity_columns("_e"))
    return e.where(F.col("temperature").isNotNull() | F.col("pressure").isNotNull()).select(
        "note_id", "device_id", "temperature", "pressure")


def extract_all_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device id, temperature and pressure of every entity, with its position."""
    e = all_entities(_parsed(spark, tables_dir)).select(
        "note_id", F.col("pos").cast("int"), *entity_columns("_e"))
    return e.where(F.col("temperature").isNotNull() | F.col("pressure").isNotNull()).select(
        "note_id", "pos", "device_id", "temperature", "pressure")


def notification_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, malformed, empty, entities and usable temperatures."""
    p = _parsed(spark, tables_dir)
    temps = F.when(F.col("valid"), F.size(F.filter(
        "entities", lambda e: attribute_value(e, "temperature").isNotNull())))
    p = p.withColumn("_t", temps)
    return p.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_malformed"),
        F.count(F.when(F.col("valid") & (F.col("n_entities") == 0), 1)).alias("n_empty"),
        F.coalesce(F.sum("n_entities"), F.lit(0)).cast("bigint").alias("n_entities"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("n_temperature"))


def subscription_delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription and hour: valid notifications, entities, empty bodies, and status."""
    p = _parsed(spark, tables_dir)
    # Counting only valid rows (instead of filtering first) keeps the parse from
    # being duplicated into a pushed-down filter; groups of malformed rows only are dropped.
    stats = p.groupBy("subscription_id", hour_start("received_at").alias("hour_start")).agg(
        F.count(F.when(F.col("valid"), 1)).alias("n_notes"),
        F.coalesce(F.sum("n_entities"), F.lit(0)).cast("bigint").alias("n_entities"),
        F.count(F.when(F.col("n_entities") == 0, 1)).alias("n_empty")).where(F.col("n_notes") > 0)
    subs = read_table(spark, tables_dir, "subscriptions").select("subscription_id", "status")
    return stats.join(subs, "subscription_id", "left").select(
        "subscription_id", "hour_start", "status", "n_notes", "n_entities", "n_empty")


def unknown_subscription_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid notifications naming no subscription ('missing') or one that does not exist ('unknown')."""
    p = _parsed(spark, tables_dir).select("note_id", "received_at", "valid", "subscription_id")
    subs = read_table(spark, tables_dir, "subscriptions").select("subscription_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("valid") & F.col("_known").isNull(),
                    F.when(F.col("subscription_id").isNull(), "missing").otherwise("unknown"))
    return p.join(subs, "subscription_id", "left").withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "note_id", "received_at", "subscription_id", "reason")


def notification_latency_quantiles(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p99 delivery delay (arrival minus event time) per subscription and day."""
    e = first_entities(_parsed(spark, tables_dir))
    ts = attribute_value("_e", "timestamp")
    e = e.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    delay = (micros("received_at") - micros(epoch_seconds_to_timestamp("_ts"))) / F.lit(1e6)
    e = e.withColumn("_d", delay)
    q = F.percentile_approx("_d", [0.5, 0.99], accuracy)
    out = e.groupBy("subscription_id", utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("subscription_id", "day", "n", F.col("_q")[0].alias("p50_delay_s"),
                      F.col("_q")[1].alias("p99_delay_s"))


def notification_readings(p: DataFrame) -> DataFrame:
    """Every entity with a string id and a numeric temperature, as a timed reading."""
    e = p.select("note_id", "received_at", F.posexplode_outer(entity_readings("_doc", "received_at", "temperature")).alias("pos", "_e"))
    return e.select("note_id", "received_at", "pos", "_e.*").where(F.col("device_id").isNotNull() & F.col("temperature").isNotNull())


def notification_session_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, mean temperature in 600 s sessions, straight from notification bodies."""
    readings = notification_readings(_parsed(spark, tables_dir)).select(
        "device_id", "event_time", "temperature")
    s = session_agg(readings, ["device_id"], "event_time", SESSION_GAP_S,
                    [count_of("temperature", "n"), sum_of("temperature", "_sum")])
    return s.select("device_id", "session_start", "session_end", "n",
                    ratio_or_nan("_sum", "n").alias("mean_temperature"))


def recover_unclosed_notifications(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed readings of malformed bodies that one missing } before the last ] makes valid.

    Some sensors never close their last entity.  Bodies that stay malformed go
    to a quarantine at ``quarantine_path`` (default: a fresh folder under
    ``spark.checkpoint.dir``).
    """
    landed = _parsed(spark, tables_dir).select("note_id", "received_at", "valid", F.col("body").alias("landed"))
    after = F.substring_index("landed", "]", -1)
    before = F.left("landed", F.char_length("landed") - F.char_length(after) - 1)
    closed = F.when(~F.col("valid") & F.col("landed").contains("]"), F.concat(before, F.lit("}]"), after))
    closed = parsed_notifications(landed.select("note_id", "received_at", "landed", F.col("valid").alias("was_valid"), closed.alias("body")))
    closed.where(~F.col("was_valid") & ~F.col("valid")).select("note_id", "received_at", F.col("landed").alias("body")).write.mode(
        "append").parquet(quarantine_path or work_path(spark, "unrecovered-notifications"))
    e = all_entities(closed).select(
        "note_id", "received_at", F.col("pos").cast("int"), *entity_columns("_e", attrs=MEASURES),
        entity_event_time("_e", "received_at").alias("event_time"), json_type("_e").startswith("OBJECT").alias("_object"))
    return e.where("_object").drop("_object")


def notification_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row stamped with its ingestion time: the arrival time, stable on replay."""
    return read_notifications(spark, tables_dir).select(
        "note_id", F.col("received_at").alias("ingest_time"))


# ---------------------------------------------------------------- oracle SQL
# DuckDB's own JSON reader decides validity and JSON types independently.
_PARSED = """
WITH n AS (SELECT note_id, received_at, body,
                  coalesce(TRY(json_valid(body)), false) AS ok FROM notifications),
p AS (SELECT *, ok AND TRY(json_type(CAST(body AS JSON))) = 'OBJECT'
                   AND coalesce(TRY(json_type(CAST(body AS JSON), '$.data')), 'ARRAY') = 'ARRAY' AS valid
      FROM n),
v AS (SELECT *, CASE WHEN valid THEN CAST(body AS JSON) END AS j FROM p)"""

_NUM = "(CASE WHEN json_type({x}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({x} AS DOUBLE) END)"
_STR = "(CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') END)"


def _num(path: str, doc: str = "j") -> str:
    return _NUM.format(x=f"json_extract({doc}, '{path}')")


def _str(path: str, doc: str = "j") -> str:
    return _STR.format(x=f"json_extract({doc}, '{path}')")


PARSE_NOTIFICATIONS_SQL = _PARSED + f"""
SELECT note_id, received_at, valid,
       CASE WHEN valid THEN CAST(coalesce(json_array_length(j, '$.data'), 0) AS INTEGER) END AS n_entities,
       {_str('$.subscriptionId')} AS subscription_id, body
FROM v"""

EXTRACT_FIRST_ENTITY_SQL = _PARSED + f"""
SELECT note_id, {_str('$.data[0].id')} AS device_id, {_num('$.data[0].temperature.value')} AS temperature,
       {_num('$.data[0].pressure.value')} AS pressure
FROM v WHERE valid AND coalesce(json_array_length(j, '$.data'), 0) > 0
  AND ({_num('$.data[0].temperature.value')} IS NOT NULL OR {_num('$.data[0].pressure.value')} IS NOT NULL)"""

_ENTITIES = _PARSED + """,
e AS (SELECT note_id, received_at, CAST(i AS INTEGER) AS pos, json_extract(j, '$.data[' || i || ']') AS ent
      FROM v, range(CAST(coalesce(json_array_length(j, '$.data'), 0) AS BIGINT)) AS t(i) WHERE valid)"""

EXTRACT_ALL_ENTITIES_SQL = _ENTITIES + f"""
SELECT note_id, pos, {_str('$.id', 'ent')} AS device_id, {_num('$.temperature.value', 'ent')} AS temperature,
       {_num('$.pressure.value', 'ent')} AS pressure
FROM e WHERE {_num('$.temperature.value', 'ent')} IS NOT NULL OR {_num('$.pressure.value', 'ent')} IS NOT NULL"""

NOTIFICATION_VALIDATION_SUMMARY_SQL = _PARSED + f""",
tv AS (SELECT received_at, valid, coalesce(json_array_length(j, '$.data'), 0) AS ne,
              (SELECT count(*) FROM range(CAST(coalesce(json_array_length(j, '$.data'), 0) AS BIGINT)) AS t(i)
               WHERE {_NUM.format(x="json_extract(j, '$.data[' || i || '].temperature.value')")} IS NOT NULL) AS nt
       FROM v)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE NOT valid) AS n_malformed,
       count(*) FILTER (WHERE valid AND ne = 0) AS n_empty,
       coalesce(sum(ne) FILTER (WHERE valid), 0) AS n_entities,
       coalesce(sum(nt) FILTER (WHERE valid), 0) AS n_temperature
FROM tv GROUP BY 1"""

SUBSCRIPTION_DELIVERY_STATS_SQL = _PARSED + f""",
s AS (SELECT {_str('$.subscriptionId')} AS subscription_id, date_trunc('hour', received_at) AS hour_start,
             coalesce(json_array_length(j, '$.data'), 0) AS ne FROM v WHERE valid)
SELECT s.subscription_id, hour_start, any_value(b.status) AS status, count(*) AS n_notes,
       sum(ne) AS n_entities, count(*) FILTER (WHERE ne = 0) AS n_empty
FROM s LEFT JOIN subscriptions b ON b.subscription_id = s.subscription_id GROUP BY 1, 2"""

UNKNOWN_SUBSCRIPTION_NOTIFICATIONS_SQL = _PARSED + f""",
s AS (SELECT note_id, received_at, {_str('$.subscriptionId')} AS subscription_id FROM v WHERE valid)
SELECT note_id, received_at, subscription_id,
       CASE WHEN subscription_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM s WHERE subscription_id IS NULL
   OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)"""

NOTIFICATION_SESSION_MEANS_SQL = _ENTITIES + f""",
r AS (SELECT {_str('$.id', 'ent')} AS device_id, {_num('$.temperature.value', 'ent')} AS v,
             coalesce(CAST(round({_num('$.timestamp.value', 'ent')} * 1000000) AS BIGINT),
                      epoch_us(received_at)) AS us FROM e),
r2 AS (SELECT * FROM r WHERE device_id IS NOT NULL AND v IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY device_id ORDER BY us) < 600000000
                     THEN 0 ELSE 1 END AS nf FROM r2),
s AS (SELECT *, sum(nf) OVER (PARTITION BY device_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT device_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 600000000) AS session_end,
       count(v) AS n, avg(v) AS mean_temperature
FROM s GROUP BY device_id, sid"""

RECOVER_UNCLOSED_NOTIFICATIONS_SQL = _PARSED + f""",
f AS (SELECT note_id, received_at, regexp_replace(body, '\\]([^\\]]*)$', '}}]\\1') AS fixed FROM v WHERE NOT valid AND body LIKE '%]%'),
w AS (SELECT note_id, received_at, CASE WHEN coalesce(TRY(json_valid(fixed)), false) THEN CAST(fixed AS JSON) END AS j FROM f),
e AS (SELECT note_id, received_at, CAST(i AS INTEGER) AS pos, json_extract(j, '$.data[' || i || ']') AS ent
      FROM w, range(CAST(coalesce(json_array_length(j, '$.data'), 0) AS BIGINT)) AS t(i)
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY')
SELECT note_id, received_at, pos, {_str('$.id', 'ent')} AS device_id, {_str('$.type', 'ent')} AS device_type,
       {", ".join(f"{_num(f'$.{m}.value', 'ent')} AS {m}" for m in MEASURES)},
       coalesce(make_timestamp(CAST(round({_num('$.timestamp.value', 'ent')} * 1000000) AS BIGINT)), received_at) AS event_time
FROM e WHERE json_type(ent) = 'OBJECT'"""

NOTIFICATION_INGEST_TIME_SQL = """
SELECT note_id, received_at AS ingest_time FROM notifications"""
