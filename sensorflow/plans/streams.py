"""Streaming jobs run over the stored tables.

Each job lands the source table in arrival order (see
:mod:`sensorflow.streaming.replay`), runs its streaming query to the end of
the landed data with a checkpoint, and returns the sink's contents read
back.  In production the same stream functions read a live landing folder
and run with a processing-time trigger.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import schemas
from sensorflow.functions.time import event_time, plus_seconds, utc_day
from sensorflow.operators.aggregates import cap_mean, ratio_or_nan
from sensorflow.operators.sessions import count_of, rekey_buckets, sessions_from_buckets, sum_of, time_buckets
from sensorflow.plans.notifications import _ENTITIES, _NUM, _PARSED, _STR, SESSION_GAP_S, notification_readings
from sensorflow.operators.udf import Combiner
from sensorflow.plans.udfs import MeanCombiner
from sensorflow.session import work_path
from sensorflow.sources.notifications import parsed_notifications, read_notifications
from sensorflow.sources.readings import non_blank_key, read_readings
from sensorflow.sources.tables import read_table
from sensorflow.streaming import ingest, state
from sensorflow.streaming.buffers import flush_chunks, keep_bags
from sensorflow.streaming.combiners import combine_stream
from sensorflow.streaming.corrections import joined_parts, parts_schema, session_parts, session_results
from sensorflow.streaming.replay import END_MARKER_KEY, arrival_days, replay_stream, stage_table
from sensorflow.streaming.sessions import sliding_parts, sliding_results, sliding_schema
from sensorflow.streaming.sinks import await_backlog, latest_per_key, read_log, run_append, run_update_log, use_rocksdb
from sensorflow.streaming.windows import arrival_window_means, merge_parts

WINDOW_MEANS = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("n", T.LongType()),
    T.StructField("mean_temperature", T.DoubleType())])

WINDOW_PARTS = T.StructType([*WINDOW_MEANS.fields, T.StructField("clock_start", T.TimestampType())])


def _latest_windows(spark: SparkSession, log: str) -> DataFrame:
    """The last result of every window in an update log."""
    return merge_parts(latest_per_key(read_log(spark, log, WINDOW_PARTS), ["device_id", "window_start", "clock_start"]))


def _not_marker(df: DataFrame, key: str = "device_id") -> DataFrame:
    """Drop the end-of-replay marker's results.

    Applied to what the sink wrote, never inside the streaming query: there
    the optimizer could push the filter below the watermark, and the marker
    would no longer close the last windows.
    """
    return df.where(F.col(key).isNull() | (F.col(key) != F.lit(END_MARKER_KEY)))


def _replayed_readings(spark, tables_dir, end_marker=False, run_dir=None, columns=None) -> DataFrame:
    use_rocksdb(spark)
    landed = stage_table(spark, read_readings(spark, tables_dir), "readings", end_marker=end_marker, run_dir=run_dir, columns=columns)
    return replay_stream(spark, landed, "readings")


def on_time_window_means(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """20 s tumbling means per device, each window emitted once when it closes; late rows dropped."""
    stream = _replayed_readings(spark, tables_dir, end_marker=True, run_dir=run_dir)
    out = arrival_window_means(stream, 20, 0)
    sink, ckpt = work_path(spark, "on-time-means", run_dir), work_path(spark, "on-time-means-ckpt", run_dir)
    run_append(out, sink, ckpt)
    return _not_marker(merge_parts(spark.read.schema(WINDOW_PARTS).parquet(sink)))


def late_corrected_window_means(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """20 s tumbling means per device, re-emitted while rows up to a day late arrive; last result kept."""
    stream = _replayed_readings(spark, tables_dir, end_marker=False, run_dir=run_dir)
    out = arrival_window_means(stream, 20, 86_400)
    log, ckpt = work_path(spark, "late-means-log", run_dir), work_path(spark, "late-means-ckpt", run_dir)
    run_update_log(out, log, ckpt)
    return _latest_windows(spark, log)


def emit_on_interval(spark: SparkSession, tables_dir: str, refresh_s: float = 60,
                     max_wait_s: float | None = None) -> DataFrame:
    """11 s tumbling means per device with 1 s lateness, refreshed every ``refresh_s`` of processing time.

    The query runs on a processing-time trigger.  Over stored data the whole
    landed backlog is the first refresh; the query stops once it has been
    taken in, and the last refresh per window is returned.
    """
    use_rocksdb(spark)
    readings = read_readings(spark, tables_dir)
    total = readings.count()
    landed = stage_table(spark, readings, "readings", chunks=1)
    out = arrival_window_means(replay_stream(spark, landed, "readings"), 11, 1)
    log, ckpt = work_path(spark, "interval-means-log"), work_path(spark, "interval-means-ckpt")
    q = run_update_log(out, log, ckpt, trigger={"processingTime": f"{refresh_s} seconds"}, wait=False)
    try:
        await_backlog(q, total, 0.5, max_wait_s, idle=True)
    finally:
        q.stop()
    return _latest_windows(spark, log)


def _replayed_notifications(spark, tables_dir, run_dir=None) -> DataFrame:
    use_rocksdb(spark)
    landed = stage_table(spark, read_notifications(spark, tables_dir), "notifications", run_dir=run_dir)
    return replay_stream(spark, landed, "notifications")


def land_notifications(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The notification stream landed unchanged, exactly once, into a checkpointed table."""
    stream = _replayed_notifications(spark, tables_dir, run_dir)
    sink, ckpt = work_path(spark, "landed-notifications", run_dir), work_path(spark, "landed-notifications-ckpt", run_dir)
    run_append(ingest.landed_notifications(stream), sink, ckpt)
    return spark.read.schema(schemas.NOTIFICATIONS).parquet(sink)


HISTORY = T.StructType(list(schemas.READINGS.fields) + [
    T.StructField("event_time", T.TimestampType()), T.StructField("date", T.DateType())])


def reading_history(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every reading appended to a date-partitioned history, read back in seq order."""
    stream = _replayed_readings(spark, tables_dir, end_marker=False, run_dir=run_dir)
    sink, ckpt = work_path(spark, "reading-history", run_dir), work_path(spark, "reading-history-ckpt", run_dir)
    run_append(ingest.history_rows(stream), sink, ckpt, partition_by=["date"])
    return spark.read.schema(HISTORY).parquet(sink).select(*HISTORY.fieldNames()).orderBy("seq")


INGESTED = T.StructType([
    T.StructField("note_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("subscription_id", T.StringType()), T.StructField("device_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in schemas.MEASURES],
    T.StructField("event_time", T.TimestampType()), T.StructField("date", T.DateType())])


def notification_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Typed readings from each valid body's first entity, appended to a date-partitioned table.

    Malformed bodies go to a quarantine table by a second query over the same
    landing folder; each query has its own checkpoint.
    """
    use_rocksdb(spark)
    landed = stage_table(spark, read_notifications(spark, tables_dir), "notifications", run_dir=run_dir)
    sink, ckpt = work_path(spark, "ingested-readings", run_dir), work_path(spark, "ingested-readings-ckpt", run_dir)
    run_append(ingest.typed_first_entities(replay_stream(spark, landed, "notifications")), sink, ckpt,
               partition_by=["date"])
    q_sink, q_ckpt = work_path(spark, "ingest-quarantine", run_dir), work_path(spark, "ingest-quarantine-ckpt", run_dir)
    run_append(ingest.malformed_notifications(replay_stream(spark, landed, "notifications")), q_sink, q_ckpt)
    return spark.read.schema(INGESTED).parquet(sink).select(*INGESTED.fieldNames())


SESSION_MEANS = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("n", T.LongType()),
    T.StructField("mean_temperature", T.DoubleType())])

def _bucketed_sessions(rows: DataFrame, keys: list[str], gap_s: float, log: str, checkpoint: str) -> DataFrame:
    """Sessions of a stream of timed temperatures, whatever its order: ``n`` and ``mean_temperature``.

    Each micro-batch adds one row per key and gap-wide bucket to a log, and
    sessions are built from the log when it is read.  Nothing is too late, and
    no key's readings meet in one task.
    """
    partials = [count_of("temperature", "n"), sum_of("temperature", "_sum")]
    run_update_log(rows, log, checkpoint, of_batch=lambda batch, _: time_buckets(batch, keys, "event_time", gap_s, partials))
    fields = [*(rows.schema[k] for k in keys), *(T.StructField(c, T.LongType()) for c in ("_b", "_lo", "_hi", "n")),
              T.StructField("_sum", T.DoubleType())]
    buckets = rekey_buckets(read_log(rows.sparkSession, log, T.StructType(fields)), keys, partials)
    return sessions_from_buckets(buckets, keys, gap_s, partials).select(
        *keys, "session_start", "session_end", "n", ratio_or_nan("_sum", "n").alias("mean_temperature"))


def live_session_monitor(spark: SparkSession, tables_dir: str, cap: float = 500.0, run_dir: str | None = None) -> DataFrame:
    """Fleet-wide mean temperature in 10 s sessions from the notification stream, capped at ``cap``."""
    first = ingest.typed_first_entities(_replayed_notifications(spark, tables_dir, run_dir))
    sessions = _bucketed_sessions(first.where(F.col("temperature").isNotNull()), [], 10,
                                  work_path(spark, "live-sessions", run_dir), work_path(spark, "live-sessions-ckpt", run_dir))
    return sessions.withColumn("mean_temperature", cap_mean("mean_temperature", cap))


def notification_session_means_stream(spark: SparkSession, tables_dir: str, lateness_s: float = 86_400,
                                      run_dir: str | None = None) -> DataFrame:
    """Per-device 600 s session means straight from the notification stream, over entities that arrived in time."""
    rows = notification_readings(parsed_notifications(_replayed_notifications(spark, tables_dir, run_dir)))
    rows = rows.where(F.col("received_at") <= plus_seconds("event_time", SESSION_GAP_S + lateness_s))
    return _bucketed_sessions(rows, ["device_id"], SESSION_GAP_S, work_path(spark, "note-sessions", run_dir),
                              work_path(spark, "note-sessions-ckpt", run_dir))


def _timed_stream(stream: DataFrame) -> DataFrame:
    return stream.withColumn("event_time", event_time("timestamp"))


#: What sessions of temperatures are made from.
TIMED_TEMPERATURES = ["device_id", "temperature", "timestamp", "received_at"]


def _session_results(readings: DataFrame, value: str, lateness_s: float, name: str, run_dir: str | None) -> DataFrame:
    """All results over time of the 600 s sessions of a stream of readings, per device."""
    log, ckpt = work_path(readings.sparkSession, name, run_dir), work_path(readings.sparkSession, f"{name}-ckpt", run_dir)
    timed = _timed_stream(readings).select("device_id", value, "event_time", "received_at")
    run_update_log(timed, log, ckpt, of_batch=lambda batch, _: joined_parts(
        session_parts(batch, "device_id", value, SESSION_GAP_S, lateness_s), "device_id", SESSION_GAP_S))
    parts = read_log(readings.sparkSession, log, parts_schema(readings.schema["device_id"]))
    return session_results(parts, "device_id", SESSION_GAP_S)


def late_session_corrections(spark: SparkSession, tables_dir: str, lateness_s: float = 86_400, run_dir: str | None = None) -> DataFrame:
    """Every result of the per-device sessions over time, from direct and gateway readings together.

    A session gives its first result when it ends and a corrected one at each
    instant at which late readings reach it, naming the results it replaces.
    """
    use_rocksdb(spark)
    both = read_readings(spark, tables_dir).unionByName(read_table(spark, tables_dir, "gateway_readings"))
    landed = stage_table(spark, both, "readings", run_dir=run_dir, columns=TIMED_TEMPERATURES)
    results = _session_results(replay_stream(spark, landed, "readings"), "temperature", lateness_s, "session-corrections", run_dir)
    return results.select("device_id", "emitted_at", "session_start", "session_end", "n", F.col("mean").alias("mean_temperature"), "replaces")


def late_corrected_session_means(spark: SparkSession, tables_dir: str,
                                 lateness_s: float = 86_400, run_dir: str | None = None) -> DataFrame:
    """Per-device 600 s session means over rows that arrived within the allowed lateness: the results that nothing replaces."""
    readings = _replayed_readings(spark, tables_dir, run_dir=run_dir, columns=TIMED_TEMPERATURES)
    results = _session_results(readings, "temperature", lateness_s, "late-sessions", run_dir)
    return results.where(F.col("replaced_at").isNull()).select(
        "device_id", "session_start", "session_end", "n", F.col("mean").alias("mean_temperature"))


def node_report_stream(spark: SparkSession, tables_dir: str, lateness_s: float = 86_400, run_dir: str | None = None) -> DataFrame:
    """Streaming node report: final sliding temperature means and session pressure means.

    One streaming query per metric, both over the same landing folder, each
    with its own checkpoint.  Both give corrected results as late rows
    arrive; the job returns those that nothing replaces, tagged by metric.
    """
    use_rocksdb(spark)
    landed = stage_table(spark, read_readings(spark, tables_dir), "readings", run_dir=run_dir)
    keyed = lambda: replay_stream(spark, landed, "readings").where(non_blank_key("device_id"))

    log, ckpt = work_path(spark, "report-temperature", run_dir), work_path(spark, "report-temperature-ckpt", run_dir)
    run_update_log(_timed_stream(keyed()), log, ckpt,
                   of_batch=lambda batch, _: sliding_parts(batch, "device_id", "temperature", 20, 5, lateness_s))
    parts = read_log(spark, log, sliding_schema(schemas.READINGS["device_id"]))
    temperature = sliding_results(parts, "device_id", 20, 5).where(F.col("replaced_in").isNull()).select(
        F.lit("temperature").alias("metric"), "device_id", "window_start", "window_end", "n", "mean")

    pressure = _session_results(keyed(), "pressure", lateness_s, "report-pressure", run_dir).where(F.col("replaced_at").isNull())
    return temperature.unionByName(pressure.select(
        F.lit("pressure").alias("metric"), "device_id", F.col("session_start").alias("window_start"),
        F.col("session_end").alias("window_end"), "n", "mean"))


LATEST_STATE = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("readings_seen", T.LongType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("last_seq", T.LongType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()), T.StructField("humidity", T.DoubleType())])


def latest_state(readings: DataFrame) -> DataFrame:
    """Per device: readings seen, first and last event time, and the latest reading's values.

    The latest reading is the greatest (event time, seq); an older late row
    changes the counts and first_seen but not the latest values.
    """
    r = _timed_stream(readings).where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    agg = r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings_seen"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.max(F.struct("event_time", "seq", "temperature", "pressure", "humidity")).alias("_l"))
    return agg.select("device_id", "readings_seen", "first_seen", "last_seen",
                      F.col("_l.seq").alias("last_seq"), F.col("_l.temperature").alias("temperature"),
                      F.col("_l.pressure").alias("pressure"), F.col("_l.humidity").alias("humidity"))


def merged_states(states: DataFrame) -> DataFrame:
    """One state per device from states over different readings."""
    last = F.max(F.struct("last_seen", "last_seq", "temperature", "pressure", "humidity"))
    merged = states.groupBy("device_id").agg(F.sum("readings_seen").alias("readings_seen"), F.min("first_seen").alias("first_seen"),
                                             last.alias("_l"))
    return merged.select("device_id", "readings_seen", "first_seen", "_l.*").select(*LATEST_STATE.fieldNames())


DAILY_STATE = T.StructType([T.StructField("batch_day", T.DateType()), *LATEST_STATE.fields])


def keep_device_state(readings: DataFrame, table: str, checkpoint: str, daily: bool = False) -> DataFrame:
    """Upsert a stream of readings into a table of one row per device; returns all its versions.

    Each micro-batch writes the next version under its batch id, from the
    version before and its own readings, so a batch that runs again counts
    once.  ``batch_day`` is the last UTC day on which a reading in it arrived.
    With ``daily``, a micro-batch writes a version for each day that it reaches.
    """
    def upsert(batch: DataFrame, batch_id: int) -> DataFrame:
        before = read_log(batch.sparkSession, table, DAILY_STATE).where(F.col("batch_id") == batch_id - 1)
        latest = before.agg(F.max("batch_day")).first()[0]
        states = before.where(F.col("batch_day") == F.lit(latest)).select(*LATEST_STATE.fieldNames())
        arrived = batch.withColumn("_day", utc_day("received_at"))
        # Readings from before the latest version's day enter the table of that day.
        days = sorted({max(day, latest or day) for (day,) in arrived.select("_day").distinct().collect() if day}) or [latest]
        versions = [merged_states(states.unionByName(latest_state(arrived.where(F.coalesce(F.col("_day") <= F.lit(day), F.lit(True))))))
                    .select(F.lit(day).cast("date").alias("batch_day"), "*") for day in (days if daily else days[-1:])]
        return reduce(DataFrame.unionByName, versions)

    run_update_log(readings, table, checkpoint, of_batch=upsert)
    return read_log(readings.sparkSession, table, DAILY_STATE)


def device_latest_state(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One current-state row per device, upserted as readings arrive."""
    versions = keep_device_state(_replayed_readings(spark, tables_dir, run_dir=run_dir),
                                 work_path(spark, "device-state", run_dir), work_path(spark, "device-state-ckpt", run_dir))
    last = versions.agg(F.max(F.struct("batch_id", "batch_day"))).first()[0]
    if last is None:
        return versions.select(*LATEST_STATE.fieldNames())
    return versions.where((F.col("batch_id") == last.batch_id) & (F.col("batch_day") == last.batch_day)).select(*LATEST_STATE.fieldNames())


def device_state_history(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The device state table as it stood after each UTC day of arrivals, about one micro-batch per day."""
    use_rocksdb(spark)
    readings = read_readings(spark, tables_dir)
    landed = stage_table(spark, readings, "readings", run_dir=run_dir, cuts=arrival_days(readings))
    versions = keep_device_state(replay_stream(spark, landed, "readings"), work_path(spark, "device-state", run_dir),
                                 work_path(spark, "device-state-ckpt", run_dir), daily=True)
    # Where a day's readings came in two micro-batches, the second one has them all.
    last = versions.groupBy("batch_day").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(F.broadcast(last), ["batch_day", "batch_id"]).drop("batch_id")


def dedupe_readings_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming removal of repeated readings, each remembered for one day after it arrives."""
    stream = _replayed_readings(spark, tables_dir, end_marker=False, run_dir=run_dir)
    sink, ckpt = work_path(spark, "deduped-readings", run_dir), work_path(spark, "deduped-readings-ckpt", run_dir)
    run_append(state.dedupe_within(stream), sink, ckpt)
    return spark.read.schema(schemas.READINGS).parquet(sink)


def _temperatures_in_order(spark: SparkSession, tables_dir: str, run_dir: str | None) -> DataFrame:
    """Stream of non-null temperatures of readings with a device id, landed in ``seq`` order."""
    use_rocksdb(spark)
    readings = read_readings(spark, tables_dir).where(F.col("device_id").isNotNull() & F.col("temperature").isNotNull())
    return replay_stream(spark, stage_table(spark, readings, "readings", run_dir=run_dir, order_col="seq"), "readings")


def buffer_per_device(spark: SparkSession, tables_dir: str, ttl_s: float | None = None, run_dir: str | None = None) -> DataFrame:
    """Each device's bag of temperatures in arrival order, kept while the stream runs."""
    return keep_bags(_temperatures_in_order(spark, tables_dir, run_dir), "device_id", "temperature",
                     work_path(spark, "bags", run_dir), work_path(spark, "bags-ckpt", run_dir), ttl_s)


def flush_chunks_of_ten(spark: SparkSession, tables_dir: str, size: int = 10, run_dir: str | None = None) -> DataFrame:
    """Each device's temperatures in consecutive chunks of exactly ``size``; the remainder is held."""
    return flush_chunks(_temperatures_in_order(spark, tables_dir, run_dir), "device_id", "temperature", size,
                        work_path(spark, "chunks", run_dir), work_path(spark, "chunks-ckpt", run_dir))


def combine_udf_stream(spark: SparkSession, tables_dir: str, combiner: Combiner | None = None, run_dir: str | None = None) -> DataFrame:
    """Running result of a user combiner over each device's temperatures, by default their mean."""
    log, ckpt = work_path(spark, "combined", run_dir), work_path(spark, "combined-ckpt", run_dir)
    return combine_stream(_replayed_readings(spark, tables_dir, run_dir=run_dir), ["device_id"], "temperature", combiner or MeanCombiner(),
                          [T.StructField("n", T.LongType()), T.StructField("mean_temperature", T.DoubleType())], log, ckpt)


# ---------------------------------------------------------------- oracle SQL
BUFFER_PER_DEVICE_SQL = """
SELECT device_id, list(temperature ORDER BY seq) AS values, count(*) AS n
FROM readings WHERE device_id IS NOT NULL AND temperature IS NOT NULL GROUP BY 1"""

FLUSH_CHUNKS_OF_TEN_SQL = """
WITH p AS (SELECT device_id, seq, temperature,
                  row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS i
           FROM readings WHERE device_id IS NOT NULL AND temperature IS NOT NULL)
SELECT device_id, i // 10 AS chunk_index, list(temperature ORDER BY i) AS values
FROM p GROUP BY 1, 2 HAVING count(*) = 10"""

COMBINE_UDF_STREAM_SQL = """
SELECT device_id, count(temperature) AS n, coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature
FROM readings GROUP BY device_id"""

def _arrival_sql(size_s: int, lateness_s: int) -> str:
    size = size_s * 1_000_000
    late = lateness_s * 1_000_000
    return f"""
WITH r AS (SELECT device_id, temperature, epoch_us(received_at) AS ra,
                  (CAST(round("timestamp" * 1000000) AS BIGINT) // {size}) * {size} AS ws
           FROM readings WHERE "timestamp" IS NOT NULL)
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + {size}) AS window_end,
       count(temperature) AS n, coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean_temperature
FROM r WHERE ra <= ws + {size} + {late} GROUP BY device_id, ws"""


ON_TIME_WINDOW_MEANS_SQL = _arrival_sql(20, 0)
LATE_CORRECTED_WINDOW_MEANS_SQL = _arrival_sql(20, 86_400)
EMIT_ON_INTERVAL_SQL = _arrival_sql(11, 1)

LAND_NOTIFICATIONS_SQL = "SELECT note_id, received_at, service, service_path, content_type, body FROM notifications"

READING_HISTORY_SQL = """
SELECT *, make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)) AS event_time,
       CAST(coalesce(make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)), received_at) AS DATE) AS date
FROM readings"""

_LATE_SESSIONS = """
WITH r AS (SELECT {key}, CAST(round("timestamp" * 1000000) AS BIGINT) AS us, {value} AS v
           FROM readings WHERE "timestamp" IS NOT NULL AND {where}
             AND epoch_us(received_at) <= CAST(round("timestamp" * 1000000) AS BIGINT) + {gap} + {late}),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY {key} ORDER BY us) < {gap} THEN 0 ELSE 1 END AS nf
      FROM r),
s AS (SELECT *, sum(nf) OVER (PARTITION BY {key} ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT {key}, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + {gap}) AS session_end,
       count(v) AS n, coalesce(avg(v), 'NaN'::DOUBLE) AS {mean}
FROM s GROUP BY {key}, sid"""

LATE_CORRECTED_SESSION_MEANS_SQL = _LATE_SESSIONS.format(
    key="device_id", value="temperature", where="TRUE", gap=600_000_000, late=86_400_000_000,
    mean="mean_temperature")

LATEST_STATE_SQL = """
WITH r AS (SELECT *, make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)) AS et FROM readings
           WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
l AS (SELECT device_id, arg_max(struct_pack(seq, temperature, pressure, humidity), struct_pack(et, seq)) AS x,
             count(*) AS readings_seen, min(et) AS first_seen, max(et) AS last_seen FROM r GROUP BY 1)
SELECT device_id, readings_seen, first_seen, last_seen, x.seq AS last_seq, x.temperature AS temperature,
       x.pressure AS pressure, x.humidity AS humidity FROM l"""

DEVICE_LATEST_STATE_SQL = LATEST_STATE_SQL

DEVICE_STATE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT CAST(received_at AS DATE) AS batch_day FROM readings),
r AS (SELECT *, make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)) AS et FROM readings
      WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
l AS (SELECT batch_day, device_id, arg_max(struct_pack(seq, temperature, pressure, humidity), struct_pack(et, seq)) AS x,
             count(*) AS readings_seen, min(et) AS first_seen, max(et) AS last_seen
      FROM d JOIN r ON CAST(r.received_at AS DATE) <= batch_day GROUP BY 1, 2)
SELECT batch_day, device_id, readings_seen, first_seen, last_seen, x.seq AS last_seq, x.temperature AS temperature,
       x.pressure AS pressure, x.humidity AS humidity FROM l"""

_NODE_PRESSURE = _LATE_SESSIONS.format(
    key="device_id", value="pressure", where="device_id IS NOT NULL AND device_id <> ''",
    gap=600_000_000, late=86_400_000_000, mean="mean")

NODE_REPORT_STREAM_SQL = f"""
WITH r AS (SELECT device_id, temperature, epoch_us(received_at) AS ra,
                  CAST(round("timestamp" * 1000000) AS BIGINT) AS us FROM readings
           WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''),
w AS (SELECT device_id, temperature, ra, (us // 5000000 - i) * 5000000 AS ws FROM r CROSS JOIN range(4) AS t(i))
SELECT 'temperature' AS metric, device_id, make_timestamp(ws) AS window_start,
       make_timestamp(ws + 20000000) AS window_end, count(temperature) AS n,
       coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean
FROM w WHERE ra <= ws + 20000000 + 86400000000 GROUP BY device_id, ws
UNION ALL
SELECT 'pressure', device_id, session_start, session_end, n, mean FROM ({_NODE_PRESSURE})"""

_FIRST = _PARSED + f""",
fe AS (SELECT note_id, received_at, {_STR.format(x="json_extract(j, '$.subscriptionId')")} AS subscription_id,
              json_extract(j, '$.data[0]') AS ent
       FROM v WHERE valid AND coalesce(json_array_length(j, '$.data'), 0) > 0),
typed AS (SELECT note_id, received_at, subscription_id,
                 {_STR.format(x="json_extract(ent, '$.id')")} AS device_id,
                 {_STR.format(x="json_extract(ent, '$.type')")} AS device_type,
                 {_NUM.format(x="json_extract(ent, '$.co.value')")} AS co,
                 {_NUM.format(x="json_extract(ent, '$.co2.value')")} AS co2,
                 {_NUM.format(x="json_extract(ent, '$.humidity.value')")} AS humidity,
                 {_NUM.format(x="json_extract(ent, '$.pressure.value')")} AS pressure,
                 {_NUM.format(x="json_extract(ent, '$.temperature.value')")} AS temperature,
                 {_NUM.format(x="json_extract(ent, '$.wind_speed.value')")} AS wind_speed,
                 coalesce(make_timestamp(CAST(round({_NUM.format(x="json_extract(ent, '$.timestamp.value')")}
                                                   * 1000000) AS BIGINT)), received_at) AS event_time
          FROM fe)"""

NOTIFICATION_INGEST_SQL = _FIRST + """
SELECT *, CAST(event_time AS DATE) AS date FROM typed"""

LIVE_SESSION_MONITOR_SQL = _FIRST + """,
r AS (SELECT epoch_us(event_time) AS us, temperature AS v FROM typed WHERE temperature IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (ORDER BY us) < 10000000 THEN 0 ELSE 1 END AS nf FROM r),
s AS (SELECT *, sum(nf) OVER (ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 10000000) AS session_end,
       count(*) AS n, least(avg(v), 500.0) AS mean_temperature
FROM s GROUP BY sid"""

NOTIFICATION_SESSION_MEANS_STREAM_SQL = _ENTITIES + f""",
r AS (SELECT {_STR.format(x="json_extract(ent, '$.id')")} AS device_id,
             {_NUM.format(x="json_extract(ent, '$.temperature.value')")} AS v, epoch_us(received_at) AS ra,
             coalesce(CAST(round({_NUM.format(x="json_extract(ent, '$.timestamp.value')")} * 1000000) AS BIGINT),
                      epoch_us(received_at)) AS us FROM e),
c AS (SELECT * FROM r WHERE device_id IS NOT NULL AND v IS NOT NULL AND ra <= us + 600000000 + 86400000000),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY device_id ORDER BY us) < 600000000
                     THEN 0 ELSE 1 END AS nf FROM c),
s AS (SELECT *, sum(nf) OVER (PARTITION BY device_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT device_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 600000000) AS session_end,
       count(*) AS n, avg(v) AS mean_temperature
FROM s GROUP BY device_id, sid"""


FIRED = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("fired_at", T.TimestampType()),
                      T.StructField("status", T.StringType()), T.StructField("cleared", T.LongType())])


def expire_by_timer(spark: SparkSession, tables_dir: str, silence_s: float = 30,
                    trigger_s: float = 2, max_wait_s: float | None = None) -> DataFrame:
    """Clear each device's bag after ``silence_s`` of wall-clock silence, emitting a 'fired' marker.

    Processing-time timers fire only while the query runs, so over stored
    data the query runs on a processing-time trigger until the backlog is
    processed and one more silence period has passed, then stops.
    """
    use_rocksdb(spark)
    readings = read_readings(spark, tables_dir)
    total = readings.count()
    landed = stage_table(spark, readings, "readings", chunks=1)
    fired = state.expire_on_silence(replay_stream(spark, landed, "readings"), silence_s)
    sink, ckpt = work_path(spark, "expiry-markers"), work_path(spark, "expiry-markers-ckpt")
    q = run_append(fired, sink, ckpt, trigger={"processingTime": f"{trigger_s} seconds"}, wait=False)
    try:
        await_backlog(q, total, trigger_s, max_wait_s)
        time.sleep(silence_s + 3 * trigger_s)
    finally:
        q.stop()
    if q.exception():
        raise q.exception()
    return spark.read.schema(FIRED).parquet(sink)
