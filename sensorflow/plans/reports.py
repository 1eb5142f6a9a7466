"""Text reports: the per-node report, session pressure sentences, console previews.

Sentences use the project's Spanish templates (see
:mod:`sensorflow.functions.text`) and are written as text folders, one
line per result, by the executors -- nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import report_sentence, report_sentence_for
from sensorflow.plans.windowed import multi_metric_frames, session_mean
from sensorflow.session import work_path
from sensorflow.sources.readings import non_blank_key, read_readings, timed_readings


def write_text(df: DataFrame, column: str, path: str) -> str:
    """Write one line per row of ``column`` to a text folder."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def node_report(spark: SparkSession, tables_dir: str, text_path: str | None = None) -> DataFrame:
    """Sliding temperature and session pressure means per device, each with its sentence.

    The sentences are also written to ``text_path`` (default: a fresh folder
    under ``spark.checkpoint.dir``), one line per result.
    """
    r = timed_readings(spark, tables_dir).where(non_blank_key("device_id"))
    report = multi_metric_frames(r)
    report = report.withColumn("sentence", report_sentence_for("metric", "device_id", "mean"))
    path = text_path or work_path(spark, "node-report")
    report.select("sentence").write.text(path)
    return report


def write_report_text(spark: SparkSession, tables_dir: str, text_path: str | None = None) -> DataFrame:
    """Session pressure sentences per device, written as a text folder and read back."""
    r = timed_readings(spark, tables_dir).where(non_blank_key("device_id")).select(
        "device_id", "event_time", "pressure")
    s = session_mean(r, ["device_id"], "pressure").where(F.col("n") > 0)
    lines = s.select(report_sentence("pressure", "device_id", "mean").alias("value"))
    path = text_path or work_path(spark, "pressure-report")
    lines.write.text(path)
    return read_text(spark, path)


def console_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Print the first ``n`` readings for a person to read; returns those rows.

    For a stream use :func:`preview_stream`, which prints every micro-batch.
    """
    head = read_readings(spark, tables_dir).limit(n)
    head.show(n, truncate=False)
    return head


def preview_stream(df: DataFrame, n: int = 20, trigger: dict | None = None):
    """Start a console sink printing the first ``n`` rows of each micro-batch."""
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", "false")
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


# ---------------------------------------------------------------- oracle SQL
_SESSIONS = """
WITH r AS (SELECT device_id, CAST(round("timestamp" * 1000000) AS BIGINT) AS us, pressure AS v FROM readings
           WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY device_id ORDER BY us) < 600000000
                     THEN 0 ELSE 1 END AS nf FROM r),
s AS (SELECT *, sum(nf) OVER (PARTITION BY device_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f),
g AS (SELECT device_id, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 600000000) AS window_end,
             count(v) AS n, coalesce(avg(v), 'NaN'::DOUBLE) AS mean FROM s GROUP BY device_id, sid)"""

WRITE_REPORT_TEXT_SQL = _SESSIONS + f"""
SELECT 'El nodo ' || device_id || ' ha enviado una presion media de: ' || CAST(mean AS VARCHAR) || ' pascales'
       AS value FROM g WHERE n > 0"""

NODE_REPORT_SQL = _SESSIONS + """,
t AS (SELECT device_id, CAST(round("timestamp" * 1000000) AS BIGINT) AS us, temperature FROM readings
      WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''),
w AS (SELECT device_id, (us // 5000000 - i) * 5000000 AS ws, temperature FROM t CROSS JOIN range(4) AS x(i)),
tw AS (SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
              count(temperature) AS n, coalesce(avg(temperature), 'NaN'::DOUBLE) AS mean
       FROM w GROUP BY device_id, ws),
u AS (SELECT 'temperature' AS metric, * FROM tw UNION ALL SELECT 'pressure', * FROM g)
SELECT metric, device_id, window_start, window_end, n, mean,
       CASE WHEN metric = 'temperature'
            THEN 'El nodo ' || device_id || ' ha enviado una temperatura media de: '
                 || CASE WHEN isnan(mean) THEN 'NaN' ELSE CAST(mean AS VARCHAR) END || ' grados'
            ELSE 'El nodo ' || device_id || ' ha enviado una presion media de: '
                 || CASE WHEN isnan(mean) THEN 'NaN' ELSE CAST(mean AS VARCHAR) END || ' pascales' END
       AS sentence
FROM u"""
