"""Land stored rows into a folder in arrival order, for a stream to replay.

A file stream source picks up files oldest first.  Rows are cut into
``chunks`` arrival ranges (boundaries from a distributed quantile sketch of
the arrival time), and each range is appended by its own write, as equally
many files.  A stream that takes that many files at a time replays one range
per micro-batch, in arrival order, and every range is written and read in
parallel.

A finite replay never lets the event-time watermark pass the last windows,
so an optional *end marker* -- one row far in the future under a key of its
own -- is landed last.  It only advances the watermark; jobs drop it from
their results.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import schemas
from sensorflow.functions.time import MICROS, micros, utc_day
from sensorflow.session import work_path
from sensorflow.streaming.sinks import read_if_written

# Key and time of the end-of-replay marker row.
END_MARKER_KEY = "\u0000end-of-replay"
END_MARKER_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


#: Rows in one landed file; a range with more rows becomes more files, which tasks write and read side by side.
ROWS_PER_FILE = 100_000
#: Rows that are worth a file of their own while some cores would have none.
ROWS_PER_CORE = 5_000
#: Error of the range boundaries, as a share of the rows.
BOUNDARY_ERROR = 0.001


class Landing(NamedTuple):
    """A landed folder and how many of its files make one arrival range."""
    path: str
    files: int


LANDED = T.StructType([T.StructField("path", T.StringType()), T.StructField("files", T.LongType())])


def arrival_days(df: DataFrame, arrival_col: str = "received_at") -> list[int]:
    """Where the UTC days with arrivals end, but for the last, in microseconds: cuts that give one range per day."""
    days = df.select(utc_day(arrival_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    ends = days.select((F.unix_date("_d").cast("bigint") + 1) * F.lit(86_400 * MICROS) - 1)
    return sorted(end for (end,) in ends.collect())[:-1]


def land_in_arrival_order(df: DataFrame, arrival_col: str, path: str, chunks: int = 4,
                          cuts: list[int] | None = None) -> Landing:
    """Append ``df`` to ``path`` by arrival range, earliest first: ``chunks`` like ranges, or those between ``cuts``.

    ``arrival_col`` is a time or an arrival offset.
    """
    timed = isinstance(df.schema[arrival_col].dataType, T.TimestampType)
    number, edge = (micros, F.timestamp_micros) if timed else (F.col, lambda offset: offset)
    if cuts is None:
        probs = [i / chunks for i in range(1, chunks)]
        cuts = df.select(number(arrival_col).alias("_a")).approxQuantile("_a", probs, BOUNDARY_ERROR) if probs else []
    edges = [None] + sorted(set(cuts)) + [None]
    rows, cores = df.count() / (len(edges) - 1), df.sparkSession.sparkContext.defaultParallelism
    files = max(1, round(rows / ROWS_PER_FILE), min(cores, int(rows / ROWS_PER_CORE)))
    for lo, hi in zip(edges[:-1], edges[1:]):
        # Compared with a constant, the arrival time is filtered by the scan.
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(arrival_col) > edge(F.lit(int(lo))))
        if hi is not None:
            cond = cond & (F.col(arrival_col) <= edge(F.lit(int(hi))))
        part = df.where(cond if lo is not None else (cond | F.col(arrival_col).isNull()))
        part.repartition(files).write.mode("append").parquet(path)
    return Landing(path, files)


def readings_end_marker(spark: SparkSession) -> DataFrame:
    ts = END_MARKER_TIME.timestamp()
    row = {"seq": None, "device_id": END_MARKER_KEY, "device_type": None, "co": None, "co2": None,
           "humidity": None, "pressure": None, "temperature": None, "wind_speed": None,
           "timestamp": float(ts), "received_at": END_MARKER_TIME}
    return spark.createDataFrame([row], schemas.READINGS)


def stage_table(spark: SparkSession, df: DataFrame, name: str, chunks: int = 3,
                end_marker: bool = False, run_dir: str | None = None, cuts: list[int] | None = None,
                order_col: str = "received_at", columns: list[str] | None = None) -> Landing:
    """Land a table (``readings`` or ``notifications``) for replay; only readings have an end marker.

    With ``columns``, the others are left out and read as null.  ``run_dir`` keeps a
    record of what has been landed to the end, and a later call for the same columns
    returns that, or else a landing of all columns.
    """
    landed_as = "-".join([name, *(columns or [])])
    record = work_path(spark, f"landing-record-{landed_as}", run_dir)
    for earlier in dict.fromkeys([record, work_path(spark, f"landing-record-{name}", run_dir)]) if run_dir else []:
        if done := read_if_written(spark, earlier, LANDED).take(1):
            return Landing(*done[0])
    if columns:
        df = df.select(*columns)
    path = work_path(spark, f"landing-{name}-{uuid.uuid4().hex[:12]}", run_dir)
    landing = land_in_arrival_order(df, order_col, path, chunks, cuts)
    if end_marker:
        readings_end_marker(spark).coalesce(1).write.mode("append").parquet(path)
    if run_dir:
        spark.createDataFrame([landing], LANDED).coalesce(1).write.mode("append").parquet(record)
    return landing


def replay_stream(spark: SparkSession, landing: Landing | str, name: str) -> DataFrame:
    """Stream a landed table one arrival range per micro-batch; a plain folder, one file per micro-batch."""
    path, files = landing if isinstance(landing, Landing) else (landing, 1)
    return (spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files)
            .parquet(path))
