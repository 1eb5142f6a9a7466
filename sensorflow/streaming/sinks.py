"""Checkpointed sinks and how to read their results back.

* :func:`run_append` -- file sink in append mode: exactly once through the
  sink's own commit log; optionally partitioned.
* :func:`run_update_log` -- for update-mode results: each micro-batch is
  written to a folder of its own, and :func:`read_log` takes the last attempt at
  each, so a batch that runs again after a stop counts once;
  :func:`latest_per_key` gives the last result per key.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """State on local disk with changelog checkpoints; required for state processors."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def await_query(query, timeout_s: float | None = None):
    """Wait for an ``availableNow`` query to finish; stop it and raise if it outlives ``timeout_s``."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} s")
    if query.exception():
        raise query.exception()
    return query


def run_append(df: DataFrame, sink_path: str, checkpoint: str, partition_by: list[str] | None = None,
               trigger: dict | None = None, query_name: str | None = None, wait: bool = True):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    q = _start(writer, trigger)
    return await_query(q) if wait else q


def run_update_log(df: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                   output_mode: str = "update", wait: bool = True,
                   of_batch: Callable[[DataFrame, int], DataFrame] | None = None):
    """Write every micro-batch's rows, or what ``of_batch(rows, batch_id)`` makes of them, under its batch id."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = of_batch(batch, batch_id) if of_batch else batch
        rows.write.parquet(f"{log_path}/batch_id={batch_id}/attempt={time.time_ns()}")

    writer = (df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    q = _start(writer, trigger)
    return await_query(q) if wait else q


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a parquet folder, none when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """All rows of an update log with their ``batch_id`` (empty when nothing was written)."""
    batch = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())]
    log = read_if_written(spark, log_path, T.StructType([*schema.fields, *batch]))
    # One row per micro-batch, from the folder names.
    last = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return log.join(F.broadcast(last), ["batch_id", "attempt"]).select(*schema.fieldNames(), "batch_id")


def await_backlog(query, rows: int, poll_s: float, most_s: float | None, idle: bool = False) -> None:
    """Wait until a running query has taken in ``rows`` rows (and, with ``idle``, ended its batch).

    With ``most_s``, raises if that takes longer, so no partial result is taken for a whole one.
    """
    deadline = None if most_s is None else time.monotonic() + most_s
    while query.exception() is None:
        if sum(p["numInputRows"] for p in query.recentProgress) >= rows and not (idle and query.status["isTriggerActive"]):
            return
        if deadline is not None and time.monotonic() > deadline:
            raise TimeoutError(f"the stream did not take in {rows} rows within {most_s} s")
        time.sleep(poll_s)
    raise query.exception()


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the greatest batch id per key: the last result emitted."""
    last = F.max("batch_id").over(Window.partitionBy(*keys))
    return log.withColumn("_last", last).where(F.col("batch_id") == F.col("_last")).drop(
        "_last", "batch_id")
