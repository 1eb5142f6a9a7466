"""Per-key buffers of a stream, kept as tables next to its checkpoint.

What a micro-batch adds or changes is written under its batch id, so a stop
loses nothing and a batch that runs again counts once.  A key's values are
never held by one task while the stream runs, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.time import MICROS, micros
from sensorflow.operators.ordered import running_position
from sensorflow.streaming.sinks import read_log, run_update_log

#: Orders of arrival that share a block of a bag.
BLOCK = 1 << 20


def _schema(key: T.StructField, index: str, value: T.StructField, *offsets: str) -> T.StructType:
    item = T.StructType([*(T.StructField(o, T.LongType()) for o in offsets), T.StructField("value", value.dataType)])
    return T.StructType([key, T.StructField(index, T.LongType()), T.StructField("items", T.ArrayType(item))])


def keep_bags(rows: DataFrame, key: str, value: str, log: str, checkpoint: str, ttl_s: float | None = None) -> DataFrame:
    """Adds a stream's values to one bag per key; returns ``key, values, n`` with values in ``seq`` order.

    ``rows`` has ``seq`` and ``received_at``.  Each micro-batch adds blocks of
    values and reads none back.  With ``ttl_s``, values that arrived longer than
    that before the newest one are no longer in a bag.
    """
    item = F.struct("seq", micros("received_at").alias("arrived"), F.col(value).alias("value"))
    run_update_log(rows, log, checkpoint, of_batch=lambda batch, _: batch.groupBy(
        key, F.floor(F.col("seq") / F.lit(BLOCK)).alias("block")).agg(F.collect_list(item).alias("items")))
    blocks = read_log(rows.sparkSession, log, _schema(rows.schema[key], "block", rows.schema[value], "seq", "arrived"))
    if ttl_s is not None:
        newest = blocks.agg(F.max(F.array_max(F.transform("items", lambda i: i["arrived"])))).first()[0]
        live = lambda i: i["arrived"] >= F.lit(newest) - F.lit(int(ttl_s * MICROS))
        blocks = blocks.withColumn("items", F.filter("items", live)).where(F.size("items") > 0)
    bags = blocks.groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("items"))).alias("items"))
    return bags.select(key, F.transform("items", lambda i: i["value"]).alias("values"), F.size("items").cast("long").alias("n"))


def flush_chunks(rows: DataFrame, key: str, value: str, size: int, log: str, checkpoint: str) -> DataFrame:
    """Emits each key's values in chunks of exactly ``size``: ``key, chunk_index, values``.

    ``rows`` has ``seq``, and later micro-batches hold later ones.  What a
    micro-batch leaves over, and the index of the next chunk, is the key's state
    until it is emitted.
    """
    schema = _schema(rows.schema[key], "chunk_index", rows.schema[value], "seq")

    def flush(batch: DataFrame, batch_id: int) -> DataFrame:
        before = read_log(batch.sparkSession, log, schema).where((F.col("batch_id") == batch_id - 1) & (F.size("items") < size))
        held = before.select(key, F.explode("items").alias("item")).select(key, "item.*")
        placed = running_position(held.unionByName(batch.select(key, "seq", F.col(value).alias("value"))), [key], "seq", "place")
        chunks = placed.groupBy(key, F.floor((F.col("place") - 1) / F.lit(size)).alias("step")).agg(
            F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("items"))
        # Every key keeps one row with less than a chunk, an empty one if nothing is left over.
        last = placed.groupBy(key).agg(F.max("place").alias("_n")).where(F.col("_n") % size == 0)
        rest = last.select(key, F.floor(F.col("_n") / F.lit(size)).alias("step"), F.array().cast(schema["items"].dataType).alias("items"))
        idle = before.where(F.size("items") == 0).select(key, F.lit(0).cast("long").alias("step"), "items")
        now = chunks.unionByName(rest).unionByName(idle.join(placed.select(key).distinct(), key, "left_anti"))
        first = before.select(key, F.col("chunk_index").alias("_first"))
        return now.join(first, key, "left").select(key, (F.coalesce("_first", F.lit(0)) + F.col("step")).cast("long").alias("chunk_index"), "items")

    run_update_log(rows, log, checkpoint, of_batch=flush)
    emitted = read_log(rows.sparkSession, log, schema).where(F.size("items") == size)
    return emitted.select(key, "chunk_index", F.transform("items", lambda i: i["value"]).alias("values"))
