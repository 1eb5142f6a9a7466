"""Row-level operators that compose with ``df.transform``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import event_time


def key_value(df: DataFrame, key, value, seconds: str = "timestamp") -> DataFrame:
    """Reduce rows to ``key``, ``value`` and ``event_time``; the key may be any column or literal."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return df.select(key.alias("key"), value.alias("value"), event_time(seconds).alias("event_time"))


def drop_blank(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is neither null nor the empty string; keys of spaces stay."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != F.lit("")))


def sql_filter(spark: SparkSession, df: DataFrame, statement: str, name: str = "rows") -> DataFrame:
    """Run a Spark SQL ``statement`` over ``df``, referenced in it as ``{name}``."""
    return spark.sql(statement, **{name: df})


def rewindow(df: DataFrame, keys: list[str], time_col: str, size_s: float, aggs) -> DataFrame:
    """Drop any earlier windowing and group again into fixed windows of ``time_col``."""
    w = F.window(time_col, f"{int(size_s * 1_000_000)} microseconds").alias("_w")
    out = df.groupBy(*keys, w).agg(*aggs)
    rest = [c for c in out.columns if c not in keys and c != "_w"]
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *rest)
