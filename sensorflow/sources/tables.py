"""Batch and streaming readers with declared schemas.

A table lives at ``{tables_dir}/{name}.parquet`` (a file or a folder of
parquet files).  Column pruning and filter pushdown reach the parquet scan
because every job selects only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one table as a stream.

    New files that land in the folder become new micro-batches; with
    ``max_files_per_trigger`` an existing backlog is replayed in file order.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
