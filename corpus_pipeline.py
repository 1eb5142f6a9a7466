"""Cleans the ``documents`` table and packs it into training sequences.

Each stage takes what the one before it kept.  :func:`run` writes every
stage's result to the shared folder named by ``spark.checkpoint.dir`` and reads
it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm.documents import read_documents
from sensorflow.llm.line_dedup import drop_repeated_lines
from sensorflow.llm.packing import pack_documents
from sensorflow.llm.quality_rules import keep_good
from sensorflow.llm.simhash import drop_near_duplicates
from sensorflow.llm.surrogates import replace_entities
from sensorflow.session import work_path

#: Decides the surrogates; set another one to make them unlinkable to earlier runs.
SURROGATE_KEY = "corpus"


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return keep_good(docs)


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that at least three documents share, except from one of them."""
    return drop_repeated_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data with surrogates."""
    return replace_entities(docs, SURROGATE_KEY)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokenized documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed pieces."""
    docs = read_documents(spark, tables_dir)
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
