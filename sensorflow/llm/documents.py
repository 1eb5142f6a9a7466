"""The ``documents`` table and small helpers that several operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.sources.tables import table_path

#: White space that separates words and pads lines: space, tab, \n, \v, \f, \r.
#: ``bytes.split()`` and ``bytes.strip()`` use the same six characters.
BLANKS = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the columns that the files hold."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not a text, and works for null ids and texts."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column, text_col: str = "text") -> DataFrame:
    """``docs`` with another text, its length kept up to date where ``n_chars`` is a column."""
    out = docs.withColumn(text_col, text)
    return out.withColumn("n_chars", F.char_length(text_col).cast("long")) if "n_chars" in docs.columns else out
