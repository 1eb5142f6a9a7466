"""Preparation of text corpora for language-model training.

Each module holds one operator as functions over DataFrames, and a job of
``(spark, tables_dir)`` that applies it to the whole ``documents`` table.
Nothing else in the package imports this one.
"""
