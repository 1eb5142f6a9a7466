"""The typed-row experiment: give raw recipe lines their declared type, then filter with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.functions.parsing import strict_double, strict_long
from sensorflow.operators.rows import sql_filter
from sensorflow.sources.tables import read_table


def conform(df: DataFrame) -> DataFrame:
    """Recipe lines with quantity as bigint and unit_cost as double; unreadable text becomes null.

    Names are kept exactly as stored; no row is dropped.
    """
    return df.select("line_id", "recipe", "fruit", strict_long("quantity").alias("quantity"),
                     strict_double("unit_cost").alias("unit_cost"))


def conform_recipe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "recipe_lines"))


# The experiment's SQL: all columns of the typed rows whose quantity exceeds one.
QUANTITY_FILTER_STATEMENT = "SELECT * FROM {recipes} WHERE quantity > 1"


def recipe_quantity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = conform_recipe_lines(spark, tables_dir)
    return sql_filter(spark, typed, QUANTITY_FILTER_STATEMENT, "recipes")


# ---------------------------------------------------------------- oracle SQL
CONFORM_RECIPE_LINES_SQL = r"""
SELECT line_id, recipe, fruit,
       CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(quantity, ' ') AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 OR trim(unit_cost, ' ') IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
            THEN TRY_CAST(trim(unit_cost, ' ') AS DOUBLE) END AS unit_cost
FROM recipe_lines"""

RECIPE_QUANTITY_FILTER_SQL = f"SELECT * FROM ({CONFORM_RECIPE_LINES_SQL}) WHERE quantity > 1"
