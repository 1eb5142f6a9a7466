"""Aggregate expressions with the project's null and NaN rules.

Null measurements are skipped, never counted as zero.  The mean of nothing
is NaN (not null), and caps are applied once, to the final value: capping
partial sums would be wrong when values are negative.  All of these are
declarative aggregates, so Spark computes them partially before the
shuffle and merges (sum, count) buffers after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAN = float("nan")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_or_nan(value) -> Column:
    """Mean of the non-null values, NaN when there are none."""
    return F.coalesce(F.avg(_col(value)), F.lit(NAN))


def ratio_or_nan(total, count) -> Column:
    """``total / count`` from merged partials, NaN when ``count`` is 0."""
    return F.when(_col(count) > 0, _col(total) / _col(count)).otherwise(F.lit(NAN))


def saturated_sum(value, cap: float = 70.0) -> Column:
    """Sum of the non-null values, at most ``cap``, 0 when there are none; no lower bound."""
    return F.least(F.coalesce(F.sum(_col(value)), F.lit(0.0)), F.lit(float(cap)))


def bounded_mean(value, bound: float = 500.0) -> Column:
    """The lesser of the mean and ``bound``; NaN when there are no values."""
    m = F.avg(_col(value))
    return F.when(m.isNull(), F.lit(NAN)).when(F.isnan(m), m).otherwise(F.least(m, F.lit(float(bound))))


def cap_mean(mean, bound: float = 500.0) -> Column:
    """Apply the bound to an already merged mean, passing NaN through."""
    mean = _col(mean)
    return F.when(F.isnan(mean), mean).otherwise(F.least(mean, F.lit(float(bound))))


def mean_per_key(df: DataFrame, keys: list[str], value: str, out: str = "mean") -> DataFrame:
    """One row per key: ``n`` non-null values and their mean (NaN when none)."""
    return df.groupBy(*keys).agg(F.count(value).alias("n"), mean_or_nan(value).alias(out))
