"""Fixed-size event-time windows.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch.  A
sliding window is expanded by Spark into ``size / slide`` copies of each row
(an ``Expand`` node) before a partial aggregate, so the shuffle carries one
buffer per (key, window) and per input partition, not one row per copy.
Grouping keys include the window, so a device with many rows still spreads
over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _secs(s: float) -> str:
    return f"{int(round(s * 1_000_000))} microseconds"


def window_column(time_col: str, size_s: float, slide_s: float | None = None) -> Column:
    if slide_s is None or slide_s == size_s:
        return F.window(time_col, _secs(size_s))
    return F.window(time_col, _secs(size_s), _secs(slide_s))


def windowed_agg(df: DataFrame, keys: list[str], time_col: str, size_s: float,
                 aggs: list[Column], slide_s: float | None = None) -> DataFrame:
    """Aggregate per key and window; adds ``window_start`` and ``window_end``."""
    w = window_column(time_col, size_s, slide_s).alias("_w")
    out = df.where(F.col(time_col).isNotNull()).groupBy(*keys, w).agg(*aggs)
    rest = [c for c in out.columns if c != "_w" and c not in keys]
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *rest)


def tumbling_agg(df, keys, time_col, size_s, aggs):
    return windowed_agg(df, keys, time_col, size_s, aggs)


def sliding_agg(df, keys, time_col, size_s, slide_s, aggs):
    return windowed_agg(df, keys, time_col, size_s, aggs, slide_s)


def all_time_agg(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """One global window per key: a plain grouped aggregate."""
    return df.groupBy(*keys).agg(*aggs)


def result_time(window_end) -> Column:
    """The instant a window's result is stamped with: its end minus one microsecond."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    return F.timestamp_micros(F.unix_micros(end) - F.lit(1))
