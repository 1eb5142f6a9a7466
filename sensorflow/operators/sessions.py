"""Gap-based sessions, computed without sending a key's rows to one task.

Rows of one key that are less than ``gap`` apart in event time share a
session; rows exactly ``gap`` apart do not.  A session runs from its first
event time to its last plus ``gap``.

Spark's ``session_window`` sorts every row of a key inside one task, which
stalls on a hot device (one key may hold a third of all rows).  Instead:

1. **Buckets.**  Rows are pre-aggregated per (key, gap-wide time bucket):
   first and last time plus the mergeable partials the caller asks for.
   Two rows in one bucket are less than ``gap`` apart, so a bucket never
   straddles two sessions.  This is an ordinary partial/final hash
   aggregate, and it is the only step whose input grows with the rows.
2. **Chain.**  Consecutive non-empty buckets of a key belong to one session
   when the next bucket's first time is less than ``gap`` after the previous
   bucket's last time.  A key has at most span / gap buckets however many
   rows it sends, and the ordered scan over them is itself split into
   blocks of buckets: each block scans locally, and a scan over the (few)
   block summaries carries the open session across block borders.
3. **Merge.**  Buckets are grouped by (key, session) and their partials merged.

Every step is a built-in aggregate or window function, so it runs in whole-stage
generated code, and the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
# Buckets per block in the ordered scan (step 2).
BUCKETS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Partial:
    """A mergeable aggregate: ``kind`` is one of count, sum, min, max."""

    name: str
    kind: str
    expr: Column

    def row_agg(self) -> Column:
        if self.kind == "count":
            return F.count(self.expr).alias(self.name)
        if self.kind == "sum":
            return F.sum(self.expr).alias(self.name)
        if self.kind == "min":
            return F.min(self.expr).alias(self.name)
        if self.kind == "max":
            return F.max(self.expr).alias(self.name)
        raise ValueError(self.kind)

    def merge_agg(self) -> Column:
        c = F.col(self.name)
        merged = {"count": F.sum(c), "sum": F.sum(c), "min": F.min(c), "max": F.max(c)}[self.kind]
        if self.kind == "count":
            merged = F.coalesce(merged, F.lit(0)).cast("bigint")
        return merged.alias(self.name)


def count_rows(name: str = "n_rows") -> Partial:
    return Partial(name, "count", F.lit(1))


def count_of(col: str, name: str | None = None) -> Partial:
    return Partial(name or f"n_{col}", "count", F.col(col))


def sum_of(col: str, name: str | None = None) -> Partial:
    return Partial(name or f"sum_{col}", "sum", F.col(col))


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; keeps the left copies of ``cols``."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in cols])


def _window(keys: list[str], *extra: str) -> Window:
    parts = list(keys) + list(extra)
    return Window.partitionBy(*parts) if parts else Window.partitionBy(F.lit(0))


def _bucket_sessions(buckets: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Add ``_sid`` (first bucket of the session) to per-bucket rows ``keys, _b, _lo, _hi``.

    The bucket table feeds both the block summaries and the per-bucket scan,
    so it is checkpointed first (to ``spark.checkpoint.dir``): whatever
    produced it -- a scan, or parsing of raw notifications -- runs once, and
    the lineage of the later steps starts from a small, reliable table.
    """
    buckets = buckets.checkpoint(eager=True)
    b = buckets.withColumn("_blk", F.floor(F.col("_b") / F.lit(BUCKETS_PER_BLOCK)))
    w_in = _window(keys, "_blk").orderBy("_b")
    b = b.withColumn("_prev_hi", F.lag("_hi").over(w_in))
    local_start = F.col("_prev_hi").isNotNull() & (F.col("_lo") - F.col("_prev_hi") >= F.lit(gap_us))

    blocks = b.groupBy(*keys, "_blk").agg(
        F.min("_b").alias("_first_b"), F.min("_lo").alias("_blo"), F.max("_hi").alias("_bhi"),
        F.max(F.when(local_start, F.col("_b"))).alias("_local_last_start"))
    w_blk = _window(keys).orderBy("_blk")
    prev_bhi = F.lag("_bhi").over(w_blk)
    blocks = blocks.withColumn(
        "_first_start", prev_bhi.isNull() | (F.col("_blo") - prev_bhi >= F.lit(gap_us)))
    blocks = blocks.withColumn(
        "_block_last_start",
        F.coalesce(F.col("_local_last_start"), F.when(F.col("_first_start"), F.col("_first_b"))))
    blocks = blocks.withColumn(
        "_carry", F.max("_block_last_start").over(w_blk.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = blocks.select(*keys, "_blk", "_first_start", "_carry")

    b = null_safe_join(b, blocks, list(keys) + ["_blk"])
    starts = F.when(F.col("_prev_hi").isNull(), F.col("_first_start")).otherwise(local_start)
    run = F.max(F.when(starts, F.col("_b"))).over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    return b.withColumn("_sid", F.coalesce(run, F.col("_carry"))).drop(
        "_blk", "_prev_hi", "_first_start", "_carry")


def _time_us(time_col: str) -> Column:
    return F.unix_micros(F.col(time_col))


def time_buckets(df: DataFrame, keys: list[str], time_col: str, gap_s: float,
                 partials: list[Partial]) -> DataFrame:
    """Step 1: per (keys, gap-wide bucket) the first and last time and the row partials."""
    gap_us = int(round(gap_s * MICROS))
    t = _time_us(time_col)
    rows = df.where(F.col(time_col).isNotNull())
    return rows.groupBy(*keys, F.floor(t / F.lit(gap_us)).alias("_b")).agg(
        F.min(t).alias("_lo"), F.max(t).alias("_hi"), *[p.row_agg() for p in partials])


def rekey_buckets(buckets: DataFrame, keys: list[str], partials: list[Partial]) -> DataFrame:
    """Merge buckets that share new ``keys`` (e.g. devices of one owner) and bucket."""
    return buckets.groupBy(*keys, "_b").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), *[p.merge_agg() for p in partials])


def sessions_from_buckets(buckets: DataFrame, keys: list[str], gap_s: float,
                          partials: list[Partial]) -> DataFrame:
    """Steps 2 and 3 on per-bucket rows from :func:`time_buckets`."""
    gap_us = int(round(gap_s * MICROS))
    chained = _bucket_sessions(buckets, keys, gap_us)
    sessions = chained.groupBy(*keys, "_sid").agg(
        F.min("_lo").alias("_start"), F.max("_hi").alias("_last"), *[p.merge_agg() for p in partials])
    return sessions.select(
        *keys,
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        *[p.name for p in partials])


def session_agg(df: DataFrame, keys: list[str], time_col: str, gap_s: float,
                partials: list[Partial]) -> DataFrame:
    """One row per (keys, session): ``session_start``, ``session_end`` and the merged partials.

    Rows with a null time are left out.  Null keys form a key of their own.
    """
    buckets = time_buckets(df, keys, time_col, gap_s, partials)
    return sessions_from_buckets(buckets, keys, gap_s, partials)


def assign_sessions(df: DataFrame, keys: list[str], time_col: str, gap_s: float) -> DataFrame:
    """Every row with a time, plus the ``session_start`` and ``session_end`` it falls in.

    The per-bucket session map is joined back on (keys, bucket), so the
    join spreads a hot key over its buckets rather than sending it to one task.
    """
    gap_us = int(round(gap_s * MICROS))
    t = _time_us(time_col)
    rows = df.where(F.col(time_col).isNotNull()).withColumn("_b", F.floor(t / F.lit(gap_us)))
    buckets = rows.groupBy(*keys, "_b").agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    chained = _bucket_sessions(buckets, keys, gap_us)
    bounds = chained.groupBy(*keys, "_sid").agg(
        F.min("_lo").alias("_start"), F.max("_hi").alias("_last"))
    bucket_map = null_safe_join(chained.select(*keys, "_b", "_sid"), bounds, list(keys) + ["_sid"])
    bucket_map = bucket_map.select(
        *keys, "_b",
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"))
    return null_safe_join(rows, bucket_map, list(keys) + ["_b"]).drop("_b")
