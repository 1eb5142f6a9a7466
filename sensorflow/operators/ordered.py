"""Running (prefix) computations in arrival order, split so no key lands on one task.

"The k-th reading of a device", "the latest event time seen so far" and
"the greatest event time before this row" are prefix scans over a key's
rows in ``seq`` order.  A plain ``Window.partitionBy(key).orderBy(seq)``
would buffer all rows of a key in one task, which a hot device (a third of
all rows) cannot afford.  The scan is therefore blocked by order value:

1. each row gets a block ``floor(seq / block_size)``;
2. per (key, block) a small summary (row count, max) is aggregated;
3. a window over the summaries -- a few rows per key -- gives each block
   the total of all earlier blocks;
4. the summaries are joined back and a window over (key, block) finishes the scan.

A window partition then holds at most one block of one key.  Rows with
equal ``seq`` are equal and always fall in the same block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.sessions import null_safe_join

# Order values per block: big enough that the block summaries stay small,
# small enough that one block of one key fits a task comfortably.
DEFAULT_BLOCK = 1 << 20


def _block(order_col: str, block_size: int):
    return F.floor(F.col(order_col) / F.lit(block_size))


def running_position(df: DataFrame, keys: list[str], order_col: str, out: str = "position",
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """1-based position of each row among its key's rows in ``order_col`` order."""
    rows = df.withColumn("_blk", _block(order_col, block_size))
    counts = rows.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    joined = null_safe_join(rows, offsets, list(keys) + ["_blk"])
    local = F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col))
    return joined.withColumn(out, (local + F.col("_off")).cast("bigint")).drop("_blk", "_off")


def running_max(df: DataFrame, keys: list[str], order_col: str, value_col: str, out: str,
                inclusive: bool = True, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Greatest ``value_col`` among the key's rows with order at or below (or strictly below) this row's.

    Nulls are ignored; the result is null when there is nothing to take.
    """
    rows = df.withColumn("_blk", _block(order_col, block_size))
    maxes = rows.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxes.select(*keys, "_blk", F.max("_bmax").over(before).alias("_carry"))
    joined = null_safe_join(rows, carry, list(keys) + ["_blk"])
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, "_blk").orderBy(order_col)
               .rangeBetween(Window.unboundedPreceding, frame_end))
    local = F.max(value_col).over(local_w)
    return joined.withColumn(out, F.greatest(local, F.col("_carry"))).drop("_blk", "_carry")


def running_count_and_sum(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                          count_out: str, sum_out: str, position: str = "position",
                          block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per row: its 1-based ``position``, and the count and sum of non-null ``value_col``
    over the key's rows at or before it (ties on ``order_col`` taken one by one)."""
    rows = df.withColumn("_blk", _block(order_col, block_size))
    summary = rows.groupBy(*keys, "_blk").agg(
        F.count(F.lit(1)).alias("_c"), F.count(value_col).alias("_n"), F.sum(value_col).alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys, "_blk",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_os"))
    joined = null_safe_join(rows, offsets, list(keys) + ["_blk"])
    local = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (joined
            .withColumn(position, (F.row_number().over(local) + F.col("_oc")).cast("bigint"))
            .withColumn(count_out, (F.count(value_col).over(upto) + F.col("_on")).cast("bigint"))
            .withColumn(sum_out, F.coalesce(F.sum(value_col).over(upto), F.lit(0.0)) + F.col("_os"))
            .drop("_blk", "_oc", "_on", "_os"))
