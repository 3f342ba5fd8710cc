"""As-of lookups within a key: the nearest earlier (or later) non-NULL value of a column.

A plain window partitioned by the key would send all rows of a hot key to one
task. Here the rows of busy keys are also cut into blocks of the ordering column
(fixed-width ranges), and the lookup is a two-level prefix scan; every other key
is one block and needs only the first step:

1. within each (key, block), a running window finds the nearest value among
   earlier rows of the block;
2. a per-(key, block) summary holds the block's last value (a partial
   aggregation), and a window over the summaries, one row per block, carries
   the nearest value from earlier blocks;
3. each row takes its in-block value, else the carried one (an N:1 join on
   (key, block)).

The biggest window partition is one block of one key, and the carry window has
one row per non-empty block, so a key holding a third of all rows is spread over
as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def block_width(df: DataFrame, order_col: str, blocks: int = 4096) -> int:
    """A block width that cuts the ordering column's range into about ``blocks`` ranges."""
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return 1
    return max(1, (int(high) - int(low)) // blocks + 1)


#: A key with more rows than this is cut into blocks.
BUSY_ROWS = 10_000


def busy_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with so many rows that ``last_before`` should cut them into blocks."""
    return df.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > BUSY_ROWS).select(*keys, F.lit(True).alias("_busy"))


def last_before(
    df: DataFrame, keys: list[str], order_col: str, value: Column, out_col: str, width: int, busy: DataFrame | None = None
) -> DataFrame:
    """Add ``out_col``: the ``value`` of the nearest earlier row of the same key that has one.

    Rows compare by ``order_col`` (distinct within a key). ``value`` is NULL
    on rows that carry nothing. ``busy`` are the ``busy_keys`` of these rows, or of
    more rows with the same keys; without it they are counted here.
    """
    busy = busy_keys(df, keys) if busy is None else busy
    blk = F.when(F.col("_busy"), F.floor(F.col(order_col) / F.lit(width)).cast("long")).otherwise(F.lit(0).cast("long"))
    rows = df.withColumn("_val", value).join(F.broadcast(busy), keys, "left").withColumn("_blk", blk)
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.last("_val", ignorenulls=True).over(in_block))
    summary = rows.where("_busy").groupBy(*keys, "_blk").agg(
        F.max_by("_val", F.when(F.col("_val").isNotNull(), F.col(order_col))).alias("_block_last")
    )
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_blk", F.last("_block_last", ignorenulls=True).over(across).alias("_carry")
    )
    return (
        rows.join(carry, [*keys, "_blk"], "left")
        .withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_val", "_busy", "_blk", "_local", "_carry")
    )


def first_after(
    df: DataFrame, keys: list[str], order_col: str, value: Column, out_col: str, width: int, busy: DataFrame | None = None
) -> DataFrame:
    """Add ``out_col``: the ``value`` of the nearest later row of the same key that has one."""
    flipped = df.withColumn("_neg_order", -F.col(order_col))
    return last_before(flipped, keys, "_neg_order", value, out_col, width, busy).drop("_neg_order")
