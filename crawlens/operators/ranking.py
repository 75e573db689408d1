"""Positions within a group over a whole table, without one task per group.

A ``row_number`` window partitioned by crawl sorts a whole crawl in one task.  That is
fine under a small ``position <= k`` filter, which Spark plans as a partial top-k per
task before the shuffle, but a full ranking of a large crawl needs another way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlens.session import checkpointed

# monotonically_increasing_id puts the task index in the upper 31 bits and the row's
# index within the task in the lower 33.
_TASK_SHIFT = 33
_ROW_MASK = (1 << _TASK_SHIFT) - 1


def positions_within(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name`` = 1, 2, ... within each ``group`` value in ``order``.

    A range-partitioned sort on (group, order) spreads a large group over many tasks.
    Each row keeps its index within its task; a table with one row per (task, group)
    block (at most tasks + groups rows, so it is broadcast) gives each block the number
    of rows of its group in earlier tasks.  The sorted rows are checkpointed first, so
    both reads see the same numbering."""
    cols = df.columns
    numbered = checkpointed(df.orderBy(F.col(group), *order).withColumn("_row", F.monotonically_increasing_id()))
    task = F.shiftright("_row", _TASK_SHIFT)
    local = F.col("_row").bitwiseAND(F.lit(_ROW_MASK))
    blocks = numbered.groupBy(task.alias("_task"), F.col(group)).agg(
        F.min(local).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = F.sum("_n").over(Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_offset", F.coalesce(earlier, F.lit(0))).drop("_n")
    joined = numbered.withColumn("_task", task).join(F.broadcast(blocks), ["_task", group])
    position = F.col("_offset") + local - F.col("_first") + F.lit(1)
    return joined.select(*cols, position.cast("int").alias(name))
