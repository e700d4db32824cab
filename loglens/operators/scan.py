"""Distributed ordered scans: row numbers, running sums and running maxima.

Rows are range-partitioned on the whole order, so even one busy timestamp is
split, and stored once together with their partition number. Each partition
is then scanned by a window of its own, and the totals of the partitions
before it, one row each, are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.store import checkpointed


def in_ranges(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` stored in order ranges; ``_part`` numbers them, all of one range before the next."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return checkpointed(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))


def before_range() -> Window:
    """Over one row per range: the ranges before this one."""
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def with_previous(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` in order ranges with ``_previous``: the ``order`` columns of the row before, NULL for the very first."""
    ranges, row = in_ranges(df, order), F.struct(*order)
    lasts = ranges.groupBy("_part").agg(F.max(row).alias("_last"))
    borders = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_border"))
    here = F.lag(row).over(Window.partitionBy("_part").orderBy(*order))
    found = ranges.withColumn("_previous", here).join(F.broadcast(borders), "_part")
    return found.withColumn("_previous", F.coalesce("_previous", "_border")).drop("_border")


def _running(df: DataFrame, order: list[str | Column], value: str | Column, out: str, total, partitions: int | None) -> DataFrame:
    ranges = in_ranges(df, order, partitions)
    up_to = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = ranges.groupBy("_part").agg(total(value).alias("_total")).select(
        "_part", total("_total").over(before_range()).alias("_before"))
    # One row for each shuffle partition is small enough to broadcast.
    return ranges.withColumn(out, total(value).over(up_to)).join(F.broadcast(earlier), "_part")


def running_sum(df: DataFrame, order: list[str | Column], value: str | Column, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: sum of integral ``value`` over all rows up to this one."""
    found = _running(df, order, value, out, F.sum, partitions)
    return found.withColumn(
        out, F.coalesce("_before", F.lit(0)) + F.coalesce(out, F.lit(0))).drop("_part", "_before")


def running_max(df: DataFrame, order: list[str | Column], value: str | Column, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: largest non-NULL ``value`` up to this row (NULL before any)."""
    found = _running(df, order, value, out, F.max, partitions)
    return found.withColumn(out, F.array_max(F.array("_before", out))).drop("_part", "_before")


def number_rows(df: DataFrame, order: list[str | Column], pos: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Add ``pos``: 1-based position of each row in ``order``, of any types.

    Ties are numbered in an unspecified order, so callers pass a unique one.
    """
    return running_sum(df, order, F.lit(1), pos, partitions).withColumn(pos, F.col(pos).cast("int"))
