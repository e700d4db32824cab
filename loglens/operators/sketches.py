"""Mergeable distinct-IP sketches (HyperLogLog, 2^18 registers).

Spark's ``hll_sketch_agg`` builds a sketch per group with a partial
aggregate in every task and a final merge after the shuffle; sketches are
binary values that can be stored and merged later with ``hll_union_agg``.
With 2^18 registers the standard error is about 1.04 / 512 = 0.2%.
IPs are compared as exact strings; no address parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.scan import before_range, in_ranges, running_sum
from loglens.sources.store import checkpointed

LG_K = 18
_DAY_MS = 86_400_000
_DATES = (-719_162, 2_932_896)


def ip_sketches(records: DataFrame, by: str | list[str] = "batch_id", ip: str = "ip") -> DataFrame:
    """One sketch (and its estimate) per group of records with a non-NULL ip."""
    keys = [by] if isinstance(by, str) else list(by)
    sk = records.filter(F.col(ip).isNotNull()).groupBy(*keys).agg(
        F.hll_sketch_agg(ip, LG_K).alias("sketch"),
        F.count(F.lit(1)).alias("rows"),
    )
    return sk.withColumn("approx_ips", F.hll_sketch_estimate("sketch"))


def approx_distinct_ips(sketches: DataFrame) -> DataFrame:
    """One row: the estimate of all sketches merged (0 when there are none)."""
    merged = sketches.agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("approx_ips"))


def running_distinct_ips(sketches: DataFrame, order: str = "batch_id", partitions: int | None = None) -> DataFrame:
    """Estimate after merging each sketch with all earlier ones, per ``order``.

    Two-level scan: the sketches of each order range are merged into one row,
    those are merged into prefixes, and each prefix is the first row of its
    range's window. Only estimates leave the window.
    """
    ranges = in_ranges(sketches.select(order, "sketch"), [order], partitions)
    merged = checkpointed(ranges.groupBy("_part").agg(F.hll_union_agg("sketch").alias("sketch")))
    prefix = merged.select("_part", F.hll_union_agg("sketch").over(before_range()).alias("sketch"), F.row_number().over(Window.orderBy("_part")).alias("_n"))
    first = prefix.filter("_n > 1").select(F.lit(None).cast(ranges.schema[order].dataType).alias(order), "sketch", "_part")
    up_to = Window.partitionBy("_part").orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(up_to)).cast("long").alias("approx_ips")
    return ranges.unionByName(first).select(order, estimate).filter(F.col(order).isNotNull())


def exact_running_distinct_ips(records: DataFrame, order: str = "batch_id", ip: str = "ip") -> DataFrame:
    """Exact new and cumulative distinct IPs per ``order`` value.

    Each IP is counted once, in the first batch it appears in (one shuffle
    on ip, combined map-side); the per-batch counts are then summed with a
    distributed running sum.
    """
    with_ip = records.filter(F.col(ip).isNotNull())
    first_seen = with_ip.groupBy(ip).agg(F.min(order).alias(order))
    new = first_seen.groupBy(order).agg(F.count(F.lit(1)).alias("new_ips"))
    batches = with_ip.select(order).distinct()
    per_batch = batches.join(new, order, "left").select(
        order, F.coalesce(F.col("new_ips"), F.lit(0)).cast("long").alias("new_ips"))
    return running_sum(per_batch, [order], "new_ips", "distinct_ips")


def utc_day(ts_ms: str = "timestamp"):
    """UTC calendar date of an epoch-millisecond column, independent of session zone; NULL outside the years 1 to 9999."""
    day = F.floor(F.col(ts_ms) / F.lit(_DAY_MS))
    return F.date_from_unix_date(F.when(day.between(*_DATES), day).cast("int"))


def daily_ip_sketches(records: DataFrame) -> DataFrame:
    """One sketch per UTC day of event time, with rows and estimate."""
    return ip_sketches(records.withColumn("day", utc_day()), by="day")


def merge_estimate(*sketch_frames: DataFrame) -> DataFrame:
    """One row: estimate of the union of several sketch frames."""
    allsk = sketch_frames[0].select("sketch")
    for other in sketch_frames[1:]:
        allsk = allsk.unionByName(other.select("sketch"))
    return approx_distinct_ips(allsk)
