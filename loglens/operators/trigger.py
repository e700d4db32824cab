"""The growth trigger: fire when a running count outgrows the last report.

In order, a step fires when ``count - baseline > threshold`` (strict); the
baseline starts at 0 and jumps to the count of each firing step. This is a
recurrence, so a window ``lag`` cannot express it. It is solved here without
gathering the series into one task:

* ``next(i)``, the first later step whose count exceeds ``count(i) +
  threshold``, is exactly the step that fires after a firing at ``i``.
  For a non-decreasing series (running distinct counts always are) it is
  one merge count: ``next(i) = 1 + #{j : count(j) <= count(i) + threshold}``,
  a distributed running sum over points and queries sorted together. Any
  other series uses binary lifting over range-maximum tables
  (``log2(n)`` equi-joins on the step position).
* The firing steps are the chain of ``next`` pointers from a virtual start
  step with count 0. Fired counts rise by more than ``threshold`` each
  time, so the chain has at most ``max(count) / threshold + 1`` nodes and
  pointer doubling marks it in ``2 * log2`` of that many equi-joins.

Every join is on a unique position, so there is no skew, and each level is
checkpointed so that lineage stays short. The result is exact for any
sequence of counts, including decreasing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.scan import number_rows, running_max, running_sum
from loglens.sources.store import checkpointed


def _levels(n: int) -> int:
    k = 0
    while (1 << k) <= n + 1:
        k += 1
    return k


def next_exceeding(points: DataFrame, queries: DataFrame, n: int) -> DataFrame:
    """For each query (q, after, v): the first position ``> after`` with ``c > v``.

    ``points`` holds (i, c) for positions 1..n. Returns (q, nxt), NULL when
    no such position exists.
    """
    levels = _levels(n)
    tables = [checkpointed(points.select("i", F.col("c").alias("m")))]
    for k in range(1, levels + 1):
        prev = tables[-1]
        shifted = prev.select((F.col("i") - (1 << (k - 1))).alias("i"), F.col("m").alias("m2"))
        cur = prev.join(shifted, "i", "left").select(
            "i", F.greatest(F.col("m"), F.coalesce(F.col("m2"), F.col("m"))).alias("m"))
        tables.append(checkpointed(cur))

    state = queries.select("q", (F.col("after") + 1).alias("pos"), "v")
    for k in range(levels, -1, -1):
        block = tables[k].withColumnRenamed("i", "pos")
        step = state.join(block, "pos", "left").select(
            "q", "v",
            F.when(F.col("m").isNotNull() & (F.col("m") <= F.col("v")), F.col("pos") + (1 << k))
            .otherwise(F.col("pos")).alias("pos"),
        )
        state = checkpointed(step)
    return state.select("q", F.when(F.col("pos") <= n, F.col("pos")).alias("nxt"))


def next_exceeding_sorted(points: DataFrame, queries: DataFrame, n: int) -> DataFrame:
    """As :func:`next_exceeding` for non-decreasing ``c``, by one merge count."""
    merged = points.select(F.col("c").alias("value"), F.lit(0).alias("kind"),
                           F.lit(None).cast("long").alias("q"), F.lit(1).cast("long").alias("pt"))
    merged = merged.unionByName(queries.select(
        F.col("v").alias("value"), F.lit(1).alias("kind"), "q", F.lit(0).cast("long").alias("pt")))
    counted = running_sum(merged, ["value", "kind", "q"], "pt", "below")
    at_query = counted.filter(F.col("kind") == 1)
    nxt = F.col("below") + 1
    return at_query.select("q", F.when(nxt <= n, nxt).alias("nxt"))


def is_non_decreasing(points: DataFrame) -> bool:
    """True when ``c`` never drops along ``i`` (one distributed scan)."""
    scanned = running_max(points, ["i"], "c", "_top")
    return scanned.filter(F.col("c") < F.col("_top")).limit(1).count() == 0


def chain_from(pointers: DataFrame, start: int, n: int) -> DataFrame:
    """Nodes reached from ``start`` by following ``pointers`` (node, nxt), start included.

    ``n`` bounds the number of nodes on the chain.
    """
    levels = _levels(n)
    jumps = [checkpointed(pointers.select("node", "nxt"))]
    for _ in range(1, levels + 1):
        prev = jumps[-1]
        hop = prev.select(F.col("node").alias("nxt"), F.col("nxt").alias("nxt2"))
        jumps.append(checkpointed(
            prev.join(hop, "nxt", "left").select("node", F.col("nxt2").alias("nxt"))))

    spark = pointers.sparkSession
    reached = spark.range(1).select(F.lit(start).cast("long").alias("node"))
    for k in range(levels, -1, -1):
        more = reached.join(jumps[k], "node").filter(F.col("nxt").isNotNull()).select(
            F.col("nxt").alias("node"))
        reached = checkpointed(reached.unionByName(more))
    return reached


def growth_trigger(
    series: DataFrame,
    order: str,
    count: str,
    threshold: int = 5000,
) -> DataFrame:
    """Add ``fired`` and ``baseline`` (value after the row) to a count series.

    ``series`` has one row per step with a unique ``order`` column; rows
    with a NULL count are not expected.
    """
    numbered = checkpointed(number_rows(series, [order], "_i"))
    n = numbered.count()
    if n == 0:
        return numbered.drop("_i").withColumn("fired", F.lit(False)).withColumn(
            "baseline", F.lit(0).cast("long"))
    points = numbered.select(F.col("_i").cast("long").alias("i"), F.col(count).cast("long").alias("c"))

    spark = series.sparkSession
    start = spark.range(1).select(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("c"))
    nodes = start.unionByName(points)
    queries = nodes.select(F.col("i").alias("q"), F.col("i").alias("after"),
                           (F.col("c") + F.lit(int(threshold))).alias("v"))
    if is_non_decreasing(points):
        found = next_exceeding_sorted(points, queries, n)
    else:
        found = next_exceeding(points, queries, n)
    pointers = checkpointed(found.select(F.col("q").alias("node"), "nxt"))
    top = points.agg(F.max("c")).first()[0] or 0
    bound = min(n, max(0, int(top)) // max(1, int(threshold)) + 1)
    fired_nodes = chain_from(pointers, 0, bound).filter(F.col("node") > 0).withColumn(
        "_fired", F.lit(True))

    flagged = numbered.join(fired_nodes.withColumnRenamed("node", "_i"), "_i", "left").withColumn(
        "fired", F.coalesce(F.col("_fired"), F.lit(False))).drop("_fired")
    with_last = running_max(
        flagged.withColumn("_fpos", F.when(F.col("fired"), F.col("_i"))), ["_i"], "_fpos", "_last")
    counts = points.select(F.col("i").alias("_last"), F.col("c").alias("_base"))
    out = with_last.join(counts, "_last", "left").withColumn(
        "baseline", F.coalesce(F.col("_base"), F.lit(0)).cast("long"))
    return out.drop("_i", "_fpos", "_last", "_base")


def growth_since_firing(series: DataFrame, order: str, count: str, threshold: int = 5000) -> DataFrame:
    """(order, since, growth, fired): how much ``count`` grew since the last firing before each step.

    ``since`` is the step of that firing, NULL before the first one. A step
    that fires itself is still compared with the firing before it.
    """
    steps = checkpointed(growth_trigger(series, order, count, threshold).select(order, count, "fired", "baseline"))
    known = running_max(steps.withColumn("_at", F.when(F.col("fired"), F.col(order))), [order], "_at", "_since")
    firings = checkpointed(number_rows(steps.filter("fired"), [order], "_k"))
    before = firings.select((F.col("_k") + 1).alias("_k"), F.col(order).alias("_before"), F.col(count).alias("_base"))
    first = firings.select(order, "_k").join(before, "_k", "left").drop("_k")
    return known.join(first, order, "left").select(
        order, F.when(F.col("fired"), F.col("_before")).otherwise(F.col("_since")).alias("since"),
        (F.col(count) - F.when(F.col("fired"), F.coalesce("_base", F.lit(0))).otherwise(F.col("baseline"))).alias("growth"), "fired")
