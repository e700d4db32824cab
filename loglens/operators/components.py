"""Connected components of an edge table, for any graph size.

Alternates the large-star and small-star steps: each one re-points a node's
neighbours to the smallest id it knows. A chain of n nodes needs about log n
rounds. Only the edge count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.store import checkpointed


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (hi, lo), hi > lo."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("near")).select("hi", F.least("hi", "near").alias("root"))
    large = (
        edges.join(least.withColumnRenamed("hi", "lo"), "lo").select("hi", F.col("root").alias("lo"))
    ).distinct()
    root = large.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = large.join(root, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return moved.filter("hi != lo").unionByName(root.select("hi", F.col("root").alias("lo"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest node.

    ``a`` and ``b`` name the two end columns. NULL ends, self links and
    repeated edges are ignored; no edges give an empty table.
    """
    now = checkpointed(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        now = checkpointed(_stars(now))
    roots = now.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
