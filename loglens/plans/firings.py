"""What the stats report found at each firing of the IP-growth trigger.

A row counts from the firing that follows the batch in which it was first
delivered. Every figure is thus summed up once for each firing and then added
along the firings. No firing reads the tables again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.dedup import first_per_key
from loglens.operators.scan import running_sum
from loglens.operators.sketches import exact_running_distinct_ips
from loglens.operators.trigger import growth_trigger
from loglens.schema import LOG_KEY
from loglens.sources.store import checkpointed


def _as_of(firings: DataFrame, rows: DataFrame, key: str, value: Column, total, out: str) -> DataFrame:
    """Add ``out``: ``total`` of ``value`` over the rows with the firing's ``key``, up to that firing.

    ``rows`` shrink to one for each key and firing, so a key with many rows is not gathered.
    """
    wanted = rows.join(firings.select(key).distinct(), key, "left_semi").groupBy(key, "firing").agg(total(value).alias("_own"))
    both = wanted.withColumn("_row", F.lit(None).cast(firings.schema.simpleString())).unionByName(
        firings.select(key, "firing", F.lit(None).cast(wanted.schema["_own"].dataType).alias("_own"), F.struct(*firings.columns).alias("_row")))
    so_far = Window.partitionBy(key).orderBy("firing").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(out, total("_own").over(so_far)).filter("_row is not null").select("_row.*", out)


def report_at_each_firing(records: DataFrame, threshold: int = 5000) -> DataFrame:
    """The visitor behind the oldest error, their traffic and the audience of their first page, after each firing batch."""
    counts = exact_running_distinct_ips(records).select("batch_id", "distinct_ips")
    fired = growth_trigger(counts, "batch_id", "distinct_ips", threshold).filter("fired").select("batch_id", "distinct_ips", F.lit(1).alias("_fires"))
    batches = records.select("batch_id").distinct().join(fired, "batch_id", "left")
    # The first firing that sees a batch; batches after the last one get a number that no firing has.
    numbered = running_sum(batches, ["batch_id"], "_fires", "_n").withColumn("firing", F.col("_n") + 1 - F.coalesce("_fires", F.lit(0)))
    numbered = checkpointed(numbered.select("batch_id", "firing", "distinct_ips", "_fires"))
    seen = numbered.select("batch_id", "firing")

    first = first_per_key(records.select(*LOG_KEY, "loglevel", "batch_id", "seq"), LOG_KEY, ["batch_id", "seq"])
    logs = checkpointed(first.join(seen, "batch_id").select(*LOG_KEY, "loglevel", "firing"))
    uses = records.filter("ip is not null").groupBy("visitorid", "timestamp", "ip").agg(F.min("batch_id").alias("batch_id")).join(seen, "batch_id")

    errors = logs.filter("loglevel = 'ERROR'").groupBy("firing").agg(F.min(F.struct(*LOG_KEY)).alias("_error"))
    # One row for each firing, so at most one for every ``threshold`` IPs.
    so_far = Window.orderBy("firing").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = numbered.filter("_fires = 1").join(errors, "firing", "left").withColumn("_error", F.min("_error").over(so_far))
    found = checkpointed(found.select(
        "firing", "batch_id", "distinct_ips", F.col("_error.visitorid").alias("visitorid"), F.col("_error.timestamp").alias("error_timestamp")))

    found = _as_of(found, uses, "visitorid", F.lit(1), F.sum, "ip_uses")
    found = _as_of(found, logs, "visitorid", F.lit(1), F.sum, "page_views")
    found = _as_of(found, logs, "visitorid", F.struct("timestamp", "pageid"), F.min, "_page").withColumn("first_pageid", F.col("_page.pageid")).drop("_page")
    found = checkpointed(found).withColumnRenamed("first_pageid", "pageid")
    found = _as_of(found, logs, "pageid", F.lit(1), F.sum, "audience_visits")
    new = logs.groupBy("pageid", "visitorid").agg(F.min("firing").alias("firing"))
    found = _as_of(found, new, "pageid", F.lit(1), F.sum, "audience_visitors")
    visitor = F.col("visitorid").isNotNull()
    return found.select(
        "batch_id", "distinct_ips", "visitorid", "error_timestamp",
        *(F.when(visitor, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("ip_uses", "page_views")),
        F.col("pageid").alias("first_pageid"), "audience_visits", "audience_visitors")
